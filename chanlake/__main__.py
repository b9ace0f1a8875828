"""Command line: run one query over a folder of input tables.

    python -m chanlake top_products /data/tables --show 20
    python -m chanlake fct_messages /data/tables --out /data/marts/fct_messages

``--out`` writes the result as Parquet (the path must not exist yet); otherwise
the first rows are printed. ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chanlake.plans import from_tables


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(from_tables, inspect.isfunction)
        if fn.__module__ == from_tables.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chanlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in query_names():
            print(f"{name:32} {getattr(from_tables, name).__doc__}")
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"chanlake-{args.query}").getOrCreate()
    result = getattr(from_tables, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
