"""DuckDB SQL that states what a query returns, kept beside each query's code as ``<query>.sql``.

The statements read the input tables as views named after them and use each
query's default parameters. They serve as independent checks of the Spark plans.
"""

from __future__ import annotations

import pathlib

_PACKAGE = pathlib.Path(__file__).resolve().parent


def load_oracle_sql() -> dict[str, str]:
    """Query name to SQL text, from every ``.sql`` file in the package."""
    found = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        found[path.stem] = path.read_text()
    return found


ORACLE_SQL = load_oracle_sql()
