"""Judging URLs by host and path rules, as safe-browsing lists do it.

A rule is a host and a path prefix. Each URL is expanded into every pair of a suffix of
its host and a prefix of its path that a rule could name. The expansions are joined to
the rules on the first bytes of their digests, so that the join key stays short however
long the rules are; full digests then confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.storage import materialize

#: Hexadecimal digits of a digest that the join uses: 4 bytes.
PREFIX_DIGITS = 8
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A rule table ``(host, path, verdict)`` from ``("host/path", "allow" or "block")`` pairs."""
    rows = [(host, f"/{path}", verdict) for (host, _, path), verdict in ((r.partition("/"), v) for r, v in rules)]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A rule of ``rules(host, path, verdict)`` fits its host and all subdomains when the
    URL's path starts with the rule's. The longest fitting rule wins; of equally long
    ones that with the longer host, and ``block`` if a rule is listed with both verdicts.
    ``rule`` is its host and path as one text. URLs without a fitting rule, NULL ones
    and those without ``://`` get a NULL ``rule`` and the ``default`` verdict.

    Every input row gives one row, repeated ones too. Input columns named like a result
    column are replaced. Rules with a NULL host or path fit nothing; an empty rule table
    gives every URL the default.
    """
    judged = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    listed = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        F.col("verdict").alias("rule_verdict"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    )
    # a few numbers, none above the longest rule
    lengths = sorted(row.path_length for row in listed.select("path_length").distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels)))
    )
    every = F.array(*map(F.lit, lengths)).cast("array<int>")
    cut = F.filter(every, lambda n: n <= F.length("path"))
    prefixes = F.transform(cut, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        judged.where("host != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode("prefixes").alias("prefix"), "suffix")
        .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("full"))
    )
    short = F.substring("full", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS)
    # written, as the optimiser would otherwise join on the full digests
    candidates = materialize(expressions.join(listed, short), "url_candidates")
    precedence = F.struct(F.length("rule"), "host_length", "rule_verdict")
    fitting = (
        candidates.where("full = digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", F.col("rule_verdict").alias("verdict")), precedence).alias("best"))
    )
    kept = [c for c in judged.columns if c.lower() not in ("rule", "verdict")]
    # whole rows, whose columns cannot clash with those of the join
    rows = judged.select("host", "path", F.struct(*kept).alias("row"))
    return rows.join(fitting, ["host", "path"], "left").select(
        "row.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
