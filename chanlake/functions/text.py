"""Text matching with the folding rules of the message reports.

Searches compare ASCII letters case-insensitively and every other character
exactly, so folding is a ``translate`` over A-Z rather than ``lower``, which would
also fold accented and non-Latin letters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FOLD_TABLE = str.maketrans(_ASCII_UPPER, _ASCII_LOWER)


def fold_ascii_text(text: str) -> str:
    """Python-side twin of :func:`fold_ascii` for literals."""
    return text.translate(_FOLD_TABLE)


def fold_ascii(col: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def contains_ascii_ci(col: Column, term: str) -> Column:
    """True when ``col`` contains ``term``, ASCII letters compared without case. NULL text gives NULL."""
    return F.contains(fold_ascii(col), F.lit(fold_ascii_text(term)))


def like_contains_pattern(query: str, literal: bool = False) -> str:
    """LIKE pattern matching ``query`` anywhere, with ``%`` and ``_`` as wildcards.

    Backslash is LIKE's escape character in Spark, so a backslash in the query is
    doubled to stay literal. With ``literal=True``, ``%`` and ``_`` are escaped too
    and match only themselves.
    """
    text = fold_ascii_text(query).replace("\\", "\\\\")
    if literal:
        text = text.replace("%", "\\%").replace("_", "\\_")
    return "%" + text + "%"


def matches_search(col: Column, query: str, literal: bool = False) -> Column:
    """User search: ``col LIKE '%query%'`` with ASCII case folding and literal backslashes."""
    return fold_ascii(col).like(like_contains_pattern(query, literal))


def strip_one_at(col: Column) -> Column:
    """Remove one leading ``@`` from a channel handle."""
    return F.regexp_replace(col, r"^@", "")


def channel_identity(name: Column) -> Column:
    """What tells channels apart across tables: the name without surrounding spaces, one leading ``@`` and capitals."""
    return fold_ascii(strip_one_at(F.trim(name)))


def first_matching_label(
    text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str
) -> Column:
    """Label of the first rule whose substrings occur in ``lower(text)``; ``default`` otherwise.

    ``rules`` is an ordered list of ``(label, substrings)``; substrings are given in
    lower case. NULL text falls through to the default.
    """
    lowered = F.lower(text)
    expr = None
    for label, needles in rules:
        cond = None
        for needle in needles:
            hit = F.coalesce(F.contains(lowered, F.lit(needle)), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
