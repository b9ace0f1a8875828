"""Surrogate keys of the star schema.

A key is the lower-case hex MD5 of its parts as text joined by ``-``; a NULL part
is written as a fixed marker so that NULL and ``''`` hash differently. The marker
is the conventional one of warehouse key macros, kept so keys stay comparable
with tables built elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """MD5 hex of the parts cast to text and joined by ``-``, NULL parts as :data:`NULL_KEY_PART`."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)
