"""Timestamp parsing and formatting.

All stored times are ``timestamp_ntz`` values that mean UTC. ISO text with an
offset is converted to UTC arithmetically, so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally 'T' or ' ' and HH:mm[:ss[.fraction]], then optionally 'Z' or +HH:MM / -HH:MM.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}:\d{2})?)?$"
)
ISO_DATE_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2})"


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a UTC ``timestamp_ntz``; NULL for anything else, including bad dates."""
    ok = text.rlike(ISO_TIMESTAMP_PATTERN)
    day = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 2)
    zone = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 3)
    local_text = F.when(clock == "", day).otherwise(F.concat_ws(" ", day, clock))
    local = local_text.try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        zone.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(ok, utc)


def iso_date_prefix(text: Column) -> Column:
    """The ``yyyy-MM-dd`` a text starts with when it is a valid calendar date, else NULL."""
    prefix = F.regexp_extract(text, ISO_DATE_PREFIX_PATTERN, 1)
    return F.when(prefix.try_cast("date").isNotNull(), prefix)


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` for a UTC ``timestamp_ntz``; micros only when non-zero."""
    text = F.translate(sql_timestamp_text(ts), " ", "T")
    padded = F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))


def sql_timestamp_text(ts: Column) -> Column:
    """Timestamp as SQL text: ``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros."""
    return ts.cast("timestamp_ntz").cast("string")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 next day is 0)."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise an as-of parameter: a datetime, ISO text, or None for now (UTC, naive)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
