"""Declared data-quality checks on staging and the marts.

Each check returns its violating rows; no rows is a pass. The suite computes the
failure counts of all thirty checks with one aggregate per table (and one grouped
count per uniqueness check), instead of one scan per check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF
from chanlake.functions.dates import ntz_literal
from chanlake.operators.staging import CHANNEL_TYPES

# Columns declared unique, per model.
UNIQUE_COLUMNS = (
    ("stg_messages", "message_id"),
    ("dim_channels", "channel_key"),
    ("dim_channels", "channel_name"),
    ("dim_dates", "date_key"),
    ("dim_dates", "date_full"),
    ("fct_messages", "message_key"),
)
# Columns declared not NULL, per model.
NOT_NULL_COLUMNS = (
    ("stg_messages", "message_id"),
    ("stg_messages", "channel_name"),
    ("stg_messages", "message_date"),
    ("stg_messages", "has_media"),
    ("stg_messages", "views"),
    ("stg_messages", "forwards"),
    ("stg_messages", "replies"),
    ("dim_channels", "channel_key"),
    ("dim_channels", "channel_name"),
    ("dim_channels", "total_posts"),
    ("dim_dates", "date_key"),
    ("dim_dates", "date_full"),
    ("fct_messages", "message_key"),
    ("fct_messages", "message_id"),
    ("fct_messages", "views"),
    ("fct_messages", "forwards"),
    ("fct_messages", "has_media"),
)
# Row key reported for a failing row, per model.
ROW_KEYS = {
    "stg_messages": "message_id",
    "fct_messages": "message_id",
    "dim_channels": "channel_name",
    "dim_dates": "date_full",
}
RELATIONSHIP_COLUMNS = ("channel_key", "date_key")
RANGE_COLUMNS = ("views", "forwards")


def as_text(col: Column) -> Column:
    """A checked value as text; dates as ``yyyy-MM-dd``."""
    return col.cast("string")


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values occurring more than once in a declared-unique column."""
    parts = [
        models[m]
        .filter(F.col(c).isNotNull())
        .groupBy(F.col(c))
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), as_text(F.col(c)).alias("value"), "count")
        for m, c in UNIQUE_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """One row per row and declared not-NULL column where the value is NULL."""
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_COLUMNS:
        by_model.setdefault(m, []).append(c)
    parts = []
    for m, cols in by_model.items():
        # One pass per model: explode the names of the NULL columns of each row.
        nulls = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        parts.append(
            models[m]
            .select(as_text(F.col(ROW_KEYS[m])).alias("row_key"), F.explode(nulls).alias("column_name"))
            .select(F.lit(m).alias("model"), "column_name", "row_key")
        )
    return reduce(DataFrame.unionByName, parts)


def check_relationships(fct: DataFrame, dim_channels: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Fact rows whose channel or date key is not in its dimension (anti joins)."""
    channels = fct.filter(F.col("channel_key").isNotNull()).join(
        dim_channels.select("channel_key"), on="channel_key", how="left_anti"
    )
    dates = fct.filter(F.col("date_key").isNotNull()).join(dim_dates.select("date_key"), on="date_key", how="left_anti")
    return channels.select("message_id", F.lit("channel_key").alias("column_name"), F.col("channel_key").alias("value")).unionByName(
        dates.select("message_id", F.lit("date_key").alias("column_name"), F.col("date_key").alias("value"))
    )


def check_accepted_range(fct: DataFrame, minimum: int = 0) -> DataFrame:
    """Fact rows with views or forwards below ``minimum``."""
    low = F.filter(
        F.array(
            *[
                F.when(F.col(c) < minimum, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")))
                for c in RANGE_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return fct.select("message_id", F.explode(low).alias("_v")).select("message_id", "_v.column_name", "_v.value")


def check_channel_types(dim_channels: DataFrame, allowed=CHANNEL_TYPES) -> DataFrame:
    """Channels whose type is not one of the allowed labels (NULL passes)."""
    return dim_channels.filter(
        F.col("channel_type").isNotNull() & ~F.col("channel_type").isin(list(allowed))
    ).select("channel_name", "channel_type")


def check_no_future(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged messages dated after ``as_of``."""
    return staged.filter(F.col("message_date") > ntz_literal(as_of)).select("message_id", "channel_name", "message_date")


def check_non_negative_views(staged: DataFrame) -> DataFrame:
    """Staged messages with negative views."""
    return staged.filter(F.col("views") < 0).select("message_id", "channel_name", "views")


def quarantine_reasons(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Why a raw row may not reach the marts, in ascending order; empty if it may. NULL counters pass."""
    faults = {
        "future_date": F.col("message_date") > ntz_literal(as_of),
        "negative_forwards": F.col("forwards") < 0,
        "negative_views": F.col("views") < 0,
        "no_channel": F.col("channel_name") == "",
        "no_date": F.col("message_date").isNull(),
    }
    return F.filter(F.array(*[F.when(found, F.lit(reason)) for reason, found in faults.items()]), F.isnotnull)


def check_suite(
    models: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All thirty checks: ``(check_name, failures, passed)`` rows and each check's failing rows by name."""
    stg, dim_c, dim_d, fct = (models[m] for m in ("stg_messages", "dim_channels", "dim_dates", "fct_messages"))
    failing: dict[str, DataFrame] = {}
    for m, c in UNIQUE_COLUMNS:
        failing[f"unique_{m}_{c}"] = (
            models[m].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
        )
    for m, c in NOT_NULL_COLUMNS:
        failing[f"not_null_{m}_{c}"] = models[m].filter(F.col(c).isNull())
    rel = check_relationships(fct, dim_c, dim_d)
    for c in RELATIONSHIP_COLUMNS:
        failing[f"relationships_fct_messages_{c}"] = rel.filter(F.col("column_name") == c)
    for c in RANGE_COLUMNS:
        failing[f"accepted_range_fct_messages_{c}"] = fct.filter(F.col(c) < 0)
    failing["assert_channel_types_valid"] = check_channel_types(dim_c)
    failing["assert_no_future_messages"] = check_no_future(stg, as_of)
    failing["assert_positive_views"] = check_non_negative_views(stg)

    # Failure counts: one aggregate per table for the row checks.
    counts = []
    for m, frame in models.items():
        row_checks = [(f"not_null_{mm}_{c}", F.count_if(F.col(c).isNull())) for mm, c in NOT_NULL_COLUMNS if mm == m]
        if m == "fct_messages":
            row_checks += [(f"accepted_range_fct_messages_{c}", F.count_if(F.col(c) < 0)) for c in RANGE_COLUMNS]
        if m == "stg_messages":
            row_checks += [
                ("assert_no_future_messages", F.count_if(F.col("message_date") > ntz_literal(as_of))),
                ("assert_positive_views", F.count_if(F.col("views") < 0)),
            ]
        if m == "dim_channels":
            row_checks += [
                (
                    "assert_channel_types_valid",
                    F.count_if(F.col("channel_type").isNotNull() & ~F.col("channel_type").isin(list(CHANNEL_TYPES))),
                )
            ]
        agg = frame.agg(*[expr.alias(name) for name, expr in row_checks])
        counts.append(
            agg.select(
                F.explode(
                    F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failures")) for name, _ in row_checks])
                ).alias("_c")
            ).select("_c.*")
        )
    for m, c in UNIQUE_COLUMNS:
        name = f"unique_{m}_{c}"
        counts.append(failing[name].agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    rel_counts = rel.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    for c in RELATIONSHIP_COLUMNS:
        name = f"relationships_fct_messages_{c}"
        counts.append(
            rel_counts.filter(F.col("column_name") == c)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
            .select(F.lit(name).alias("check_name"), "failures")
        )
    summary = reduce(DataFrame.unionByName, counts).select(
        "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )
    return summary, failing
