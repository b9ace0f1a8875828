"""Raw message table to and from a relational database over JDBC.

The writer appends in batches of ``batch_size`` rows per round trip; Spark creates
the table when it is absent. The reader splits the table into ``num_partitions``
ranges of ``message_id`` so that reports read it in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows sent per database round trip.
DEFAULT_BATCH_SIZE = 1000


def write_messages_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = DEFAULT_BATCH_SIZE
) -> int:
    """Append ``df`` to ``table`` (created if absent); returns the number of input rows."""
    count = df.count()
    if count == 0:
        return 0
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
    return count


def read_messages_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``message_id``."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(message_id) AS lo, MAX(message_id) AS hi FROM {table}) b", properties=properties)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="message_id",
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
