"""The JSON lake of collected posts.

Two layouts are read:

* collected files, one JSON array of post records per
  ``<batch>/<yyyy-MM-dd or unknown>/<channel>.json``, given as a ``(path, body)``
  DataFrame (the lake-file table) or read from a folder with :func:`read_lake_folder`;
* the lake this library writes, JSON Lines partitioned by ``day=`` and
  ``channel_name=`` (:func:`write_lake`, :func:`read_written_lake`).

Array files cannot be split, so a file is the unit of parallelism. A body is cut into
the texts of its elements, which has no size limit and keeps repeated keys; a bad file
yields no rows instead of failing the job, and record positions are kept for ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.paths import file_stem, parent_dir_name
from chanlake.sources.storage import range_tasks

LAKE_RECORD_FIELDS = [
    "message_id",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
    "replies",
]

# Schema of one record of the lake this library writes (JSON Lines).
WRITTEN_LAKE = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_date", T.StringType()),
        T.StructField("message_text", T.StringType()),
        T.StructField("has_media", T.BooleanType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("forwards", T.IntegerType()),
        T.StructField("replies", T.IntegerType()),
        T.StructField("day", T.StringType()),
        T.StructField("channel_name", T.StringType()),
    ]
)


def json_integer(value: Column) -> Column:
    """A Variant that holds a JSON integer, as a long; NULL for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def spread(files: DataFrame) -> DataFrame:
    """Spread file bodies over all cores before parsing when the input has fewer partitions than cores.

    A lake read from many files already has one partition per file split; a lake
    held in a few large Parquet row groups would otherwise be parsed by a few tasks.
    """
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores)


#: Written after a body before it is parsed: a parser that misses it stopped inside the body.
END = "\x7fend of the lake file\x7f"


def array_elements(body: Column, kind: str = "string") -> Column:
    """The elements of a JSON array as JSON texts; NULL for any body that is not exactly one array."""
    # text after the array would make other entries, or no JSON, or hide the end mark
    wrapped = F.from_json(F.concat(F.lit('{"r":'), body, F.lit(f'\n,"{END}":[]}}')), f"map<string,array<{kind}>>")
    return F.when((F.size(wrapped) == 2) & F.map_contains_key(wrapped, END), F.element_at(wrapped, "r"))


def _objects(body: Column) -> Column:
    """Which elements of a JSON array are objects; NULL where their texts show it.

    A text element is read without its quotes. Only if it starts with a brace does it look
    like an object, so other bodies need no second look.
    """
    typed = F.transform(array_elements(body, "variant"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    return F.when(body.rlike(r'"(\{|\\u007[bB])'), typed)


def scan_lake(files: DataFrame) -> DataFrame:
    """One row per object element of each file body that is a JSON array.

    Columns: ``path``, ``pos`` (0-based array position), ``day`` (the folder above
    the file), ``record`` (the element as JSON text) and ``message_id`` (the
    element's ``message_id`` when it is a JSON integer). Files that are empty, not
    JSON or not an array, and elements that are not objects, give no rows.
    """
    bodies = spread(files.select("path", "body")).withColumn("objects", _objects(F.col("body")))
    elements = bodies.select("path", "objects", F.posexplode(array_elements(F.col("body"))).alias("pos", "record"))
    is_object = F.coalesce(F.get("objects", F.col("pos")), F.lit(True))
    return elements.filter(F.col("record").startswith("{") & is_object).select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        parent_dir_name(F.col("path")).alias("day"),
        "record",
        json_integer(F.from_json("record", "message_id variant")["message_id"]).alias("message_id"),
    )


def scan_lake_day(files: DataFrame, day: str) -> DataFrame:
    """The rows of :func:`scan_lake` for one day folder (``yyyy-MM-dd`` or ``unknown``).

    The day test runs on the path before any body is parsed, so other days' files
    are never parsed.
    """
    return scan_lake(files.filter(parent_dir_name(F.col("path")) == F.lit(day)))


def corrupt_lake_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array, with reason ``empty``, ``not_array`` or ``invalid_json``."""
    body = F.col("body")
    values = F.from_json(F.concat(F.lit("["), body, F.lit(f'\n,"{END}"]')), "array<string>")
    one_value = (F.size(values) == 2) & (F.element_at(values, 2) == END)
    reason = F.when(body.rlike(r"^\s*$"), F.lit("empty")).when(
        array_elements(body).isNull(),
        F.when(one_value & ~body.rlike(r"^\s*\["), F.lit("not_array")).otherwise(F.lit("invalid_json")),
    )
    return files.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def compacted_files(files: DataFrame) -> DataFrame:
    """One file ``<day>/<channel>.json`` for all records of a day and channel, as ``(path, body, written_at)``.

    Records keep all keys and values and are ordered by the path and place they had. A file
    is a single JSON array, so its records meet in one task; a day of one channel bounds them.
    """
    kept = scan_lake(files).join(files.select("path", "written_at"), "path")
    name = F.concat_ws("/", "day", F.concat(file_channel(F.col("path")), F.lit(".json")))
    records = F.sort_array(F.collect_list(F.struct("path", "pos", "record")))["record"]
    return kept.groupBy(name.alias("_name")).agg(records.alias("_records"), F.max("written_at").alias("written_at")).select(
        F.col("_name").alias("path"), F.concat(F.lit("["), F.array_join("_records", ","), F.lit("]")).alias("body"), "written_at"
    )


#: Kinds of JSON values by the start of their Variant type.
KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def lake_format_drift(files: DataFrame) -> DataFrame:
    """Which keys lake records have, with which kinds of values, how often and since when.

    The keys that a load reads also count where they are missing. Of a key that a record
    repeats the last value counts.
    """
    expected = F.array(*[F.lit(c) for c in ["channel_name", *LAKE_RECORD_FIELDS]])
    entries = F.map_entries(F.from_json("record", "map<string,variant>"))
    typed = F.schema_of_variant(F.col("value"))
    kind = F.when(F.col("value").isNull(), "null")
    for start, name in KINDS.items():
        kind = kind.when(typed.startswith(start), name)
    records = scan_lake(files).select("path", entries.alias("entries")).withColumn("keys", F.array_distinct("entries.key"))
    last = F.transform("keys", lambda key: F.element_at(F.filter("entries", lambda entry: entry["key"] == key), -1))
    found = records.select("path", F.inline(last)).select("path", F.col("key").alias("field"), kind.otherwise("number").alias("kind"))
    missing = records.select("path", F.explode(F.array_except(expected, "keys")).alias("field"), F.lit("missing").alias("kind"))
    # one row per file, field and kind before the files' times are looked up
    by_file = found.unionByName(missing).groupBy("path", "field", "kind").count()
    return (
        by_file.join(files.select("path", "written_at"), "path")
        .groupBy("field", "kind")
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct(file_channel(F.col("path"))).alias("channels"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )


def lake_file_count(files: DataFrame, sample: int = 3) -> DataFrame:
    """Number of ``.json`` files and the ``sample`` smallest paths.

    The sample is a top-k (bounded), and it is folded into the same one-row
    aggregate as the count, so nothing unbounded is collected.
    """
    json_files = files.filter(F.col("path").endswith(".json")).select("path")
    smallest = json_files.orderBy("path").limit(sample).select(F.lit(0).cast("long").alias("n"), "path")
    counts = json_files.groupBy().agg(F.count(F.lit(1)).alias("n")).select("n", F.lit(None).cast("string").alias("path"))
    return smallest.unionByName(counts).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("file_count"),
        F.array_sort(F.collect_list("path")).alias("sample_paths"),
    )


def file_channel(path: Column) -> Column:
    """Channel a collected file belongs to: its file name without the extension."""
    return file_stem(path)


def day_folders(spark: SparkSession, root: str, day: str, depth: int = 3) -> list[str]:
    """The folders named ``day`` under ``root``, at most ``depth`` levels down."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for level in range(depth):
        path = jvm.org.apache.hadoop.fs.Path("/".join([root.rstrip("/"), *["*"] * level, day]))
        found += [status.getPath().toString() for status in path.getFileSystem(conf).globStatus(path) or []]
    return found


def read_lake_folder(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Read collected array files under ``root`` (any depth) as ``(path, body)`` relative to ``root``.

    With ``day`` only the folders of that name are listed and read, whatever else the lake
    holds. A missing root or day gives no rows.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("body", T.StringType())])
    if day is not None and not day_folders(spark, root, day):
        return spark.createDataFrame([], schema)
    try:
        raw = (
            spark.read.option("wholetext", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
            .text(root if day is None else day_folders(spark, root, day))
        )
    except Exception as err:  # the folder does not exist
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    prefix = root.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    return raw.select(full.alias("_full"), F.col("value").alias("body")).select(
        F.when(F.col("_full").contains(prefix), F.substring_index(F.col("_full"), prefix, -1))
        .otherwise(F.col("_full"))
        .alias("path"),
        "body",
    )


def write_lake(records: DataFrame, root: str) -> None:
    """Write lake records as JSON Lines partitioned by day and channel.

    Only the (day, channel) partitions present in ``records`` are replaced
    (dynamic partition overwrite); other partitions are untouched. Empty input
    writes nothing.
    """
    (
        clustered_for_write(records.select(*LAKE_RECORD_FIELDS, "day", "channel_name"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "channel_name")
        .json(root)
    )


def clustered_for_write(records: DataFrame) -> DataFrame:
    """Lake records range-partitioned on (day, channel, message id) and sorted, ready for a partitioned write.

    Each task holds a contiguous key range, so a (day, channel) folder gets one
    file unless it straddles two ranges, and a folder holding a large share of the
    rows is split by message id over several tasks instead of landing in one. The
    records are counted first, so that tasks keep their size as the lake grows.
    """
    return records.repartitionByRange(range_tasks(records), "day", "channel_name", "message_id").sortWithinPartitions(
        "day", "channel_name", "message_id"
    )


def read_written_lake(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Read the lake written by :func:`write_lake`, or only the partition of one day; a missing lake gives no rows."""
    try:
        df = (
            spark.read.schema(WRITTEN_LAKE)
            .option("basePath", root)
            .json(root)
        )
        if day is not None:
            df = df.filter(F.col("day") == day)
        # an empty partition value is stored, and read back, as NULL
        return df.withColumn("channel_name", F.coalesce("channel_name", F.lit("")))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], WRITTEN_LAKE)
        raise
