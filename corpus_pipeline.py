"""From raw documents to token ids: the stages of a training corpus, each written and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.domain_mixing import mixed_documents
from chanlake.llm.line_dedup import without_repeated_lines
from chanlake.llm.minhash_dedup import without_near_duplicates
from chanlake.llm.piece_tokenizer import encode_texts
from chanlake.llm.quality import score_quality
from chanlake.llm.queries import LANGUAGE_WEIGHTS, piece_model
from chanlake.sources.storage import fresh_location, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).where("accepted").select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else go."""
    shorter = without_repeated_lines(docs).where("removed_lines = 0 or text != ''")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Every row once. Only rows that repeat are shuffled; hashes find them."""
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    repeated = materialize(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated_rows")
    again = keyed.join(repeated, "_key", "left_semi").select(docs.columns).distinct()
    return keyed.join(repeated, "_key", "left_anti").select(docs.columns).union(again)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, and no row twice."""
    return without_repeated_rows(without_near_duplicates(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of scarce languages more often."""
    return mixed_documents(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS, least=1.0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mixed documents."""
    return encode_texts(docs, piece_model()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared storage folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        location = fresh_location(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
