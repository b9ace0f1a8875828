"""The corpus operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.domain_mixing import mixing_rates
from chanlake.llm.knn_join import nearest_by_inner_product
from chanlake.llm.lexical_search import rank_documents
from chanlake.llm.line_dedup import without_repeated_lines
from chanlake.llm.minhash_dedup import near_duplicates
from chanlake.llm.piece_tokenizer import decode_texts, encode_texts, read_model
from chanlake.llm.quality import score_quality
from chanlake.llm.quality_rules import apply_quality_rules
from chanlake.llm.toxicity import score_toxicity
from chanlake.llm.url_rules import judge_urls, url_rules
from chanlake.llm.vantage_tree import nearest_by_vantage_trees

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Share of each language in the mix's words.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and the rule that decides."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, url_rules(spark, URL_RULES)).drop("url")


def language_mix_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that languages meet their share of the mix."""
    documents = _table(spark, tables_dir, "documents")
    return mixing_rates(documents, documents.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def nearest_quantised_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every 50th vector; exact."""
    vectors = _table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    # a component that is not finite has no integer part; it stays, so that its vector takes no part
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.where(finite).select("vec_id", whole.alias("embedding"))
    found = nearest_by_inner_product(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    model = piece_model()
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    same = F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")
    return decode_texts(encoded, model).select("doc_id", "n_tokens", "parity", same, "token_ids")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the ids that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return score_quality(documents, _table(spark, tables_dir, "labels")).select("doc_id", "quality_score", "accepted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors, by inner product, of every 20th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_by_vantage_trees(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier ones hold."""
    return without_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, by pairs of words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2, percent=80)


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(documents, _table(spark, tables_dir, "labels"))


def documents_matching_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most of their rare words with each benchmark item."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
