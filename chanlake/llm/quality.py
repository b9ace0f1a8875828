"""Document quality by co-training on two views.

One classifier sees the text: its words, their shapes and how often words repeat. The
other sees the page around it: source, language, length, lines and the mix of characters. Each
learns from a few labelled rows, then tells the other which unlabelled documents it is
sure of. After some rounds both are calibrated on labelled rows that neither has seen,
and together score all documents.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.text_models import common_tokens, counted, drawn, fit_logistic, words
from chanlake.sources.storage import materialize

#: A view is sure of a document at this chance of either class.
SURE = 0.95
VIEWS = ["text_view", "page"]
LANGUAGES = ["en", "de", "fr", "es"]
#: Most steps of each fit, so that the labels which views exchange come from settled models.
STEPS = 25
#: Different word shapes, and words, that the text view counts.
SHAPES, WORDS = 300, 2000
#: Numbers that the names of sources are hashed to.
SOURCES = 32


def _occurrences(text: Column, mark: str) -> Column:
    """How often an ASCII character occurs; much cheaper than matching a pattern."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark), F.lit("")))


def _with_views(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_words``, ``_shapes`` and ``_repeats`` for the text view, and ``_page`` for the other."""
    plain = F.coalesce("text", F.lit(""))
    # runs of letters become one letter: "THAT!! is" gives "A!! a"
    shape = F.regexp_replace(F.regexp_replace(plain, r"\p{Lu}+", "A"), r"[\p{L}&&[^A]]+", "a")
    out = documents.withColumn("_shape", shape).withColumn("_shapes", F.split("_shape", r"\s+"))
    tokens, lines = F.size("_shapes"), _occurrences(plain, "\n") + 1
    capitals = _occurrences(F.col("_shape"), "A")
    marks = F.length(F.regexp_replace("_shape", r"[Aa \t\r\n]+", ""))
    page = [
        *(F.coalesce((F.col("lang") == code).cast("double"), F.lit(0.0)) for code in LANGUAGES),
        *((F.pmod(F.xxhash64("source"), F.lit(SOURCES)) == i).cast("double") for i in range(SOURCES)),
        F.log1p(F.length(plain)),
        F.log1p(lines),
        F.log1p(tokens / lines),
        F.length(plain) / tokens,
        capitals / tokens,
        marks / tokens,
    ]
    # each word is taken whole, without trying its beginnings; the space stands before the first one
    repeats = F.regexp_count(F.concat(F.lit(" "), plain), F.lit(r"\s((?>\S+))\s+\1(?!\S)")) / tokens
    out = out.withColumns({"_repeats": repeats, "_words": words("text")})
    return out.withColumn("_page", F.array(*(x.cast("double") for x in page))).drop("_shape")


def _with_features(viewed: DataFrame, shapes: list[str], terms: list[str]) -> DataFrame:
    out = counted(counted(viewed, "_shapes", shapes, "_forms"), "_words", terms, "_terms")
    out = out.withColumn("page", array_to_vector("_page"))
    return VectorAssembler(inputCols=["_forms", "_terms", "_repeats"], outputCol="text_view").transform(out)


def _margins(table: DataFrame) -> DataFrame:
    """Both classifiers' outputs side by side, for the model that calibrates them."""
    either = [F.greatest(F.least(vector_to_array(f"{view}_raw")[1], F.lit(30.0)), F.lit(-30.0)) for view in VIEWS]
    return table.withColumn("both", array_to_vector(F.array(*either)))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    fit_rows: int = 4000,
    rounds: int = 2,
) -> DataFrame:
    """``documents`` with ``quality_score``, the chance from 0 to 1 that the whole text is good, and ``accepted``.

    ``labels(doc_id, quality)`` marks some documents with 1 for good and 0 for bad. At most
    ``fit_rows`` of each class, chosen by a hash of their id, take part in the training,
    and with them every unlabelled document that a view is sure of. Every document is scored.

    Without a language or source column these play no part. NULL and empty texts are scored
    as pages without words. Every row stays, repeated
    ones too; input columns named like a new column are replaced. Without labels of both
    classes every document scores 1.
    """
    kept = [c for c in documents.columns if c.lower() not in ("quality_score", "accepted")]
    about = {"lang": language_column, "source": source_column}
    given = [F.col(c).alias(name) if c in documents.columns else F.lit(None).cast("string").alias(name) for name, c in about.items()]
    # whole rows, whose columns cannot clash with those made here
    documents = documents.select(
        F.struct(*kept).alias("_row"), F.col("doc_id").alias("_doc"), F.col(text_column).alias("text"), *given
    )
    known = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label")
    )
    # at most 2 * fit_rows ids
    chosen = F.broadcast(drawn(known.where("label = 1"), fit_rows, "_id").union(drawn(known.where("label = 0"), fit_rows, "_id")))
    if documents.join(chosen, F.col("_doc") == F.col("_id")).select("label").distinct().count() < 2:
        return documents.select("_row.*", F.lit(1.0).alias("quality_score"), F.lit(True).alias("accepted"))
    viewed = _with_views(documents.select(F.col("_doc").alias("_id"), "text", "lang", "source"))
    shapes = common_tokens(viewed, "_shapes", SHAPES)
    terms = common_tokens(viewed.join(chosen, "_id"), "_words", WORDS)
    marks = known.select("_id", F.lit(True).alias("known")).distinct()
    rows = materialize(_with_features(viewed, shapes, terms).select("_id", *VIEWS).join(marks, "_id", "left"), "quality_views")
    labelled = rows.where("known").join(chosen, "_id").select("_id", "label", *VIEWS).repartition(4).cache()
    pool = rows.where("known is null").select("_id", *VIEWS)
    held = F.pmod(F.xxhash64("_id", F.lit("calibration")), F.lit(4)) == 0
    models = {view: fit_logistic(labelled.where(~held), view, steps=STEPS) for view in VIEWS}
    for _ in range(rounds):
        sure = {}
        for view, model in models.items():
            chance = vector_to_array(f"{view}_chance")[1]
            told = model.transform(pool).where((chance >= SURE) | (chance <= 1 - SURE))
            sure[view] = told.select("_id", F.round(chance).alias("label"), *VIEWS)
        models = {
            view: fit_logistic(labelled.where(~held).union(sure[other]), view, steps=STEPS)
            for view, other in zip(VIEWS, reversed(VIEWS), strict=True)
        }

    def judged(table: DataFrame) -> DataFrame:
        for model in models.values():
            table = model.transform(table)
        return _margins(table)

    unseen = labelled.where(held)
    last = unseen if unseen.select("label").distinct().count() == 2 else labelled
    together = fit_logistic(judged(last), "both")
    labelled.unpersist()
    scored = together.transform(judged(_with_features(_with_views(documents), shapes, terms)))
    score = vector_to_array("both_chance")[1]
    return scored.select("_row.*", score.alias("quality_score"), (score >= 0.5).alias("accepted"))
