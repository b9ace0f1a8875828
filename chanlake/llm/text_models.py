"""Shared parts of the text classifiers: tokens, bounded samples, vocabularies and fitted models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: str) -> Column:
    """Runs of letters in lower case; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))


def word_tokens(text: str) -> Column:
    """Every word, and the starts of longer ones, which are alike for inflected and derived forms.

    A word of four letters or more adds its first four, marked by a hyphen. One of eight
    or more gives its first eight, and itself with a full stop. Combining marks count as letters.
    """
    every = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    starts = F.transform(every, lambda word: F.substring(word, 1, 8))
    whole = F.transform(F.filter(every, lambda word: F.length(word) >= 8), lambda word: F.concat(word, F.lit(".")))
    long = F.filter(starts, lambda word: F.length(word) >= 4)
    return F.concat(starts, whole, F.transform(long, lambda word: F.concat(F.substring(word, 1, 4), F.lit("-"))))


def drawn(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of their keys, so that every run draws the same.

    Only rows below a bound of the hash are sorted, which about half as many again pass,
    however large the table is.
    """
    count = table.count()
    key = F.xxhash64(*keys)
    if count > 2 * rows:
        table = table.where(key < -(2**63) + int(2**64 * (1.5 * rows + 100) / count))
    return table.orderBy(key, *keys).limit(rows)


def common_tokens(sample: DataFrame, tokens: str, size: int, least: int = 2) -> list[str]:
    """The ``size`` tokens found in most rows of a sample, and in ``least`` at least."""
    found = (
        sample.select(F.explode(F.array_distinct(tokens)).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )
    return [row.token for row in found.orderBy(F.desc("n"), "token").limit(size).collect()]


def counted(table: DataFrame, tokens: str, vocabulary: list[str], features: str, binary: bool = False) -> DataFrame:
    """``table`` with the counts of vocabulary tokens as a vector: of length one, or of ones and zeros."""
    counts = features if binary else f"_{features}"
    model = CountVectorizerModel.from_vocabulary(vocabulary or ["\0"], inputCol=tokens, outputCol=counts)
    out = model.setBinary(binary).transform(table)
    return out if binary else Normalizer(inputCol=counts, outputCol=features).transform(out).drop(counts)


def fit_logistic(
    rows: DataFrame, features: str, label: str = "label", weight: str | None = None, steps: int = 25
) -> LogisticRegressionModel:
    """A logistic regression whose outputs are called ``<features>_...``, to stand beside other models."""
    model = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1e-3,
        maxIter=steps,
        predictionCol=f"{features}_class",
        probabilityCol=f"{features}_chance",
        rawPredictionCol=f"{features}_raw",
    )
    return (model.setWeightCol(weight) if weight else model).fit(rows)
