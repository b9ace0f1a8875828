"""Mixing a corpus to target weights with soft membership of domains.

A classifier trained on labelled rows predicts for each document the chances that it
belongs to each domain. Every document gets a nonnegative rate, the number of times that
it is expected in the mix. The rates solve a least-squares problem by projected gradient
steps: the expected tokens of each domain, summed over rates, lengths and chances, come
to meet the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.text_models import common_tokens, counted, drawn, fit_logistic, words
from chanlake.sources.storage import materialize


def with_domain_chances(
    documents: DataFrame, labelled: DataFrame, domains: list[str], fit_rows: int = 8000, vocabulary: int = 2000
) -> DataFrame:
    """``documents`` with ``tokens``, their number of words, and ``chances``, one for each domain.

    ``labelled(text, domain)`` trains the classifier, with at most ``fit_rows`` rows chosen by a hash.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = materialize(
        drawn(known.select("text", "domain"), fit_rows, "text", "domain").select(
            number.cast("double").alias("label"), words("text").alias("_words")
        ),
        "domain_sample",
    )
    listed = documents.withColumn("_words", words("text")).withColumn("tokens", F.size("_words").cast("long"))
    seen = [int(row.label) for row in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        alone = F.array(*(F.lit(float(i in seen or not seen) / max(1, len(seen or domains))) for i in range(len(domains))))
        return listed.withColumn("chances", alone).drop("_words")
    terms = common_tokens(sample, "_words", vocabulary)
    model = fit_logistic(counted(sample.repartition(4), "_words", terms, "domain"), "domain")
    scored = model.transform(counted(listed, "_words", terms, "domain"))
    chances = vector_to_array("domain_chance")
    # domains after the last one seen in the sample are unknown to the model
    missing = F.array_repeat(F.lit(0.0), len(domains) - model.numClasses)
    return scored.select(*documents.columns, "tokens", F.concat(chances, missing).alias("chances"))


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """Rate of a document after all gradient steps, each followed by the projection."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col("chances")[i] * float(x) for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(rate - change, F.lit(least))
    return rate


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0, most_steps: int = 50) -> list[np.ndarray]:
    """Gradient steps after which expected domain tokens meet ``targets`` as nearly as rates allow.

    ``members`` has ``tokens`` and ``chances``. A document's rate follows from its chances
    and the steps alone, so that only sums by domain leave the executors: each step
    is one aggregation over the table. The steps end when the error is below a thousandth,
    or has not become smaller for five steps; the best ones count.
    """
    size = len(targets)
    chance = [F.col("chances")[i] for i in range(size)]

    def sums(*weights: Column) -> np.ndarray:
        return np.array(members.agg(*[F.coalesce(F.sum(F.col("tokens") * w), F.lit(0.0)) for w in weights]).first(), float)

    inverse = np.linalg.pinv(sums(*[a * b for a in chance for b in chance]).reshape(size, size), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    best, best_error = 0, np.inf
    while True:
        excess = sums(*[_rate(steps, least) * c for c in chance]) - targets
        error = np.abs(excess).sum() / max(targets.sum(), 1)
        if error < best_error:
            best, best_error = len(steps), error
        if error < 1e-3 or len(steps) == most_steps or len(steps) - best >= 5:
            return steps[:best]
        steps.append(inverse @ excess)


def _mix(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float, fit: dict[str, int]):
    """Documents with their membership, the same without texts as a written table, and their rate."""
    domains = sorted(weights)
    share = np.array([weights[d] for d in domains], float)
    share /= share.sum()
    member = with_domain_chances(documents, labelled, domains, **fit)
    table = materialize(member.select("doc_id", "tokens", "chances"), "members")
    sums = [F.coalesce(F.sum(F.col("tokens") * F.col("chances")[i]), F.lit(0.0)) for i in range(len(domains))]
    natural = np.array(table.agg(*sums).first(), float)
    wanted = share > 0
    total = least * (natural[wanted] / share[wanted]).max() if least else natural.sum()
    return member, table, _rate(fit_rates(table, total * share, least), least)


def _copies(rate: Column) -> Column:
    """The rate rounded up or down by a hash of the document, so that it is met on average."""
    return F.floor(rate + F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003).cast("int")


def mixing_rates(
    documents: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, **fit: int
) -> DataFrame:
    """The ``rate`` at which each document enters a mix, and the whole ``copies`` to take of it.

    ``weights`` gives each domain's share of the mix's tokens; they are scaled to sum to
    one. The mix is as long as the corpus. Where ``least`` is above zero no rate is lower,
    and the mix is as long as it must be for that: scarce domains repeat instead of
    others losing documents.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``tokens``, ``chances`` (in the order of the sorted domain names),
    ``rate`` and ``copies``, a row for each input row. NULL and empty texts have no
    tokens and the chances of a text without known words; repeated rows get equal copies;
    an empty table gives no rows. Without labelled rows all chances are equal.
    """
    _, table, rate = _mix(documents.select("doc_id", "text"), labelled, weights, least, fit)
    return table.withColumn("rate", rate).withColumn("copies", _copies(F.col("rate")))


def mixed_documents(
    documents: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, **fit: int
) -> DataFrame:
    """The mix itself: each document as often as its ``copies`` of ``mixing_rates`` say, in its own columns.

    Texts are read a second time instead of being shuffled to their rates.
    """
    given = F.struct(*documents.columns).alias("_row")
    member, _, rate = _mix(documents.select("doc_id", "text", given), labelled, weights, least, fit)
    repeated = F.explode(F.array_repeat(F.lit(0), _copies(rate)))
    return member.select("_row", repeated.alias("_copy")).select("_row.*")
