"""Toxicity scores from weak supervision.

Many simple voters look at each text: word lists of several kinds of abuse, lists of words
and word starts that labelled toxic texts use far more than others, and patterns. A generative
model of a hidden class explains which voters fire together over all documents. It gives
each voter's hit and false-alarm rate, and finds voters that agree more than the class
explains, whose votes then count less. A linear classifier is fitted to the chances that
this model gives, and scores every text by its words.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.text_models import counted, drawn, fit_logistic, word_tokens
from chanlake.sources.storage import materialize

#: English words of abuse by kind.
LEXICONS = {
    "intelligence": ["idiot", "stupid", "moron", "dumb", "imbecile", "fool", "brainless", "cretin"],
    "worth": ["worthless", "pathetic", "loser", "useless", "failure", "nobody"],
    "disgust": ["disgusting", "scum", "trash", "filth", "vermin", "vile", "garbage", "revolting"],
    "mockery": ["clown", "freak", "weirdo", "joke", "coward"],
}
#: Voters made from words and word starts that labelled toxic texts prefer.
LEARNED_VOTERS = 8
PATTERNS = {
    "insulted reader": r"(?i)\byou(?:'re| are)? (?:\w+ )?(?:idiot|moron|loser|fool|trash|scum|clown|pathetic|stupid)",
    "wish of harm": r"(?i)\b(?:kill yourself|drop dead|go to hell|shut up)\b",
}


def _marked_tokens(sample: DataFrame, size: int) -> tuple[list[str], list[str]]:
    """Words and word starts that set toxic rows of a sample apart: a vocabulary, and those that mark toxic texts."""
    toxic, clean = (sample.where(F.col("label") == value).count() for value in (1, 0))
    used = (
        sample.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
        .where("t + c >= 3")
    )
    t, c = (F.col("t") + 0.5) / (toxic + 1), (F.col("c") + 0.5) / (clean + 1)
    odds = F.log(t / (1 - t)) - F.log(c / (1 - c))
    certainty = odds / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    rows = (
        used.select("token", odds.alias("odds"), certainty.alias("certainty"))
        .orderBy(F.desc(F.abs("certainty")), "token")
        .limit(size)
        .collect()
    )
    return [r.token for r in rows], [r.token for r in rows if r.odds > 3.5 and r.certainty > 3]


def _votes(tokens: str, text: str, marked: list[str]) -> Column:
    """One bit per voter that fires."""
    lists = [sorted({word[:8] for word in words}) for words in LEXICONS.values()]
    lists += [marked[i::LEARNED_VOTERS] for i in range(LEARNED_VOTERS)]
    every = sorted({word for words in lists for word in words})
    hits = F.filter(tokens, lambda token: token.isin(every))
    fired = [F.arrays_overlap(hits, F.array(*map(F.lit, words))) if words else F.lit(False) for words in lists]
    fired += [F.coalesce(F.col(text).rlike(pattern), F.lit(False)) for pattern in PATTERNS.values()]
    return sum((F.when(vote, 1 << i).otherwise(0) for i, vote in enumerate(fired)), F.lit(0))


def label_model(votes: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance of the hidden class for each pattern of votes.

    ``votes`` has a row of zeros and ones per pattern, ``counts`` how often it occurs, and
    ``start`` the first guess of the chances. Voters are independent within a class,
    but for those that correlate there: ``n`` of them with each other count as one.
    """
    chance = np.clip(start, 1e-3, 1 - 1e-3)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        mass = np.stack([counts * (1 - chance), counts * chance])
        rates = (mass @ votes + [[0.01], [0.5]]) / (mass.sum(axis=1, keepdims=True) + 1)
        # agreement beyond what the class explains
        rest = votes[None] - rates[:, None]
        covariance = np.einsum("kp,kpi,kpj->ij", mass, rest, rest) / counts.sum()
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        weight = 1 / np.maximum(1, (np.maximum(covariance / np.outer(spread, spread) - 0.1, 0)).sum(axis=1) + 0.1)
        prior = mass[1].sum() / counts.sum()
        evidence = votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))
        raw = np.log(prior / (1 - prior)) + evidence @ weight
        new = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            return new
        chance = np.clip(new, 1e-9, 1 - 1e-9)
    return chance


def score_toxicity(
    documents: DataFrame, labels: DataFrame, text_column: str = "text", fit_rows: int = 4000, vocabulary: int = 8000
) -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that the whole text is toxic, and ``predicted``.

    ``labels(doc_id, toxic)`` marks some documents. At most ``fit_rows`` of each class,
    chosen by a hash of their id, give the learned word lists and train the classifier;
    the label model counts the votes on all documents. Only texts enter a score.

    NULL and empty texts get the score of a text without known words. Every row stays,
    repeated ones too; input columns named like a new column are replaced. Without labels
    of both classes every score is 0.
    """
    kept = [c for c in documents.columns if c.lower() not in ("score", "predicted")]
    # whole rows, whose columns cannot clash with those made here
    documents = documents.select(F.struct(*kept).alias("_row"), F.col("doc_id").alias("_doc"), F.col(text_column).alias("text"))
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("label")
    )
    # at most twice fit_rows ids
    chosen = drawn(known.where("label = 1"), fit_rows, "_id").union(drawn(known.where("label = 0"), fit_rows, "_id"))
    sample = materialize(
        documents.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
        .select("label", "text", word_tokens("text").alias("tokens"))
        .dropDuplicates(["text"])
        .repartition(4),
        "toxicity_sample",
    )
    if sample.select("label").distinct().count() < 2:
        return documents.select("_row.*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    terms, marked = _marked_tokens(sample, vocabulary)

    voted = documents.select("text", word_tokens("text").alias("tokens"))
    # as many rows as patterns of votes: 2 ** 14 at most
    patterns = voted.groupBy(_votes("tokens", "text", marked).alias("votes")).count().toPandas()
    voters = len(LEXICONS) + LEARNED_VOTERS + len(PATTERNS)
    bits = (patterns["votes"].to_numpy()[:, None] >> np.arange(voters) & 1).astype(float)
    chances = label_model(bits, patterns["count"].to_numpy(float), np.where(bits.sum(axis=1) >= 2, 0.9, 0.05))
    base = float(np.average(chances, weights=patterns["count"]))
    table = F.broadcast(
        documents.sparkSession.createDataFrame(
            [(int(v), float(c)) for v, c in zip(patterns["votes"], chances, strict=True)], "votes int, chance double"
        )
    )
    judged = sample.withColumn("votes", _votes("tokens", "text", marked)).join(table, "votes", "left")
    judged = judged.withColumn("chance", F.coalesce("chance", F.lit(base)))
    # each row stands for both classes, by their chances; the classes keep their share in all documents
    share = min(max(judged.agg(F.avg("chance")).first()[0], 1e-3), 1 - 1e-3)
    sides = F.array(
        F.struct(F.lit(1.0).alias("side"), (F.col("chance") * max(base, 1e-3) / share).alias("weight")),
        F.struct(F.lit(0.0).alias("side"), ((1 - F.col("chance")) * (1 - base) / (1 - share)).alias("weight")),
    )
    training = counted(judged.select("tokens", F.inline(sides)), "tokens", terms, "words", binary=True)
    model = fit_logistic(training.where("weight > 0"), "words", "side", "weight")
    tokens = documents.select("_row", word_tokens("text").alias("_tokens"))
    scored = model.transform(counted(tokens, "_tokens", terms, "words", binary=True))
    score = vector_to_array("words_chance")[1]
    return scored.select("_row.*", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
