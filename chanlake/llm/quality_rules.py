"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

A rule rejects a text when one of its measures, such as symbols per word, lies above a
cutoff. Each rule has a ladder of cutoffs from lax to strict. Per stratum (a language), the
ladder is walked down for as long as the labelled good documents prove the step safe: the
chance of seeing so few of them rejected, if the cutoff really cost more than its share of
the allowed loss, must be below the error level. That chance is the exact binomial one. The
error level is divided among all strata and rules; within a ladder no further correction is
needed, because a walk stops at its first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.sources.storage import materialize

#: Characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"
#: A text with fewer words fails at once, as does one with a larger share of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Cutoffs of each rule, from lax to strict; a text is rejected when its measure is larger.
LADDERS = {
    "symbols_per_word": [1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01],
    "repeated_lines": [0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
    "repeated_words": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "capitals": [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "word_length": [30.0, 20.0, 15.0, 12.0, 11.0, 10.0, 9.0, 8.0, 7.0],
}


def _count_without(text: Column, characters: str) -> Column:
    """Code points of a text that are none of the characters."""
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array holds twice or more.

    Windows are compared by 64-bit hashes, sorted within the text so that equal ones meet.
    """
    size = F.size(words)
    count = F.greatest(size - 2, F.lit(0))
    windows = F.transform(
        F.arrays_zip(*[F.slice(words, start, count).alias(f"w{start}") for start in (1, 2, 3)]),
        lambda window: F.xxhash64(window["w1"], window["w2"], window["w3"]),
    )
    placed = F.sort_array(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    pairs = F.greatest(size - 3, F.lit(0))
    neighbours = F.arrays_zip(F.slice(placed, 1, pairs).alias("left"), F.slice(placed, 2, pairs).alias("right"))
    twins = F.filter(neighbours, lambda pair: pair["left"]["key"] == pair["right"]["key"])
    starts = F.flatten(F.transform(twins, lambda pair: F.array(pair["left"]["at"], pair["right"]["at"])))
    covered = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
    return F.when(F.size(F.array_distinct(windows)) < count, F.size(F.array_distinct(covered))).otherwise(0).cast("long")


def text_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the counts and shares that the rules look at, without the text.

    A NULL text counts as an empty one. Input columns named like a measure are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    kept = [c for c in documents.columns if c.lower() not in {"_words", "_lines", "_letters", text_column.lower()}]
    split = documents.select(
        *kept,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
        text.alias("_letters"),
    )
    letters = F.col("_letters")
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": _count_without(letters, BLANKS).cast("long"),
        "n_symbols": (F.length(letters) - _count_without(letters, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.length(F.regexp_replace(letters, r"\P{Lu}+", "")).cast("long"),
    }
    one_word, one_line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    shares = {
        "symbols_per_word": F.col("n_symbols") / one_word,
        "repeated_lines": F.col("n_dup_lines") / one_line,
        "repeated_words": F.col("n_repeat_words") / one_word,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / one_word,
    }
    return split.withColumns(counts).drop("_words", "_lines", "_letters", "base_failed").withColumns(shares)


def chance_of_at_most(found: Column, trials: Column, rate: float) -> Column:
    """The exact chance that ``trials`` draws, each a hit at ``rate``, give ``found`` hits or fewer.

    The terms of the binomial sum follow from one another; they are kept as logarithms, so
    that many draws do not turn them into zeros.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = trials * F.log(F.lit(1 - rate))
    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("total"))

    def add(state: Column, hits: Column) -> Column:
        term = state["term"] + F.log((trials - hits + 1) / hits) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    hits = F.when(found > 0, F.sequence(F.lit(1).cast("long"), found)).otherwise(F.array().cast("array<bigint>"))
    return F.when(found >= trials, 1.0).otherwise(F.aggregate(hits, start, add, lambda state: F.exp(state["total"])))


def proven_cutoffs(good: DataFrame, most_lost: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per stratum and rule, the strictest cutoff that the labelled good documents prove safe.

    ``good`` has a column ``stratum`` and the measures. With a chance of ``1 - error``, no
    stratum loses more than the share ``most_lost`` of its good documents to all its rules
    together. Rules without a proven cutoff are left out: few labels give few rules.
    Returns ``stratum`` and ``cutoffs``, a map of rule to cutoff.
    """
    share = most_lost / len(LADDERS)
    # how many cutoffs of the ladder would reject a document; ladders fall, so these are the last ones
    failed = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(len(ladder)).alias("steps"),
            sum(((F.col(rule) > cutoff).cast("int") for cutoff in ladder), F.lit(0)).alias("failed"),
        )
        for rule, ladder in LADDERS.items()
    ]
    counted = good.select("stratum", F.inline(F.array(*failed))).groupBy("stratum", "rule", "steps", "failed").count()
    # from here on, a few rows per stratum
    tallies = counted.groupBy("stratum", "rule", "steps").agg(
        F.sum("count").alias("documents"), F.collect_list(F.struct("failed", "count")).alias("tally")
    )
    tests = tallies.select("*", F.explode(F.sequence(F.lit(1), "steps")).alias("step")).withColumn(
        "rejected",
        F.aggregate(
            F.filter("tally", lambda row: row["failed"] > F.col("steps") - F.col("step")),
            F.lit(0).cast("long"),
            lambda total, row: total + row["count"],
        ),
    )
    strata = good.select("stratum").distinct().count()
    level = error / len(LADDERS) / max(strata, 1)
    ladders = F.create_map(*[F.lit(x) for rule, ladder in LADDERS.items() for x in (rule, ladder)])
    # stricter cutoffs reject more, so the steps that pass are the first ones
    return (
        tests.where(chance_of_at_most(F.col("rejected"), F.col("documents"), share) <= level)
        .groupBy("stratum", "rule")
        .agg(F.max("step").alias("step"))
        .select("stratum", "rule", F.element_at(ladders[F.col("rule")], F.col("step")).alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    most_lost: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Measures of every text, whether it fails the fixed rules, and whether it is kept.

    ``labels`` gives ``quality`` 1 to good documents, by id; one labelled more than once is
    good if any label says so, and other labels are not used. A text with fewer than
    50 words, or more than half of them in repeated windows, is ``base_failed`` and not kept.
    The others are kept unless a proven cutoff of their stratum rejects them; a NULL stratum
    is one of its own, and strata without labels have no cutoffs. NULL and empty texts have
    no words and fail. Repeated rows get equal results; an empty table stays empty. Returns
    the id, the measures and both verdicts; other columns of the input play no part.
    """
    measured = materialize(
        text_measures(
            documents.select(
                F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"), F.col(text_column).alias("text")
            )
        )
    )
    few = F.col("n_words") < LEAST_WORDS
    measured = measured.withColumn("base_failed", few | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    good_ids = labels.where("quality = 1").select(F.col(id_column).alias("id")).distinct()
    good = measured.where(~F.col("base_failed")).join(good_ids, "id", "left_semi")
    # a small table whose size Spark then knows
    cutoffs = materialize(proven_cutoffs(good, most_lost, error)).withColumnRenamed("stratum", "_stratum")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    too_much = [F.coalesce(F.col(rule) > F.col("cutoffs")[rule], F.lit(False)) for rule in LADDERS]
    broken = F.filter(F.array(*[F.when(hit, F.lit(rule)) for rule, hit in zip(LADDERS, too_much, strict=True)]), F.isnotnull)
    return judged.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken_rules"),
    )
