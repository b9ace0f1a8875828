"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or has at most one system message, then user and
assistant messages in turn, with an answer at the end. Messages can be kept (``K``, free),
given the role user or assistant (``R``, 2), deleted (``D``, 3; blank and repeated ones must
be) or inserted without text (``I``, 2). A message that breaks off costs 1 more unless it is
deleted. Of the cheapest edits, those whose letters come first in ASCII order are taken.

The edits are paths through a lattice of messages and states. Dijkstra's search runs from
both ends until no better or equally cheap crossing is left. Conversations are cut into
spans, searched on all executors for each state that a span can begin and end in, and
joined again, so that one very long conversation is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.images import sequential_ids
from chanlake.sources.storage import materialize

BLANKS = " \t\n\x0b\x0c\r"
#: What the repaired conversation ends with: nothing, a system, user or assistant message.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Pairs of role initials that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")
#: Messages of a conversation that are searched at once.
SPAN = 256
WAYS = "array<struct<start:int,stop:int,cost:bigint,audit:string>>"


def _next(state: int) -> int:
    """The message that may follow, a system message at the start aside."""
    return ASSISTANT if state == USER else USER


def row_edits(code: str) -> list[tuple[str, int, int, int]]:
    """Edits of one message: letter, state before, state after, cost.

    The code is the role's initial, in upper case if the text breaks off, or ``-`` for a
    message that must go.
    """
    edits = [("D", state, state, 3) for state in STATES]
    if code != "-":
        extra = int(code.isupper())
        kept = AFTER.get(code.lower())
        edits += [("R", state, _next(state), 2 + extra) for state in STATES]
        edits += [("K", state, kept, extra) for state in STATES if kept == _next(state) or (kept == SYSTEM and state == EMPTY)]
    return edits


EDITS = {code: row_edits(code) for code in "suaxSUAX-"}
INSERTS = [("I", state, _next(state), 2) for state in STATES]


def cheapest_edits(codes: str, start: int, stops: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to one of several; None if nothing does."""
    size = len(codes)
    best = (0, "") if not size and start in stops else None
    # heap entries: cost, messages passed, letters, state; edits without cost pass a message, so
    # all equally cheap ways to a place are known when it is settled
    forward, backward = [(0, 0, "", start)], [(0, 0, "", stop) for stop in stops]
    heapq.heapify(backward)
    ahead: dict[tuple[int, int], tuple[int, str]] = {}
    behind: dict[tuple[int, int], tuple[int, str]] = {}
    while forward and backward and (best is None or forward[0][0] + backward[0][0] <= best[0]):
        onward = forward[0][0] <= backward[0][0]
        heap, settled, other = (forward, ahead, behind) if onward else (backward, behind, ahead)
        cost, passed, audit, state = heapq.heappop(heap)
        at = passed if onward else size - passed
        if (at, state) in settled:
            continue
        settled[at, state] = cost, audit
        row = at if onward else at - 1
        for edits, step in ((INSERTS, 0), (EDITS[codes[row]] if 0 <= row < size else [], 1)):
            for letter, before, after, price in edits:
                if (before if onward else after) != state:
                    continue
                place = (at + step, after) if onward else (at - step, before)
                letters = audit + letter if onward else letter + audit
                if place in other:
                    rest, others = other[place]
                    crossing = (cost + price + rest, letters + others if onward else others + letters)
                    best = crossing if best is None else min(best, crossing)
                if place not in settled:
                    heapq.heappush(heap, (cost + price, passed + step, letters, place[1]))
    return best


def span_ways(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a span for each state before and after it.

    The first span of a conversation begins with nothing. The last one may end in either of
    the two states that are complete, given as ``EMPTY``.
    """
    stops = {EMPTY: (EMPTY, ASSISTANT)} if last else {state: (state,) for state in STATES}
    found = []
    for start in (EMPTY,) if first else STATES:
        for stop, states in stops.items():
            way = cheapest_edits(codes, start, states)
            if way:
                found.append({"start": start, "stop": stop, "cost": way[0], "audit": way[1]})
    return found


def joined_ways(spans: list[list[dict]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, from those of its spans in order."""
    reached = {EMPTY: (0, "")}
    for ways in spans:
        steps: dict[int, tuple[int, str]] = {}
        for way in ways:
            if way["start"] in reached:
                cost, audit = reached[way["start"]]
                new = cost + way["cost"], audit + way["audit"]
                steps[way["stop"]] = min(new, steps.get(way["stop"], new))
        reached = steps
    return reached[EMPTY]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, numbered through all conversations, with the fault of each message.

    Messages are ordered by ``turn``, NULLs first, then role and text. A NULL role or text
    counts as one space. Messages without a ``conv_id`` are left out. ``fault`` is ``blank``,
    ``duplicate`` (role and text occurred earlier in the conversation), ``truncated`` (the
    last character is no end of a sentence) or NULL.
    """
    space = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, space).alias(c) for c in ("role", "text")]
    )
    rows = sequential_ids(rows, ["conv_id", "turn", "role", "text"], 0, "seq")
    # numbers are unique, so joins on them spread even one conversation's copies over all tasks
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_new"))
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(bare == "", "blank")
        .when(F.col("_new").isNull(), "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return materialize(rows.join(firsts, "seq", "left").withColumn("fault", fault).drop("_new"))


def conversation_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost and letters (``audit``) of the cheapest edits.

    ``gaps`` counts missing turn numbers between the smallest and the largest, ``illegal``
    neighbours whose roles may not follow each other. ``first_seq`` is the number of its
    first message in :func:`numbered_turns`.
    """
    initial = F.substring("role", 1, 1)
    following = numbered.select((F.col("seq") - 1).alias("seq"), F.col("conv_id").alias("_conv"), initial.alias("_initial"))
    pairs = numbered.select("seq", "conv_id", initial.alias("_own")).join(following, "seq")
    illegal = (
        pairs.where((F.col("conv_id") == F.col("_conv")) & ~F.concat("_own", "_initial").isin(*LEGAL_PAIRS))
        .groupBy("conv_id")
        .agg(F.count("*").alias("illegal"))
    )
    counted = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    role = F.when(initial.isin(*AFTER), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    span = F.floor(F.col("seq") / SPAN)
    spans = numbered.groupBy("conv_id", span.alias("span")).agg(F.sort_array(F.collect_list(F.struct("seq", code.alias("code")))).alias("codes"))
    ends = [(F.floor(F.col(f"{end}_seq") / SPAN) == F.col("span")).alias(end) for end in ("first", "last")]
    spans = spans.join(counted, "conv_id").select("conv_id", "span", F.array_join("codes.code", "").alias("codes"), *ends)

    @F.pandas_udf(WAYS)
    def ways(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        # short conversations are much alike
        keys = list(zip(codes, first, last, strict=True))
        known = {key: span_ways(*key) for key in set(keys)}
        return pd.Series([known[key] for key in keys])

    @F.pandas_udf("cost bigint, audit string")
    def joined(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([joined_ways([span["ways"] for span in c]) for c in conversations], columns=["cost", "audit"])

    searched = spans.select("conv_id", "span", ways("codes", "first", "last").alias("ways"))
    whole = searched.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("span", "ways"))).alias("spans"))
    edits = whole.select("conv_id", joined("spans").alias("edits")).select("conv_id", "edits.*")
    return (
        counted.drop("last_seq")
        .join(illegal, "conv_id", "left")
        .join(edits, "conv_id")
        .withColumn("illegal", F.coalesce("illegal", F.lit(0)))
    )


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place`` (their order), ``edit``, ``role``, ``text``."""

    def messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["audit"].str.len().to_numpy()
            edits = np.array(list("".join(batch["audit"])), dtype=object)
            owner = np.repeat(np.arange(len(batch)), sizes)
            starts = np.cumsum(sizes) - sizes

            def counted(flags: np.ndarray) -> np.ndarray:
                """How many flags are set from the start of the same conversation on."""
                total = np.r_[0, np.cumsum(flags)]
                return total[1:] - total[starts][owner]

            stays = edits != "D"
            # the roles are fixed by the place: an odd number of messages begins with a system message
            order = counted(stays) - 1 - np.bincount(owner, stays, len(batch)).astype(int)[owner] % 2
            frame = pd.DataFrame(
                {
                    "conv_id": batch["conv_id"].to_numpy()[owner],
                    "place": np.arange(len(edits)) - starts[owner],
                    "edit": edits,
                    "new_role": np.where(order < 0, "system", np.where(order % 2 == 0, "user", "assistant")),
                    "seq": batch["first_seq"].to_numpy()[owner] + counted(edits != "I") - 1,
                }
            )
            yield frame[stays]

    kind = numbered.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", "first_seq", "audit").mapInPandas(
        messages, f"conv_id {kind}, place long, edit string, new_role string, seq long"
    )
    own = numbered.select("seq", "role", "text")
    stored = edits.where("edit != 'I'").join(own, "seq").select(
        "conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text"
    )
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return stored.unionByName(inserted)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and carry out the cheapest edits of all conversations in ``(conv_id, turn, role, text)``.

    Returns :func:`conversation_repairs` and :func:`repaired_turns`. Conversations that lose
    all messages are in the first only. An empty table gives two empty ones; columns other
    than the four play no part; how NULLs, ties and repeated messages count is said at
    :func:`numbered_turns`.
    """
    numbered = numbered_turns(turns)
    repairs = materialize(conversation_repairs(numbered))
    return repairs, repaired_turns(numbered, repairs)
