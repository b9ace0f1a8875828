"""Conversation repair, ranked search and quality rules on small rows, against plain Python."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake.llm import conversation_repair, lexical_search
from chanlake.llm.conversation_repair import INSERTS, STATES, EDITS, cheapest_edits, joined_ways, repair_conversations, span_ways
from chanlake.llm.lexical_search import rank_documents
from chanlake.llm.quality_rules import LADDERS, apply_quality_rules, chance_of_at_most

TURNS = "conv_id long, turn long, role string, text string"


def plain_cheapest(codes, start, stops):
    """Cheapest edits by relaxing every step until nothing changes."""
    ways = {start: (0, "")}
    for code in [*codes, None]:
        for _ in STATES:
            for letter, before, after, cost in INSERTS:
                if before in ways:
                    new = ways[before][0] + cost, ways[before][1] + letter
                    ways[after] = min(new, ways.get(after, new))
        if code is not None:
            passed = {}
            for letter, before, after, cost in EDITS[code]:
                if before in ways:
                    new = ways[before][0] + cost, ways[before][1] + letter
                    passed[after] = min(new, passed.get(after, new))
            ways = passed
    return min((ways[stop] for stop in stops if stop in ways), default=None)


def test_both_searches_meet_at_the_cheapest_edits():
    rng = random.Random(5)
    for size in [*range(7)] * 12:
        codes = "".join(rng.choices("suaxSUA-", k=size))
        for start, stops in itertools.product(STATES, [(0, 3), (1,), (2,)]):
            assert cheapest_edits(codes, start, stops) == plain_cheapest(codes, start, stops)


def test_spans_join_to_the_edits_of_the_whole():
    rng = random.Random(6)
    for size in range(1, 40):
        codes = "".join(rng.choices("suaUA-", k=size))
        parts = [codes[i : i + 5] for i in range(0, size, 5)]
        ways = [span_ways(part, i == 0, i == len(parts) - 1) for i, part in enumerate(parts)]
        assert joined_ways(ways) == cheapest_edits(codes, 0, (0, 3))


def test_repaired_messages(spark):
    # made up for the test: a few short chats with the usual faults
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "user", "And you"),
        (3, None, None, None), (4, 5, "tool", "Result."), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"seq": F.lit("own"), "fault": F.lit("own")})
    repairs, messages = repair_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 6, "KDR"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 3, "D"),
    }
    kept = [(r.conv_id, r.role, r.text) for r in messages.orderBy("conv_id", "place").collect()]
    assert kept == [
        (1, "system", "Be kind."), (1, "user", "Hi?"), (1, "assistant", "Hello."), (2, "user", "Hi?"), (2, "assistant", "And you"),
    ]
    repairs, messages = repair_conversations(turns.limit(0))
    assert repairs.isEmpty() and messages.isEmpty()


def test_long_conversation_is_searched_in_spans(spark, monkeypatch):
    rng = random.Random(7)
    monkeypatch.setattr(conversation_repair, "SPAN", 16)
    roles = rng.choices(["user", "assistant", "system"], k=300)
    turns = spark.createDataFrame([(1, i, role, f"Line {i}.") for i, role in enumerate(roles)], TURNS)
    repairs, messages = repair_conversations(turns)
    row = repairs.first()
    assert (row.cost, row.audit) == cheapest_edits("".join(role[0] for role in roles), 0, (0, 3))
    initials = "".join(r.role[0] for r in messages.orderBy("place").collect())
    assert re.fullmatch("(s?(ua)+)?", initials)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k):
    counted = [(i, Counter(terms(text))) for i, text in documents if i is not None and terms(text)]
    length = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    found = []
    for item, words in wanted.items():
        scores = []
        for i, c in counted:
            damping = 10 + 90 * sum(c.values()) * len(counted) // length
            parts = [
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in words & c.keys()
            ]
            scores += [(-sum(parts), i)] if sum(parts) > 0 else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_terms", [20_000, 40])
def test_ranking_equals_comparing_all_pairs(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CELLS", 1000)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "A1"]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(63)], k=rng.randrange(1, 40))) for _ in range(400)]
    documents = [*enumerate(texts), *[(500 + i, texts[3]) for i in range(30)], (600, None), (601, ""), (602, "...")]
    documents += [(603, "w1 " * 50_000), (None, "w1")]
    items = [(i, " ".join(rng.choices(vocabulary, k=5))) for i in range(30)] + [(3, "w7 w7"), (40, None), (41, "unknown"), (None, "w2")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"terms": F.lit(1), "score": F.lit(1)})
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((tuple(r) for r in rank_documents(table, wanted, k=4).collect()), key=str)
    assert found == plain_ranking(documents, items, 4)
    assert rank_documents(table.limit(0), wanted).isEmpty() and rank_documents(table, wanted.limit(0)).isEmpty()


def test_binomial_chances(spark):
    cases = [(k, n, 0.01) for n in (1, 5, 400) for k in {0, 1, 3, n} if k <= n]
    rows = spark.createDataFrame([case[:2] for case in cases], "k long, n long")
    got = rows.select("k", "n", chance_of_at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for k, n, p in got:
        assert p == pytest.approx(sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    covered = {i + d for found in places.values() if len(found) > 1 for i in found for d in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rules_reject_bad_and_spare_good_documents(spark):
    rng = random.Random(9)

    def prose(symbol=""):
        return " ".join(f"word{rng.randrange(900)}{symbol}" for _ in range(80))

    rows = [(i, prose("" if i % 4 else "##"), "en" if i % 10 else None) for i in range(2400)]
    odd = ["", None, "a b c a b c", "x\n\nx\n \n x\n", "é# " * 60_000, "one word", " ".join(map(str, range(50)))]
    rows += [(5000 + i, text, "xx") for i, text in enumerate(odd)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"n_words": F.lit("own"), "kept": F.lit("own"), "stratum": F.lit("own")}
    )
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 2400)] + [(1, 0), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in apply_quality_rules(documents, labels).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert all(found[i].kept == (i % 4 > 0) for i in range(2400) if i % 10)
    # too few labels to prove a cutoff: nothing is rejected
    assert all(found[i].kept for i in range(0, 2400, 10)) and found[5006].kept
    assert apply_quality_rules(documents.limit(0), labels).isEmpty()
    assert set(found[0].broken_rules) <= set(LADDERS)
