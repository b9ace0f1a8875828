"""The documents that match each item's words best, found by a dual-tree search.

Documents and items are points with one coordinate per term: for a document, how much an
occurrence there counts; for an item, the weight of the term. A match is the inner product.
Both kinds of points lie in hierarchies whose nodes hold the largest value of each
coordinate among their members. The product of two nodes is then a bound for all pairs
between them, and where it is below the weakest of the scores that the node's items have
found so far, the whole batch of pairs is skipped. Nothing that could rank is lost.

Every task searches its own documents for a block of items. The blocks are bounded, so many
items need more passes, not more memory. A first search over one document in sixteen gives
each item a score to beat, which leaves little to find, and to send on, in the full search.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.vectors import ranked
from chanlake.sources.storage import materialize

#: ASCII letters and digits, and all bytes of other characters, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Terms of all items of a block together; the tables that every task gets grow with it.
BLOCK_TERMS = 20_000
#: Cells of the table of coordinates that a task fills at once.
CELLS = 4_000_000
#: Members of the nodes, from the lowest level up.
DOCUMENT_NODES, ITEM_NODES = (1, 16, 128), (1, 8, 32)
#: One document in so many takes part in the first search.
FIRST_SHARE = 16
CANDIDATES = "query_id int, vec_id long, score long"
VECTORS = "id long, n_terms long, terms array<int>, counts array<int>"


@dataclass
class Node:
    """Items that are searched for together: the terms of any of them, with their weights."""

    terms: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    children: list[Node]


def item_tree(items: list[np.ndarray], weights: np.ndarray) -> list[Node]:
    """The top nodes over items given as arrays of term numbers; items with like common terms share a node."""
    order = sorted(range(len(items)), key=lambda i: sorted(weights[items[i]])[:3])
    nodes = [Node(items[i], weights[items[i]], np.array([i]), []) for i in order if len(items[i])]
    for below, size in zip(ITEM_NODES, ITEM_NODES[1:], strict=False):
        step = size // below
        groups = [nodes[start : start + step] for start in range(0, len(nodes), step)]
        nodes = []
        for group in groups:
            terms = np.unique(np.concatenate([node.terms for node in group]))
            nodes.append(Node(terms, weights[terms], np.concatenate([node.items for node in group]), group))
    return nodes


class Search:
    """The best documents of each item among those seen so far in one task."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, to_beat: np.ndarray, k: int):
        self.k = k
        # sums of whole numbers stay exact in doubles below 2^53, and doubles multiply faster
        largest = max((int(weights[terms].sum()) for terms in items), default=0) * 1_000_000
        self.dtype = np.float64 if largest < 2**53 else np.int64
        self.width = len(weights)
        self.top = item_tree(items, weights.astype(self.dtype))
        self.weights = weights
        self.weakest = to_beat.astype(np.int64)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]

    def add(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Search documents given by their ids and the values of their terms (row, term, value)."""
        # documents whose most common and whose heaviest terms agree lie side by side
        common, heaviest = np.full(len(ids), self.width), np.zeros(len(ids), np.int64)
        by_weight = np.argsort(-self.weights[terms], kind="stable")
        common[rows[by_weight]] = terms[by_weight]
        by_product = np.argsort(self.weights[terms] * values, kind="stable")
        heaviest[rows[by_product]] = terms[by_product]
        order = np.lexsort((heaviest, common))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        lowest = np.zeros((len(ids), self.width), self.dtype)
        lowest[place[rows], terms] = values
        levels = [lowest]
        for below, size in zip(DOCUMENT_NODES, DOCUMENT_NODES[1:], strict=False):
            starts = np.arange(0, len(levels[-1]), size // below)
            levels.append(np.maximum.reduceat(levels[-1], starts, axis=0))
        for node in self.top:
            self._visit(node, levels, len(levels) - 1, np.arange(len(levels[-1])), ids[order])

    def _visit(self, node: Node, levels: list[np.ndarray], level: int, chosen: np.ndarray, ids: np.ndarray) -> None:
        """Compare an item node with document nodes of one level, and go on where the bound allows."""
        bounds = levels[level][np.ix_(chosen, node.terms)] @ node.weights
        # an equal score can still rank, by its id
        open_ = (bounds > 0) & (bounds >= self.weakest[node.items].min())
        chosen, bounds = chosen[open_], bounds[open_]
        if not len(chosen):
            return
        if level == 0 and not node.children:
            self._keep(int(node.items[0]), ids[chosen], bounds.astype(np.int64))
            return
        if level:
            step = DOCUMENT_NODES[level] // DOCUMENT_NODES[level - 1]
            chosen = (chosen[:, None] * step + np.arange(step)).ravel()
            level -= 1
            chosen = chosen[chosen < len(levels[level])]
        for child in node.children or [node]:
            self._visit(child, levels, level, chosen, ids)

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[item][0], ids]), np.concatenate([self.found[item][1], scores])
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.weakest[item] = max(self.weakest[item], scores[best[-1]])

    def results(self) -> pa.RecordBatch:
        """All that was found, as rows of item, document and score."""
        items = np.repeat(np.arange(len(self.found)), [len(ids) for ids, _ in self.found]).astype(np.int32)
        columns = [items, *(np.concatenate([np.empty(0, np.int64), *(f[i] for f in self.found)]) for i in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def term_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document ``(id, text)``: all its terms with repeats, and the counts of those in the vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found = TERM.findall((text.as_py() or b"").lower())
                known = [(numbers[term], n) for term, n in Counter(found).items() if term in numbers]
                sizes.append(len(found))
                terms.append([i for i, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(terms, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int32())),
                ],
                names=["id", "n_terms", "terms", "counts"],
            )

    # lower() of bytes changes A-Z only
    return documents.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(count, VECTORS)


def _search_all(
    vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, to_beat: np.ndarray, totals: tuple[int, int], k: int
) -> DataFrame:
    """The ``k`` best documents of each item of a block, at or above the scores to beat: ``CANDIDATES`` with ranks."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, to_beat))
    documents, length = totals
    at_once = max(DOCUMENT_NODES[-1], CELLS // max(len(weights), 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*shared.value, k)
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                sizes = np.diff(batch.column("terms").offsets.to_numpy())
                rows = np.repeat(np.arange(batch.num_rows), sizes)
                terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                # long documents count an occurrence for less; Python's integers, as products can be large
                damping = [10 + 90 * n * documents // length for n in batch.column("n_terms").to_pylist()]
                values = 1_000_000_000 * counts // (1000 * counts + 8 * np.array(damping, np.int64)[rows])
                state.add(batch.column("id").to_numpy(), rows, terms, values)
        yield state.results()

    return ranked(vectors.where(F.size("terms") > 0).mapInArrow(search, CANDIDATES), k)


def _search_block(spark: SparkSession, documents: DataFrame, items: list[list[str]], k: int) -> DataFrame:
    """The best documents of the items of one block, which are numbered by their place in it."""
    vocabulary = sorted({term.encode() for terms in items for term in terms})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    numbered = [np.array(sorted(numbers[term.encode()] for term in terms), np.int64) for terms in items]
    vectors = materialize(term_counts(documents, vocabulary))
    count, length = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # one row per term of the block
    holding = np.zeros(len(vocabulary))
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * holding + 1))).astype(np.int64)
    to_beat = np.zeros(len(items), np.int64)
    totals = (count, max(length, 1))
    first = vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0)
    for row in _search_all(first, numbered, weights, to_beat, totals, k).where(F.col("rank") == k).collect():
        to_beat[row.query_id] = row.score
    return _search_all(vectors, numbered, weights, to_beat, totals, k)


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, exactly.

    Terms are runs of ASCII letters and digits and of all other characters outside ASCII;
    only A-Z are lower-cased. A rare term weighs more, repeats of it in a document add less
    and less, and occurrences in long documents count for less. Equal scores rank by
    ascending document id. NULL and empty texts have no terms: such documents do not count
    and such items have no results. Items with the same id are one item with the terms of
    all. Documents without an id are left out; repeated ones are ranked each. No documents
    or no items give no rows. Other columns play no part.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``.
    """
    spark = documents.sparkSession
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce(text_column, F.lit("")), capitals, capitals.lower())
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    terms = items.select(
        F.col(item_column).alias("item"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("terms")
    )
    terms = terms.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    size = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_TERMS)
    terms = materialize(terms.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1)))))
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    item_type = items.schema[item_column].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_type}, rank int, id long, score long")
    for block in range(blocks):
        rows = terms.where(F.col("block") == block).orderBy("item").collect()
        names = spark.createDataFrame([(i, row.item) for i, row in enumerate(rows)], f"query_id int, item {item_type}")
        best = _search_block(spark, texts, [row.terms for row in rows], k).join(F.broadcast(names), "query_id")
        found = found.unionByName(best.select("item", "rank", F.col("vec_id").alias("id"), "score"))
    return found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
