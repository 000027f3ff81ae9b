"""Exact ranked search: the best documents for each query, by trees of balls over sparse vectors.

A document's vector holds one weight per term, and a score is the inner product
of a query with it.  Every task arranges its documents in trees: a node is a
ball around the mean of its documents, and no score in the ball exceeds the
mean's score plus the query's length times the radius.  Texts that share only
common words lie far apart, so a ball also knows the largest weight of each term
in it, which bounds scores too; the lower bound counts.  A search opens the most
promising ball first and stops when no ball left can reach the worst document
found so far.  Documents in opened balls are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.runs import byte_set, find_runs
from rxpulse.llm.words import slices
from rxpulse.sources.tables import stored

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = byte_set("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

LEAF = 64  # documents that a ball holds before it is split
TREE = 8192  # documents in a tree
_ROUNDING = 1e-12  # more than the relative error of a sum of many thousand doubles
_SLACK = 1e-9  # the same for bounds
_UNNAMED = 2**63 - 1  # stands for a NULL id, which comes after all others


class Queries:
    """A block of queries: their distinct terms, and which of these each query holds."""

    def __init__(self, texts: list[str | None]):
        found = find_runs(pa.array(texts, pa.string()), SEPARATORS)
        self.vocabulary = np.unique(found.hashes)
        at = np.searchsorted(self.vocabulary, found.hashes)
        self.terms = [np.unique(at[a:b]) for a, b in zip(found.first, found.first[1:])]

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set each term's weight from the number of documents and of those holding the term."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


class Vectors:
    """Sparse document vectors in whole numbers, one after the other."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, starts: np.ndarray):
        self.terms, self.values, self.starts = terms, values, starts

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.terms[at], self.values[at], starts)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each vector with a dense one; every vector has a term at least."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class BallTree:
    """Balls over the vectors of up to ``TREE`` documents.

    Each dimension is stretched by the square root of its term's weight, and
    queries are shrunk alike.  That keeps the scores, and common terms, in
    which most documents differ, add little to the radius.
    """

    def __init__(self, vectors: Vectors, weights: np.ndarray):
        self.vectors = vectors
        self.scale = np.sqrt(weights)
        self.nodes: list[tuple] = []  # first child, or a leaf's documents and their vectors
        self.means, self.radii, self.peaks = [], [], []
        shape = Vectors(vectors.terms, vectors.values * self.scale[vectors.terms], vectors.starts)
        self.squares = np.add.reduceat(shape.values ** 2, shape.starts[:-1])
        todo = [np.arange(len(vectors.starts) - 1)]
        while len(self.nodes) < len(todo):
            todo += self._add(shape, todo[len(self.nodes)], len(todo))
        self.means, self.peaks = np.array(self.means), np.array(self.peaks)
        self.radii = np.array(self.radii)
        self.lengths = np.sqrt((self.means ** 2).sum(1))

    def _add(self, shape: Vectors, rows: np.ndarray, next_node: int) -> list[np.ndarray]:
        own = shape.take(rows)
        mean = np.bincount(own.terms, own.values, len(self.scale)) / len(rows)
        length = mean @ mean
        peak = np.zeros(len(self.scale))
        np.maximum.at(peak, own.terms, own.values)
        # The difference of nearly equal squares loses digits: a share of the squares makes up for them.
        far = self.squares[rows] - 2 * own.times(mean) + length + _ROUNDING * (self.squares[rows] + length)
        self.means.append(mean)
        self.peaks.append(peak)
        self.radii.append(math.sqrt(max(far.max(), 0.0)))
        if len(rows) <= LEAF:
            self.nodes.append((None, rows, self.vectors.take(rows)))
            return []
        self.nodes.append((next_node, None, None))
        one = self._dense(shape, rows[far.argmax()])
        other = self._dense(shape, rows[(self.squares[rows] - 2 * own.times(one)).argmax()])
        order = np.argsort(own.times(one - other), kind="stable")
        return [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]

    def _dense(self, shape: Vectors, row: int) -> np.ndarray:
        a, b = shape.starts[row], shape.starts[row + 1]
        return np.bincount(shape.terms[a:b], shape.values[a:b], len(self.scale))

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], top: int) -> int:
        """Put documents with better scores into ``best``, a heap of (score, -id); returns the number scored."""
        scale = self.scale[terms]
        length = math.sqrt(scale @ scale)
        ball = self.means[:, terms] @ scale + length * (self.radii + _SLACK * (self.radii + self.lengths))
        bounds = np.minimum(ball, self.peaks[:, terms] @ scale * (1 + _SLACK)) + 1
        dense = np.zeros(len(weights), np.int64)
        dense[terms] = weights[terms]
        queue, scored = [(-bounds[0], 0)], 0
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == top and -bound < best[0][0]:
                break
            child, rows, vectors = self.nodes[node]
            if child is not None:
                for c in (child, child + 1):
                    heapq.heappush(queue, (max(bound, -bounds[c]), c))
                continue
            scores = vectors.times(dense)
            scored += len(rows)
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least).tolist():
                found = (int(scores[i]), -int(ids[rows[i]]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return scored


def matching_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and how often it holds which terms of the vocabulary; documents without terms go."""
    def count(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                found = find_runs(part, SEPARATORS)
                sizes = np.diff(found.first)
                place = np.searchsorted(vocabulary, found.hashes).clip(max=max(len(vocabulary) - 1, 0))
                known = np.flatnonzero(vocabulary[place] == found.hashes) if len(vocabulary) else place[:0]
                owner = np.repeat(np.arange(len(sizes)), sizes)[known]
                cells, counts = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                owner, term = np.divmod(cells, max(len(vocabulary), 1))
                ends = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))], ["doc_id", "size", "terms", "counts"])
                at += len(part)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, counts array<long>").where("size > 0")


def search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The ``top`` documents of each of a block of queries, which the driver and every task hold."""
    spark = docs.sparkSession
    rows = queries.collect()
    block = Queries([r["text"] for r in rows])
    counted = stored(matching_terms(docs, block.vocabulary), "matching-terms")
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(block.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    block.weigh(documents, holding)
    # Longer documents than the mean weigh less; decimals, as the product may pass 64 bits.
    length = F.expr(f"cast(10 + 90 * cast(size as decimal(20, 0)) * {documents}L div {max(words, 1)}L as long)")

    def find(batches):
        best = [[] for _ in block.terms]
        held, size = [], 0

        def search():
            part = pa.Table.from_batches(held).combine_chunks()
            terms, counts = (part.column(c).chunk(0) for c in ("terms", "counts"))
            starts = terms.offsets.to_numpy().astype(np.int64)
            counts, terms = (c.flatten().to_numpy().astype(np.int64) for c in (counts, terms))
            norm = np.repeat(part.column("length").to_numpy(), np.diff(starts))
            values = 1_000_000_000 * counts // (1000 * counts + 8 * norm)
            ids = part.column("doc_id").fill_null(_UNNAMED).to_numpy()
            tree = BallTree(Vectors(terms, values, starts - starts[0]), block.weights)
            for own, kept in zip(block.terms, best):
                if len(own):
                    tree.search(own, block.weights, ids, kept, top)

        for batch in batches:
            for at in range(0, len(batch), TREE):
                held.append(batch.slice(at, TREE))
                size += len(held[-1])
                if size >= TREE:
                    search()
                    held, size = [], 0
        if size:
            search()
        found = [(q, None if -i == _UNNAMED else -i, score) for q, kept in enumerate(best) for score, i in kept if score > 0]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*found) if found else ((), (), ()), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).select("doc_id", length.alias("length"), "terms", "counts").mapInArrow(
        find, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) with the highest scores above 0 for each query (``item_id``, ``text``).

    A score sums, over the distinct terms of the query, the term's weight times
    how much of the document it makes up, all in whole numbers.  Equal scores
    go by ``doc_id``, NULLs last.  NULL texts, texts without terms and queries
    that match nothing give no rows; repeated rows count as several.

    Queries are taken in blocks of about ``block``, each with a pass over the
    documents, so what tasks hold does not grow with the number of queries.
    """
    queries = queries.select(F.col("item_id").cast("long"), "text")
    blocks = -(-queries.count() // block)
    if blocks <= 1:
        return search_block(docs, queries, top)
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    queries = stored(queries.withColumn("block", part), "queries")
    return reduce(DataFrame.unionByName, (
        search_block(docs, queries.where(F.col("block") == i).drop("block"), top) for i in range(blocks)))
