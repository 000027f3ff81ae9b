"""Join documents whose sets of word n-grams are alike, as a blocked product of the document by n-gram matrix.

The full product would count the overlap of every pair of documents.  Three
exact bounds leave out what can't matter:

* Columns are dealt to blocks by hash.  Two similar rows differ in few
  columns, and there are more blocks than that, so the rows are equal in some
  block.  Only rows that agree on a block are compared.
* A 256-bit parity sketch of a row never differs in more bits than the rows do
  in columns, so too many differing bits rule a pair out.
* Rows connected by pairs that remain form groups.  Their rows are multiplied,
  overlap counts add up over blocks of columns, and pairs below the bound that
  their sizes set are dropped.

Documents with equal sets are one row, so copies cost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.cells import compare_cells, group_cells
from rxpulse.llm.words import mixed, shingle_sets, slices
from rxpulse.operators.components import connected_components
from rxpulse.sources.tables import stored

SMALL = 32      # agreeing rows of which all pairs are listed; more are compared as a matrix
COLUMNS = 4096  # of the incidence matrix at once


@dataclass(frozen=True)
class Alike:
    """Word n-grams of ``n``, and a least Jaccard similarity of ``part / whole``."""

    n: int = 5
    part: int = 80
    whole: int = 100

    def differences(self, total):
        """How many n-grams two similar sets of ``total`` members together may not share."""
        return total * (self.whole - self.part) // (self.whole + self.part)

    def size_class(self, size):
        """Similar sets lie in the same size class or in neighbouring ones."""
        return np.floor(np.log(size) / np.log(self.whole / self.part) + 1e-9).astype(np.int64)

    def blocks(self, size_class: int) -> tuple[int, int]:
        """Column blocks for pairs whose larger set is of this class, and the largest size in the class."""
        largest = int((self.whole / self.part) ** (size_class + 1 + 1e-6)) + 1
        most = int(self.differences(2 * largest))
        return (most + 4 + most // 6 if most else 0), largest


def sets_of(texts: pa.Array, like: Alike):
    """The n-gram set of each text, its 64-bit id and its size.  Ids of different sets agree once in 2**64 pairs."""
    grams, starts = shingle_sets(texts, like.n)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(grams, dtype=np.uint64)))
    squares = np.concatenate(([np.uint64(0)], np.cumsum(mixed(grams), dtype=np.uint64)))
    size = np.diff(starts)
    names = mixed((sums[starts[1:]] - sums[starts[:-1]]) ^ mixed(squares[starts[1:]] - squares[starts[:-1]] + size.astype(np.uint64)))
    return grams, starts, names.view(np.int64), size


def block_rows(grams: np.ndarray, size: int, like: Alike) -> np.ndarray:
    """What a set holds in its fuller column blocks, as one hash per block, for its own size class and the next.

    Blocks with few n-grams agree by chance, where all that they hold is a
    common phrase.  A similar set agrees on all blocks but those with a
    difference.  If these are more than the blocks of under k n-grams, one of k
    or more is among them, and smaller ones need no row.
    """
    own, found = int(like.size_class(size)), []
    for size_class in (own, own + 1):
        n, largest = like.blocks(size_class)
        if not n:  # sets this small are similar only if equal
            continue
        block = (grams >> np.uint64(11)) % np.uint64(n)
        held = np.bincount(block.astype(np.int64), minlength=n)
        agree = n - like.differences(size + min(size * like.whole // like.part, largest))
        least = int(np.flatnonzero(np.cumsum(np.bincount(held, minlength=1)) >= agree)[0])
        order = np.argsort(block, kind="stable")
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(grams[order]), dtype=np.uint64)))
        ends = np.cumsum(held)
        some = np.flatnonzero(held >= least)
        found.append(mixed(sums[ends[some]] - sums[ends[some] - held[some]] + mixed(some.astype(np.uint64) + np.uint64(n << 32))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set, 256 bits as 4 integers; each n-gram flips one."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bit = (grams >> np.uint64(40)) % np.uint64(256)
    odd = np.bincount(owner * 256 + bit.astype(np.int64), minlength=256 * (len(starts) - 1)) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 256), axis=1, bitorder="little").view(np.int64)


def _parts(batches):
    for batch in batches:
        at = 0
        for part in slices(batch.column("text")):
            yield batch.slice(at, len(part)), part
            at += len(part)


def document_sets(docs: DataFrame, like: Alike) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and the sketch ``s0`` to ``s3`` of every document."""
    def run(batches):
        for rows, texts in _parts(batches):
            grams, starts, names, size = sets_of(texts, like)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size), pa.array(names), *map(pa.array, parity_sketch(grams, starts).T.copy())],
                ["doc_id", "n_shingles", "set_id", "s0", "s1", "s2", "s3"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, s0 long, s1 long, s2 long, s3 long")


def agreeing_rows(docs: DataFrame, like: Alike) -> DataFrame:
    """Sets that agree with another on a column block: ``agree`` (the block's content), ``set_id`` and ``nth`` of ``n``."""
    def run(batches):
        seen = set()  # copies within a task count once
        for _, texts in _parts(batches):
            grams, starts, names, size = sets_of(texts, like)
            held, owner = [], []
            for i, name in enumerate(names.tolist()):
                if size[i] and name not in seen:
                    seen.add(name)
                    held.append(block_rows(grams[starts[i]:starts[i + 1]], size[i], like))
                    owner.append(np.full(len(held[-1]), name))
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(held).view(np.int64)), pa.array(np.concatenate(owner))],
                                                 ["agree", "set_id"])

    rows = docs.select("text").mapInArrow(run, "agree long, set_id long")
    ordered = Window.partitionBy("agree").orderBy("set_id")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select("agree", "set_id", F.lag("set_id").over(ordered).alias("_before"),
                       F.min("set_id").over(whole).alias("_first"), F.max("set_id").over(whole).alias("_last"),
                       F.count("*").over(whole).alias("n"), (F.dense_rank().over(ordered) - 1).alias("nth")).where(
        "_first < _last and _before is distinct from set_id").select("agree", "set_id", "nth", "n")


def candidate_links(agreeing: DataFrame, sets: DataFrame, like: Alike) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that connect all sets which agree on a block and whose sketches allow a link."""
    sketch = ["n_shingles", "s0", "s1", "s2", "s3"]
    rows = stored(agreeing.join(sets.select("set_id", *sketch).groupBy("set_id").agg(*(F.first(c).alias(c) for c in sketch)),
                                "set_id"), "agreeing")
    few, many = rows.where(f"n <= {SMALL}").drop("n", "nth"), rows.where(f"n > {SMALL}").drop("n")
    other = few.select("agree", *(F.col(c).alias(f"o_{c}") for c in few.columns if c != "agree"))
    differ = sum((F.bit_count(F.col(f"s{k}").bitwiseXOR(F.col(f"o_s{k}"))) for k in range(4)), F.lit(0))
    most = (F.col("n_shingles") + F.col("o_n_shingles")) * (like.whole - like.part)
    pairs = few.join(other, "agree").where(
        (F.col("set_id") < F.col("o_set_id")) & (differ * (like.whole + like.part) <= most)).select(
        F.col("set_id").alias("a"), F.col("o_set_id").alias("b"))

    def load(batch):
        return (batch.column("n_shingles").to_numpy(zero_copy_only=False),
                [batch.column(f"s{k}").to_numpy(zero_copy_only=False) for k in range(4)])

    def links(a, b):
        apart = sum(np.bitwise_count(x[:, None] ^ y).astype(np.int16) for x, y in zip(a[1], b[1]))
        return apart <= like.differences(a[0][:, None] + b[0])

    members = group_cells(many.withColumnRenamed("set_id", "id"), "agree", "nth", 4096)
    return pairs.union(compare_cells(members, load, links).select("id", "peer")).distinct()


def exact_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, like: Alike) -> DataFrame:
    """Multiply the rows of each group; returns per set its number of links ``n_links`` and a linked ``peer``."""
    # One document stands for each set in a group of two or more.
    chosen = sets.join(groups, sets["set_id"] == groups["node"]).groupBy("set_id", "component").agg(F.min("doc_id").alias("_doc"))
    nth = F.row_number().over(Window.partitionBy("component").orderBy("set_id")) - 1
    chosen = chosen.select("set_id", "component", "_doc", nth.alias("nth"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, F.col("doc_id") == F.col("_doc")).select(
        F.col("set_id").alias("id"), "component", "nth", "text")

    def run(batches):
        for given, texts in _parts(batches):
            grams, starts, names, _ = sets_of(texts, like)
            keep = names == given.column("id").to_numpy()  # of repeated ids, the text that was meant
            held = [grams[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            out = pa.RecordBatch.from_arrays([*(given.column(c) for c in ("id", "component", "nth")), pa.array(held, pa.binary())],
                                             ["id", "component", "nth", "grams"])
            yield out.filter(pa.array(keep))

    def load(batch):
        return [np.frombuffer(g.as_buffer(), np.uint64) for g in batch.column("grams")]

    def links(a, b):
        sizes = [np.array([len(x) for x in side]) for side in (a, b)]
        total = sizes[0][:, None] + sizes[1]
        return overlaps(a, b) * (like.whole + like.part) >= total * like.part

    held = rows.mapInArrow(run, "id long, component long, nth int, grams binary")
    return compare_cells(group_cells(held, "component", "nth", 512), load, links)


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``a`` shares with each of ``b``: a matrix product, some columns at a time."""
    flat = [np.concatenate(side) for side in (a, b)]
    row = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (a, b)]
    columns = np.intersect1d(*flat)
    found = np.zeros((len(a), len(b)))
    place = [np.searchsorted(columns, x) for x in flat]
    inside = [p < len(columns) for p in place]
    for k in (0, 1):
        inside[k][inside[k]] = columns[place[k][inside[k]]] == flat[k][inside[k]]
    for at in range(0, len(columns), COLUMNS):
        block = []
        for k, side in enumerate((a, b)):
            here = inside[k] & (place[k] >= at) & (place[k] < at + COLUMNS)
            x = np.zeros((len(side), min(COLUMNS, len(columns) - at)), np.float32)
            x[row[k][here], place[k][here] - at] = 1
            block.append(x)
        found += block[0] @ block[1].T
    return found


def similar_documents(docs: DataFrame, like: Alike = Alike()) -> DataFrame:
    """Group documents that are linked by similar n-gram sets, directly or through others.

    Words are lower-cased (A-Z).  A text of fewer words than an n-gram has its
    whole sequence as its one n-gram; texts without words, and NULL, have none
    and link with nothing.  Every document is in the result: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its group.
    Repeated rows are copies of one another.
    """
    sets = stored(document_sets(docs, like), "sets")
    filled = sets.where("n_shingles > 0")
    candidates = connected_components(candidate_links(agreeing_rows(docs, like), filled, like))
    links = exact_links(docs, filled, candidates, like)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    named = sets.join(groups, (sets["set_id"] == groups["node"]) & (sets["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("_group"))
    least = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return named.join(least, "_group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))
