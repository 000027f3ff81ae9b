"""Find sets of terms that share most of their terms, without comparing all pairs and without losing one.

Two sets whose terms differ in at most ``r`` places must agree on some part of
their terms.  Every term gets a vector over a small prime field, of one
dimension more than ``r``.  For any ``r`` terms there is a direction that is
orthogonal to all of their vectors, so leaving out the terms orthogonal to it
leaves out every difference.  What remains, half of the terms or more, is the
bucket in which the two sets meet.  Unrelated sets hardly ever agree on so
much, however common their words are.

Large sets would need very many directions.  Their terms are first dealt to
parts, one of which has few differences.  Sets beyond ``DENSE`` terms are rare
and often use most of the language's common words, so that many are really
alike: they are compared block by block, as products of matrices.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.cells import compare_cells
from rxpulse.llm.ngram_join import Alike, overlaps, parity_sketch
from rxpulse.llm.words import mixed

DENSE = 160     # terms
BLOCK = 4096    # long sets compared with as many others in one task
STRIPE = 512    # of them at once
SKETCH = ["size", "s0", "s1", "s2", "s3"]


def _levels(most: int) -> list[tuple[int, int]]:
    """Ranges of differences that share their buckets, from 0 to ``most`` at least."""
    levels = [(0, 0)]
    while levels[-1][1] < most:
        last = levels[-1][1]
        levels.append((last + 1, max(last + 1, last * 4 // 3)))
    return levels


def _directions(dimensions: int) -> tuple[int, list[np.ndarray]]:
    """A prime, and all directions of the space over its field."""
    prime = {2: 5, 3: 3}.get(dimensions, 2)
    return prime, [np.array(v) for v in itertools.product(range(prime), repeat=dimensions)
                   if next((x for x in v if x), 0) == 1]


def bucket_keys(terms: np.ndarray, starts: np.ndarray, differences: int):
    """Keys of each set, one array per direction; sets with at most so many ``differences`` agree on one of them."""
    parts = -(-(differences + 1) // 5)
    sizes = [len(x) for x in np.array_split(np.arange(differences + 1), parts)]
    place, content = mixed(terms + np.uint64(differences)), mixed(terms)
    part = np.searchsorted(np.cumsum(sizes), (place % np.uint64(differences + 1)).astype(np.int64), side="right")
    name = differences << 20
    for k, dimensions in enumerate(sizes):
        prime, directions = _directions(dimensions)
        inside = np.where(part == k, content, np.uint64(0))
        code = ((place >> np.uint64(20)) % np.uint64(prime ** dimensions - 1)).astype(np.int64) + 1
        vectors = [(code // prime ** i % prime).astype(np.int16) for i in range(dimensions)]
        for direction in directions:
            name += 1
            product = sum(int(d) * v for d, v in zip(direction, vectors) if d)
            kept = np.where(product % prime != 0, inside, np.uint64(0))
            yield mixed(np.add.reduceat(kept, starts[:-1]) + mixed(np.array([name], np.uint64)))


def _arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All members of a column of lists, and where each list starts."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _hashed(sets: DataFrame) -> DataFrame:
    return sets.where(F.size("terms") > 0).select("node", F.transform("terms", lambda t: F.xxhash64(t)).alias("terms"))


def shared_buckets(sets: DataFrame, like: Alike, dense: int = DENSE) -> DataFrame:
    """Buckets in which all similar sets of up to ``dense`` terms meet.

    ``sets`` has ``node`` (BIGINT) and distinct ``terms``.  Returns ``bucket``,
    ``node`` and a sketch of the set for ``may_be_alike``; only buckets with
    two sets or more.
    """
    levels = _levels(like.differences(2 * dense))

    def keys(batches):
        for batch in batches:
            terms, starts = _arrays(batch.column("terms"))
            nodes, size = batch.column("node").to_numpy(), np.diff(starts)
            # Similar sets are at most so much smaller or larger.
            least = like.differences(size + -(-size * like.part // like.whole))
            most = like.differences(size + size * like.whole // like.part)
            for low, high in levels:
                some = (least <= high) & (most >= low)
                if some.any():
                    held = terms[np.repeat(some, size)]
                    begin = np.concatenate(([0], np.cumsum(size[some])))
                    for found in bucket_keys(held, begin, high):
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(nodes[some])], ["bucket", "node"])

    def sketches(batches):
        for batch in batches:
            terms, starts = _arrays(batch.column("terms"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(np.diff(starts)), *map(pa.array, parity_sketch(mixed(terms), starts).T.copy())],
                ["node", *SKETCH])

    short = _hashed(sets.where(F.size("terms") <= dense))
    bucket = Window.partitionBy("bucket")
    met = (short.mapInArrow(keys, "bucket long, node long")
           .select("bucket", "node", F.min("node").over(bucket).alias("_first"), F.max("node").over(bucket).alias("_last"))
           .where("_first < _last").select("bucket", "node"))
    return met.join(short.mapInArrow(sketches, "node long, size long, s0 long, s1 long, s2 long, s3 long"), "node")


def may_be_alike(like: Alike, a: str = "_a", b: str = "_b") -> Column:
    """Whether the sketches (columns with these suffixes) allow that two sets are similar; never false if they are."""
    differ = sum((F.bit_count(F.col(f"s{k}{a}").bitwiseXOR(F.col(f"s{k}{b}"))) for k in range(4)), F.lit(0))
    return differ * (like.whole + like.part) <= (F.col(f"size{a}") + F.col(f"size{b}")) * (like.whole - like.part)


def _similar(a: list[np.ndarray], b: list[np.ndarray], like: Alike, dense: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets of ``a`` and ``b`` are similar, one of them being long, and how many terms they share."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    shared, total = overlaps(a, b), sizes[0][:, None] + sizes[1]
    return (shared * (like.whole + like.part) >= total * like.part) & (np.maximum(sizes[0][:, None], sizes[1]) > dense), shared


def _lists(column: pa.Array) -> list[np.ndarray]:
    terms, starts = _arrays(column)
    return [terms[i:j] for i, j in zip(starts[:-1], starts[1:])]


def _blocks(sets: DataFrame, like: Alike, dense: int, size: int) -> tuple[DataFrame, int]:
    """Long sets, and those that could be similar to one, with ``terms`` as numbers and a ``block`` of about ``size``."""
    long = sets.where(F.size("terms") * like.whole > dense * like.part)
    count = -(-long.count() // size) or 1
    return long.withColumn("terms", F.transform("terms", lambda t: F.xxhash64(t))).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(count)).cast("int")), count


def long_links(sets: DataFrame, like: Alike, dense: int = DENSE) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all similar sets of which one has more than ``dense`` terms."""
    blocks, _ = _blocks(sets, like, dense, 1024)
    rows = blocks.select(F.col("node").alias("id"), "terms", "block", F.explode(F.sequence(F.lit(0), "block")).alias("_cell")).select(
        F.col("_cell").cast("long").alias("cell"), (F.col("_cell") == F.col("block")).alias("home"), "id", "terms")
    found = compare_cells(rows, lambda batch: _lists(batch.column("terms")), lambda a, b: _similar(a, b, like, dense)[0])
    return found.select(F.col("id").alias("a"), F.col("peer").alias("b")).where("a <> b")


def long_pairs(sets: DataFrame, like: Alike, dense: int = DENSE) -> DataFrame:
    """Every pair of similar sets of which one has more than ``dense`` terms, once, with its ``similarity``.

    All columns of ``sets`` but ``terms`` come out twice, with ``_a`` and ``_b``.
    """
    blocks, count = _blocks(sets, like, dense, BLOCK)
    other = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_other")
    rows = blocks.select("*", other).select(
        "*", F.least("block", "_other").alias("_x"), F.greatest("block", "_other").alias("_y")).drop("_other")
    payload = [c for c in sets.columns if c != "terms"]
    fields = {f.name: f.dataType.simpleString() for f in sets.schema.fields}

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, x, y = (table.column(c).to_numpy() for c in ("block", "_x", "_y"))
        terms = _lists(pa.concat_arrays(table.column("terms").chunks))
        left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(left) if len(right) else 0, STRIPE):
            some = left[at:at + STRIPE]
            alike, shared = _similar([terms[i] for i in some], [terms[i] for i in right], like, dense)
            i, j = np.nonzero(alike & ((x[0] < y[0]) | (some[:, None] < right)))
            size = np.array([len(terms[k]) for k in some])[i] + np.array([len(terms[k]) for k in right])[j]
            found.append((some[i], right[j], shared[i, j] / (size - shared[i, j])))
        a, b, similarity = (np.concatenate(c) for c in zip(*found))
        return pa.table([*(table.column(c).take(pa.array(side)) for side in (a, b) for c in payload), pa.array(similarity)],
                        names=[*(f"{c}{suffix}" for suffix in ("_a", "_b") for c in payload), "similarity"])

    schema = ", ".join([*(f"`{c}{suffix}` {fields[c]}" for suffix in ("_a", "_b") for c in payload), "similarity double"])
    return rows.groupBy("_x", "_y").applyInArrow(compare, schema)
