"""Find near-duplicate vectors exactly, with a metric range join.

Unit vectors have a cosine of at least c where their distance is at most
sqrt(2 - 2c).  Pivots partition the vectors: each belongs to the cell of its
nearest pivot.  The triangle inequality says which other cells may hold
vectors within that distance; the vector visits those.  Cells are then
compared independently.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.cells import compare_cells
from rxpulse.operators.components import connected_components
from rxpulse.sources.tables import stored

CELL = 4096
ROUNDING = 1e-4


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows scaled to length 1 in double precision and padded to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        found = flat.reshape(-1, width).copy()
    else:
        found = np.zeros((len(sizes), width))
        found[np.arange(width) < sizes[:, None]] = flat
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: how many others are linked to it, and the group that links connect it to.

    Two vectors link if their cosine is at least ``cosine``, in double
    precision.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components link with nothing, and so do vectors of different length.
    Vectors of equal or NULL ``vec_id`` are separate vectors.  Returns
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the group)
    and ``kept``, true for one vector of the group, of the smallest id.
    """
    vectors = stored(vectors.select("vec_id", F.col("embedding").alias("v"), F.monotonically_increasing_id().alias("row")), "vectors")
    valid = vectors.where("size(v) > 0").where(
        F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)).select(
        F.col("row").alias("id"), "v", F.size("v").alias("width"))
    n, width = valid.agg(F.count("*"), F.max("width")).first()
    if not n:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                          F.lit(True).alias("kept"))
    radius = np.sqrt(2 - 2 * cosine) + 1e-6
    # The root of the number of vectors bounds the pivots that every task gets.
    sample = valid.orderBy(F.xxhash64("id"), "id").limit(min(-(-n // CELL), isqrt(n)) or 1).select("v").toArrow()
    pivots = unit_vectors(sample.column("v"), width)

    def distances(batch):
        return np.sqrt(np.maximum(2 - 2 * unit_vectors(batch.column("v"), width) @ pivots.T, 0))

    def assign(batches):
        for batch in batches:
            if len(batch):
                away = distances(batch)
                yield pa.RecordBatch.from_arrays([pa.array(away.argmin(1)), pa.array(away.min(1))], ["pivot", "away"])

    cells = valid.select("v").mapInArrow(assign, "pivot long, away double").groupBy("pivot").agg(
        F.count("*").alias("n"), F.max("away").alias("reach")).collect()
    reach, blocks = np.full(len(pivots), -9.0), np.zeros(len(pivots), np.int64)
    for r in cells:  # one row per pivot
        reach[r["pivot"]], blocks[r["pivot"]] = r["reach"], -(-r["n"] // CELL)
    first = np.concatenate(([0], np.cumsum(blocks)))

    def visit(batches):
        for batch in batches:
            if not len(batch):
                continue
            away = distances(batch)
            own = away.argmin(1)
            names = batch.column("id").to_numpy()
            spread = (names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            home = first[own] + (spread % blocks[own].astype(np.uint64)).astype(np.int64)
            # A vector within the radius, in another pivot's cell, is no further from that pivot than the cell's reach,
            # and that pivot is at most two radii further away than the own one.
            may = (away <= reach + radius) & (away <= away.min(1, keepdims=True) + 2 * radius)
            may = np.repeat(may, blocks, axis=1) & (np.arange(first[-1]) < home[:, None])
            may[np.arange(len(home)), home] = True
            row, cell = np.nonzero(may)
            for at in range(0, len(row), 1 << 14):
                rows, to = row[at:at + (1 << 14)], cell[at:at + (1 << 14)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to), pa.array(home[rows] == to), pa.array(names[rows]), batch.column("v").take(pa.array(rows))],
                    ["cell", "home", "id", "v"])

    def load(batch):
        exact = unit_vectors(batch.column("v"), width)
        return exact, exact.astype(np.float32), batch.column("v").value_lengths().to_numpy(zero_copy_only=False)

    def links(a, b):
        near = a[1] @ b[1].T
        found = near >= cosine + ROUNDING
        for i, j in zip(*np.nonzero(np.abs(near - cosine) < ROUNDING)):  # too close for single precision
            found[i, j] = a[0][i] @ b[0][j] >= cosine
        return found & (a[2][:, None] == b[2]) if (a[2] != width).any() or (b[2] != width).any() else found

    kind = dict(valid.dtypes)["v"]
    found = stored(compare_cells(valid.select("id", "v").mapInArrow(visit, f"cell long, home boolean, id long, v {kind}"),
                                 load, links), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    names = vectors.select("vec_id", "row", F.xxhash64("v").alias("_hash"))
    named = (names.join(counts, names["row"] == counts["id"], "left").join(groups, names["row"] == groups["node"], "left")
             .select("vec_id", "row", "_hash", "n_links", "component", F.coalesce("component", "row").alias("_group")))
    first = named.where("component is not null").groupBy("_group").agg(
        F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "_hash", "row")).alias("_first"))
    return named.join(first, "_group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("_first.vec_id")).cast("long").alias("component_id"),
        (F.col("component").isNull() | (F.col("_first.row") == F.col("row"))).alias("kept"))
