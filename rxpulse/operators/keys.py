"""Dense, ordered surrogate keys and first-occurrence deduplication.

``assign_sequential_ids`` numbers rows 1, 2, ... in a given order without a
single-partition window: the rows are range-sorted, checkpointed to the
shared folder (fixing partition contents, so a lost executor recomputes
nothing differently), counted per partition (one small number per
partition), and each row's id is its partition's offset plus its ordinal
inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.session import shared_dir


def assign_sequential_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column = 0,
                          id_col: str = "id") -> DataFrame:
    """Give the rows ids ``start + 1, start + 2, ...`` following ``order``.

    ``start`` may be a one-row Column expression computed elsewhere (such as
    the largest existing id), passed as a Python int after collecting it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    if not offsets:
        return ordered.withColumn(id_col, F.lit(None).cast("long")).limit(0)
    offset_table = spark.createDataFrame(offsets, "_pid int, _offset long")
    ordinal = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    with_ord = ordered.withColumn("_pid", pid).withColumn("_ord", ordinal)
    base = F.lit(start) if not isinstance(start, Column) else start
    # The offset table has one row per partition: a proven, small broadcast.
    return (with_ord.join(F.broadcast(offset_table), "_pid")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_ord") + 1).cast("long"))
            .drop("_pid", "_ord", "_offset"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that comes first by ``order``.

    Implemented as an aggregate (``min_by`` of the whole row), so duplicates
    collapse map-side before the shuffle; NULL key parts group together.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), rank).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def max_value(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 for an empty table) as a Python int."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
