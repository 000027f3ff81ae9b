"""Pairing the members of groups without giving any task a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_group_pairs(members: DataFrame, keys: list[str], order: str,
                       group_pairs: DataFrame | None = None, chunk_rows: int = 1024) -> DataFrame:
    """Member pairs of pairs of groups, spread so that no task holds a whole group.

    ``members`` holds the non-NULL group columns ``keys``, a column ``order``
    unique within a group, and any other columns.  With ``group_pairs``
    (columns ``<key>_a`` and ``<key>_b`` for every key, naming two different
    groups, plus any payload) each member of the first group is paired with
    each member of the second.  Without it, every unordered pair inside each
    group is returned once.  Member columns come out suffixed ``_a``/``_b``.

    A group of ``n`` members is cut into ``ceil(n / chunk_rows)`` hash chunks,
    and members meet chunk by chunk: one join key holds about ``chunk_rows``
    members of the second group, however large the group is.
    """
    others = [c for c in members.columns if c not in keys]
    sized = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_chunks", F.ceil(F.col("_n") / chunk_rows).cast("int"))
    tagged = members.join(sized.select(*keys, "_chunks"), keys).withColumn(
        "_chunk", F.pmod(F.xxhash64(F.col(order)), F.col("_chunks").cast("long")).cast("int"))

    def named(df, suffix, *columns):
        return df.select(*[F.col(k).alias(f"{k}_{suffix}") for k in keys],
                         *[F.col(c).alias(f"{c}_{suffix}") for c in columns])

    ka, kb = [f"{k}_a" for k in keys], [f"{k}_b" for k in keys]
    if group_pairs is None:
        cells = (sized.where("_n >= 2")
                 .select(*[F.col(k).alias(f"{k}_a") for k in keys], *[F.col(k).alias(f"{k}_b") for k in keys],
                         F.col("_chunks").alias("_chunks_b"), F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk_a"))
                 .select("*", F.explode(F.sequence(F.col("_chunk_a"), F.col("_chunks_b") - 1)).alias("_chunk_b")))
    else:
        cells = (group_pairs.join(named(sized, "a", "_chunks"), ka).join(named(sized, "b", "_chunks"), kb)
                 .select("*", F.explode(F.sequence(F.lit(0), F.col("_chunks_a") - 1)).alias("_chunk_a"))
                 .select("*", F.explode(F.sequence(F.lit(0), F.col("_chunks_b") - 1)).alias("_chunk_b"))
                 .drop("_chunks_a"))
    pairs = (cells.drop("_chunks_b").join(named(tagged, "a", "_chunk", *others), ka + ["_chunk_a"])
             .join(named(tagged, "b", "_chunk", *others), kb + ["_chunk_b"]))
    if group_pairs is None:
        pairs = pairs.where((F.col("_chunk_a") < F.col("_chunk_b")) | (F.col(f"{order}_a") < F.col(f"{order}_b")))
    return pairs.drop("_chunk_a", "_chunk_b")
