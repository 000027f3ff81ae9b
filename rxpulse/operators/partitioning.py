"""Parallelism for CPU-heavy work on inputs that arrive in few partitions.

A large table read from many files already has far more partitions than
there are cores, and these helpers leave it alone.  A small table packed
into one or two Parquet row groups would otherwise run regex or JSON work
in one or two tasks; it is spread over all cores first.  The shuffle this
adds is bounded by the small input it applies to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism when ``df`` has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def spread_by_rows(df: DataFrame, rows: int, most: int) -> DataFrame:
    """Repartition a table of so many ``rows`` when its partitions would hold more than ``most`` of them on average."""
    needed = -(-rows // most)
    return df.repartition(needed) if needed > df.rdd.getNumPartitions() else df
