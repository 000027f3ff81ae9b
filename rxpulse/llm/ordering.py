"""Running totals over very large groups, without putting a group into one task, and samples by hash."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LARGEST = 2**63 - 1


def sample_limit(wanted: int, total: int) -> int:
    """The ``sample_hash`` up to which about ``wanted`` of ``total`` rows lie; all rows if there are no more."""
    return LARGEST * wanted // max(wanted, total)


def sample_hash(*columns: str) -> Column:
    return F.xxhash64(*columns).bitwiseAND(F.lit(LARGEST))


def running_total(rows: DataFrame, group: list[str], order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same group that come before this one.

    ``order`` names a non-negative BIGINT column of well-spread values, such as
    a hash, without NULLs.  Its range is cut into about as many parts as the
    square root of the number of rows: a group's parts are summed first, and
    then the rows within each part.  So a task holds about that many rows of
    one group, however large the group is.  ``rows`` is read twice, so it
    should be a stored table.
    """
    parts = isqrt(rows.count()) + 1
    width = (2**63 - 1) // parts + 1
    rows = rows.withColumn("_part", F.expr(f"`{order}` div {width}"))
    keys = [*group, "_part"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    base = sums.select(*(F.col(k).alias(f"_{k}") for k in keys), F.coalesce(F.sum("_sum").over(
        before.partitionBy(*group).orderBy("_part")), F.lit(0)).alias("_base"))
    within = F.coalesce(F.sum(value).over(before.partitionBy(*keys).orderBy(order, *(
        c for c in rows.columns if c not in keys and c != order))), F.lit(0))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (rows.withColumn("_within", within).join(base, same)
            .withColumn(total, F.col("_base") + F.col("_within"))
            .drop("_part", "_within", "_base", *(f"_{k}" for k in keys)))
