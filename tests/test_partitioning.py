"""Tasks that keep their rows in memory get a bounded number of them."""
from rxpulse.operators.partitioning import spread_by_rows


def test_more_rows_mean_more_partitions(spark):
    rows = spark.range(1000, numPartitions=2)
    assert max(len(p) for p in spread_by_rows(rows, 1000, 100).rdd.glom().collect()) <= 150
    assert spread_by_rows(rows, 1000, 500).rdd.getNumPartitions() == 2
