"""How rows travel to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send rows to Python ``rows`` at a time from now on in this session, unless it sends fewer already.

    A batch of whole texts is held several times over, by the JVM and by
    Python, for each task; Spark's own batches suit short rows.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= rows:
        spark.conf.set(name, str(rows))
