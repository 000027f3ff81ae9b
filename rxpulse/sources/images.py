"""The image lake: photo files under ``<date>/<channel>/<message id>.<ext>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.sources.tables import any_match


def read_image_dir(spark: SparkSession, root: str, day: str | None = None,
                   channel: str | None = None) -> DataFrame:
    """Image files as ``path, modified_at, size_bytes, content``.

    The date and channel narrow the listed folders, so only those files are
    listed and read; extensions are filtered later, case-insensitively.
    Without a matching file there are no rows.  Spark skips empty files.
    """
    pattern = f"{root.rstrip('/')}/{day or '*'}/{channel or '*'}/*"
    if not any_match(spark, pattern):
        return spark.createDataFrame([], "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    raw = spark.read.format("binaryFile").option("ignoreMissingFiles", True).load(pattern)
    return raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.col("length").alias("size_bytes"), "content")
