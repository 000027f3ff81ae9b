"""Long-term care of the stored data: archiving the message lake and erasing people from all tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.operators import erasure, history, loading
from rxpulse.session import scratch_path
from rxpulse.sources.tables import (DETECTIONS, ENRICHMENT, EXPORTED_POSTS, FORWARDED_POSTS, IMAGE_FILES, LAKE_FILES, POSTS,
                                    complete_versions, read_table, stored, write_table, write_version)


def archive_files(files: DataFrame, out: str) -> DataFrame:
    """Add the messages of new lake files to the archive below ``out``; returns every version of every message.

    Each run reads only files that no run before it has archived, so files may
    leave the lake afterwards.  The list of its files is written last: a run
    that was cut short has none, and the next one replaces its copies.
    """
    spark = files.sparkSession
    runs = complete_versions(spark, f"{out}/files", "version")
    if runs:
        done = spark.read.parquet(*[f"{out}/files/version={n}" for n in runs])
        files = files.join(done, ["file_path", "modified_at"], "left_anti")
    number = max(runs, default=0) + 1
    copies = history.message_copies(loading.lake_messages(files))
    copies.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/copies/version={number}")
    files.select("file_path", "modified_at").write.mode("overwrite").parquet(f"{out}/files/version={number}")
    archived = spark.read.schema(copies.schema).parquet(*[f"{out}/copies/version={n}" for n in [*runs, number]])
    return write_version(history.message_versions(archived), f"{out}/archive")


def lake_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every message in the lake, archived below ``out``."""
    return archive_files(read_table(spark, root, LAKE_FILES), out or scratch_path(spark, "archive"))


def restored_messages(spark: SparkSession, out: str, moment: datetime) -> DataFrame:
    """The messages as they stood at ``moment``, from the archive below ``out``."""
    versions = complete_versions(spark, f"{out}/archive", "version")
    if not versions:
        raise ValueError(f"there is no archive in {out}")
    return history.messages_at(spark.read.parquet(f"{out}/archive/version={versions[-1]}"), moment)


def sender_erasure(spark: SparkSession, root: str, people: DataFrame, out: str | None = None) -> DataFrame:
    """Write all tables below ``out`` without the ``sender_id`` values of ``people``; returns what changed per table.

    The tables in ``root`` stay as they are; whoever runs this puts the new ones
    in their place.
    """
    out = out or scratch_path(spark, "erasure")
    before = {name: read_table(spark, root, name) for name in (
        POSTS, EXPORTED_POSTS, FORWARDED_POSTS, LAKE_FILES, ENRICHMENT, DETECTIONS, IMAGE_FILES)}
    listed = stored(people.where("sender_id is not null").select(F.col("sender_id").cast("bigint")).distinct(), "people")
    files = loading.spread_files(before[LAKE_FILES])
    marks = stored(erasure.lake_marks(files), "lake-marks")
    erased = stored(erasure.erased_messages(listed, before[POSTS], before[EXPORTED_POSTS], marks), "erased")
    rows = before[POSTS].join(erased, "message_id", "left_semi").select(F.col("id").alias("raw_message_id"))
    detections = before[DETECTIONS].join(erased, "message_id", "left_anti").select(before[DETECTIONS].columns)
    kept = {
        POSTS: erasure.kept_posts(before[POSTS], erased, listed),
        EXPORTED_POSTS: erasure.kept_exports(before[EXPORTED_POSTS], erased, listed),
        FORWARDED_POSTS: erasure.kept_forwards(before[FORWARDED_POSTS], erased, listed),
        LAKE_FILES: erasure.kept_files(files, marks, erased, listed),
        ENRICHMENT: before[ENRICHMENT].join(rows, "raw_message_id", "left_anti").select(
            *before[ENRICHMENT].columns, F.lit(False).alias("changed")),
        DETECTIONS: erasure.kept_images(detections, "image_path", erased),
        IMAGE_FILES: erasure.kept_images(before[IMAGE_FILES], "path", erased),
    }
    report = []
    for name, table in kept.items():
        written = spark.read.parquet(write_table(table.drop("changed"), out, name))
        report.append((name, before[name].count() - written.count(), table.where("changed").count()))
    return spark.createDataFrame(report, "table_name string, removed long, changed long")
