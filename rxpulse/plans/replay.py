"""The daily job for many dates at once, to fill a warehouse or catch up after missed days.

A run per date would start the same few jobs hundreds of times.  Here all dates
go through each step together, and every row carries its date.  The order of
dates decides what single runs in turn would decide: which copy of a message is
loaded, which ids it gets and which detection of an image stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import paths
from rxpulse.operators import enrichment, loading, vision
from rxpulse.operators.keys import assign_sequential_ids, max_value
from rxpulse.plans import jobs
from rxpulse.sources import tables


def load_days(files: DataFrame, posts: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load each date's files; returns the new messages and, per date, ``messages_scraped`` and ``messages_loaded``."""
    prepared = tables.stored(loading.lake_messages(files).withColumn("run_date", paths.folder_date(F.col("file_path"))), "lake-messages")
    tables.write_version(loading.rejected_rows(prepared), f"{root}/quarantine")
    order = ["run_date", "file_path", "position"]
    numbered = assign_sequential_ids(loading.new_messages(posts, prepared, order=order), order, max_value(posts, "id"))
    new = tables.stored(numbered.withColumn("created_at", F.col("run_date").cast("timestamp_ntz")), "new-messages")
    new.select(*loading.LOADED_COLUMNS).sortWithinPartitions("message_id").write.mode("append").parquet(f"{root}/channel_posts_appended")
    scraped = prepared.where(~F.array_contains("reasons", "not_an_object")).groupBy("run_date").agg(F.count("*").alias("messages_scraped"))
    return new, scraped.join(new.groupBy("run_date").agg(F.count("*").alias("messages_loaded")), "run_date", "left")


def enrich_loaded(new: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Tag the new messages, each on the date it was loaded; returns the written enrichment table."""
    values = ["medical_entities", "sentiment_score", "urgency_level", "processed_at"]
    tags = tables.stored(enrichment.message_text_tags(new).join(
        new.select(F.col("id").alias("raw_message_id"), F.col("created_at").alias("processed_at")), "raw_message_id"), "tags")
    return _upsert(stored, tags, "raw_message_id", values, [], f"{root}/message_enrichment")


def detect_days(images: DataFrame, stored: DataFrame, detector_factory: Callable, root: str, threshold: float = 0.5) -> None:
    """Detect objects in each date's images; the last date's result of a message stands, and its first image path."""
    path = F.col("path")
    todo = images.where(vision.is_image(path)).select(
        "path", vision.message_id(path).alias("message_id"), paths.folder_date(path).cast("timestamp_ntz").alias("processed_at"), "content")
    found = tables.stored(vision.detect_in_distinct(todo.where("message_id is not null"), detector_factory, threshold), "detected")
    tables.write_version(found.where("error is not null").select("path", "message_id", "error"), f"{root}/image_errors")
    runs = found.groupBy("message_id", "processed_at").agg(
        F.max("path").alias("path"), F.max_by("detection_results", "path").alias("detection_results"))
    last = tables.stored(runs.groupBy("message_id").agg(
        F.min_by("path", "processed_at").alias("image_path"), F.max_by("detection_results", "processed_at").alias("detection_results"),
        F.min("processed_at").alias("first_run"), F.max("processed_at").alias("processed_at")), "last-detections")
    _upsert(stored, last, "message_id", ["detection_results", "processed_at"], ["image_path", "first_run"], f"{root}/image_detections")


def _upsert(stored: DataFrame, batch: DataFrame, key: str, replace: list[str], keep: list[str], folder: str) -> DataFrame:
    """Write the next version of a table: matched rows take the batch's values, others are numbered by their first run."""
    updated, new = loading.upsert_by_key(stored, batch, key, replace, None, keep)
    first = "first_run" if "first_run" in keep else "processed_at"
    fresh = assign_sequential_ids(new, [first, key], max_value(stored, "id"))
    return tables.write_version(updated.unionByName(fresh.select(*stored.columns)), folder)


def replay_days(files: DataFrame, images: DataFrame, posts: DataFrame, stored_enrichment: DataFrame,
                stored_detections: DataFrame, detector_factory: Callable, root: str) -> DataFrame:
    """Load, enrich, detect and build the models for every date of the lake; one row per date.

    A file's date is the folder two levels above it; files elsewhere take no
    part.  Tables are written below ``root``, and a second replay from there
    loads nothing.  Damaged files and failing images do not stop it.
    """
    spark = files.sparkSession
    files = files.where(paths.folder_date(F.col("file_path")).isNotNull())
    images = images.where(paths.folder_date(F.col("path")).isNotNull())
    before = posts.count()
    new, loaded = load_days(files, posts, root)
    enriched = enrich_loaded(new, stored_enrichment, root)
    detect_days(images, stored_detections, detector_factory, root)
    now = new.agg(F.max("created_at")).first()[0]
    table = posts.unionByName(new.select(*posts.columns))
    jobs.build_warehouse(spark, table, enriched, f"{root}/warehouse", now or posts.agg(F.max("created_at")).first()[0]).collect()

    path = F.col("path")
    processed = F.count_if(vision.is_image(path) & vision.message_id(path).isNotNull())
    dates = (files.groupBy(paths.folder_date(F.col("file_path")).alias("run_date")).agg(F.count("*").alias("files"))
             .join(images.groupBy(paths.folder_date(path).alias("run_date")).agg(processed.alias("images_processed")), "run_date", "full_outer")
             .join(loaded, "run_date", "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "messages_scraped", "messages_loaded", "images_processed")]
    # One row per date: a window over all of them is small.
    total = F.lit(before) + F.sum("messages_loaded").over(Window.orderBy("run_date"))
    return dates.select("run_date", *counts).withColumn("total_messages", total.cast("long"))
