"""Whole jobs: lake load, text enrichment, image detection, warehouse build,
the daily run report and the lake export.

Jobs write their tables below an output folder and return DataFrames read
back from what they wrote.  Intermediate results used more than once are
checkpointed to the shared folder, which also cuts lineage so a lost
executor only recomputes the current stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.functions import dates
from rxpulse.operators import enrichment, export, loading, models, quality, vision
from rxpulse.operators.keys import assign_sequential_ids, max_value
from rxpulse.session import shared_dir
from rxpulse.sources import export as lake_export
from rxpulse.sources import tables
from rxpulse.sources.tables import path_exists

DETECTION_COLUMNS = ["id", "message_id", "image_path", "detection_results", "processed_at"]


def _stamp(run_ts: datetime) -> str:
    return run_ts.strftime("%Y%m%d_%H%M%S")


# --- lake load -----------------------------------------------------------------

@dataclass
class LoadResult:
    table: DataFrame
    appended: DataFrame
    rejects: DataFrame
    report: DataFrame
    scraped: int


def load_lake(spark: SparkSession, files: DataFrame, existing: DataFrame, append_path: str,
              work_root: str, run_ts: datetime, keys: Sequence[str] = ("message_id",)) -> LoadResult:
    """Load lake files into the table whose rows are ``existing``.

    New rows are appended to ``append_path`` (which may be the table's own
    folder: the new rows are checkpointed before the write, and ``existing``
    keeps the file list it was created with).  Rejected elements go to
    ``<work_root>/quarantine/<run>`` with their reasons and the per-file
    report to ``<work_root>/load_report/<run>``.  Loading the same lake
    again appends nothing.
    """
    shared_dir(spark)
    stamp = _stamp(run_ts)
    prepared = loading.lake_messages(files).checkpoint(eager=True)
    rejects = loading.rejected_rows(prepared)
    rejects.write.mode("overwrite").parquet(f"{work_root}/quarantine/{stamp}")
    new_rows = loading.insert_new_messages(existing, prepared, run_ts, keys)
    # Sorted by key inside each file, so row-group statistics let the next
    # load's key-range probe skip most of the stored table.
    new_rows.select(*loading.LOADED_COLUMNS).sortWithinPartitions(*keys).write.mode("append").parquet(append_path)
    report = loading.load_report(files, prepared, new_rows)
    report.write.mode("overwrite").parquet(f"{work_root}/load_report/{stamp}")
    scraped = prepared.where(~F.array_contains("reasons", "not_an_object")).count()
    appended = new_rows.select(*loading.LOADED_COLUMNS)
    table = existing.select(*loading.LOADED_COLUMNS).unionByName(appended)
    return LoadResult(table, appended, spark.read.parquet(f"{work_root}/quarantine/{stamp}"),
                      spark.read.parquet(f"{work_root}/load_report/{stamp}"), scraped)


# --- text enrichment -------------------------------------------------------------

def enrich_and_upsert(posts: DataFrame, stored: DataFrame, run_ts: datetime,
                      limit: int | None = 1000) -> tuple[DataFrame, int]:
    """Tag the newest ``limit`` messages and upsert by ``raw_message_id``.

    Existing rows of a tagged message take the new values (NULLs included)
    and ``processed_at = run_ts`` but keep their ids; untagged-before
    messages get new rows numbered after the largest stored id.
    Returns the new table and the number of messages tagged.
    """
    tags = enrichment.enrich_messages(posts, limit).checkpoint(eager=True)
    tagged = tags.count()
    replace = ["medical_entities", "sentiment_score", "urgency_level"]
    updated, new_keys = loading.upsert_by_key(stored.select(*models.ENRICHED_COLUMNS), tags,
                                              "raw_message_id", replace, run_ts)
    numbered = assign_sequential_ids(new_keys, ["raw_message_id"], max_value(stored, "id"))
    fresh = numbered.select("id", "raw_message_id", *replace,
                            dates.ntz_literal(run_ts).alias("processed_at"))
    return updated.unionByName(fresh), tagged


# --- image detection ---------------------------------------------------------------

@dataclass
class DetectionResult:
    table: DataFrame
    skipped: DataFrame
    errors: DataFrame
    processed: int


def detect_and_upsert(spark: SparkSession, images: DataFrame, stored: DataFrame,
                      detector_factory: Callable, run_ts: datetime, work_root: str,
                      threshold: float = 0.5) -> DetectionResult:
    """Run the detector over image files and upsert results by ``message_id``.

    Files with an image extension whose stem is not all digits are listed
    as skipped.  Per image, boxes above ``threshold`` are kept; a failing
    image gives an empty list and an error row.  The run's results, medical
    analysis included, are saved as JSON under ``<work_root>/detections/<run stamp>``.  Within the run the
    largest path of a message wins; matched rows keep id and image path.
    """
    shared_dir(spark)
    stamp = _stamp(run_ts)
    skipped = vision.image_message_ids(images.select("path")).where("skipped").select("path", "stem")
    skipped.write.mode("overwrite").parquet(f"{work_root}/skipped_images/{stamp}")
    todo = images.where(vision.is_image(F.col("path"))).select(
        "path", vision.message_id(F.col("path")).alias("message_id"), "content").where("message_id IS NOT NULL")
    found = vision.detect_in_distinct(todo, detector_factory, threshold).checkpoint(eager=True)
    save_run(vision.medical_analysis(found, run_ts), work_root, run_ts)
    errors = found.where(F.col("error").isNotNull()).select("path", "message_id", "error")
    batch = (found.groupBy("message_id")
             .agg(F.max_by(F.struct("path", "detection_results"), F.col("path")).alias("b"))
             .select("message_id", F.col("b.path").alias("image_path"),
                     F.col("b.detection_results").alias("detection_results")))
    updated, new_keys = loading.upsert_by_key(stored.select(*DETECTION_COLUMNS), batch, "message_id",
                                              ["detection_results"], run_ts, keep=["image_path"])
    numbered = assign_sequential_ids(new_keys, ["message_id"], max_value(stored, "id"))
    fresh = numbered.select("id", "message_id", "image_path", "detection_results",
                            dates.ntz_literal(run_ts).alias("processed_at"))
    return DetectionResult(updated.unionByName(fresh), skipped, errors, found.count())


def save_run(analysed: DataFrame, work_root: str, run_ts: datetime) -> None:
    """Save one run's image results as JSON, NULLs included."""
    analysed.write.mode("overwrite").option("ignoreNullFields", False).json(f"{work_root}/detections/{_stamp(run_ts)}")


def analyse_images(images: DataFrame, detector_factory: Callable, run_ts: datetime, work_root: str,
                   threshold: float = 0.5) -> DataFrame:
    """Detect objects in every image file, whatever its name, and save the results with their medical analysis."""
    shared_dir(images.sparkSession)
    todo = images.where(vision.is_image(F.col("path"))).select("path", "content")
    found = vision.detect_in_distinct(todo, detector_factory, threshold).checkpoint(eager=True)
    analysed = vision.medical_analysis(found, run_ts)
    save_run(analysed, work_root, run_ts)
    return analysed


# --- later edits --------------------------------------------------------------------

def merge_edits(spark: SparkSession, files: DataFrame, posts: DataFrame, root: str) -> DataFrame:
    """Bring the loaded messages up to date with edits in the lake; returns the written table.

    Every run that finds edits writes the whole table as a new version below
    ``<root>/channel_posts``, and the rows it replaced below ``<root>/history``.
    The next run starts from the last complete version.  A run that was cut
    short left none and is simply repeated.
    """
    def table(version):
        return f"{root}/channel_posts/version={version}"

    version = 0
    while path_exists(spark, f"{table(version + 1)}/_SUCCESS"):
        version += 1
    current = spark.read.parquet(table(version)) if version else posts
    current = current.select(*loading.LOADED_COLUMNS)
    edits = tables.stored(loading.latest_versions(loading.lake_messages(files)), "lake-versions")
    replaced = loading.outdated_messages(current, edits)
    if version and replaced.isEmpty():
        return current
    replaced.write.mode("overwrite").parquet(f"{root}/history/version={version + 1}")
    loading.apply_edits(current, edits).write.mode("overwrite").parquet(table(version + 1))
    return spark.read.parquet(table(version + 1))


# --- warehouse ------------------------------------------------------------------------

CHANNEL_COLUMNS = ["channel_id", "channel_name", "chat_id", "chat_title", "created_at", "updated_at"]
DATE_COLUMNS = ["date_id", "year", "month", "day", "day_of_week", "day_of_year", "month_name", "day_name",
                "is_weekend", "season"]

WAREHOUSE_MODELS = ["stg_telegram_messages", "dim_channels", "dim_dates", "fct_messages",
                    "fct_medical_insights"]


def _publish_new(spark: SparkSession, path: str, key: str, build: Callable) -> DataFrame:
    """Append to the table at ``path`` the rows of ``build(present rows or None)`` whose ``key`` it lacks."""
    present = spark.read.parquet(path) if path_exists(spark, path) else None
    rows = build(present)
    if present is not None:
        rows = rows.join(present.select(key), key, "left_anti").select(*present.columns)
    rows.checkpoint(eager=True).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish_channels(spark: SparkSession, staged: DataFrame, root: str, run_ts: datetime) -> DataFrame:
    """The written channel dimension; channels that it holds already keep their rows and numbers."""
    return _publish_new(spark, f"{root}/dim_channels", "channel_name",
                        lambda present: models.channel_dimension(staged, run_ts, present).select(*CHANNEL_COLUMNS))


def publish_dates(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """The written calendar dimension."""
    return _publish_new(spark, f"{root}/dim_dates", "date_id",
                        lambda present: models.date_dimension(staged, present).select(*DATE_COLUMNS))


def publish_facts(spark: SparkSession, staged: DataFrame, channels: DataFrame, root: str) -> DataFrame:
    """The written message facts."""
    return _publish_new(spark, f"{root}/fct_messages", "message_id",
                        lambda present: models.message_facts(staged, channels).select(*models.FACT_COLUMNS))


def publish_insights(spark: SparkSession, posts: DataFrame, enrichment_rows: DataFrame, root: str) -> DataFrame:
    """The written insight mart, built anew."""
    path = f"{root}/fct_medical_insights"
    models.medical_insights(posts, enrichment_rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_warehouse(spark: SparkSession, posts: DataFrame, enrichment_rows: DataFrame,
                    root: str, run_ts: datetime) -> DataFrame:
    """Build staging, both dimensions, facts and insights under ``root``.

    Dimensions and facts append only keys they lack (a rerun adds nothing);
    insights are rebuilt whole.  Staging is published as a temporary view.
    Returns ``model, row_count`` after the build.
    """
    shared_dir(spark)
    staged = models.staged_messages(posts)
    staged.createOrReplaceTempView("stg_telegram_messages")
    channels = publish_channels(spark, staged, root, run_ts)
    built = [staged, channels, publish_dates(spark, staged, root), publish_facts(spark, staged, channels, root),
             publish_insights(spark, posts, enrichment_rows, root)]
    out = None
    for name, df in zip(WAREHOUSE_MODELS, built):
        one = df.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


# --- daily run ------------------------------------------------------------------------------

def daily_run(spark: SparkSession, files: DataFrame, posts: DataFrame, stored_enrichment: DataFrame,
              images: DataFrame, stored_detections: DataFrame, detector_factory: Callable,
              root: str, run_ts: datetime, enrich_limit: int | None = 1000) -> DataFrame:
    """Load, enrich, detect, build and check in that order; one report row.

    The tables are those that the last run left; this one writes the next
    version of enrichment and detections below ``root``.  Failing checks are reported in ``checks_passed``; a failing step raises.
    """
    loaded = load_lake(spark, files, posts, f"{root}/channel_posts_appended", root, run_ts)
    table = loaded.table
    enriched, tagged = enrich_and_upsert(table, stored_enrichment, run_ts, enrich_limit)
    enriched = tables.write_version(enriched, f"{root}/message_enrichment")
    detected = detect_and_upsert(spark, images, stored_detections, detector_factory, run_ts, root)
    tables.write_version(detected.table, f"{root}/image_detections")
    build_warehouse(spark, table, enriched, f"{root}/warehouse", run_ts).collect()
    staged = models.staged_messages(table)
    dupes = (quality.repeated_values(table, "channel_posts", "id")
             .unionByName(quality.repeated_values(table, "channel_posts", "message_id")))
    nulls = quality.null_counts(table).where(~F.col("passed"))
    orphans = quality.messages_without_channel(staged)
    failures = dupes.limit(1).count() + nulls.limit(1).count() + orphans.limit(1).count()
    image_files = vision.image_message_ids(images.select("path")).where(~F.col("skipped")).count()
    row = [(loaded.scraped, loaded.appended.count(), tagged, image_files, failures == 0)]
    return spark.createDataFrame(row, "messages_scraped long, messages_loaded long, messages_enriched long, "
                                      "images_processed long, checks_passed boolean")


# --- export -------------------------------------------------------------------------------------

def export_posts(exported: DataFrame, lake_root: str, run_ts: datetime, limit: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Newest ``limit`` posts per channel, flattened and written to the lake.

    Returns the flattened messages and the written files.
    """
    newest = export.latest_posts_per_channel(exported, limit)
    messages = export.normalize_posts(newest, run_ts)
    written = lake_export.write_message_lake(messages, lake_root, run_ts.strftime("%Y-%m-%d"))
    return messages, written
