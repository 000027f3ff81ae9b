"""Job entry points over a folder of tables.

Each function reads its inputs from the folder ``root``, runs the job with
its outputs in a fresh folder below the shared checkpoint folder (or
``out`` when given) and returns the job's resulting table.  Jobs that need
an object detector take a ``detector_factory``.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxpulse.functions import dates
from rxpulse.operators import export, loading, models, sharing, volume_alerts
from rxpulse.operators.loading import LOADED_SCHEMA
from rxpulse.operators.vision import BOX_TYPE
from rxpulse.plans import jobs, replay
from rxpulse.plans.reporting import DEFAULT_RUN_TS
from rxpulse.session import scratch_path
from rxpulse.sources import jdbc
from rxpulse.sources.images import read_image_dir
from rxpulse.sources.lake import in_folders, read_lake_dir
from rxpulse.sources.tables import (DETECTIONS, ENRICHMENT, EXPORTED_POSTS, IMAGE_FILES, LAKE_FILES, POSTS,
                                    materialize, newest_version, path_exists, read_table, table_path)


ENRICHMENT_SCHEMA = ("id long, raw_message_id long, medical_entities array<string>, sentiment_score double, "
                     "urgency_level string, processed_at timestamp_ntz")
DETECTION_SCHEMA = f"id long, message_id long, image_path string, detection_results {BOX_TYPE}, processed_at timestamp_ntz"


def _table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A stored table; an empty one where ``root`` has none yet."""
    if not path_exists(spark, table_path(root, name)):
        return spark.createDataFrame([], schema)
    return read_table(spark, root, name).select(*(c.split(" ")[0] for c in schema.split(", ")))


def _loaded(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The loaded messages of ``root`` and those that earlier runs appended below ``out``."""
    posts = _table(spark, root, POSTS, LOADED_SCHEMA)
    appended = f"{out}/channel_posts_appended"
    if not path_exists(spark, appended):
        return posts
    return posts.unionByName(spark.read.schema(posts.schema).parquet(appended))


def _enrichment(spark: SparkSession, root: str, out: str) -> DataFrame:
    return newest_version(spark, f"{out}/message_enrichment", _table(spark, root, ENRICHMENT, ENRICHMENT_SCHEMA))


def _detections(spark: SparkSession, root: str, out: str) -> DataFrame:
    return newest_version(spark, f"{out}/image_detections", _table(spark, root, DETECTIONS, DETECTION_SCHEMA))


def _messages(spark: SparkSession, root: str, lake: str | None, day: str | None = None, channel: str | None = None) -> DataFrame:
    """The message files in folder ``lake``, else those of the table in ``root``; of one date or channel if given."""
    return in_folders(read_lake_dir(spark, lake) if lake else read_table(spark, root, LAKE_FILES), day, channel)


def _images(spark: SparkSession, root: str, images: str | None, day: str | None = None, channel: str | None = None) -> DataFrame:
    """The image files in folder ``images``, else those of the table in ``root``; of one date or channel if given."""
    if images:
        return read_image_dir(spark, images, day, channel)
    return in_folders(read_table(spark, root, IMAGE_FILES), day, channel, "path")


def lake_batch_load(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None,
                    lake: str | None = None, day: str | None = None, channel: str | None = None) -> DataFrame:
    """Loaded table after loading every lake file, keyed on ``message_id``.

    ``lake`` names a folder of message files to load in place of the table
    ``lake_files``; ``day`` and ``channel`` narrow either to one date or channel.
    """
    out = out or scratch_path(spark, "lake-load")
    result = jobs.load_lake(spark, _messages(spark, root, lake, day, channel), _loaded(spark, root, out),
                            f"{out}/channel_posts_appended", out, run_ts)
    return result.table


def insert_new_messages_by_channel(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                                   out: str | None = None) -> DataFrame:
    """Loaded table after a lake load keyed on ``(channel_name, message_id)``."""
    out = out or scratch_path(spark, "lake-load-by-channel")
    result = jobs.load_lake(spark, read_table(spark, root, LAKE_FILES), _loaded(spark, root, out),
                            f"{out}/channel_posts_appended", out, run_ts,
                            keys=("channel_name", "message_id"))
    return result.table


def text_enrichment_job(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                        limit: int | None = 1000, out: str | None = None) -> DataFrame:
    """Enrichment table after tagging the newest ``limit`` messages and upserting."""
    out = out or scratch_path(spark, "text-enrichment")
    table, _ = jobs.enrich_and_upsert(read_table(spark, root, POSTS), read_table(spark, root, ENRICHMENT),
                                      run_ts, limit)
    table.write.mode("overwrite").parquet(f"{out}/message_enrichment")
    return spark.read.parquet(f"{out}/message_enrichment")


def image_detection_job(spark: SparkSession, root: str, detector_factory: Callable,
                        run_ts: datetime = DEFAULT_RUN_TS, threshold: float = 0.5, out: str | None = None,
                        images: str | None = None, day: str | None = None, channel: str | None = None) -> DataFrame:
    """Detection table after running ``detector_factory``'s detector over the image lake.

    ``images`` names a folder of image files to use in place of the table
    ``image_files``; ``day`` and ``channel`` narrow either to one date or channel.
    """
    out = out or scratch_path(spark, "image-detection")
    result = jobs.detect_and_upsert(spark, _images(spark, root, images, day, channel),
                                    _table(spark, root, DETECTIONS, DETECTION_SCHEMA), detector_factory, run_ts, out,
                                    threshold)
    result.table.write.mode("overwrite").parquet(f"{out}/image_detections")
    return spark.read.parquet(f"{out}/image_detections")


def image_medical_run(spark: SparkSession, root: str, detector_factory: Callable,
                      run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """Objects and medical relevance of every image in the lake, saved as one run's results."""
    return jobs.analyse_images(read_table(spark, root, IMAGE_FILES), detector_factory, run_ts,
                               out or scratch_path(spark, "image-run"))


def message_edit_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loaded messages with the edits that were collected later; replaced versions go to a history table."""
    return jobs.merge_edits(spark, read_table(spark, root, LAKE_FILES), read_table(spark, root, POSTS),
                            out or scratch_path(spark, "message-edits"))


def lake_row_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lake messages that cannot be stored, with every reason, as written to the quarantine."""
    rejects = loading.rejected_rows(loading.lake_messages(read_table(spark, root, LAKE_FILES)))
    return materialize(rejects, "quarantine", "table", out or scratch_path(spark, "rejects"))


def posting_volume_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Written alerts for days on which a channel posted far more or far less than usual."""
    alerts = volume_alerts.posting_volume_alerts(read_table(spark, root, POSTS))
    return materialize(alerts, "posting_volume_alerts", "table", out or scratch_path(spark, "volume-alerts"))


def pseudonymised_export(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Written copy of the messages without sender identities, handles and phone numbers.

    Copies made with the same ``secret`` have the same sender keys.  Without
    one, each copy gets keys of its own, which nobody can recompute.
    """
    shared = sharing.pseudonymised(read_table(spark, root, POSTS), secret or secrets.token_hex(32))
    return materialize(shared, "shared_messages", "table", out or scratch_path(spark, "shared-messages"))


def channel_dimension(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """The channel dimension, written below ``out``; channels already there keep their rows."""
    return jobs.publish_channels(spark, models.staged_messages(read_table(spark, root, POSTS)),
                                 out or scratch_path(spark, "warehouse"), run_ts)


def date_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The calendar dimension, written below ``out``."""
    return jobs.publish_dates(spark, models.staged_messages(read_table(spark, root, POSTS)),
                              out or scratch_path(spark, "warehouse"))


def message_facts(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """The message facts and the channels they refer to, written below ``out``."""
    out = out or scratch_path(spark, "warehouse")
    staged = models.staged_messages(read_table(spark, root, POSTS))
    return jobs.publish_facts(spark, staged, jobs.publish_channels(spark, staged, out, run_ts), out)


def medical_insights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The insight mart, written below ``out``."""
    return jobs.publish_insights(spark, read_table(spark, root, POSTS), read_table(spark, root, ENRICHMENT),
                                 out or scratch_path(spark, "warehouse"))


def warehouse_build(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                    out: str | None = None) -> DataFrame:
    """Model row counts after building the warehouse from the loaded tables."""
    out = out or scratch_path(spark, "warehouse")
    return jobs.build_warehouse(spark, read_table(spark, root, POSTS), read_table(spark, root, ENRICHMENT),
                                out, run_ts)


def daily_run_report(spark: SparkSession, root: str, detector_factory: Callable, run_ts: datetime = DEFAULT_RUN_TS,
                     out: str | None = None, lake: str | None = None, images: str | None = None) -> DataFrame:
    """One report row after the whole daily job.

    Runs with the same ``out`` build on one another.  ``lake`` and ``images`` name
    folders of files to use in place of the tables.
    """
    out = out or scratch_path(spark, "daily-run")
    return jobs.daily_run(spark, _messages(spark, root, lake), _loaded(spark, root, out), _enrichment(spark, root, out),
                          _images(spark, root, images), _detections(spark, root, out), detector_factory, out, run_ts)


def daily_runs_replay(spark: SparkSession, root: str, detector_factory: Callable, out: str | None = None,
                      lake: str | None = None, images: str | None = None, day: str | None = None,
                      channel: str | None = None) -> DataFrame:
    """One row per date in the lake, as if the daily job had run on each; on one date or channel only if given."""
    out = out or scratch_path(spark, "replay")
    return replay.replay_days(_messages(spark, root, lake, day, channel), _images(spark, root, images, day, channel),
                              _loaded(spark, root, out), _enrichment(spark, root, out), _detections(spark, root, out),
                              detector_factory, out)


def post_collection_export(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS,
                           limit: int = 1000, out: str | None = None) -> DataFrame:
    """Flattened newest posts per channel, after writing them to a lake folder."""
    out = out or scratch_path(spark, "export")
    return jobs.export_posts(read_table(spark, root, EXPORTED_POSTS), f"{out}/lake", run_ts, limit)[0]


def latest_posts_per_channel(spark: SparkSession, root: str, limit: int = 1000,
                             channels: list[str] | None = None) -> DataFrame:
    """The newest ``limit`` exported posts of each channel link."""
    rows = export.latest_posts_per_channel(read_table(spark, root, EXPORTED_POSTS), limit, channels)
    return rows.select("channel_url", "id", "date", "text", "rank")


def warehouse_table_copy(spark: SparkSession, root: str, url: str | None = None,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Copy the loaded messages and the insight mart out to a JDBC warehouse
    and back, returning per table the rows sent, the rows read back and
    whether the round trip kept every row.

    Without ``url`` an in-process Derby database is used, which no other
    process can reach.
    """
    url = url or f"jdbc:derby:memory:{scratch_path(spark, 'jdbc').rsplit('/', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    posts = read_table(spark, root, POSTS)
    tables = {
        "RAW_TELEGRAM_MESSAGES": posts,
        "FCT_MEDICAL_INSIGHTS": models.medical_insights(posts, read_table(spark, root, ENRICHMENT)),
    }
    out = None
    for name, df in tables.items():
        sent = jdbc.to_relational(df)
        jdbc.write_jdbc(sent, url, name, mode="overwrite", properties=props)
        key = '"message_id"' if name.startswith("FCT") else '"id"'
        back = jdbc.read_jdbc(spark, url, name, props, partition_column=key)
        cols = [c for c in sent.columns]
        missing = sent.select(*cols).exceptAll(back.select(*cols)).count()
        row = spark.createDataFrame([(name.lower(), sent.count(), back.count(), missing == 0)],
                                    "table_name string, rows_sent long, rows_read long, round_trip_exact boolean")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("copied_at", dates.ntz_literal(run_ts))
