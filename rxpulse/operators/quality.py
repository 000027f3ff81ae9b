"""Data-quality checks, lake validation and collection reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import dates, paths
from rxpulse.functions.numeric import pct
from rxpulse.operators.loading import spread_files
from rxpulse.sources import lake


# --- declared-key checks -----------------------------------------------------

def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def duplicate_keys(posts: DataFrame, enrichment: DataFrame, detections: DataFrame) -> DataFrame:
    """Repeated values of the columns declared unique; empty when the check passes."""
    return (repeated_values(posts, "channel_posts", "id")
            .unionByName(repeated_values(posts, "channel_posts", "message_id"))
            .unionByName(repeated_values(enrichment, "message_enrichment", "raw_message_id"))
            .unionByName(repeated_values(detections, "image_detections", "message_id")))


def null_counts(posts: DataFrame) -> DataFrame:
    """NULL counts of the not-null columns, one scan, with a pass flag each.

    ``fct_messages.channel_id`` is NULL exactly when ``channel_name`` is, so
    it is counted from the same scan without building the fact table.
    """
    checks = [("channel_posts", "id", "id"), ("channel_posts", "message_id", "message_id"),
              ("channel_posts", "channel_name", "channel_name"),
              ("fct_messages", "channel_id", "channel_name")]
    agg = posts.agg(*[F.count_if(F.col(source).isNull()).alias(f"_{i}") for i, (_, _, source) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col(f"_{i}").cast("long").alias("null_count"))
        for i, (table, column, _) in enumerate(checks)])
    return agg.select(F.inline(rows)).withColumn("passed", F.col("null_count") == 0)


def messages_without_channel(staged: DataFrame) -> DataFrame:
    """Staged messages with NULL ``channel_name``; the check passes when empty."""
    return (staged.where(F.col("channel_name").isNull())
            .select("message_id", "telegram_message_id", "chat_title", "message_date"))


def missing_parents(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                    relation: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with their row counts.

    Children are aggregated per value before the anti-join, so repeated
    values shuffle once per task and value.
    """
    values = (child.where(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("child_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias("child_value"))
    return (values.join(parents, "child_value", "left_anti")
            .select(F.lit(relation).alias("relation"), "child_value", "child_rows"))


def orphan_references(posts: DataFrame, enrichment: DataFrame, detections: DataFrame) -> DataFrame:
    """Enrichment rows pointing at no loaded id, detections at no source id."""
    return (missing_parents(enrichment, "raw_message_id", posts, "id", "enrichment")
            .unionByName(missing_parents(detections, "message_id", posts, "message_id", "detection")))


def model_row_counts(staged: DataFrame, channels: DataFrame, calendar: DataFrame,
                     facts: DataFrame) -> DataFrame:
    """Row counts of the staging view, both dimensions and the fact table."""
    def one(name, df):
        return df.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("count"))
    return (one("stg_telegram_messages", staged).unionByName(one("dim_channels", channels))
            .unionByName(one("dim_dates", calendar)).unionByName(one("fct_messages", facts)))


def field_completeness(staged: DataFrame) -> DataFrame:
    """Counts and shares of messages having text, channel, date and sender.

    One aggregate pass; percentages round half to even.
    """
    agg = staged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.length("message_text") > 0).alias("text"),
        F.count_if(F.col("channel_name").isNotNull()).alias("channel"),
        F.count_if(F.col("message_date").isNotNull()).alias("date"),
        F.count_if(F.col("sender_username").isNotNull() | F.col("sender_id").isNotNull()).alias("sender"))
    metrics = [("Total Messages", "total"), ("Messages with Text", "text"),
               ("Messages with Channel Name", "channel"), ("Messages with Date", "date"),
               ("Messages with Sender Info", "sender")]
    rows = F.array(*[F.struct(F.lit(label).alias("metric"), F.col(col).alias("value"))
                     for label, col in metrics])
    return (agg.select(F.inline(rows), F.col("total").alias("_total"))
            .select("metric", "value",
                    pct(F.col("value"), F.col("_total"), half_even=True).alias("completeness_percentage")))


# --- freshness of derived tables ---------------------------------------------

def messages_pending_enrichment(posts: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Messages never enriched ('new') or loaded after all their enrichment ('stale')."""
    latest = (enrichment.where(F.col("raw_message_id").isNotNull())
              .groupBy(F.col("raw_message_id").alias("id"))
              .agg(F.max("processed_at").alias("_last"), F.count(F.lit(1)).alias("_rows")))
    joined = posts.select("id", "message_id", "message_date", "created_at").join(latest, "id", "left")
    reason = (F.when(F.col("_rows").isNull(), F.lit("new"))
              .when(F.col("_last").isNull() | (F.col("_last") < F.col("created_at")), F.lit("stale")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "message_id", "message_date", "reason"))


# --- lake validation and inventory -------------------------------------------

def lake_validation(files: DataFrame, day: date | str | None = None) -> DataFrame:
    """Per '.json' file: valid array?, elements, media with path, missing keys."""
    rows = files.where(lake.is_json_name(F.col("file_path"))).select("file_path", "content")
    if day is not None:
        rows = rows.where(paths.grandparent_folder(F.col("file_path")) == F.lit(str(day)))
    rows = spread_files(rows)
    lake.allow_repeated_keys(files.sparkSession)
    items = lake.array_items(F.col("content"))
    required = ["message_id", "message_text", "message_date", "channel_name"]

    def per_item(fn):
        return F.aggregate(F.transform(items, fn), F.lit(0).cast("long"),
                           lambda acc, x: acc + x.cast("long"))

    def media_ok(o):
        return lake.is_object(o) & lake.is_truthy(lake.field(o, "has_media")) & \
            lake.is_truthy(lake.field(o, "media_path"))

    def lacks(o):
        present = F.lit(True)
        for k in required:
            present = present & lake.has_key(o, k)
        return ~(lake.is_object(o) & present)

    return rows.select(
        "file_path",
        items.isNotNull().alias("is_valid"),
        F.coalesce(F.when(items.isNotNull(), F.size(items)).cast("long"), F.lit(0).cast("long")).alias("messages"),
        F.coalesce(per_item(media_ok), F.lit(0).cast("long")).alias("with_media_path"),
        F.coalesce(per_item(lacks), F.lit(0).cast("long")).alias("missing_keys"))


def lake_inventory(message_files: DataFrame, image_files: DataFrame,
                   day: date | str | None = None) -> DataFrame:
    """Per channel folder: JSON files, messages, MiB, image files, MiB, errors; plus totals."""
    def narrow(df, path_col):
        if day is None:
            return df
        return df.where(paths.grandparent_folder(F.col(path_col)) == F.lit(str(day)))

    msg = narrow(message_files, "file_path").where(lake.is_json_name(F.col("file_path")))
    lake.allow_repeated_keys(message_files.sparkSession)
    msg_agg = msg.groupBy(paths.parent_folder(F.col("file_path")).alias("channel")).agg(
        F.count(F.lit(1)).alias("json_files"),
        F.coalesce(F.sum(F.coalesce(lake.element_count(F.col("content")), F.lit(0))), F.lit(0))
        .cast("long").alias("messages"),
        F.sum("size_bytes").alias("_msg_bytes"),
        F.count_if(~lake.is_json(F.col("content"))).alias("errors"))
    img = narrow(image_files, "path").where(paths.has_extension(F.col("path"), ["jpg", "png", "jpeg"]))
    img_agg = img.groupBy(paths.parent_folder(F.col("path")).alias("channel")).agg(
        F.count(F.lit(1)).alias("image_files"), F.sum("size_bytes").alias("_img_bytes"))
    mib = F.lit(1048576.0)
    rows = msg_agg.join(img_agg, "channel", "full_outer").select(
        "channel",
        F.coalesce("json_files", F.lit(0)).cast("long").alias("json_files"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        (F.coalesce("_msg_bytes", F.lit(0)) / mib).alias("message_mib"),
        F.coalesce("image_files", F.lit(0)).cast("long").alias("image_files"),
        (F.coalesce("_img_bytes", F.lit(0)) / mib).alias("image_mib"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"))
    totals = rows.agg(
        F.lit(None).cast("string").alias("channel"),
        F.coalesce(F.sum("json_files"), F.lit(0)).cast("long").alias("json_files"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.sum("message_mib"), F.lit(0.0)).alias("message_mib"),
        F.coalesce(F.sum("image_files"), F.lit(0)).cast("long").alias("image_files"),
        F.coalesce(F.sum("image_mib"), F.lit(0.0)).alias("image_mib"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("long").alias("errors"))
    return rows.unionByName(totals)


# --- collection attempts -----------------------------------------------------

def ingest_status(attempts: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per collection attempt: channel, messages collected that day, status, duration.

    Messages are counted per (channel, scrape day) first, so the join to the
    attempts is on a small aggregate.
    """
    collected = (prepared.where(F.col("scraped_at").isNotNull() & F.col("channel_name").isNotNull())
                 .groupBy("channel_name", F.to_date("scraped_at").alias("_day"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    a = attempts.select("channel_url", "start_time", "end_time", "error",
                        paths.channel_from_url(F.col("channel_url")).alias("channel_name"),
                        F.to_date("start_time").alias("_day"))
    joined = a.join(collected, ["channel_name", "_day"], "left")
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = (F.when(F.col("error").isNotNull(), F.lit("error"))
              .when(count > 0, F.lit("success")).otherwise(F.lit("no_messages")))
    return joined.select("channel_url", "channel_name", "start_time", count.alias("message_count"),
                         status.alias("status"), "error",
                         dates.seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_s"))


def ingest_summary(status: DataFrame) -> DataFrame:
    """Successful and total attempts, messages and time spent by successes."""
    ok = F.col("status") == "success"
    return status.agg(
        F.count_if(ok).alias("successful_channels"),
        F.count(F.lit(1)).alias("total_channels"),
        F.coalesce(F.sum(F.when(ok, F.col("message_count"))), F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce(F.sum(F.when(ok, F.col("duration_s"))), F.lit(0.0)).alias("total_duration_s"))


def lake_message_edits(prepared: DataFrame) -> DataFrame:
    """Message ids collected with two or more distinct texts, across files."""
    rows = prepared.where(F.col("message_id").isNotNull())
    order = F.struct("file_path", "position")
    return (rows.groupBy("message_id").agg(
        F.count_distinct("message_text").alias("versions"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
        F.min_by("channel_name", order).alias("channel_name"))
        .where(F.col("versions") >= 2))


def check_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL count and pass flag for each of ``columns``, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(c).cast("long").alias("null_count")) for c in columns])
    return agg.select(F.inline(rows)).withColumn("passed", F.col("null_count") == 0)
