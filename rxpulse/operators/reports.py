"""Aggregate reports over loaded messages, enrichment and detections.

Every report is one declarative plan: a scan with pruned columns, a partial
(map-side) aggregate and a final aggregate on the group keys.  Group keys
such as a channel are few and skewed; partial aggregation collapses each
task's rows to one row per key before the shuffle, so a channel holding a
third of all messages costs no more than any other.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import dates, text
from rxpulse.functions.numeric import pct

PERIODS = ("daily", "weekly", "monthly")


def _check_range(name: str, value: int, low: int, high: int | None = None) -> None:
    if value is None or value < low or (high is not None and value > high):
        bound = f"{low}..{high}" if high is not None else f">= {low}"
        raise ValueError(f"{name} must be {bound}, got {value!r}")


def _ranked(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add 1, 2, ... in ``order`` to an already limited (small) result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _title_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("chat_title").agg(F.count(F.lit(1)).alias("message_count"))


def channel_counts(posts: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows per ``chat_title`` (NULL one group), largest first, one page."""
    _check_range("skip", skip, 0)
    _check_range("limit", limit, 1, 1000)
    return (_title_counts(posts)
            .orderBy(F.col("message_count").desc(), F.col("chat_title").asc_nulls_first())
            .offset(skip).limit(limit)
            .select(F.col("chat_title").alias("channel_name"), "message_count"))


def top_channels(posts: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` channel titles with most rows, with rank."""
    order = [F.col("message_count").desc(), F.col("channel_name").asc_nulls_first()]
    top = (_title_counts(posts).withColumnRenamed("chat_title", "channel_name")
           .orderBy(*order).limit(limit))
    return _ranked(top, order).select("rank", "channel_name", "message_count")


def _top_titles_array(counts: DataFrame, n: int, title_field: str) -> DataFrame:
    """One row holding the ``n`` largest title groups as an array of structs.

    The ``n`` groups are picked with a distributed top-k first, so only
    ``n`` rows reach the final single-row aggregate.
    """
    top = counts.orderBy(F.col("message_count").desc(), F.col("chat_title").asc_nulls_first()).limit(n)
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.col("message_count")).alias("k"), F.col("chat_title").alias("t"),
        F.col("message_count").alias("c"))))
    return top.agg(F.transform(ordered, lambda s: F.struct(
        s["t"].alias(title_field), s["c"].alias("message_count"))).alias("top_channels"))


def top_products(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Messages, channel titles and last date per mentioned product category.

    One scan: each message is expanded to the categories it mentions, then a
    three-key aggregate (partial per task) counts and collects titles.
    """
    _check_range("limit", limit, 1, 100)
    mentions = (posts.select(F.lower("message_text").alias("_low"), "chat_title", "message_date")
                .select(F.explode(text.product_categories(F.col("_low"), lowered_input=True)).alias("product_name"),
                        "chat_title", "message_date"))
    agg = mentions.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("mention_count"),
        F.sort_array(F.collect_set("chat_title")).alias("channels"),
        F.max("message_date").alias("last_mentioned"))
    return agg.orderBy(F.col("mention_count").desc(), F.col("product_name")).limit(limit)


def _activity_groups(period: str) -> tuple:
    day = F.to_date("message_date")
    if period == "daily":
        key = day
        label = F.date_format(F.col("_k"), "yyyy-MM-dd")
    elif period == "weekly":
        key = dates.week_start(day)
        label = dates.sunday_week_label(F.col("_k"))
    elif period == "monthly":
        key = F.trunc(day, "month")
        label = F.date_format(F.col("_k"), "yyyy-MM")
    else:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return key, label


def channel_exists_flag(posts: DataFrame, channel_name: str | None) -> bool:
    """Whether any row carries exactly this ``chat_title`` (stops at the first)."""
    if channel_name is None:
        return False
    return posts.where(F.col("chat_title") == F.lit(channel_name)).limit(1).count() > 0


def channel_activity(posts: DataFrame, channel: str, period: str = "daily",
                     limit: int = 30, check_exists: bool = True) -> DataFrame:
    """Activity of one ``chat_title`` per day, Monday week or month, newest first.

    The medical count and sentiment are fixed placeholders of the listing
    (medical count = message count, sentiment 0.0).  Rows with no date form
    one group with a NULL label, ranked first.
    """
    _check_range("limit", limit, 1, 365)
    key, label = _activity_groups(period)
    if check_exists and not channel_exists_flag(posts, channel):
        raise ValueError(f"channel {channel!r} not found")
    grouped = (posts.where(F.col("chat_title") == F.lit(channel))
               .groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("message_count"))
               .orderBy(F.col("_k").desc_nulls_first()).limit(limit))
    return grouped.select(
        F.lit(channel).alias("channel_name"), label.alias("date"), "message_count",
        F.col("message_count").alias("medical_content_count"),
        F.lit(0.0).alias("average_sentiment"))


def activity_summary(activity: DataFrame) -> DataFrame:
    """Totals over an activity report: sums, unweighted mean sentiment, periods."""
    return activity.agg(
        F.coalesce(F.sum("message_count"), F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce(F.sum("medical_content_count"), F.lit(0)).cast("long").alias("total_medical_content"),
        F.avg("average_sentiment").alias("mean_sentiment"),
        F.count(F.lit(1)).alias("periods"))


def urgency_distribution(enrichment: DataFrame) -> DataFrame:
    """Enrichment rows per non-NULL urgency level."""
    return (enrichment.where(F.col("urgency_level").isNotNull())
            .groupBy("urgency_level").agg(F.count(F.lit(1)).alias("count")))


def overall_statistics(posts: DataFrame, detections: DataFrame, enrichment: DataFrame,
                       non_empty_only: bool = False) -> DataFrame:
    """Totals over messages, processed images and enrichment in one row.

    ``medical_content_count`` counts enrichment rows with a non-NULL entity
    list (an empty list counts); ``non_empty_only`` counts non-empty lists.
    Each input is aggregated once to a single row; the rows are then joined.
    """
    counts = _title_counts(posts)
    msg = counts.agg(F.coalesce(F.sum("message_count"), F.lit(0)).cast("long").alias("total_messages"))
    top = _top_titles_array(counts, 10, "chat_title")
    img = detections.agg(F.count(F.lit(1)).alias("total_images"))
    has = F.col("medical_entities").isNotNull()
    if non_empty_only:
        has = has & (F.size("medical_entities") > 0)
    enr = enrichment.agg(
        F.count_if(has).alias("medical_content_count"),
        F.coalesce(F.avg("sentiment_score"), F.lit(0.0)).alias("average_sentiment"))
    urg = urgency_distribution(enrichment).agg(F.map_from_entries(F.coalesce(
        F.collect_list(F.struct("urgency_level", "count")),
        F.array().cast("array<struct<urgency_level:string,count:bigint>>"))).alias("urgency_distribution"))
    return (msg.crossJoin(img).crossJoin(enr).crossJoin(urg).crossJoin(top)
            .select("total_messages", "total_images", "medical_content_count",
                    "average_sentiment", "urgency_distribution", "top_channels"))


def mart_statistics(staged: DataFrame) -> DataFrame:
    """Mart-level totals with the API's fixed placeholder distributions."""
    counts = _title_counts(staged)
    totals = counts.agg(
        F.coalesce(F.sum("message_count"), F.lit(0)).cast("long").alias("total_messages"),
        F.count("chat_title").alias("total_channels"))
    top = _top_titles_array(counts, 10, "channel_name")
    zero = F.lit(0).cast("long")
    return totals.crossJoin(top).select(
        "total_messages", "total_channels",
        F.col("total_messages").alias("total_medical_insights"),
        F.lit(0.0).alias("average_sentiment"), "top_channels",
        F.create_map(F.lit("low"), zero, F.lit("medium"), zero, F.lit("high"), zero)
        .alias("urgency_distribution"),
        F.create_map(F.lit("high"), zero, F.lit("medium"), zero, F.lit("low"), zero)
        .alias("medical_entity_distribution"))


def channel_span(posts: DataFrame) -> DataFrame:
    """Per ``channel_name`` (NULL one group): rows and first/last message time."""
    return (posts.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("message_date").alias("first_message"),
        F.max("message_date").alias("last_message"))
        .orderBy(F.col("message_count").desc(), F.col("channel_name").asc_nulls_first()))


def value_share(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Count and exact percentage of all rows per value of ``column``.

    The denominator is every row, NULLs included, summed over the grouped
    result (one row per distinct value) with an unpartitioned window, so the
    table is scanned once.
    """
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    out = grouped.withColumn("percentage", pct(F.col("count"), total))
    if not keep_null:
        out = out.where(F.col(column).isNotNull())
    return out.select(column, "count", "percentage")


def has_media_share(posts: DataFrame) -> DataFrame:
    """Count and percentage per ``has_media`` value, NULL its own group."""
    return value_share(posts, "has_media")


def media_type_share(posts: DataFrame) -> DataFrame:
    """Count and percentage of all rows per non-NULL ``media_type``."""
    return (value_share(posts, "media_type", keep_null=False)
            .orderBy(F.col("count").desc(), F.col("media_type")))


def date_range(posts: DataFrame) -> DataFrame:
    """Earliest, latest message time and number of distinct message days."""
    return posts.agg(
        F.min("message_date").alias("earliest_message"),
        F.max("message_date").alias("latest_message"),
        F.count_distinct(F.to_date("message_date")).alias("unique_days"))


def raw_overview(posts: DataFrame) -> DataFrame:
    """One-row overview of the loaded messages."""
    image = F.col("has_media") & F.col("media_type").isin("MessageMediaPhoto", "MessageMediaDocument")
    return posts.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("channel_name").alias("unique_channels"),
        F.min("message_date").alias("earliest_message"),
        F.max("message_date").alias("latest_message"),
        F.count_if(F.col("has_media")).alias("messages_with_media"),
        F.count_if(F.coalesce(image, F.lit(False))).alias("messages_with_images"))


def staging_overview(staged: DataFrame) -> DataFrame:
    """One-row overview of staged messages with the image share."""
    agg = staged.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("channel_name").alias("unique_channels"),
        F.count_if(F.col("has_image")).alias("messages_with_images"),
        F.count_if(F.col("has_media")).alias("messages_with_media"))
    return agg.withColumn("image_percentage", pct(F.col("messages_with_images"), F.col("total_messages")))


def channel_image_share(staged: DataFrame) -> DataFrame:
    """Per ``channel_name``: rows, image rows and their exact percentage."""
    agg = staged.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.col("has_image")).alias("messages_with_images"))
    return agg.withColumn("image_percentage", pct(F.col("messages_with_images"), F.col("total_messages")))


def _channel_rollup(staged: DataFrame, text_only: bool) -> DataFrame:
    rows = staged.where(F.col("channel_name").isNotNull())
    if text_only:
        rows = rows.where(F.col("message_text").isNotNull())
    return rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.col("has_image")).alias("messages_with_images"),
        F.count_if(F.col("has_media")).alias("messages_with_media"),
        F.sum(text.code_point_length(F.col("message_text"))).alias("_length_sum"))


def channel_volume(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages per dimension channel, with the dimension's title.

    Messages are aggregated per channel name first and only the aggregate
    (one row per channel) meets the dimension, so no message-sized join runs.
    """
    per_name = (staged.where(F.col("channel_name").isNotNull())
                .groupBy("channel_name").agg(F.count(F.lit(1)).alias("message_count")))
    dim = channels.select("channel_name", "chat_title")
    return (per_name.join(dim, "channel_name", "inner")
            .select("channel_name", "chat_title", "message_count")
            .orderBy(F.col("message_count").desc(), F.col("channel_name")))


def daily_volume(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Messages and image messages per calendar day, oldest first."""
    per_day = (staged.where(F.col("message_date").isNotNull())
               .groupBy(F.to_date("message_date").alias("date_id"))
               .agg(F.count(F.lit(1)).alias("message_count"),
                    F.count_if(F.col("has_image")).alias("messages_with_images")))
    return (per_day.join(calendar.select("date_id", "day_name"), "date_id", "inner")
            .select("date_id", "day_name", "message_count", "messages_with_images")
            .orderBy("date_id"))


def message_length_stats(posts: DataFrame) -> DataFrame:
    """Per ``channel_name``: mean, min and max text length in code points."""
    n = text.code_point_length(F.col("message_text"))
    return (posts.where(F.col("message_text").isNotNull())
            .groupBy("channel_name").agg(
                F.avg(n).alias("avg_message_length"),
                F.min(n).cast("int").alias("min_message_length"),
                F.max(n).cast("int").alias("max_message_length"),
                F.count(F.lit(1)).alias("message_count"))
            .orderBy(F.col("avg_message_length").desc(), F.col("channel_name").asc_nulls_first()))


def channel_engagement(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Per dimension channel, text messages with image and media engagement."""
    per_name = _channel_rollup(staged, text_only=True)
    dim = channels.select("channel_name")
    joined = per_name.join(dim, "channel_name", "inner")
    return (joined.select(
        "channel_name", "total_messages", "messages_with_images", "messages_with_media",
        pct(F.col("messages_with_images"), F.col("total_messages")).alias("image_engagement"),
        pct(F.col("messages_with_media"), F.col("total_messages")).alias("media_engagement"),
        (F.col("_length_sum") / F.col("total_messages")).alias("avg_message_length"))
        .orderBy(F.col("total_messages").desc(), F.col("channel_name")))


ENGAGEMENT_METRICS = ["total_messages", "messages_with_images", "messages_with_media",
                      "avg_message_length"]


def engagement_correlation(engagement: DataFrame, metrics=ENGAGEMENT_METRICS) -> DataFrame:
    """Pearson matrix of the engagement columns across channels, 16 rows.

    Computed from sample covariances in one aggregate; a constant column or
    fewer than two channels gives NULL instead of an error.
    """
    exprs = []
    for a in metrics:
        for b in metrics:
            ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
            denom = F.stddev_samp(ca) * F.stddev_samp(cb)
            # Constancy is tested exactly: merged moments of a constant column
            # can leave a tiny non-zero deviation.
            varies = (F.min(ca) < F.max(ca)) & (F.min(cb) < F.max(cb))
            corr = F.when((F.count(ca) >= 2) & varies & (denom > 0),
                          F.covar_samp(ca, cb) / denom)
            if a == b:
                corr = F.when(corr.isNotNull(), F.lit(1.0))
            exprs.append(F.struct(F.lit(a).alias("row_metric"), F.lit(b).alias("column_metric"),
                                  # greatest/least skip NULLs, so clamp only defined values.
                                  F.when(corr.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr)))
                                  .alias("correlation")))
    return engagement.agg(F.array(*exprs).alias("m")).select(F.inline("m"))


def mart_summary(staged: DataFrame) -> DataFrame:
    """One-row summary of the fact table with one-decimal shares."""
    agg = staged.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("channel_name").alias("total_channels"),
        F.count_if(F.col("has_image")).alias("messages_with_images"),
        F.count_if(F.col("has_media")).alias("messages_with_media"),
        F.min("message_date").alias("earliest_message"),
        F.max("message_date").alias("latest_message"),
        F.count_distinct(F.to_date("message_date")).alias("active_days"))
    return agg.select(
        "total_messages", "total_channels", "messages_with_images", "messages_with_media",
        pct(F.col("messages_with_images"), F.col("total_messages"), digits=1).alias("image_share"),
        pct(F.col("messages_with_media"), F.col("total_messages"), digits=1).alias("media_share"),
        "earliest_message", "latest_message", "active_days")


def dashboard_kpis(summary: DataFrame) -> DataFrame:
    """Headline numbers derived from ``mart_summary``."""
    return summary.select(
        "total_messages", "total_channels",
        pct(F.col("messages_with_media"), F.col("total_messages")).alias("media_percentage"),
        pct(F.col("messages_with_images"), F.col("total_messages")).alias("image_percentage"))


def detection_summary(detections: DataFrame) -> DataFrame:
    """Images processed, total boxes and mean boxes per image."""
    boxes = F.when(F.col("detection_results").isNull(), F.lit(0)).otherwise(F.size("detection_results"))
    agg = detections.agg(F.count(F.lit(1)).alias("images_processed"),
                         F.coalesce(F.sum(boxes), F.lit(0)).cast("long").alias("total_detections"))
    return agg.withColumn("avg_detections_per_image", F.coalesce(
        F.try_divide(F.col("total_detections").cast("double"), F.col("images_processed")), F.lit(0.0)))


def top_detected_classes(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Most frequent classes over all boxes; a NULL name counts as 'unknown'."""
    boxes = detections.select(F.explode("detection_results").alias("b"))
    counts = boxes.groupBy(F.coalesce(F.col("b.class_name"), F.lit("unknown")).alias("class_name")) \
        .agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("class_name")]
    return _ranked(counts.orderBy(*order).limit(limit), order).select("rank", "class_name", "count")


def recent_detections(detections: DataFrame, as_of_date: date | str, limit: int = 10) -> DataFrame:
    """Images processed on or after ``as_of_date``, newest first."""
    since = dates.start_of_day(F.lit(str(as_of_date)))
    return (detections.where(F.col("processed_at") >= since)
            .orderBy(F.col("processed_at").desc(), F.col("id"))
            .limit(limit)
            .select("id", "message_id", "image_path",
                    F.when(F.col("detection_results").isNotNull(), F.size("detection_results"))
                    .alias("detection_count"), "processed_at"))


def run_timestamp(value: datetime | str | None) -> datetime:
    """Normalise a caller's run time; the clock is always an argument."""
    if value is None:
        raise ValueError("run_ts is required")
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def channel_activity_from_insights(posts: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Activity of every channel title by day, week, month and in total, with its stored enrichment.

    ``medical_content_count`` counts messages with a medical entity in any of
    their enrichment rows; mean sentiment and the urgency counts are over all
    of these rows.  Enrichment is summed per message and messages per day, so
    the four periods are made from one small table.
    """
    urgency = ("high", "medium", "normal")
    per_message = enrichment.where(F.col("raw_message_id").isNotNull()).groupBy("raw_message_id").agg(
        F.max((F.size("medical_entities") > 0).cast("int")).alias("medical"),
        F.sum("sentiment_score").alias("sentiment"), F.count("sentiment_score").alias("scored"),
        *(F.count_if(F.col("urgency_level") == u).alias(u) for u in urgency))
    sums = ["medical", "sentiment", "scored", *urgency]
    per_day = (posts.select("id", "chat_title", F.to_date("message_date").alias("day"))
               .join(per_message, F.col("id") == F.col("raw_message_id"), "left")
               .groupBy("chat_title", "day").agg(F.count("*").alias("messages"), *(F.sum(c).alias(c) for c in sums)))
    day = F.col("day")
    labels = {"daily": F.date_format(day, "yyyy-MM-dd"), "weekly": dates.sunday_week_label(day),
              "monthly": F.date_format(day, "yyyy-MM"), "total": F.lit("all")}
    periods = F.explode(F.array(*(F.struct(F.lit(k).alias("period"), v.alias("date")) for k, v in labels.items())))

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long")

    return (per_day.withColumn("_p", periods).groupBy("chat_title", "_p.period", "_p.date").agg(
        total("messages").alias("message_count"), total("medical").alias("medical_content_count"),
        F.coalesce(F.try_divide(F.sum("sentiment"), F.sum("scored")), F.lit(0.0)).alias("average_sentiment"),
        *(total(u).alias(u) for u in urgency)).withColumnRenamed("chat_title", "channel_name"))
