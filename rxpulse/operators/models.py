"""Dimensional models: staging, channel and date dimensions, facts, insights.

Dimensions and facts are incremental: given the previous table, existing rows
are never changed or renumbered and only missing keys are added.  The
insight mart is rebuilt in full.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse import lexicons
from rxpulse.functions import dates
from rxpulse.operators.keys import assign_sequential_ids

STAGED_COLUMNS = [
    "message_id", "telegram_message_id", "chat_id", "chat_title", "channel_name",
    "sender_id", "sender_username", "sender_first_name", "sender_last_name",
    "message_text", "message_date", "has_media", "has_image", "media_type",
    "media_path", "reply_to_msg_id", "forward_from", "scraped_at", "created_at",
    "raw_data",
]

FACT_COLUMNS = ["message_id", "channel_id", "date_id"] + [
    c for c in STAGED_COLUMNS if c != "message_id"]

RAW_MESSAGE_COLUMNS = [
    "id", "message_id", "chat_id", "chat_title", "sender_id", "sender_username",
    "message_text", "message_date", "has_media", "media_type", "media_path",
    "created_at",
]

ENRICHED_COLUMNS = ["id", "raw_message_id", "medical_entities", "sentiment_score",
                    "urgency_level", "processed_at"]


def has_image(has_media="has_media", media_type="media_type"):
    """True when the message has media of an image type; never NULL."""
    hm = F.col(has_media) if isinstance(has_media, str) else has_media
    mt = F.col(media_type) if isinstance(media_type, str) else media_type
    return F.coalesce(hm & mt.isin(*lexicons.IMAGE_MEDIA_TYPES), F.lit(False))


def staged_messages(posts: DataFrame) -> DataFrame:
    """Staging view: surrogate ``id`` becomes ``message_id``, the source id
    ``telegram_message_id``, plus the ``has_image`` flag."""
    return posts.select(
        F.col("id").alias("message_id"),
        F.col("message_id").alias("telegram_message_id"),
        "chat_id", "chat_title", "channel_name", "sender_id", "sender_username",
        "sender_first_name", "sender_last_name", "message_text", "message_date",
        "has_media", has_image().alias("has_image"), "media_type", "media_path",
        "reply_to_msg_id", "forward_from", "scraped_at", "created_at", "raw_data",
    )


def raw_messages(posts: DataFrame) -> DataFrame:
    """The 12-column raw-message projection of the loaded table."""
    return posts.select(*RAW_MESSAGE_COLUMNS)


def enriched_messages(enrichment: DataFrame) -> DataFrame:
    """The 6-column projection of stored enrichment."""
    return enrichment.select(*ENRICHED_COLUMNS)


def _next_numbers(df: DataFrame, order_col: str, existing: DataFrame | None,
                  key: str) -> DataFrame:
    """Number rows 1, 2, ... by ``order_col`` after the largest existing ``key``.

    The numbering is the range-sorted one of ``assign_sequential_ids``, so
    even a dimension of millions of rows never passes through one task.
    """
    start = 0
    if existing is not None:
        start = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_base")).first()["_base"]
    return assign_sequential_ids(df, [F.col(order_col).asc()], start=start, id_col=key)


def channels_seen(staged: DataFrame) -> DataFrame:
    """One row per non-NULL ``channel_name`` with the ``chat_id`` and ``chat_title`` of its earliest-loaded message."""
    return (staged.where(F.col("channel_name").isNotNull())
            .groupBy("channel_name")
            .agg(F.min_by(F.struct("chat_id", "chat_title"), F.col("message_id")).alias("f"))
            .select("channel_name", "f.chat_id", "f.chat_title"))


def channel_dimension(staged: DataFrame, run_ts: datetime,
                      existing: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL ``channel_name`` with a surrogate ``channel_id``.

    ``chat_id`` and ``chat_title`` come from the channel's earliest-loaded
    message (smallest surrogate id).  Names are numbered in byte order; with
    ``existing``, its rows are kept unchanged and new names numbered after it.
    The aggregate is partial per task, so a hot channel does not skew it.
    """
    firsts = channels_seen(staged)
    if existing is not None:
        firsts = firsts.join(existing.select("channel_name"), "channel_name", "left_anti")
    ts = dates.ntz_literal(run_ts)
    new_rows = (_next_numbers(firsts, "channel_name", existing, "channel_id")
                .select("channel_id", "channel_name", "chat_id", "chat_title",
                        ts.alias("created_at"), ts.alias("updated_at")))
    if existing is None:
        return new_rows
    return existing.select(*new_rows.columns).unionByName(new_rows)


def date_dimension(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every calendar day from the first to the last message date, inclusive."""
    day = F.to_date("message_date")
    bounds = staged.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_id")))
    d = F.col("date_id")
    rows = days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        dates.day_of_week_sunday0(d).alias("day_of_week"), F.dayofyear(d).alias("day_of_year"),
        dates.padded_month_name(d).alias("month_name"), dates.padded_day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"), dates.season(d).alias("season"))
    if existing is None:
        return rows
    missing = rows.join(existing.select("date_id"), "date_id", "left_anti")
    return existing.select(*rows.columns).unionByName(missing)


def message_facts(staged: DataFrame, channels: DataFrame,
                  existing: DataFrame | None = None) -> DataFrame:
    """Staged messages with ``channel_id`` and ``date_id``; unmatched rows kept.

    The channel dimension is small, so Spark ships it to every task and the
    messages stay where they are.  ``date_id`` is the message's calendar day, which the date
    dimension covers by construction.  With ``existing``, only message ids
    absent from it are added.
    """
    keys = channels.select("channel_name", "channel_id")
    facts = (staged.join(keys, "channel_name", "left")
             .withColumn("date_id", F.to_date("message_date"))
             .select(*FACT_COLUMNS))
    if existing is None:
        return facts
    new_rows = facts.join(existing.select("message_id"), "message_id", "left_anti")
    return existing.select(*FACT_COLUMNS).unionByName(new_rows)


def medical_insights(posts: DataFrame, enrichment: DataFrame,
                     positive_above: float = 0.5, negative_below: float = -0.5) -> DataFrame:
    """Each loaded message left-joined to its stored enrichment rows.

    ``sentiment_category`` is positive above ``positive_above``, negative below
    ``negative_below``, else neutral (NULL scores too).  The entity count is
    NULL for a NULL or empty list; ``has_medical_content`` is never NULL.
    """
    e = enrichment.select(
        F.col("raw_message_id"), "medical_entities", "sentiment_score", "urgency_level")
    joined = posts.select(
        F.col("id").alias("message_id"), "chat_title", "sender_username", "message_text",
        "message_date", "has_media").join(
        e, F.col("message_id") == F.col("raw_message_id"), "left")
    count = F.nullif(F.size("medical_entities"), F.lit(0))
    count = F.when(F.col("medical_entities").isNotNull(), count)
    score = F.col("sentiment_score")
    return joined.select(
        "message_id", "chat_title", "sender_username", "message_text", "message_date",
        "has_media", "medical_entities", "sentiment_score", "urgency_level",
        F.when(score > positive_above, "positive").when(score < negative_below, "negative")
        .otherwise("neutral").alias("sentiment_category"),
        F.coalesce(count >= 1, F.lit(False)).alias("has_medical_content"),
        count.cast("int").alias("medical_entity_count"))
