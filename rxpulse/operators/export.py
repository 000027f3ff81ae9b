"""Exported channel posts: newest posts per channel, flattened to lake messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse import lexicons
from rxpulse.functions import dates, paths
from rxpulse.operators.analytics import top_per_group


def latest_posts_per_channel(exported: DataFrame, limit: int = 1000,
                             channels: list[str] | None = None) -> DataFrame:
    """The ``limit`` highest-id posts of each target ``channel_url``, text filter not applied.

    Exact repeated rows count once.  The per-channel cap runs as a partial
    ``WindowGroupLimit`` before the shuffle, so a hot channel's final task
    sees at most ``tasks x limit`` rows.
    """
    rows = exported.dropDuplicates()
    if channels is not None:
        targets = rows.sparkSession.createDataFrame([(c,) for c in channels], "channel_url string")
        rows = rows.join(F.broadcast(targets), "channel_url", "left_semi")
    order = [F.col("id").desc(), F.col("date").desc_nulls_last(), F.col("text").asc_nulls_first()]
    return top_per_group(rows, ["channel_url"], order, limit)


def normalize_posts(posts: DataFrame, run_ts: datetime) -> DataFrame:
    """Flatten nested posts to the 16 lake message fields; drop NULL or '' text."""
    run_date = run_ts.strftime("%Y-%m-%d")
    channel = paths.channel_from_url(F.col("channel_url"))
    media_type = F.col("media.type")
    chat = F.col("chat")
    sender = F.col("sender")

    def part(struct, name):
        return F.when(struct.isNull(), F.lit("")).otherwise(struct[name])

    return (posts.where(F.col("text").isNotNull() & (F.col("text") != ""))
            .select(
                F.col("id").alias("message_id"), "chat_id",
                part(chat, "title").alias("chat_title"), "sender_id",
                part(sender, "username").alias("sender_username"),
                part(sender, "first_name").alias("sender_first_name"),
                part(sender, "last_name").alias("sender_last_name"),
                F.col("text").alias("message_text"),
                F.col("date").alias("message_date"),
                F.col("media").isNotNull().alias("has_media"),
                media_type.alias("media_type"),
                F.when(media_type == lexicons.PHOTO_MEDIA_TYPE,
                       F.format_string("data/raw/telegram_images/%s/%s/%d.jpg", F.lit(run_date), channel,
                                       F.col("id"))).alias("media_path"),
                "reply_to_msg_id",
                F.col("forward.from_id").alias("forward_from"),
                dates.ntz_literal(run_ts).alias("scraped_at"),
                channel.alias("channel_name")))
