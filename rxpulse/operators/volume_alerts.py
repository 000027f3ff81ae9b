"""Days on which a channel posted far more or far less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_messages(posts: DataFrame) -> DataFrame:
    """Messages per channel on every day from its first message to the last message of any channel, silent days with 0."""
    counts = (posts.where(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull())
              .groupBy("channel_name", F.to_date("message_date").alias("day")).agg(F.count(F.lit(1)).alias("messages")))
    last = counts.agg(F.max("day").alias("last"))
    calendar = (counts.groupBy("channel_name").agg(F.min("day").alias("first")).join(F.broadcast(last))
                .select("channel_name", F.explode(F.sequence("first", "last")).alias("day")))
    return calendar.join(counts, ["channel_name", "day"], "left").fillna(0, ["messages"])


def posting_volume_alerts(posts: DataFrame, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Days whose message count is more than ``limit`` standard deviations from the mean of the ``days`` before.

    Every day from a channel's first message to the last message of any
    channel counts, silent days with 0; a channel's first ``days`` days are
    not judged.  Messages are counted per day first, so what the windows sort
    grows with channels and days, not with messages.
    """
    daily = daily_messages(posts)
    before = Window.partitionBy("channel_name").orderBy("day").rowsBetween(-days, -1)
    judged = daily.select(
        "channel_name", "day", "messages", F.avg("messages").over(before).alias("expected"),
        F.stddev_samp("messages").over(before).alias("spread"), F.count(F.lit(1)).over(before).alias("_days"))
    return judged.where((F.col("_days") == days) & (F.abs(F.col("messages") - F.col("expected")) > limit * F.col("spread"))).select(
        "channel_name", "day", "messages", "expected", "spread",
        F.when(F.col("messages") > F.col("expected"), "spike").otherwise("drop").alias("kind"))
