"""How many different people take part in each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_senders(posts: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per channel and day, the people who wrote on that day or the ``span - 1`` days before.

    A person counts from a day with a message until their next such day or the
    end of the span, whichever is first.  So each active day adds one and takes
    one back later, and a running sum over days gives exact distinct counts
    without keeping sets of people.
    """
    days = (posts.where(F.col("channel_name").isNotNull() & F.col("message_date").isNotNull() & (F.col("sender_id") > 0))
            .select("channel_name", "sender_id", F.to_date("message_date").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("channel_name", "sender_id").orderBy("day"))
    nothing = F.lit(0)
    ends = [F.struct(F.least(F.date_add("day", n), F.col("_next")).alias("day"),
                     *[F.lit(-1 if m == n else 0).alias(f"active_{m}") for m in spans]) for n in spans]
    begins = F.struct(F.col("day"), *[F.lit(1).alias(f"active_{n}") for n in spans])
    changes = (days.withColumn("_next", following).select("channel_name", F.explode(F.array(begins, *ends)).alias("c"))
               .select("channel_name", "c.*").groupBy("channel_name", "day")
               .agg(*[F.sum(f"active_{n}").alias(f"active_{n}") for n in spans]))
    last = days.agg(F.max("day").alias("last"))
    calendar = (days.groupBy("channel_name").agg(F.min("day").alias("first")).join(F.broadcast(last))
                .select("channel_name", F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.partitionBy("channel_name").orderBy("day")
    return calendar.join(changes, ["channel_name", "day"], "left").select("channel_name", "day", *[
        F.sum(F.coalesce(f"active_{n}", nothing)).over(so_far).alias(f"active_{n}") for n in spans])
