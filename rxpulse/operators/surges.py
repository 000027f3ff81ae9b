"""Words that suddenly appear in far more messages than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def terms(text: Column) -> Column:
    """The distinct words of a text in lower case: runs of letters and digits that hold a letter."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(F.filter(runs, lambda r: r.rlike(r"\p{L}")), F.lower))


def _exact(count: str) -> Column:
    """A count that can be multiplied without overflow."""
    return F.col(count).cast("decimal(18,0)")


def surging_terms(posts: DataFrame, weeks: int = 8, times: int = 3, least: int = 5, channels: int = 3) -> DataFrame:
    """Terms whose share of a week's messages is at least ``times`` that of the ``weeks`` before.

    A surge needs ``least`` messages from ``channels`` named channels.  Weeks
    start on Monday; the first ``weeks`` are not judged.  Messages are counted
    per term, week and channel before anything is compared, so the windows
    sort one row per term and week.
    """
    dated = posts.where(F.col("message_text").isNotNull() & F.col("message_date").isNotNull()).select(
        F.to_date(F.date_trunc("week", "message_date")).alias("week_start"), "channel_name", "message_text")
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7)
    span = Window.orderBy("_week").rangeBetween(-weeks, -1)
    # One row per week of the calendar, so one task and a copy in each task are enough.
    totals = dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("_n")).withColumn("_week", week).select(
        "week_start", "_week", "_n", F.sum("_n").over(span).alias("_n_before"),
        F.min("_week").over(Window.partitionBy()).alias("_first"))
    found = (dated.select("week_start", "channel_name", F.explode(terms(F.col("message_text"))).alias("term"))
             .groupBy("term", "week_start", "channel_name").agg(F.count(F.lit(1)).alias("messages"))
             .groupBy("term", "week_start").agg(F.sum("messages").alias("messages"), F.count("channel_name").alias("channels")))
    judged = found.join(F.broadcast(totals), "week_start").withColumn("_before", F.coalesce(
        F.sum("messages").over(Window.partitionBy("term").orderBy("_week").rangeBetween(-weeks, -1)), F.lit(0)))
    surge = ((F.col("messages") >= least) & (F.col("channels") >= channels) & (F.col("_week") >= F.col("_first") + weeks)
             & (_exact("messages") * _exact("_n_before") >= times * (_exact("_before") * _exact("_n"))))
    return judged.where(surge).select(
        "week_start", "term", "messages", "channels",
        (F.col("_n").cast("double") * F.col("_before") / F.col("_n_before")).alias("expected"))
