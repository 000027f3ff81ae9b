"""Forecasts of how many messages each channel will post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.operators.volume_alerts import daily_messages


def forecast_days(daily: DataFrame, horizon: int = 28, half_life: int = 28, prior: int = 50) -> DataFrame:
    """Expected messages per channel on each of the ``horizon`` days after the last day of ``daily``.

    A channel's level is the mean of its days, a day counting half as much as
    one ``half_life`` days later.  Each weekday has a factor, drawn towards 1 as
    by ``prior`` further messages, so that short histories say little.  Weights
    are whole numbers, which makes the sums exact and reruns equal.
    """
    last = daily.agg(F.max("day").alias("last"))
    weight = F.floor(F.pow(F.lit(2.0), 20 - F.datediff("last", "day") / half_life))
    weekdays = range(7)

    def on(day: int, value: Column) -> Column:
        return F.sum(F.when(F.weekday("day") == day, value).otherwise(0))

    levels = daily.join(F.broadcast(last)).groupBy("channel_name", "last").agg(
        (F.sum(F.col("messages") * weight) / F.sum(weight)).alias("level"), F.avg("messages").alias("mean"),
        F.array(*[on(d, F.col("messages")) for d in weekdays]).alias("sums"),
        F.array(*[on(d, F.lit(1)) for d in weekdays]).alias("days"))
    coming = levels.withColumn("day", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))))
    weekday = F.weekday("day")
    factor = (F.get("sums", weekday) + prior) / (F.get("days", weekday) * F.col("mean") + prior)
    return coming.select("channel_name", "day", (F.col("level") * factor).alias("expected"))


def posting_forecast(posts: DataFrame, horizon: int = 28) -> DataFrame:
    """Expected messages of every channel on each coming day."""
    return forecast_days(daily_messages(posts), horizon)


def forecast_error(posts: DataFrame, days: int = 28) -> DataFrame:
    """Per channel, squared errors of forecasting the last ``days`` days from the rest.

    Beside them stand those of repeating the last week before these days.
    """
    daily = daily_messages(posts)
    cut = daily.agg(F.date_sub(F.max("day"), days).alias("cut"))
    marked = daily.join(F.broadcast(cut))
    past = marked.where("day <= cut").select("channel_name", "day", "messages")
    week = marked.where("day <= cut and day > date_sub(cut, 7)").select(
        "channel_name", F.weekday("day").alias("weekday"), F.col("messages").alias("repeated"))
    real = marked.where("day > cut").select("channel_name", "day", "messages", F.weekday("day").alias("weekday"))
    compared = real.join(forecast_days(past, days), ["channel_name", "day"]).join(week, ["channel_name", "weekday"], "left")
    return compared.groupBy("channel_name").agg(
        F.sum(F.pow(F.col("messages") - F.col("expected"), 2)).alias("forecast_error"),
        F.sum(F.pow(F.col("messages") - F.coalesce("repeated", F.lit(0)), 2)).cast("double").alias("repeated_week_error"))
