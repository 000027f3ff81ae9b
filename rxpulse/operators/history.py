"""The lake's history of every message: versions, past states, and differences from the loaded table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import dates

# What a message says, apart from when it was collected.
CONTENT_FIELDS = [
    "chat_id", "chat_title", "sender_id", "sender_username", "sender_first_name", "sender_last_name", "message_text",
    "message_date", "has_media", "media_type", "media_path", "reply_to_msg_id", "forward_from", "channel_name",
]

COPY_COLUMNS = ["message_id", "scraped_at", "file_path", "position", *CONTENT_FIELDS]


def message_copies(prepared: DataFrame) -> DataFrame:
    """Every storable copy of every message, with where and when it was collected."""
    return prepared.where(F.size("reasons") == 0).select(*COPY_COLUMNS)


def message_versions(copies: DataFrame) -> DataFrame:
    """One row per stretch of equal copies of a message, in order of collection.

    Copies without a collection time come first; equal times go by file path
    and position.  A text that returns to an earlier wording is a new version.
    All windows share one shuffle by message, of which there are as many copies
    as collections that saw it.
    """
    message = Window.partitionBy("message_id")
    collected = message.orderBy(F.col("scraped_at").asc_nulls_first(), "file_path", "position")
    content = F.struct(*CONTENT_FIELDS)
    numbered = copies.select(
        "*", F.row_number().over(collected).alias("_nth"), F.count(F.lit(1)).over(message).alias("_copies"),
        (~content.eqNullSafe(F.lag(content).over(collected))).alias("_starts"))
    starts = message.orderBy("_nth")
    return numbered.where("_starts").select(
        "message_id", F.row_number().over(starts).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(starts).alias("valid_to"),
        (F.coalesce(F.lead("_nth").over(starts), F.col("_copies") + 1) - F.col("_nth")).alias("copies"), *CONTENT_FIELDS)


def messages_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The messages as they stood at ``moment``: of each, the last version collected by then."""
    known = versions.where(F.col("valid_from").isNull() | (F.col("valid_from") <= dates.ntz_literal(moment)))
    last = known.groupBy("message_id").agg(F.max_by(F.struct("version", *CONTENT_FIELDS), "version").alias("_last"))
    return last.select("message_id", "_last.*")


def _comparable(df: DataFrame, name: str) -> Column:
    """The field with '' as NULL, as collectors write either for a missing value."""
    return F.nullif(F.col(name), F.lit("")) if dict(df.dtypes)[name] == "string" else F.col(name)


def lake_differences(posts: DataFrame, prepared: DataFrame) -> DataFrame:
    """Messages that the loaded table and the lake don't hold alike.

    The lake's copy collected last counts; ties go to the largest file path,
    then the largest position.  ``status`` is ``not_loaded``, ``not_in_lake`` or
    ``differs``, and ``fields`` names what differs.
    """
    copies = message_copies(prepared)
    latest = copies.groupBy("message_id").agg(F.max_by(
        F.struct(*[_comparable(copies, c).alias(c) for c in CONTENT_FIELDS]),
        F.struct("scraped_at", "file_path", "position")).alias("lake"))
    loaded = posts.select("message_id", "id", F.struct(*[_comparable(posts, c).alias(c) for c in CONTENT_FIELDS]).alias("table"))
    both = loaded.join(latest, "message_id", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("lake")[c].eqNullSafe(F.col("table")[c]), F.lit(c)) for c in CONTENT_FIELDS]))
    status = (F.when(F.col("table").isNull(), "not_loaded").when(F.col("lake").isNull(), "not_in_lake")
              .when(F.size(differing) > 0, "differs"))
    return both.select("message_id", "id", status.alias("status"), F.when(status == "differs", differing).otherwise(
        F.array().cast("array<string>")).alias("fields")).where("status is not null")
