"""Text enrichment: medical entities, keyword sentiment and urgency.

The rules are plain Column expressions, so tagging every message is one
narrow projection over the scan with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import text


LOWERED = "_lowered_text"


def with_lowered_text(df: DataFrame, text_col: str = "message_text") -> DataFrame:
    """Add the lower-cased text (NULL read as '') as its own column.

    Lowering once in its own projection keeps the rules below from
    re-lowering a long text for every word they test.
    """
    return df.withColumn(LOWERED, text.lowered(F.col(text_col)))


def tag_columns() -> list:
    """Rule columns over the text lowered by ``with_lowered_text``."""
    low = F.col(LOWERED)
    return [text.medical_entities(low, lowered_input=True).alias("medical_entities"),
            text.sentiment_score(low, lowered_input=True).alias("sentiment_score"),
            text.urgency_level(low, lowered_input=True).alias("urgency_level")]


def message_text_tags(posts: DataFrame) -> DataFrame:
    """Entities, sentiment and urgency for every loaded message."""
    return with_lowered_text(posts.select("id", "message_text")).select(
        F.col("id").alias("raw_message_id"), *tag_columns())


def newest_messages(posts: DataFrame, limit: int | None = 1000) -> DataFrame:
    """The ``limit`` newest messages (NULL dates first, ties by id); all when None."""
    if limit is None:
        return posts
    return posts.orderBy(F.col("message_date").desc_nulls_first(), F.col("id")).limit(limit)


def enrich_messages(posts: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Tag the newest ``limit`` messages (all of them with ``limit=None``)."""
    return message_text_tags(newest_messages(posts.select("id", "message_date", "message_text"), limit))
