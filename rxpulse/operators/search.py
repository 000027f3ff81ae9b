"""Listings, point lookups and text search.

Top-k listings compile to ``TakeOrderedAndProject``: each task keeps only its
best ``k`` rows and the driver merges ``tasks x k`` rows, so no full sort or
single-partition window runs over the table.  Descending time orders put
NULL first and break ties by the ascending key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RAW_COLUMNS = ["id", "message_id", "chat_id", "chat_title", "sender_id", "sender_username",
               "message_text", "message_date", "has_media", "media_type", "media_path",
               "created_at"]


def _check(name: str, value: int, low: int, high: int | None = None) -> None:
    if value is None or value < low or (high is not None and value > high):
        raise ValueError(f"{name} out of range: {value!r}")


def newest_first(time_col: str = "message_date", key: str = "id") -> list[Column]:
    """Newest first, NULL times first, ties by the ascending key."""
    return [F.col(time_col).desc_nulls_first(), F.col(key).asc()]


def _with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number an already limited result 1, 2, ... in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def like_pattern(query: str) -> str:
    """``%query%`` for ILIKE: ``%``/``_`` stay wildcards, a backslash escapes
    the next character.  A backslash before an ordinary character only makes
    that character literal, so it is dropped; a trailing one is literal."""
    out = []
    i = 0
    while i < len(query):
        ch = query[i]
        if ch == "\\":
            if i + 1 < len(query):
                nxt = query[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def recent_messages(posts: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` newest messages by ``message_date`` with their rank."""
    order = newest_first()
    top = posts.select(*RAW_COLUMNS).orderBy(*order).limit(limit)
    return _with_position(top, order, "rank").select("rank", *RAW_COLUMNS)


def list_raw_messages(posts: DataFrame, limit: int = 100, offset: int = 0,
                      channel: str | None = None, limit_last: bool = False) -> DataFrame:
    """First API listing: newest ``limit`` rows, then a case-insensitive title
    filter, then ``offset``.  With ``limit_last`` the filter runs first."""
    order = newest_first()
    cols = ["id", "message_id", "chat_title", "message_text", "message_date"]
    rows = posts.select(*cols)
    match = F.lower(F.coalesce(F.col("chat_title"), F.lit(""))) == F.lower(F.lit(channel or ""))
    if limit_last and channel is not None:
        rows = rows.where(match)
    top = rows.orderBy(*order).limit(limit)
    if channel is not None and not limit_last:
        top = top.where(match)
    page = _with_position(top, order, "_p").where(F.col("_p") > offset)
    page = page.orderBy("_p").limit(limit)
    return _with_position(page, [F.col("_p")], "position").select("position", *cols)


def list_messages(staged: DataFrame, skip: int = 0, limit: int = 100,
                  channel_name: str | None = None) -> DataFrame:
    """Second API listing: a page of fact messages by ascending id."""
    _check("skip", skip, 0)
    _check("limit", limit, 1, 1000)
    rows = staged
    if channel_name is not None:
        rows = rows.where(F.col("chat_title") == F.lit(channel_name))
    return (rows.select("message_id", "telegram_message_id", "chat_title", "channel_name",
                        "message_text", "message_date", "has_image")
            .orderBy("message_id").offset(skip).limit(limit))


def list_medical_insights(insights: DataFrame, skip: int = 0, limit: int = 100,
                          channel_name: str | None = None) -> DataFrame:
    """A page of insight rows, optionally for one exact title."""
    _check("skip", skip, 0)
    _check("limit", limit, 1, 1000)
    rows = insights
    if channel_name is not None:
        rows = rows.where(F.col("chat_title") == F.lit(channel_name))
    return (rows.select("message_id", "chat_title", "message_text", "message_date",
                        "sentiment_score", "urgency_level", "sentiment_category",
                        "has_medical_content", "medical_entity_count")
            .orderBy(F.col("message_id"), F.col("sentiment_score").asc_nulls_first(),
                     F.col("urgency_level").asc_nulls_first())
            .offset(skip).limit(limit))


def list_enriched_messages(enrichment: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of enrichment rows, most recently processed first."""
    return (enrichment.select("id", "raw_message_id", "medical_entities", "sentiment_score",
                              "urgency_level", "processed_at")
            .orderBy(*newest_first("processed_at")).offset(offset).limit(limit))


def list_image_analysis(detections: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of detection rows, most recently processed first."""
    return (detections.select("id", "message_id", "image_path", "detection_results", "processed_at")
            .orderBy(*newest_first("processed_at")).offset(offset).limit(limit))


def search_text(posts: DataFrame, query: str, limit: int = 50) -> DataFrame:
    """Case-insensitive LIKE search over text, newest matches first."""
    if not query:
        raise ValueError("query must not be empty")
    order = newest_first()
    cols = ["id", "message_id", "chat_title", "message_text", "message_date"]
    hits = (posts.where(F.col("message_text").ilike(like_pattern(query)))
            .select(*cols).orderBy(*order).limit(limit))
    return _with_position(hits, order, "rank").select("rank", *cols)


def search_ranked(staged: DataFrame, query: str, limit: int = 50,
                  limit_last: bool = False) -> DataFrame:
    """Search text, title or username; keep the newest ``limit`` matches, then
    rank them: 1.5 when the text starts with the query, 1.0 when it contains
    it, else 0.0 (literal, case-insensitive comparisons)."""
    if query is None or not query.strip():
        raise ValueError("query must not be blank")
    _check("limit", limit, 1, 100)
    pattern = like_pattern(query)
    match = (F.col("message_text").ilike(pattern) | F.col("chat_title").ilike(pattern)
             | F.col("sender_username").ilike(pattern))
    cols = ["message_id", "message_text", "sender_username", "chat_title", "message_date"]
    recency = newest_first("message_date", "message_id")
    low = F.lower(F.coalesce(F.col("message_text"), F.lit("")))
    q = F.lit(query.lower())
    score = (F.when(low.startswith(q), F.lit(1.5))
             .when(low.contains(q), F.lit(1.0)).otherwise(F.lit(0.0)))
    hits = staged.where(match).select(*cols).withColumn("relevance_score", score)
    if limit_last:
        order = [F.col("relevance_score").desc()] + recency
        top = hits.orderBy(*order).limit(limit)
    else:
        top = hits.orderBy(*recency).limit(limit)
        order = [F.col("relevance_score").desc()] + recency
    return _with_position(top, order, "rank").select("rank", *cols, "relevance_score")


def message_previews(posts: DataFrame, limit: int = 10, width: int = 100) -> DataFrame:
    """Newest messages with the first ``width`` code points of their text."""
    order = newest_first()
    top = (posts.select("id", "channel_name", "chat_title", "message_date",
                        F.substring("message_text", 1, width).alias("message_preview"),
                        "has_media")
           .orderBy(*order).limit(limit))
    return _with_position(top, order, "rank").select(
        "rank", "id", "channel_name", "chat_title", "message_date", "message_preview", "has_media")


def message_by_id(staged: DataFrame, message_id: int) -> DataFrame:
    """The fact row with this surrogate id (filter pushed into the scan)."""
    return (staged.where(F.col("message_id") == F.lit(message_id).cast("long"))
            .select("message_id", "telegram_message_id", "chat_title", "channel_name",
                    "message_text", "message_date", "has_media", "has_image")
            .limit(1))


def channel_exists(posts: DataFrame, channel_name: str | None) -> DataFrame:
    """One row: the name and whether any row has exactly this ``chat_title``.

    The scan stops at the first match (``limit(1)``) and pushes the equality
    filter into Parquet.
    """
    name = F.lit(channel_name).cast("string")
    hit = posts.where(F.col("chat_title") == name).select(F.lit(1).alias("one")).limit(1)
    return hit.agg(F.count(F.lit(1)).alias("n")).select(
        name.alias("channel_name"), (F.col("n") > 0).alias("exists"))
