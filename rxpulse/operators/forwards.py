"""Where forwarded messages come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.sources.tables import stored

CHANNEL_PEER = r"^PeerChannel\(channel_id=([0-9]+)\)\z"


def peer_chat_id(forward_from: Column) -> Column:
    """Chat id of the channel that ``forward_from`` names; NULL when it names none."""
    return F.when(forward_from.rlike(CHANNEL_PEER), F.concat(
        F.lit("-100"), F.regexp_extract(forward_from, CHANNEL_PEER, 1)).try_cast("bigint"))


def _latest_sources(rows: DataFrame) -> DataFrame:
    """Each forward of ``rows`` with the last row before it that has its text, in the channel it came from.

    Rows of one channel and text are ordered day by day, and each day starts
    from the last row of the days before: a text repeated very often is not
    sorted in one task.
    """
    place = ["chat", "digest", "day"]
    source = F.struct("message_date", "id", (F.col("from_chat").isNotNull()).alias("forwarded"), "original")
    known = rows.where(F.col("message_date").isNotNull() & F.col("digest").isNotNull()).withColumn(
        "day", F.to_date("message_date"))
    events = known.select(F.col("chat_id").alias("chat"), "digest", "day", "message_date", "id", "chat_id",
                          F.lit(1).alias("turn"), source.alias("source")).unionByName(
        known.where(F.col("from_chat").isNotNull()).select(
            F.col("from_chat").alias("chat"), "digest", "day", "message_date", "id", "chat_id",
            F.lit(0).alias("turn"), F.lit(None).alias("source")))
    same_day = Window.partitionBy(*place).orderBy("message_date", "id", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("chat", "digest").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*place).agg(F.max("source").alias("_last")).withColumn(
        "_before", F.max("_last").over(days_before)).drop("_last")
    return (events.withColumn("_near", F.last("source", ignorenulls=True).over(same_day)).where("turn = 0")
            .join(days, place).select("id", "chat_id", "chat", F.coalesce("_near", "_before").alias("source")))


def forward_chains(posts: DataFrame) -> DataFrame:
    """Start and length of the chain behind every message forwarded from a monitored channel.

    A forward's source is the last earlier message with exactly its text in
    the channel it names.  Chains are followed by doubling: each round joins
    the unfinished forwards to what is known of the one they have reached, so
    a chain of length L takes about log2(L) rounds.  Sources are always
    earlier, so there are no cycles.  Forwards without text or date, or whose
    source was never collected, are their own origin.
    """
    peers = posts.select("id", "chat_id", "message_date", peer_chat_id(F.col("forward_from")).alias("peer"),
                         F.col("forward_from").isNull().alias("original"),
                         F.when(F.col("message_text") != "", F.sha2("message_text", 256)).alias("digest"))
    monitored = posts.select(F.col("chat_id").alias("from_chat")).where("from_chat IS NOT NULL").distinct()
    rows = stored(peers.join(monitored, F.col("peer") == F.col("from_chat"), "left"), "forwards")
    undated = rows.where(F.col("from_chat").isNotNull() & (F.col("message_date").isNull() | F.col("digest").isNull()))
    found = _latest_sources(rows)
    found = found.unionByName(undated.select("id", "chat_id", F.col("from_chat").alias("chat"),
                                             F.lit(None).cast(found.schema["source"].dataType).alias("source")))
    has_source = F.col("source").isNotNull()
    state = stored(found.select(
        "id", "chat_id", F.col("source.id").alias("source_id"),
        F.coalesce("source.id", "id").alias("origin_id"),
        F.when(has_source, F.col("chat")).otherwise(F.col("chat_id")).alias("origin_chat_id"),
        F.lit(1).alias("hops"), F.coalesce("source.original", F.lit(False)).alias("traced"),
        F.when(F.col("source.forwarded"), F.col("source.id")).alias("next")), "forward-chains")
    while not state.where("next IS NOT NULL").isEmpty():
        ahead = state.select(F.col("id").alias("next"), *[F.col(c).alias(f"_{c}") for c in (
            "origin_id", "origin_chat_id", "hops", "traced", "next")])
        moved = state.where("next IS NOT NULL").join(ahead, "next").select(
            "id", "chat_id", "source_id", F.col("_origin_id").alias("origin_id"),
            F.col("_origin_chat_id").alias("origin_chat_id"), (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_traced").alias("traced"), F.col("_next").alias("next"))
        state = stored(state.where("next IS NULL").unionByName(moved), "forward-chains")
    return state.drop("next")
