"""Channel analyses: threads, reach, lengths, terms, copies, trends and lags.

Scale notes.  Per-channel top-k uses a ``row_number`` filter, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle, so a hot
channel's final task sees at most ``tasks x k`` rows.  Exact order
statistics use a range-sorted global numbering (``assign_sequential_ids``),
which splits a hot channel over many tasks.  Near-duplicate search finds every
pair (``similar_sets``).  Reply chains are resolved by pointer
doubling: ``log2(longest chain)`` joins, each checkpointed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse import lexicons
from rxpulse.functions import dates, text
from rxpulse.llm.ngram_join import Alike
from rxpulse.operators import joins, similar_sets, vision
from rxpulse.operators.keys import assign_sequential_ids
from rxpulse.operators.partitioning import spread_if_narrow
from rxpulse.session import shared_dir
from rxpulse.sources.tables import stored


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


# --- threads -------------------------------------------------------------------

def reply_threads(posts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Thread root, depth and size of every message, following replies to the end.

    Pointer doubling: each round replaces a node's pointer by its pointer's
    pointer and adds the distances, so chains of length L resolve in
    ``ceil(log2 L)`` rounds.  Nodes still not at a root after enough rounds
    lie on (or lead into) a cycle and get NULL results.
    """
    spark = posts.sparkSession
    shared_dir(spark)
    nodes = posts.select("message_id", "reply_to_msg_id").where(F.col("message_id").isNotNull())
    ids = nodes.select(F.col("message_id").alias("reply_to_msg_id"), F.lit(True).alias("_known"))
    # Most messages are no replies; they need no join and would all meet in one partition.
    linked = (nodes.where(F.col("reply_to_msg_id").isNotNull()).join(ids, "reply_to_msg_id", "left")
              .select("message_id",
                      F.when(F.col("_known"), F.col("reply_to_msg_id")).alias("parent_message_id"))
              .unionByName(nodes.where(F.col("reply_to_msg_id").isNull()).select(
                  "message_id", F.col("reply_to_msg_id").alias("parent_message_id"))))
    linked = linked.checkpoint(eager=True)
    total = linked.count()
    rounds = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(max(total, 2)))) + 1
    # state: node, ptr (current ancestor, itself for a root), dist, done (ptr is a root)
    state = linked.select(
        "message_id",
        F.coalesce("parent_message_id", "message_id").alias("ptr"),
        F.when(F.col("parent_message_id").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("parent_message_id").isNull().alias("done"))
    state = state.checkpoint(eager=True)
    # Each round joins only unresolved nodes: resolved ones (all replies of a
    # hot thread after a round or two) drop out of the probe side.  Resolved
    # rows are kept as a list of checkpointed pieces, never rewritten.
    resolved_parts = [state.where(F.col("done"))]
    pending = state.where(~F.col("done")).checkpoint(eager=True)
    pending_count = pending.count()

    def union(parts):
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    for _ in range(rounds):
        if pending_count == 0:
            break
        hop = union(resolved_parts + [pending]).select(
            F.col("message_id").alias("ptr"), F.col("ptr").alias("ptr2"),
            F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        stepped = (pending.join(hop, "ptr", "left")
                   .select("message_id", F.col("ptr2").alias("ptr"),
                           (F.col("dist") + F.col("dist2")).alias("dist"),
                           F.coalesce(F.col("done2"), F.lit(False)).alias("done"))
                   .checkpoint(eager=True))
        resolved_parts.append(stepped.where(F.col("done")))
        pending = stepped.where(~F.col("done"))
        still = pending.count()
        if still == pending_count:
            # Chains always shrink; what remains lies on or leads into a cycle.
            break
        pending_count = still
    state = union(resolved_parts + [pending])
    resolved = state.select("message_id", F.when(F.col("done"), F.col("ptr")).alias("root_message_id"),
                            F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))
    sizes = (resolved.where(F.col("root_message_id").isNotNull())
             .groupBy("root_message_id").agg(F.count(F.lit(1)).alias("thread_size")))
    return (linked.join(resolved, "message_id").join(sizes, "root_message_id", "left")
            .select("message_id", "parent_message_id", "root_message_id", "depth", "thread_size"))


# --- approximate per-channel statistics ---------------------------------------

def approx_distinct_senders(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct senders per channel."""
    return posts.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("sender_id", rsd).alias("approx_senders"))


def message_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of text length per channel."""
    n = text.code_point_length(F.col("message_text"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (posts.where(F.col("message_text").isNotNull())
            .groupBy("channel_name").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("channel_name", "messages", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def frequent_terms(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms per channel (exact counts, map-side combined)."""
    rows = spread_if_narrow(posts.where(F.col("channel_name").isNotNull()).select("channel_name", "message_text"))
    words = rows.select("channel_name", F.explode(text.terms(F.col("message_text"))).alias("term"))
    counts = words.groupBy("channel_name", "term").agg(F.count(F.lit(1)).alias("approx_count"))
    return top_per_group(counts, ["channel_name"], [F.col("approx_count").desc(), F.col("term")], k) \
        .select("channel_name", "rank", "term", "approx_count")


# --- copies ------------------------------------------------------------------------

def near_duplicate_posts(posts: DataFrame, threshold: float = 0.8, min_terms: int = 5, chunk_rows: int = 1024,
                         dense: int = similar_sets.DENSE) -> DataFrame:
    """Cross-channel message pairs whose term sets have Jaccard >= ``threshold``.

    Identical term sets are grouped first.  Similar sets of up to ``dense``
    terms meet in buckets (``similar_sets``) and are verified with the exact
    Jaccard; longer ones are compared in blocks.  Pairs of sets are then
    expanded to messages per (set, channel) group, so only cross-channel pairs
    are ever formed: a copied text repeated inside one channel costs nothing.
    Both the bucket pairs and the message pairs are spread in chunks of
    ``chunk_rows`` (``joins.expand_group_pairs``), so a hot bucket or a widely
    copied text never lands whole in one task.  Message ids are unique, so
    every pair is formed exactly once and needs no de-duplication.
    """
    like = Alike(part=math.floor(threshold * 1000 + 1e-6), whole=1000)
    # Term sets feed several branches (sets, channel groups, message sides):
    # extract them once and cut the lineage.
    members = stored(spread_if_narrow(posts.where(F.col("channel_name").isNotNull())
                                      .select("id", "channel_name", "message_text"))
                     .select("id", "channel_name",
                             F.array_sort(F.array_distinct(text.terms(F.col("message_text")))).alias("terms"))
                     .where(F.size("terms") >= min_terms)
                     .withColumn("set_key", F.xxhash64(F.col("terms"))), "post-terms")
    sets = stored(members.groupBy(F.col("set_key").alias("node")).agg(
        F.first("terms").alias("terms"), F.count(F.lit(1)).alias("messages"),
        F.min("id").alias("id"), F.min("channel_name").alias("channel_name")), "post-sets")
    buckets = stored(similar_sets.shared_buckets(sets, like, dense), "post-buckets")
    in_bucket = joins.expand_group_pairs(buckets, ["bucket"], "node", chunk_rows=chunk_rows).where(similar_sets.may_be_alike(like))
    candidates = in_bucket.select(F.least("node_a", "node_b").alias("key_a"),
                                  F.greatest("node_a", "node_b").alias("key_b")).distinct()
    ta = sets.select(F.col("node").alias("key_a"), F.col("terms").alias("terms_a"))
    tb = sets.select(F.col("node").alias("key_b"), F.col("terms").alias("terms_b"))
    sim = (F.size(F.array_intersect("terms_a", "terms_b"))
           / F.size(F.array_union("terms_a", "terms_b")))
    # Long texts can be similar in very many pairs.  Where both were posted
    # once, the pair of sets is the pair of messages and moves no further.
    long = similar_sets.long_pairs(sets, like, dense).where(F.col("similarity") >= threshold)
    once = (F.col("messages_a") == 1) & (F.col("messages_b") == 1)
    similar = (candidates.join(ta, "key_a").join(tb, "key_b")
               .select("key_a", "key_b", sim.alias("similarity"))
               .where(F.col("similarity") >= threshold)
               .unionByName(long.where(~once).select(F.col("node_a").alias("key_a"), F.col("node_b").alias("key_b"), "similarity")))
    # Pairs of (set, channel) groups in different channels: across similar
    # sets, and inside one set across its channels.
    groups = members.select("set_key", "channel_name").distinct()
    ga = groups.select(F.col("set_key").alias("set_key_a"), F.col("channel_name").alias("channel_name_a"))
    gb = groups.select(F.col("set_key").alias("set_key_b"), F.col("channel_name").alias("channel_name_b"))
    across = (similar.join(ga, F.col("key_a") == F.col("set_key_a"))
              .join(gb, F.col("key_b") == F.col("set_key_b"))
              .where(F.col("channel_name_a") != F.col("channel_name_b"))
              .select("set_key_a", "channel_name_a", "set_key_b", "channel_name_b", "similarity"))
    within = (ga.join(gb, F.col("set_key_a") == F.col("set_key_b"))
              .where(F.col("channel_name_a") < F.col("channel_name_b"))
              .select("set_key_a", "channel_name_a", "set_key_b", "channel_name_b",
                      F.lit(1.0).alias("similarity")))
    pairs = joins.expand_group_pairs(members.select("set_key", "channel_name", "id"),
                                     ["set_key", "channel_name"], "id",
                                     group_pairs=across.unionByName(within), chunk_rows=chunk_rows)
    columns = ["id_a", "id_b", "channel_name_a", "channel_name_b", "similarity"]
    pairs = pairs.select(*columns).unionByName(
        long.where(once & (F.col("channel_name_a") != F.col("channel_name_b"))).select(*columns))
    lo = F.col("id_a") < F.col("id_b")
    return pairs.select(
        F.when(lo, F.col("id_a")).otherwise(F.col("id_b")).alias("id_a"),
        F.when(lo, F.col("id_b")).otherwise(F.col("id_a")).alias("id_b"),
        F.when(lo, F.col("channel_name_a")).otherwise(F.col("channel_name_b")).alias("channel_a"),
        F.when(lo, F.col("channel_name_b")).otherwise(F.col("channel_name_a")).alias("channel_b"),
        "similarity")


def cross_channel_reposts(posts: DataFrame) -> DataFrame:
    """Normalised texts found in two or more channels."""
    norm = text.normalized_text(F.col("message_text"))
    rows = spread_if_narrow(posts.select("message_text", "channel_name", "message_date")).select(
        norm.alias("text"), "channel_name", "message_date").where(
        F.col("text").isNotNull() & (F.col("text") != ""))
    return (rows.groupBy("text").agg(
        F.count_distinct("channel_name").alias("channel_count"),
        F.sort_array(F.collect_set("channel_name")).alias("channels"),
        F.count(F.lit(1)).alias("message_count"),
        F.min("message_date").alias("first_posted"))
        .where(F.col("channel_count") >= 2))


# --- mentions and trends -----------------------------------------------------

def product_mentions_monthly(posts: DataFrame) -> DataFrame:
    """Mentioning messages per channel, month and product category."""
    rows = (posts.select("channel_name", F.date_format("message_date", "yyyy-MM").alias("month"),
                         "message_date", F.lower("message_text").alias("_low"))
            .select("channel_name", "month", "message_date",
                    F.explode(text.product_categories(F.col("_low"), lowered_input=True)).alias("product_name")))
    return rows.groupBy("channel_name", "month", "product_name").agg(
        F.count(F.lit(1)).alias("mention_count"), F.max("message_date").alias("last_mentioned"))


def keyword_weekly_trend(posts: DataFrame, words=lexicons.MEDICAL_ENTITIES) -> DataFrame:
    """Messages mentioning each entity word per Monday week, with channel counts."""
    rows = (posts.where(F.col("message_date").isNotNull() & F.col("message_text").isNotNull())
            .select(dates.week_start(F.to_date("message_date")).alias("week_start"), "channel_name",
                    F.lower("message_text").alias("_low"))
            .select("week_start", "channel_name",
                    F.explode(text.words_present(F.col("_low"), words, lowered_input=True)).alias("keyword")))
    return rows.groupBy("keyword", "week_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("channel_name").alias("channels"))


def channel_urgency_profile(posts: DataFrame) -> DataFrame:
    """Urgency tiers and mean keyword sentiment per channel by the text rules."""
    low = F.col("_low")
    rows = (posts.select("channel_name", text.lowered(F.col("message_text")).alias("_low"))
            .select("channel_name", text.urgency_level(low, lowered_input=True).alias("u"),
                    text.sentiment_score(low, lowered_input=True).alias("s")))
    return rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("u") == "high").alias("high"),
        F.count_if(F.col("u") == "medium").alias("medium"),
        F.count_if(F.col("u") == "normal").alias("normal"),
        F.avg("s").alias("avg_sentiment"))


def hourly_posting_pattern(posts: DataFrame) -> DataFrame:
    """Messages per channel, weekday (Sunday 0) and UTC hour."""
    return (posts.where(F.col("message_date").isNotNull())
            .groupBy("channel_name", dates.day_of_week_sunday0(F.col("message_date")).alias("day_of_week"),
                     F.hour("message_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages")))


# --- channels, senders, forwards --------------------------------------------------

def sender_activity(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Most active individual senders per channel (channel's own posts excluded)."""
    rows = posts.where(F.col("channel_name").isNotNull() & F.col("sender_id").isNotNull()
                       & (F.col("chat_id").isNull() | (F.col("sender_id") != F.col("chat_id"))))
    named = F.col("sender_username").isNotNull() & (F.col("sender_username") != "")
    latest = F.max_by(F.when(named, F.col("sender_username")),
                      F.when(named, F.struct(F.col("message_date"), F.col("id"))))
    per_sender = rows.groupBy("channel_name", "sender_id").agg(
        F.count(F.lit(1)).alias("messages"), latest.alias("last_username"))
    return top_per_group(per_sender, ["channel_name"], [F.col("messages").desc(), F.col("sender_id")], limit) \
        .select("channel_name", "rank", "sender_id", "messages", "last_username")


def channel_title_history(posts: DataFrame) -> DataFrame:
    """Every (chat id, title) used, with counts, first/last seen and title count."""
    per_title = (posts.where(F.col("chat_id").isNotNull() & F.col("chat_title").isNotNull())
                 .groupBy("chat_id", "chat_title").agg(
                     F.count(F.lit(1)).alias("messages"),
                     F.min("message_date").alias("first_seen"),
                     F.max("message_date").alias("last_seen")))
    titles = per_title.groupBy("chat_id").agg(F.count(F.lit(1)).alias("title_count"))
    return per_title.join(titles, "chat_id")


def forward_sources(posts: DataFrame) -> DataFrame:
    """Forwarded sources: kind, numeric id, messages, channels, first forward."""
    f = F.col("forward_from")
    digits = F.regexp_extract(f, r"(\d+)", 1)
    return (posts.where(f.isNotNull()).groupBy("forward_from").agg(
        F.count(F.lit(1)).alias("forwarded_messages"),
        F.count_distinct("channel_name").alias("channels"),
        F.min("message_date").alias("first_forwarded"))
        .select("forward_from",
                F.when(f.startswith("PeerChannel("), "channel").when(f.startswith("PeerUser("), "user")
                .otherwise("other").alias("source_kind"),
                F.when(digits != "", digits.try_cast("long")).alias("source_id"),
                "forwarded_messages", "channels", "first_forwarded"))


# --- collection lag ----------------------------------------------------------------

def collection_lag(posts: DataFrame) -> DataFrame:
    """Per channel: lag from posting to collection (hours), exact lower median,
    maximum and share above seven days.

    The median is the ``ceil(n/2)``-th smallest lag.  Rows are numbered in
    ``(channel, lag)`` order with a range-sorted numbering, so a hot channel
    is spread over many tasks; each channel's median row is then picked by
    its number.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("message_date"), F.col("scraped_at")) / F.lit(3.6e9)
    rows = (posts.where(F.col("message_date").isNotNull() & F.col("scraped_at").isNotNull())
            .select(F.col("channel_name"), lag.alias("lag")))
    stats = rows.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_hours"),
        (F.count_if(F.col("lag") > 168) / F.count(F.lit(1))).alias("late_share"))
    numbered = assign_sequential_ids(rows, [F.col("channel_name").asc_nulls_first(), F.col("lag")], 0, "_n")
    firsts = numbered.groupBy(F.col("channel_name").alias("_ch")).agg(
        F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    want = firsts.select("_ch", (F.col("_first") + F.ceil(F.col("_cnt") / 2) - 1).alias("_n"))
    medians = numbered.select("_n", F.col("lag").alias("median_lag_hours")).join(want, "_n")
    return (stats.join(medians, stats["channel_name"].eqNullSafe(medians["_ch"]))
            .select("channel_name", "messages", "median_lag_hours", "max_lag_hours", "late_share"))


# --- photos ---------------------------------------------------------------------------

def photo_coverage(posts: DataFrame, images: DataFrame, detections: DataFrame) -> DataFrame:
    """Photo messages per channel with stored path, lake file and detections."""
    photos = posts.where(F.col("media_type") == lexicons.PHOTO_MEDIA_TYPE) \
        .select("channel_name", "message_id", "media_path")
    files = images.select(F.col("path").alias("media_path")).distinct().withColumn("_file", F.lit(True))
    found = detections.where(F.col("message_id").isNotNull()).select("message_id").distinct() \
        .withColumn("_det", F.lit(True))
    joined = photos.join(files, "media_path", "left").join(found, "message_id", "left")
    return joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("photo_messages"),
        F.count_if(F.col("media_path").isNotNull()).alias("with_path"),
        F.count_if(F.coalesce(F.col("_file"), F.lit(False))).alias("with_file"),
        F.count_if(F.coalesce(F.col("_det"), F.lit(False))).alias("with_detections"))


def image_text_agreement(posts: DataFrame, detections: DataFrame) -> DataFrame:
    """Photo messages cross-tabbed by medical image score and medical text."""
    latest = (detections.where(F.col("message_id").isNotNull())
              .groupBy("message_id").agg(F.max_by(F.col("detection_results"),
                                                  F.struct(F.col("processed_at"), F.col("id"))).alias("boxes")))
    image_medical = vision.medical_score(vision.medical_objects(F.col("boxes"))) > 0.5
    photos = posts.where(F.col("media_type") == lexicons.PHOTO_MEDIA_TYPE).select(
        "message_id", text.lowered(F.col("message_text")).alias("_low"))
    joined = photos.join(latest, "message_id")
    return (joined.select(image_medical.alias("image_medical"),
                          text.any_present(F.col("_low"), lexicons.MEDICAL_ENTITIES, lowered_input=True)
                          .alias("text_medical"))
            .groupBy("image_medical", "text_medical").agg(F.count(F.lit(1)).alias("messages")))


# --- monitoring of the enrichment and collection --------------------------------------

def enrichment_drift(posts: DataFrame, enrichment_rows: DataFrame) -> DataFrame:
    """Per channel: stored enrichment rows that disagree with today's text rules.

    Each stored row is compared with the rules applied to its message's
    current text: entity list, sentiment (to a tenth) and urgency.  Rows
    pointing at no loaded message are left out.  A high ``any_mismatch``
    says a channel's stored enrichment is stale and worth re-running.
    """
    low = F.col("_low")
    current = (posts.select(F.col("id").alias("raw_message_id"), "channel_name",
                            text.lowered(F.col("message_text")).alias("_low"))
               .select("raw_message_id", "channel_name",
                       text.medical_entities(low, lowered_input=True).alias("_e"),
                       text.sentiment_score(low, lowered_input=True).alias("_s"),
                       text.urgency_level(low, lowered_input=True).alias("_u")))
    stored = enrichment_rows.select("raw_message_id", "medical_entities", "sentiment_score", "urgency_level")
    joined = stored.join(current, "raw_message_id")
    entity = ~F.col("medical_entities").eqNullSafe(F.col("_e"))
    sentiment = ~F.round(F.col("sentiment_score"), 1).eqNullSafe(F.round(F.col("_s"), 1))
    urgency = ~F.col("urgency_level").eqNullSafe(F.col("_u"))
    return joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count_if(entity).alias("entity_mismatch"),
        F.count_if(sentiment).alias("sentiment_mismatch"),
        F.count_if(urgency).alias("urgency_mismatch"),
        F.count_if(entity | sentiment | urgency).alias("any_mismatch"))


def enrichment_coverage_by_channel(posts: DataFrame, enrichment_rows: DataFrame) -> DataFrame:
    """Per channel: loaded messages, how many have stored enrichment, and the newest run.

    Enrichment rows are first reduced to one row per message (repeated runs
    of a message count once, partial per task), then joined to the loaded
    messages on their surrogate id; rows pointing at no loaded message drop
    out.  A low ``coverage`` or an old ``newest_processed_at`` marks a
    channel whose enrichment is behind.
    """
    per_message = (enrichment_rows.where(F.col("raw_message_id").isNotNull())
                   .groupBy("raw_message_id").agg(F.max("processed_at").alias("_newest")))
    joined = (posts.select(F.col("id").alias("raw_message_id"), "channel_name")
              .join(per_message.withColumn("_enriched", F.lit(True)), "raw_message_id", "left"))
    return joined.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_enriched").alias("enriched_messages"),
        (F.count("_enriched") / F.count(F.lit(1))).alias("coverage"),
        F.max("_newest").alias("newest_processed_at"))


def channel_growth_monthly(posts: DataFrame) -> DataFrame:
    """Per month: messages, channels posting and channels seen for the first time.

    A channel's first month comes from a per-channel aggregate (one row per
    channel), joined back to the per-(month, channel) counts.
    """
    dated = posts.where(F.col("message_date").isNotNull()).select(
        "channel_name", F.date_format("message_date", "yyyy-MM").alias("month"))
    per_channel_month = dated.groupBy("month", "channel_name").agg(F.count(F.lit(1)).alias("_n"))
    first_month = (dated.where(F.col("channel_name").isNotNull()).groupBy("channel_name")
                   .agg(F.min("month").alias("_first")))
    joined = per_channel_month.join(first_month, "channel_name", "left")
    return joined.groupBy("month").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count_distinct("channel_name").alias("active_channels"),
        F.count_if(F.col("_first") == F.col("month")).alias("new_channels"))


def detection_class_trend(detections: DataFrame) -> DataFrame:
    """Per processing month and class: detected boxes and images holding the class."""
    boxes = (detections.where(F.col("processed_at").isNotNull())
             .select("id", F.date_format("processed_at", "yyyy-MM").alias("month"),
                     F.explode("detection_results").alias("b"))
             .select("id", "month", F.coalesce(F.col("b.class_name"), F.lit("unknown")).alias("class_name")))
    return boxes.groupBy("month", "class_name").agg(
        F.count(F.lit(1)).alias("boxes"), F.count_distinct("id").alias("images"))
