"""Advertising campaigns: the same post, copied or slightly reworded, over several channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import text
from rxpulse.llm.ngram_join import Alike
from rxpulse.operators import similar_sets
from rxpulse.operators.components import connected_components
from rxpulse.operators.joins import expand_group_pairs
from rxpulse.operators.partitioning import spread_if_narrow
from rxpulse.sources.tables import stored


LIKE = Alike(part=80)  # per cent of all terms


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of term sets that share at least 80% of all their terms."""
    a = sets.select(F.col("node").alias("a"), F.col("terms").alias("_a"))
    b = sets.select(F.col("node").alias("b"), F.col("terms").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return pairs.distinct().join(a, "a").join(b, "b").where(
        5 * shared >= 4 * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def advert_campaigns(posts: DataFrame, min_terms: int = 5, dense: int = similar_sets.DENSE) -> DataFrame:
    """One row per group of near-identical posts that runs over two channels or more.

    Posts with the same set of terms count as one set.  Similar sets of up to
    ``dense`` terms meet in buckets, longer ones are compared in blocks.  Each
    set is first compared with one other per bucket, which joins most copies
    of an advert; after that only sets of different groups are compared.  So a
    text with very many variants is not compared with itself pair by pair, and
    no link is lost.
    """
    terms = F.array_sort(F.array_distinct(text.terms(F.col("message_text"))))
    members = stored(spread_if_narrow(posts.where(F.col("channel_name").isNotNull()).select(
        "id", "channel_name", "message_date", "message_text")).select(
        "id", "channel_name", "message_date", terms.alias("terms")).where(F.size("terms") >= min_terms)
        .withColumn("wording", F.sha2(F.array_join("terms", " "), 256)), "advert-terms")
    sets = stored(members.groupBy("wording").agg(F.min("id").alias("node"), F.first("terms").alias("terms")), "advert-sets")
    buckets = stored(similar_sets.shared_buckets(sets, LIKE, dense), "advert-buckets")

    sketch = similar_sets.SKETCH
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("node", *sketch)).alias("hub")).select(
        "bucket", F.col("hub.node").alias("a"), *(F.col(f"hub.{c}").alias(f"{c}_hub") for c in sketch))
    near = buckets.join(hubs, "bucket").where((F.col("node") != F.col("a")) & similar_sets.may_be_alike(LIKE, "", "_hub"))
    first = _alike(near.select("a", F.col("node").alias("b")), sets).unionByName(similar_sets.long_links(sets, LIKE, dense))
    first = stored(first, "advert-links")
    joined = connected_components(first)
    grouped = stored(buckets.join(joined, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("part"), *sketch), "advert-parts")
    parts = expand_group_pairs(grouped.select("bucket", "part").distinct(), ["bucket"], "part")
    rest = expand_group_pairs(grouped, ["bucket", "part"], "node", parts).where(similar_sets.may_be_alike(LIKE)).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
    groups = connected_components(first.unionByName(_alike(rest, sets)))

    labels = sets.join(groups, "node", "left").select("wording", F.coalesce("component", "node").alias("group"))
    order = F.struct(F.col("message_date").isNull(), F.col("message_date"), F.col("id"))
    return (members.select("id", "channel_name", "message_date", "wording").join(labels, "wording").groupBy("group")
            .agg(F.min("id").alias("campaign_id"), F.count(F.lit(1)).alias("messages"),
                 F.sort_array(F.collect_set("channel_name")).alias("channels"),
                 F.min("message_date").alias("first_posted"), F.max("message_date").alias("last_posted"),
                 F.min_by("channel_name", order).alias("first_channel"))
            .where(F.size("channels") >= 2).drop("group"))
