"""Mix sources to target weights along a curriculum that changes over the course of training.

Every source gets a target: its weight's share of the words to be trained on,
held between a least and a greatest number of passes over the source.  A
schedule says how much of the source is wanted at each moment.  Its integral
is the source's cumulative demand; inverting that turns "this document begins
after so many words of its source" into a position between 0 and 1 in
training.  Sorting by position gives the training order.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.ordering import running_total
from rxpulse.llm.words import WORD
from rxpulse.sources.tables import stored


def word_count(text: str | Column) -> Column:
    """Words of a whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pattern_weights(sources: DataFrame, pattern: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Weigh sources by a repeating pattern, in code point order with NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*(F.lit(float(w)) for w in pattern))
    return sources.select("source", F.get(values, F.pmod(rank - 1, F.lit(len(pattern)))).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, least: float = 0.0,
                   most: float = 2.0) -> DataFrame:
    """``target`` words of each source: ``share`` of all words, dealt out by weight.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source`` and
    ``weight``.  No target is below ``least`` or above ``most`` times its
    source's size; what that frees or takes is dealt out again by weight among
    the others.  That is one level times the weight for all sources within
    their bounds.  The level is found where the sum over sources, a line with
    a bend at each bound, reaches the words wanted.
    """
    s = sizes.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    s = s.withColumns({"_low": F.col("source_size") * float(least), "_high": F.col("source_size") * float(most)})
    wanted = sizes.agg((F.sum("source_size") * float(share)).alias("_wanted"), F.sum(F.col("source_size") * float(least)).alias("_floor"))
    bends = s.where("weight > 0").select(F.explode(F.array(
        F.struct((F.col("_low") / F.col("weight")).alias("at"), F.col("weight").alias("slope")),
        F.struct((F.col("_high") / F.col("weight")).alias("at"), (-F.col("weight")).alias("slope")))).alias("b"))
    bends = bends.groupBy("b.at").agg(F.sum("b.slope").alias("slope"))
    line = Window.orderBy("at")
    bends = bends.withColumns({"slope": F.sum("slope").over(line), "next": F.lead("at").over(line)})
    bends = bends.withColumn("rise", F.coalesce(F.sum(F.col("slope") * (F.col("next") - F.col("at"))).over(
        line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    reached = bends.crossJoin(wanted).where(F.col("_floor") + F.col("rise") <= F.col("_wanted"))
    level = reached.agg(F.max_by(F.when(F.col("next").isNull() | (F.col("slope") < 1e-9), F.col("at")).otherwise(
        F.col("at") + (F.col("_wanted") - F.col("_floor") - F.col("rise")) / F.col("slope")), "at").alias("_level"))
    target = F.greatest("_low", F.least("_high", F.coalesce("_level", F.lit(0.0)) * F.col("weight")))
    return s.crossJoin(level).select("source", *(c for c in weights.columns if c != "source"), target.alias("target"), "source_size")


def position(done: Column, start: Column, end: Column) -> Column:
    """When the share ``done`` of a source's demand is reached, if its weight moves evenly from ``start`` to ``end``.

    The demand up to moment u is ``start * u + (end - start) * u**2 / 2``, as a
    share of its value at 1; this is its inverse.
    """
    area = done * (start + end) / 2
    return 2 * area / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0))))


def training_order(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, least: float = 0.0,
                   most: float = 2.0, seed: int = 0, also: tuple[str, ...] = ()) -> DataFrame:
    """Place every pass over every document in training order.

    Needs ``doc_id``, ``text`` and ``source``.  Returns one row per document:
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``taken`` (words the mix takes, all passes together) and ``passes``, an
    array of (position, words).  Rows are sorted by the position of the first
    pass; documents that the mix leaves out come last.

    A source's documents stand in hashed order; the mix runs through them
    until the target is reached, ``most`` times at most, and cuts the last
    document there.  Weights move evenly from ``weight`` at the start to ``end_weight``
    at the end; without that column they move to the mean, so heavy sources
    fade and light ones grow.  NULL is a source of its own; NULL texts have
    size 0.  Repeated rows are separate documents.  Columns named in ``also`` are
    returned too.
    """
    slim = stored(docs.select("doc_id", *also, "source", word_count("text").alias("size"),
                              F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit(2**63 - 1)).alias("_order")), "sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = pattern_weights(sizes) if weights is None else weights
    targets = source_targets(sizes, weights, share, least, most)
    if "end_weight" not in targets.columns:
        targets = targets.crossJoin(targets.agg(F.avg("weight").alias("end_weight")))
    targets = stored(targets, "targets")
    placed = running_total(slim, ["source"], "_order", "size", "_before")
    # Sources are few next to documents; Spark broadcasts their targets if they are small and splits hot sources if not.
    t = targets.withColumnRenamed("source", "_source")
    placed = placed.join(t, F.col("source").eqNullSafe(F.col("_source")))
    goal = F.round("target").cast("long")

    def taken_from(k):
        start = F.col("_before") + F.col("source_size") * k
        words = F.greatest(F.lit(0), F.least(start + F.col("size"), goal) - start)
        done = F.least(F.lit(1.0), start / F.greatest(F.col("target"), F.lit(1.0)))
        return F.struct(position(done, F.col("weight"), F.col("end_weight")).alias("position"), words.cast("long").alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max(0, -int(-most // 1) - 1))), taken_from),
                      lambda p: p["words"] > 0)
    return placed.select(
        "doc_id", *also, "source", "size", "source_size", "target", passes.alias("passes")).withColumn(
        "taken", F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"])).orderBy(
        F.coalesce(F.get("passes", F.lit(0))["position"], F.lit(2.0)), "doc_id")
