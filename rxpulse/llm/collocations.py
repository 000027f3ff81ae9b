"""Phrases whose words occur together far more often than by chance, for each language.

The first pass counts words.  The second counts pairs of common words by one
number each, which is half as much to move as the pairs.  The third counts the
pairs whose number is common, and longer phrases made of such pairs.  Counts
are kept in counting quotient filters, which the tasks merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.counting_filter import FILTER, Members, members, merge_filters, permuted, task_filters
from rxpulse.llm.runs import byte_set, find_runs
from rxpulse.llm.words import mixed, slices
from rxpulse.sources.tables import stored

BREAKS = byte_set(".,;:!?\n\v\f\r")  # no phrase crosses these
BLANKS = byte_set(" \t")

_FILTER_SIZE = 1 << 19  # n-grams of one quotient, about


def _language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def _words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple]:
    """Of each slice of texts: the runs, each one's id and piece, and which text it is in.

    An id stands for a word in its language.
    """
    at = 0
    for part in slices(batch.column("text"), 4 << 20):
        found = find_runs(part, BREAKS | BLANKS)
        owner = np.repeat(np.arange(len(part)), np.diff(found.first))
        keys = batch.column("key").slice(at, len(part)).to_numpy().view(np.uint64)
        ids = mixed(found.hashes ^ mixed(keys + np.uint64(seed))[owner])
        pieces = np.cumsum(BREAKS[found.raw])[found.begin] + owner
        yield found, ids, pieces, owner + at
        at += len(part)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``id``, ``n``."""
    def count(batches):
        for batch in batches:
            langs = batch.column("lang")
            for found, ids, _, owner in _words(batch, seed):
                distinct, first, n = np.unique(ids, return_index=True, return_counts=True)
                begin, end = found.begin[first], found.end[first]
                raw = found.raw.tobytes()
                names = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(owner[first])), pa.array(names, pa.binary()).cast(pa.string()),
                     pa.array(distinct.view(np.int64)), pa.array(n)], ["lang", "word", "id", "n"])

    rows = docs.withColumn("key", F.xxhash64("lang")).mapInArrow(count, "lang string, word string, id long, n long")
    return rows.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def numbered_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """All words with ids of their own, and the seed of these ids."""
    seed = 0
    while True:
        words = stored(count_words(docs, seed), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1  # two words share an id


def _with_parts(ids: np.ndarray, pieces: np.ndarray, size: int, fine: np.ndarray, part: int) -> np.ndarray:
    """All phrases of ``size`` words within one piece whose parts of ``part`` words are all ``fine``: one row of ids per word."""
    count = max(len(ids) - size + 1, 0)
    whole = pieces[:count] == pieces[size - 1:]
    for i in range(size - part + 1):
        whole &= fine[i:count + i]
    at = np.flatnonzero(whole)
    return np.stack([ids[at + i] for i in range(size)])


def common_pairs(docs: DataFrame, seed: int, words: Members, bits: int, least: int) -> DataFrame:
    """The numbers, as ``ids``, of all pairs of common words that occur ``least`` times or more.

    Two pairs may share a number, so a few rarer pairs may be among them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches):
        numbers, = task_filters([1], bits)
        for batch in batches:
            for _, ids, pieces, _ in _words(batch, seed):
                pairs = _with_parts(ids, pieces, 2, shared.value.has(ids[None]), 1)
                if pairs.size:
                    yield from numbers.add(permuted(pairs)[:1])
        yield from numbers.flush()

    return merge_filters(docs.withColumn("key", F.xxhash64("lang")).mapInArrow(count, FILTER), least)


def count_phrases(docs: DataFrame, seed: int, longest: int, pairs: Members, bits: int, least: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more: ``ids`` and ``n``.

    ``pairs`` knows the common pairs; phrases with other pairs are not counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches):
        filters = task_filters(range(2, longest + 1), bits)
        for batch in batches:
            for _, ids, pieces, _ in _words(batch, seed):
                fine = shared.value.has(np.stack([ids[:-1], ids[1:]]))
                for one in filters:
                    phrases = _with_parts(ids, pieces, one.size, fine, 2)
                    if phrases.size:
                        yield from one.add(phrases)
        for one in filters:
            yield from one.flush()

    return merge_filters(docs.withColumn("key", F.xxhash64("lang")).mapInArrow(count, FILTER), least)


def _part(start, length):
    return F.slice("ids", start, length)


def weakest_cuts(phrases: DataFrame, single: DataFrame) -> DataFrame:
    """Cut each phrase of two words or more where its parts belong together least.

    ``phrases`` has ``ids`` and ``n``; ``single`` has the same for words, with
    their ``lang`` and that language's ``total`` of words.  The score of a cut is the
    phrase's count over what its parts' counts would give by chance, times 1000.
    """
    known = phrases.select("ids", "n").unionByName(single.select("ids", "n"))
    size = F.size("ids")
    cuts = phrases.join(single.select(F.col("ids")[0].alias("_first"), "lang", "total"), F.col("ids")[0] == F.col("_first")).select(
        "ids", F.col("n").alias("a"), "lang", "total", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("cut")).alias("_left"), _part(F.col("cut") + 1, size - F.col("cut")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(known.select(F.col("ids").alias(side), F.col("n").alias(name)), side)
    # Decimals, as the products may pass 64 bits.
    score = F.expr("1000 * cast(a as decimal(16, 0)) * cast(total as decimal(16, 0))"
                   " div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    return cuts.withColumn("score", score).groupBy("ids", "a", "lang", "total").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("ids", "lang", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that never occur outside one longer phrase.

    It is enough to look one word further: what a longer phrase covers, the
    phrases between cover too.
    """
    size = F.size("ids")
    parts = phrases.where(size > 2).select(
        F.explode(F.array(_part(F.lit(1), size - 1), _part(F.lit(2), size - 1))).alias("ids"), F.col("n").alias("_longer"))
    longest = parts.groupBy("ids").agg(F.max("_longer").alias("_longer"))
    return phrases.join(longest, "ids", "left").where(F.col("_longer").isNull() | (F.col("_longer") < F.col("n"))).drop("_longer")


def phrases_by_language(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    Texts are taken in lower case (A-Z only).  A phrase has 2 to ``longest``
    words of one piece of text and occurs ``least`` times or more, overlaps
    included.  Phrases that never occur outside one longer phrase are left out.
    Equal scores go by count, then by the phrase itself.

    A NULL ``lang`` counts as ``und``.  NULL and empty texts hold no words;
    repeated rows count each time.
    """
    docs = _language(docs)
    words, seed = numbered_words(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    often = words.where(F.col("n") >= least).join(totals, "lang").select("lang", "word", F.array("id").alias("ids"), "n", "total")
    single = stored(often, "common-words")
    running = totals.agg(F.sum("total")).first()[0] or 0
    bits = max(4, (running // _FILTER_SIZE).bit_length())
    pairs = stored(common_pairs(docs, seed, members(single), bits, least), "common-pairs")
    found = stored(count_phrases(docs, seed, longest, members(pairs), bits, least), "common-phrases")
    scored = stored(weakest_cuts(found, single).join(without_parts(found).select("ids"), "ids", "left_semi"), "scored-phrases")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top).drop("_rank")
    spelled = (near.select("ids", F.posexplode("ids").alias("_at", "_id"))
               .join(single.select(F.col("ids")[0].alias("_id"), "word"), "_id")
               .groupBy("ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda w: w["word"]), " ")
                                   .alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return near.join(spelled, "ids").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
