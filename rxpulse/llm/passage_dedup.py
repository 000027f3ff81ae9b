"""Find passages that documents share, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where chunks end, so an
insertion shifts no boundary further on and equal passages are cut alike
wherever they stand.  Runs of chunks that are long enough to be no accident
are looked up in other documents; runs that lie alike in the same other
document join into passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.llm.words import byte_values, mixed, slices, span_hashes, utf8_buffer
from rxpulse.sources.tables import stored

WINDOW = 16
MEAN_BYTES = 32
LEAST_BYTES = 8
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def cut_points(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted chunk starts of a buffer of texts: each text's start, and wherever the rolling hash says so."""
    gear, roll = _GEAR[raw], np.zeros(len(raw), np.uint16)
    for k in range(WINDOW):
        roll[k:] += gear[:len(raw) - k] << np.uint16(k)
    cut = np.zeros(len(raw), dtype=bool)
    cut[1:] = (roll[:-1] < (1 << 16) // MEAN_BYTES) & (raw[1:] & 0xC0 != 0x80)  # between characters only
    near = np.zeros(len(raw), dtype=bool)  # of cuts close together, the first counts
    for k in range(1, LEAST_BYTES):
        near[k:] |= cut[:len(raw) - k]
    cut &= ~near
    full = starts[:-1][np.diff(starts) > 0]
    for k in range(WINDOW):  # the window would reach into the text before
        cut[np.minimum(full + k, len(raw) - 1)] = False
    cut[full] = True
    return np.flatnonzero(cut)


def powers(exponents: np.ndarray) -> np.ndarray:
    """Powers of an odd base modulo 2**64; negative exponents give inverses."""
    found, left = np.ones(len(exponents), np.uint64), np.abs(exponents)
    scale = np.where(exponents < 0, np.uint64(_INVERSE), np.uint64(_BASE))
    while left.any():
        odd = left & 1 == 1
        found[odd] *= scale[odd]
        scale *= scale
        left = left >> 1
    return found


def windows(docs: DataFrame, least_words: int) -> DataFrame:
    """The shortest run of chunks of ``least_words`` or more from every chunk on, where the text is long enough.

    Returns ``doc_id``, ``text`` (a hash that tells texts of one id apart),
    the ``digest`` of the run, its ``start`` and ``end`` in characters, and the
    text's words up to either (``words_start``, ``words_end``; their difference
    counts the run's words, cut ones too).  ``before`` sums up all chunks ahead
    of the run, each scaled by the power of its place.
    """
    def cut(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(part)).to_numpy(zero_copy_only=False)
                at += len(part)
                raw, starts = utf8_buffer(part)
                if not len(raw):
                    continue
                begin = cut_points(raw, starts)
                end = np.append(begin[1:], len(raw))
                owner = np.searchsorted(starts, begin, side="right") - 1
                chars = np.concatenate(([0], np.cumsum(raw & 0xC0 != 0x80)))
                inside = raw > 32
                first = inside.copy()
                first[1:] &= ~inside[:-1]
                full = starts[:-1][np.diff(starts) > 0]
                first[full] = inside[full]
                words = np.concatenate(([0], np.cumsum(first)))
                words_start = words[begin] - (inside[begin] & ~first[begin])
                last = np.maximum(np.searchsorted(words[end], words_start + least_words), np.arange(len(begin)))
                start = chars[begin] - chars[starts[owner]]
                scale = powers(start)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(span_hashes(byte_values(raw), begin, end) * scale)))
                head = sums[np.searchsorted(begin, starts)]  # up to each text
                texts = (mixed((head[1:] - head[:-1]) ^ np.diff(starts).astype(np.uint64)) >> np.uint64(33)).astype(np.int32)
                k = np.flatnonzero(last < len(begin))
                k = k[owner[last[k]] == owner[k]]
                own, last = owner[k], last[k]
                digest = mixed((sums[last + 1] - sums[k]) * powers(-start[k]) + (end[last] - begin[k]).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[own]), pa.array(texts[own]), pa.array(digest.view(np.int64)), pa.array(start[k].astype(np.int32)),
                    pa.array((chars[end[last]] - chars[starts[own]]).astype(np.int32)),
                    pa.array((words_start[k] - words[starts[own]]).astype(np.int32)),
                    pa.array((words[end[last]] - words[starts[own]]).astype(np.int32)),
                    pa.array((sums[k] - head[own]).view(np.int64))],
                    ["doc_id", "text", "digest", "start", "end", "words_start", "words_end", "before"])

    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, text int, digest long, start int, end int, words_start int, words_end int, before long")


def aligned(pairs: DataFrame) -> DataFrame:
    """Add ``same``: two windows at one ``shift`` from the first document have equal values if all text between is equal too."""
    def compare(batches):
        for batch in batches:
            shift = batch.column("shift").to_numpy().astype(np.int64)
            own, other = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "first_before"))
            same = own - other * powers(-shift)
            kept = batch.drop_columns(["before", "first_before"])
            yield kept.append_column("same", pa.array(same.view(np.int64)))

    kept = [f"{c} {t}" for c, t in pairs.dtypes if c not in ("before", "first_before")]
    return pairs.mapInArrow(compare, ", ".join([*kept, "same long"]))


def shared_passages(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Passages of whole texts that other documents hold too, of ``least_words`` or more.

    Returns ``doc_id``, ``start`` and ``end`` in characters, ``words``,
    ``first_doc_id`` and ``kept``: true where this document is the one to keep
    the passage.  A passage is one unbroken stretch that ``first_doc_id`` holds
    in whole.  That is the smallest id with some ``least_words`` of it, so
    where parts of a stretch have different first documents, each has a row of
    its own, and rows may overlap.  The first document has a row for every such
    stretch that lies in no longer one.

    A passage loses up to about a chunk at either end, so ``least_words`` lies
    well below the length of passages that must not be missed.  Repeated rows
    count once; different texts under one id have their own passages.  NULL and
    empty texts have none.

    Counts are summed before they are shuffled, and the joins are ones that
    Spark splits where a digest is frequent.
    """
    found = windows(docs, least_words)
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last")).where(
        "first_doc_id < _last").drop("_last")
    hits = stored(found.join(shared, "digest"), "windows")
    # Of a window that the first document repeats, the first and the last place: copies of the whole text align at both ends.
    place = F.struct("start", "text", "before")
    places = hits.where("doc_id = first_doc_id").groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).select(
        "digest", F.explode(F.array_distinct(F.array("a", "b"))).alias("p")).select(
        "digest", F.col("p.start").alias("_start"), F.col("p.text").alias("first_text"), F.col("p.before").alias("first_before"))
    pairs = hits.where("doc_id > first_doc_id").join(places, "digest").withColumn("shift", F.col("_start") - F.col("start"))
    stretches = stored(aligned(pairs.drop("digest", "_start")).groupBy(
        "doc_id", "text", "first_doc_id", "first_text", "shift", "same").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("words_end") - F.min("words_start")).cast("long").alias("words")), "stretches")
    kept = stretches.select(F.col("first_doc_id").alias("doc_id"), F.col("first_text").alias("text"), "first_doc_id",
                            (F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end"), "words")
    longest = stretches.select(kept.columns).union(kept).groupBy("doc_id", "text", "first_doc_id", "start").agg(
        F.max("end").alias("end"), F.max("words").alias("words"))
    before = Window.partitionBy("doc_id", "text", "first_doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn("_reach", F.coalesce(F.max("end").over(before), F.lit(0))).where("end > _reach").select(
        "doc_id", "start", "end", "words", "first_doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("kept"))
