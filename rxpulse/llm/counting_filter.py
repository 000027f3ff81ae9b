"""Counting quotient filters over word n-grams: exact counts in sorted arrays that merge without their words.

An n-gram is packed as one 64-bit id per word.  An invertible step mixes the
other words into the first id, which spreads n-grams evenly, however common
their first word is.  The top bits of the result, the quotient, say which
filter an n-gram belongs to.  Everything else, the remainder, is kept in full
beside its count, so no two n-grams are ever confused.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.words import mixed

_HELD = 1 << 21  # n-grams that a filter holds at most before it sorts them
_SHARED = 15 * _HELD  # numbers, ids and counts, that all filters of a task hold
FILTER = "size int, quotient long, remainders binary, counts binary"


def permuted(grams: np.ndarray) -> np.ndarray:
    """Mix the later words of each n-gram (one column each) into its first; applying it again undoes it."""
    out = grams.copy()
    rest = np.zeros(grams.shape[1], np.uint64)
    for row in grams[1:]:
        rest = mixed(rest * np.uint64(3) + row)
    out[0] ^= rest
    return out


def tally(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort permuted n-grams and add up the counts of equal ones."""
    order = np.argsort(grams[0])
    grams = grams[:, order]
    same = grams[0, 1:] == grams[0, :-1]
    if (same & (grams[1:, 1:] != grams[1:, :-1]).any(0)).any():  # different n-grams with equal first numbers
        again = np.lexsort(grams[::-1])
        order, grams = order[again], grams[:, again]
    new = np.ones(grams.shape[1], dtype=bool)
    new[1:] = (grams[:, 1:] != grams[:, :-1]).any(0)
    starts = np.flatnonzero(new)
    return grams[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


class CountingFilter:
    """Counts of the n-grams of one size that a task has seen since it last passed them on."""

    def __init__(self, size: int, bits: int, most: int = _HELD):
        self.size, self.bits, self.most = size, bits, most
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, grams: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count n-grams, given as one row of ids per word; gives a batch of filters when full."""
        self.parts.append((permuted(grams), np.ones(grams.shape[1], np.int64)))
        self.held += grams.shape[1]
        if self.held > self.most:
            self.compact()
            if self.held > self.most // 2:
                yield from self.flush()

    def compact(self) -> None:
        self.parts = [tally(*(np.concatenate(c, axis=-1) for c in zip(*self.parts)))]
        self.held = self.parts[0][0].shape[1]

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Pass on what is held, as one sorted filter per quotient."""
        if self.held:
            self.compact()
            (grams, counts), = self.parts
            quotients = grams[0] >> np.uint64(64 - self.bits)
            starts = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1])))
            rows = [(self.size, int(quotients[a]), grams[:, a:b].tobytes(), counts[a:b].tobytes())
                    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(quotients)])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["size", "quotient", "remainders", "counts"])
        self.parts, self.held = [], 0


def task_filters(sizes: Iterable[int], bits: int) -> list[CountingFilter]:
    """One filter per size for a task; many of them hold less each."""
    sizes = list(sizes)
    most = min(_HELD, _SHARED // sum(size + 1 for size in sizes))
    return [CountingFilter(size, bits, most) for size in sizes]


def merge_filters(filters: DataFrame, least: int) -> DataFrame:
    """Merge all tasks' filters; returns the n-grams (``ids``) that occur ``least`` times or more, and ``n``.

    Filters of one size and quotient meet in one task.  Quotients are even in
    size, and the caller sets their number by the size of the corpus, so a
    merge holds little.
    """
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts = None, []

        def result() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            grams, counts = tally(*(np.concatenate(c, axis=-1) for c in zip(*parts)))
            often = counts >= least
            grams, counts = permuted(grams[:, often]), counts[often]
            ids = pa.array(np.ascontiguousarray(grams.T).ravel().view(np.int64))
            ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * len(grams))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, ids), pa.array(counts)], ["ids", "n"])

        for batch in batches:
            for size, quotient, remainders, counts in zip(*(batch.column(i) for i in range(4))):
                if (size, quotient) != key:
                    yield from result()
                    key, parts = (size, quotient), []
                parts.append((np.frombuffer(remainders.as_buffer(), np.uint64).reshape(size.as_py(), -1),
                              np.frombuffer(counts.as_buffer(), np.int64)))
        yield from result()

    return filters.repartition("size", "quotient").sortWithinPartitions("size", "quotient").mapInArrow(
        merge, "ids array<long>, n long")


class Members:
    """A table of bits that knows every n-gram put in; others are mostly, not always, told apart.

    It has 8 MB at most, whatever the number of n-grams.  A fuller table only
    lets more n-grams pass.
    """

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.bits = words, bits

    def has(self, grams: np.ndarray) -> np.ndarray:
        slot = permuted(grams)[0] >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def members(phrases: DataFrame, most_bits: int = 26) -> Members:
    """The ``Members`` of all n-grams in column ``ids``, which are all of one size."""
    bits = min(most_bits, max(10, (64 * phrases.count()).bit_length()))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(1 << bits - 6, np.uint64)
        for batch in batches:
            if len(batch):
                ids = batch.column("ids").flatten().to_numpy().view(np.uint64).reshape(len(batch), -1).T
                slot = permuted(ids)[0] >> np.uint64(64 - bits)
                np.bitwise_or.at(words, slot >> np.uint64(6), np.uint64(1) << (slot & np.uint64(63)))
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], ["at", "word"])

    words = np.zeros(1 << bits - 6, np.uint64)
    marked = phrases.select("ids").mapInArrow(mark, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word"))
    found = marked.toArrow()
    words[found.column("at").to_numpy()] = found.column("word").to_numpy().view(np.uint64)
    return Members(words, bits)
