"""Pack pieces of text into as few sequences of fixed capacity as possible.

Only the histogram of piece lengths matters, and it has at most as many
entries as the capacity, however many pieces there are.  A configuration says
how many pieces of each length share a sequence.  Choosing how often to use
each configuration is a linear program; multiplicative weights solve it, with
a knapsack dynamic program finding the best configurations at the current
prices.  Each is used a whole number of times, and the few pieces that fit no
good configuration any more are packed best fit.
The pieces then take their places by their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.ordering import running_total
from rxpulse.llm.tokens import word_tokenizer
from rxpulse.llm.words import slices
from rxpulse.sources.tables import stored


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The highest total price of pieces that fit into each room from 0 to ``capacity``."""
    best = np.zeros(capacity + 1)
    for room in range(int(lengths[0]), capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        best[room] = max(best[room - 1], (best[room - lengths[:n]] + prices[:n]).max())
    return best


def best_configuration(lengths: np.ndarray, prices: np.ndarray, best: np.ndarray, left: np.ndarray, liking: np.ndarray) -> dict[int, int] | None:
    """One of the most valuable fillings of a sequence, from pieces that are left; None if it ends up short.

    Many fillings have the same price; ``liking`` says which lengths go first.
    """
    found: dict[int, int] = {}
    room, price = len(best) - 1, 0.0
    while best[room] > 0:
        n = np.searchsorted(lengths, room, side="right")
        good = (best[room - lengths[:n]] + prices[:n] >= best[room] - 1e-9) & (left[:n] > 0)
        for k, times in found.items():
            if k < n and left[k] <= times:
                good[k] = False
        if not good.any():
            room -= 1
            continue
        k = int(np.where(good, liking[:n], -1).argmax())
        found[k] = found.get(k, 0) + 1
        price += prices[k]
        room -= int(lengths[k])
    return found if price >= 0.9999 * best[-1] else None


def solve(histogram: dict[int, int], capacity: int, rounds: int = 60) -> list[tuple[dict[int, int], int]]:
    """Configurations (length: pieces) and how many sequences use each; every piece of the histogram gets a place.

    Each round prices the lengths, finds configurations of the highest price
    and uses them for its share of the sequences, never for more pieces than
    there are.  Lengths served faster than the rest lose price by a factor.
    """
    plan = []
    lengths = np.array(sorted(k for k, n in histogram.items() if n), dtype=np.int64)
    demand = np.array([histogram[int(k)] for k in lengths], dtype=np.int64)
    left = demand.copy()
    random = np.random.default_rng(5)
    for r in range(rounds):
        at = np.flatnonzero(left)
        if not len(at):
            break
        own, total = lengths[at], int(lengths @ left)
        wanted = left[at] / demand[at]
        ahead = np.clip(total / (lengths @ demand) - wanted, 0, None)
        prices = own / capacity * np.exp(-np.where(ahead > 0.3, ahead, 0))
        best = knapsack(own, prices, capacity)
        quota = -(-total // (capacity * (rounds - r)))
        tries = 0
        while quota and tries < 40:
            # Long pieces go first, and among similar ones those of which most are left; if that leads nowhere, any order.
            order = own / capacity if not tries else random.random(len(own)) * (1 + own / capacity)
            found = best_configuration(own, prices, best, left[at], np.floor(10 * left[at] / demand[at]) / 10 / (1 + tries) + order)
            if not found:
                tries += 1
                continue
            tries = 0
            most = min(int(left[at[k]]) // n for k, n in found.items())
            times = min(quota, max(1, most // 2))
            plan.append(({int(own[k]): n for k, n in found.items()}, times))
            for k, n in found.items():
                left[at[k]] -= n * times
            quota -= times
    return plan + best_fit(dict(zip(lengths.tolist(), left.tolist())), capacity)


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences with the longest piece left that fits, and repeat each filling as often as the pieces allow."""
    left = {k: n for k, n in left.items() if n}
    lengths, plan = sorted(left), []
    while lengths:
        found, room, top = {}, capacity, len(lengths)
        while True:
            top = bisect_right(lengths, room, 0, top)
            while top and left[lengths[top - 1]] <= found.get(lengths[top - 1], 0):
                top -= 1
            if not top:
                break
            k = lengths[top - 1]
            n = min(room // k, left[k] - found.get(k, 0))
            found[k] = found.get(k, 0) + n
            room -= n * k
        times = min(left[k] // n for k, n in found.items())
        plan.append((found, times))
        for k, n in found.items():
            left[k] -= n * times
            if not left[k]:
                lengths.remove(k)
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go by rank: (length, first rank, ranks, pieces per sequence, first sequence, offset)."""
    rows, used, sequence = [], {}, 0
    for found, times in plan:
        offset = 0
        for length in sorted(found, reverse=True):
            n = found[length]
            first = used.get(length, 0)
            rows.append((length, first, n * times, n, sequence, offset))
            used[length] = first + n * times
            offset += n * length
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, stop: int = 0, width: int = 4) -> DataFrame:
    """Cut documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Ids are unsigned little-endian integers of ``width`` bytes, 4 or 2; two are
    enough for vocabularies of up to 65,536 tokens.  A document is its token ids and then ``stop``; NULL counts as an empty
    text.  Only documents over ``capacity`` are cut, into full pieces and a rest.
    """
    def cut(batches):
        codes = word_tokenizer(tokenizer)
        end = np.array([stop], "<u4").tobytes()
        if len(codes.ends) > 256 ** width:
            raise ValueError(f"the vocabulary's ids need more than {width} bytes")
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), 4 << 20):
                rows = []
                for doc, ids in zip(batch.column("doc_id").slice(at, len(part)).to_pylist(),
                                    codes.encode([t or "" for t in part.to_pylist()])):
                    ids += end
                    rows += [(doc, i // (4 * capacity), i // 4, len(ids[i:i + 4 * capacity]) // 4, ids[i:i + 4 * capacity])
                             for i in range(0, len(ids), 4 * capacity)]
                if width != 4:
                    rows = [(*row, np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()) for *row, ids in rows]
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048, aside: str | None = None) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``; other columns are kept,
    and repeated rows are separate pieces.  Sequences have no gaps.  A large
    column can be put ``aside``: it is moved once, when all places are known.
    """
    if aside:
        whole = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "whole-pieces")
        placed = pack(whole.drop(aside), capacity)
        return placed.join(whole.select("_piece", aside), "_piece").select(*pieces.columns, "sequence_id", "offset")
    order = F.xxhash64(*(c for c in pieces.columns)).bitwiseAND(F.lit(2**63 - 1))
    pieces = stored(pieces.withColumn("_order", order), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = places(solve(histogram, capacity))
    # Places are few: a configuration repeats, and there are no more of them than lengths, rounds and leftovers.
    spark = pieces.sparkSession
    by_length: dict[int, list] = {}
    for length, *place in rows:
        by_length.setdefault(length, []).append(place)
    table = spark.createDataFrame(
        [(k, v) for k, v in by_length.items()],
        "_length long, _places array<struct<first:long,ranks:long,each:long,sequence:long,offset:long>>")
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), ["length"], "_order", "_one", "_rank")
    place = F.filter("_places", lambda p: (p["first"] <= F.col("_rank")) & (F.col("_rank") < p["first"] + p["ranks"]))[0]
    kept = [c for c in pieces.columns if c != "_order"]
    nth = F.col("_rank") - F.col("_place.first")
    return (ranked.join(F.broadcast(table), F.col("length") == F.col("_length")).withColumn("_place", place)
            .select(*kept, (F.col("_place.sequence") + F.expr("(_rank - _place.first) div _place.each")).alias("sequence_id"),
                    (F.col("_place.offset") + nth % F.col("_place.each") * F.col("length")).alias("offset")))
