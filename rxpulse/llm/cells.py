"""Compare the members of groups block by block, whatever the size of a group.

A group is cut into blocks.  Each block is a cell of its own: its members are
compared with one another and with the members of all later blocks, which
visit it.  A cell reports, for each member, how many links it found and one
member that it is connected to, so its output never grows with the number of
pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITORS = 1024


class Cell:
    """Members of one block, how many links each has, and which of them are connected."""

    def __init__(self, key: int):
        self.key, self.parts, self.ids = key, [], None

    def close(self, load, links) -> None:
        """All members are here: compare them with one another."""
        table = pa.concat_batches(self.parts)
        self.ids = table.column("id").to_numpy(zero_copy_only=False)
        self.members, self.parts = load(table), []
        self.root = np.arange(len(self.ids))
        found = links(self.members, self.members)
        np.fill_diagonal(found, False)
        self.count = found.sum(1)
        some = np.flatnonzero(self.count)
        self.join(found[:, some], some)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, found: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Connect members that share a linked column; returns each column's first linked member."""
        first = found.argmax(0) if found.shape[1] else np.zeros(0, np.int64)
        for f in np.unique(first):
            same = first == f
            others = np.flatnonzero(found[:, same].any(1))
            for i in (others if own is None else np.concatenate((others, own[same]))).tolist():
                a, b = self.find(i), self.find(f)
                self.root[max(a, b)] = min(a, b)
        return first

    def visit(self, part: pa.RecordBatch, load, links) -> tuple:
        found = links(self.members, load(part))
        self.count += found.sum(1)
        n = found.sum(0)
        some = np.flatnonzero(n)
        first = self.join(found[:, some])
        return part.column("id").to_numpy(zero_copy_only=False)[some], n[some], self.ids[first]

    def result(self) -> tuple:
        some = np.flatnonzero(self.count)
        return self.ids[some], self.count[some], self.ids[[self.find(i) for i in some.tolist()]] if len(some) else self.ids[:0]


def compare_cells(rows: DataFrame, load: Callable, links: Callable) -> DataFrame:
    """Compare members with members and visitors of the same cell.

    ``rows`` has ``cell`` and ``id`` (BIGINT), ``home`` (whether the row is a
    member) and what ``load`` needs to turn a batch into an object.
    ``links(a, b)`` gives the matrix of links between two such objects.
    Returns ``id``, ``n_links`` and ``peer`` for rows with links; sum
    ``n_links`` over cells.
    """
    def compare(batches):
        cell = None
        for batch in batches:
            keys, home = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "home"))
            new = np.flatnonzero((keys[1:] != keys[:-1]) | (home[1:] != home[:-1])) + 1
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(keys)]):
                if a == b:
                    continue
                if cell is None or cell.key != keys[a]:
                    if cell is not None:
                        if cell.ids is None:
                            cell.close(load, links)
                        yield batch_of(cell.result())
                    cell = Cell(keys[a]) if home[a] else None
                if cell is None:  # visitors of a block without members
                    continue
                if home[a]:
                    cell.parts.append(batch.slice(a, b - a))
                    continue
                if cell.ids is None:
                    cell.close(load, links)
                for at in range(a, b, VISITORS):
                    yield batch_of(cell.visit(batch.slice(at, min(VISITORS, b - at)), load, links))
        if cell is not None:
            if cell.ids is None:
                cell.close(load, links)
            yield batch_of(cell.result())

    def batch_of(columns):
        return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, np.int64)) for c in columns], ["id", "n_links", "peer"])

    return rows.repartition("cell").sortWithinPartitions("cell", F.desc("home")).mapInArrow(
        compare, "id long, n_links long, peer long")


def group_cells(rows: DataFrame, group: str, nth: str, size: int) -> DataFrame:
    """Deal the rows of each ``group``, numbered from 0 by ``nth``, to cells of ``size`` members."""
    block = F.floor(F.col(nth) / size)
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), block))).select(
        F.xxhash64(group, "_block").alias("cell"), (F.col("_block") == block).alias("home"),
        *(c for c in rows.columns if c not in (group, nth)))
