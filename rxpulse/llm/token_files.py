"""Count tokens per document in flat token files that have no index.

A token file is nothing but ids one after the other; a separator id ends each
document.  Files are read in blocks, each by its own task, and numpy finds the
separators.  A document may start many blocks before it ends: a prefix scan
over the blocks' last separators tells where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpulse.sources.tables import stored


def separators(spark: SparkSession, folder: str, separator: int, width: int = 2, block_ids: int = 1 << 22) -> DataFrame:
    """Where documents end: ``path``, ``block``, ``nth`` in the block, ``end`` in ids from the file's start, ``closed``.

    Ids are unsigned little-endian integers of ``width`` bytes.  Ids after a
    file's last separator are a document that isn't ``closed``.  Bytes too few
    for an id at a file's end are ignored.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", F.expr(f"length div {width}").alias("ids")).where("ids > 0")
    blocks = files.select("path", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(ids - 1) div {block_ids}"))).alias("block"))

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                source, path = fs.FileSystem.from_uri(row["path"])
                first = row["block"] * block_ids
                with source.open_input_file(path) as file:
                    raw = file.read_at(width * min(block_ids, row["ids"] - first), width * first)
                ids = np.frombuffer(raw, f"<u{width}")
                ends = np.flatnonzero(ids == separator) + first
                closed = np.ones(len(ends), dtype=bool)
                if first + len(ids) == row["ids"] and ids[-1] != separator:
                    ends, closed = np.append(ends, row["ids"]), np.append(closed, False)
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * n, pa.string()), pa.array(np.full(n, row["block"])), pa.array(np.arange(n)),
                     pa.array(ends), pa.array(closed)], ["path", "block", "nth", "end", "closed"])

    return blocks.repartition("path", "block").mapInArrow(scan, "path string, block long, nth long, end long, closed boolean")


def document_token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2,
                          block_ids: int = 1 << 22) -> DataFrame:
    """One row per document of all token files below ``folder``.

    Returns ``path``, ``document`` (its number in the file, from 0), ``start``
    (ids before it), ``n_tokens`` without the separator, and ``closed``: false
    where a file ends before the document's separator.
    """
    ends = stored(separators(spark, folder, separator, width, block_ids), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(F.max("end").alias("_last"), F.count("*").alias("_n")).select(
        "path", "block", (F.coalesce(F.max("_last").over(before), F.lit(-1)) + 1).alias("_open"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("path", "block").orderBy("nth")
    start = F.coalesce(F.lag("end").over(inside) + 1, "_open")
    return ends.join(carried, ["path", "block"]).select(
        "path", (F.col("_first") + F.col("nth")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"), "closed")
