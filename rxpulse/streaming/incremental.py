"""Load lake files as they arrive, with a checkpoint.

Each micro-batch goes through ``foreachBatch`` and the rules of the batch
load: rejects to quarantine, first occurrence per key, keys loaded before the
stream skipped, new ids after the largest one given out.

A batch never looks at the rows of earlier ones.  Appended rows carry the file
and position they come from, and the earliest row of each key counts.  So the
table does not depend on how files are split into batches or in which order
they arrive, and a batch costs the same after a year as on the first day.
``merge_batches`` folds finished batches into one table without the rows that
lost, which keeps reads cheap.

Every output of batch ``n`` is written to its own ``batch=n`` folder in
overwrite mode.  A batch replayed after a crash recomputes identical rows and
replaces its own folder, so nothing is lost or doubled, however often the job
is stopped and restarted.  No watermark is used: old messages are accepted
however late they arrive.  ``rxpulse.streaming.live`` keeps counts and alerts up to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse import lexicons
from rxpulse.functions import dates, text
from rxpulse.operators import loading
from rxpulse.operators.keys import assign_sequential_ids, max_value
from rxpulse.operators.loading import LOADED_SCHEMA
from rxpulse.session import shared_dir
from rxpulse.sources.tables import complete_versions, stored

ORIGIN = ["file_path", "position"]


@dataclass
class StreamPaths:
    root: str

    @property
    def appended(self) -> str:
        return f"{self.root}/appended"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def last_ids(self) -> str:
        return f"{self.root}/last_ids"


APPENDED_SCHEMA = LOADED_SCHEMA + ", file_path string, position int, matched array<string>"


def _batch_writer(spark: SparkSession, base: DataFrame, paths: StreamPaths, run_ts: datetime, keys: Sequence[str]):
    # The base table does not change while the stream runs: take its largest id once.
    base_max = max_value(base, "id")

    def handle(files: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, folder: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/batch={batch_id}")

        start = base_max
        if batch_id > 0:
            start = max(start, max_value(spark.read.parquet(f"{paths.last_ids}/batch={batch_id - 1}"), "last_id"))
        prepared = loading.lake_messages(files).checkpoint(eager=True)
        put(loading.rejected_rows(prepared), paths.quarantine)
        fresh = assign_sequential_ids(loading.new_messages(base, prepared, keys), ORIGIN, start)
        matched = text.words_present(F.col("message_text"), lexicons.HIGH_URGENCY_WORDS)
        appended = put(fresh.withColumns({"created_at": dates.ntz_literal(run_ts), "matched": matched}).select(
            *loading.LOADED_COLUMNS, *ORIGIN, "matched").sortWithinPartitions(*keys), paths.appended)
        put(appended.agg(F.coalesce(F.max("id"), F.lit(start)).alias("last_id")), paths.last_ids)
    return handle


def lake_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files as they arrive anywhere below ``folder``, however old their modification times are."""
    reader = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def start_incremental_load(spark: SparkSession, files: DataFrame, base: DataFrame, out_root: str,
                           checkpoint: str, run_ts: datetime, available_now: bool = True,
                           keys: Sequence[str] = ("message_id",)):
    """Start loading a stream of lake files (``file_path``, ``content``); returns the query.

    ``base`` is the loaded table before the stream started; outputs go
    below ``out_root``.  With ``available_now`` the query processes what has
    arrived and stops; otherwise it keeps running.
    """
    shared_dir(spark)
    writer = (files.writeStream.foreachBatch(_batch_writer(spark, base, StreamPaths(out_root), run_ts, keys))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _appended(spark: SparkSession, out_root: str) -> tuple[DataFrame | None, DataFrame]:
    """The newest complete merge, and the rows of later batches."""
    paths = StreamPaths(out_root)
    merges = complete_versions(spark, paths.merged, "through")
    batches = [n for n in complete_versions(spark, paths.appended, "batch") if not merges or n > merges[-1]]
    merged = spark.read.schema(APPENDED_SCHEMA).parquet(f"{paths.merged}/through={merges[-1]}") if merges else None
    if not batches:
        return merged, spark.createDataFrame([], APPENDED_SCHEMA)
    return merged, spark.read.schema(APPENDED_SCHEMA).parquet(*(f"{paths.appended}/batch={n}" for n in batches))


def _beaten(merged: DataFrame | None, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Where the rows stand whose key an earlier place in the lake holds too.

    Only keys and places are compared, and of merged rows only those whose key came again.
    """
    rows = later.select(*keys, *ORIGIN)
    if merged is not None:
        again = merged.select(*keys, *ORIGIN).alias("m").join(
            rows.select(*keys).distinct().alias("k"), loading.key_match(keys, "m", "k"), "left_semi")
        rows = rows.unionByName(again)
    place = F.struct(*ORIGIN)
    held = rows.groupBy(*keys).agg(F.min(place).alias("_first"), F.collect_set(place).alias("_all")).where(F.size("_all") > 1)
    return held.select(F.explode(F.array_except("_all", F.array("_first"))).alias("_place")).select("_place.*")


def appended_messages(spark: SparkSession, out_root: str, keys: Sequence[str] = ("message_id",),
                      small: int = 1_000_000) -> DataFrame:
    """The messages added by the stream, each from the earliest place in the lake that holds it.

    Texts stay where they are: the places of rows that lost since the last
    merge are sent to all tasks if there are at most ``small`` of them.  If there are
    more, both sides are shuffled, and a merge is due.
    """
    merged, later = _appended(spark, out_root)
    rows = later if merged is None else merged.unionByName(later)
    beaten = stored(_beaten(merged, later, keys), "replaced-rows")
    count = beaten.count()
    if not count:
        return rows
    return rows.join(F.broadcast(beaten) if count <= small else beaten, ORIGIN, "left_anti").select(*rows.columns)


def merge_batches(spark: SparkSession, out_root: str, keys: Sequence[str] = ("message_id",)) -> int | None:
    """Fold all finished batches into one table of key-sorted files, one row per key; returns the last batch in it.

    Rows are rewritten where they lie, without a shuffle, and many small files
    become few.  A merge counts once it is complete: readers see the last one
    before until then, and one that was cut short is repeated.  Folders of
    merged batches and older merges stay; nothing here reads them any more.
    Run it while no batch is being written, and whenever reads get slow.
    """
    paths = StreamPaths(out_root)
    batches = complete_versions(spark, paths.last_ids, "batch")
    merges = complete_versions(spark, paths.merged, "through")
    if not batches or merges and merges[-1] >= batches[-1]:
        return merges[-1] if merges else None
    (appended_messages(spark, out_root, keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(f"{paths.merged}/through={batches[-1]}"))
    return batches[-1]


def loaded_table(spark: SparkSession, base: DataFrame, out_root: str, keys: Sequence[str] = ("message_id",)) -> DataFrame:
    """The loaded table: base rows plus the stream's messages."""
    return base.select(*loading.LOADED_COLUMNS).unionByName(
        appended_messages(spark, out_root, keys).select(*loading.LOADED_COLUMNS))
