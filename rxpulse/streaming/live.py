"""Counts, alerts and a channel board that stay right while messages arrive, repeat and change.

A message may lie in several lake files, and one version of it counts.  Which
one can change with every file.  The stream keeps the counting version of each
message as keyed state, and passes on changes only: a new version with +1 and
the one that it replaces with -1.  So totals are kept up to date from the
changes of a batch, without reading earlier messages.

Every batch writes folders of its own in overwrite mode, and the state is part
of the checkpoint.  A batch replayed after a crash gives the same changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from rxpulse import lexicons
from rxpulse.functions import text
from rxpulse.operators import enrichment, loading
from rxpulse.session import shared_dir
from rxpulse.sources import lake
from rxpulse.sources.tables import complete_versions, make_folder
from rxpulse.streaming.incremental import APPENDED_SCHEMA, StreamPaths

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Keys are held in so many bundles.  State is stored by bundle: another number needs a new checkpoint.
BUNDLES = 4096


class CountingVersion(StatefulProcessor):
    """Keeps the first or last row of each key by rank, and gives what changes when another takes its place.

    Rows come in bundles of many keys: Spark's fixed cost of a call and of its output is then shared by a bundle.
    """

    def __init__(self, keys: Sequence[str], rank: Sequence[str], columns: Sequence[str], key_schema: str, schema: str,
                 latest: bool, notable: str | None):
        self.names = [*keys, *columns, "change", "told"]
        self.keys, self.rank, self.columns = list(keys), list(rank), list(columns)
        self.key_schema, self.schema = key_schema, schema
        self.latest, self.notable = latest, notable

    def init(self, handle) -> None:
        self.kept = handle.getMapState("kept", self.key_schema, self.schema + ", told boolean")
        self.change = Row(*self.names)

    def handleInputRows(self, bundle, rows: Iterator[Row], timers) -> Iterator[Row]:
        size = len(self.rank)

        def first(*versions: tuple) -> tuple:
            return (max if self.latest else min)(versions, key=lambda v: v[:size])

        arrived: dict[tuple, tuple] = {}
        for row in rows:
            key, version = (tuple(row[c] for c in names) for names in (self.keys, (*self.rank, *self.columns)))
            arrived[key] = first(arrived.get(key, version), version)
        for key, best in arrived.items():
            old, told = None, False
            if kept := self.kept.getValue(key):
                *old, told = kept
                if first(tuple(old), best)[:size] == tuple(old[:size]):
                    continue
            notable = bool(self.notable and best[size + self.columns.index(self.notable)])
            self.kept.updateValue(key, (*best, told or notable))
            yield self.change(*key, *best[size:], 1, told)
            if old is not None:
                yield self.change(*key, *old[size:], -1, told)

    def close(self) -> None:
        pass


def version_changes(rows: DataFrame, keys: Sequence[str], rank: Sequence[str], columns: Sequence[str],
                    latest: bool = False, notable: str | None = None) -> DataFrame:
    """Changes of the counting version of each key in a stream of ``rows``.

    The row that comes first by ``rank`` counts, or last with ``latest``; rank columns
    hold no NULLs.  Returns ``keys``, ``columns``, ``change`` (1 or -1) and ``told``: whether an
    earlier counting version had a true or non-empty value in column ``notable``.
    """
    def schema(names: Sequence[str]) -> str:
        return ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)

    processor = CountingVersion(keys, rank, columns, schema(keys), schema([*rank, *columns]), latest, notable)
    bundle = F.pmod(F.xxhash64(*keys), F.lit(BUNDLES)).alias("_bundle")
    return rows.select(bundle, *dict.fromkeys([*keys, *rank, *columns])).groupBy("_bundle").transformWithState(
        processor, schema([*keys, *columns]) + ", change int, told boolean", "Update", "None")


def _start(changes: DataFrame, handle: Callable, checkpoint: str, available_now: bool) -> StreamingQuery:
    spark = changes.sparkSession
    shared_dir(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = changes.writeStream.foreachBatch(handle).outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _put(rows: DataFrame, folder: str, batch: int) -> DataFrame:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/batch={batch}")


def _update_totals(changes: DataFrame, folder: str, batch: int, groups: Sequence[str], sums: dict[str, Column]) -> None:
    """Write the totals after this batch: those before it and its changes."""
    totals = changes.groupBy(*groups).agg(*(F.sum(c * F.col("change")).cast("long").alias(n) for n, c in sums.items()))
    if batch:
        before = changes.sparkSession.read.schema(totals.schema).parquet(f"{folder}/batch={batch - 1}")
        totals = before.unionByName(totals).groupBy(*groups).agg(*(F.sum(n).alias(n) for n in sums))
    _put(totals.where(F.col(next(iter(sums))) > 0), folder, batch)


def _latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    batches = complete_versions(spark, folder, "batch")
    return spark.read.schema(schema).parquet(f"{folder}/batch={batches[-1]}") if batches else spark.createDataFrame([], schema)


# --- newly loaded messages ---------------------------------------------------------

COUNTS = "channel_name string, day date, new_messages long"
ALERTS = "message_id long, channel_name string, chat_title string, message_date timestamp_ntz, matched array<string>"
ALERT_COLUMNS = ["message_id", "channel_name", "chat_title", "message_date", "matched"]


def start_counts_and_alerts(spark: SparkSession, out_root: str, checkpoint: str, available_now: bool = True,
                            keys: Sequence[str] = ("message_id",)) -> StreamingQuery:
    """Follow the messages that ``start_incremental_load`` adds below ``out_root``.

    Each batch brings ``<out_root>/daily_counts`` up to date and appends to
    ``<out_root>/alerts`` one row per message whose text first turns out urgent.
    If another version of that message counts later, the alert is not repeated:
    the new wording goes to ``<out_root>/alert_updates``.
    """
    appended = StreamPaths(out_root).appended
    make_folder(spark, appended)
    rows = (spark.readStream.schema(APPENDED_SCHEMA + ", batch long").option("maxFileAge", "36500d").parquet(appended)
            .withColumns({"matched": F.array_join("matched", ","), "message_date": F.col("message_date").cast("string")}))
    columns = [c for c in ALERT_COLUMNS if c not in keys]
    changes = version_changes(rows, keys, ["file_path", "position"], columns, notable="matched")

    def handle(batch_changes: DataFrame, batch: int) -> None:
        changes = _put(batch_changes.withColumns({
            "message_date": F.col("message_date").cast("timestamp_ntz"),
            "matched": F.filter(F.split("matched", ","), lambda w: w != "")}), f"{out_root}/message_changes", batch)
        _update_totals(changes.withColumn("day", F.to_date("message_date")), f"{out_root}/daily_counts", batch,
                       ["channel_name", "day"], {"new_messages": F.lit(1)})
        versions = changes.where("change = 1")
        _put(versions.where(~F.col("told") & (F.size("matched") > 0)).select(*ALERT_COLUMNS), f"{out_root}/alerts", batch)
        _put(versions.where("told").select(*ALERT_COLUMNS), f"{out_root}/alert_updates", batch)

    return _start(changes, handle, checkpoint, available_now)


def channel_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """New messages so far per channel and day."""
    return _latest(spark, f"{out_root}/daily_counts", COUNTS)


def urgent_alerts(spark: SparkSession, out_root: str, keys: Sequence[str] = ("message_id",)) -> DataFrame:
    """The alerts as they stand now: each in its latest wording, without messages that are no longer urgent."""
    found = spark.createDataFrame([], ALERTS + ", batch long")
    for folder in (f"{out_root}/alerts", f"{out_root}/alert_updates"):
        if complete_versions(spark, folder, "batch"):
            found = found.unionByName(spark.read.schema(ALERTS + ", batch long").parquet(folder))
    others = [c for c in ALERT_COLUMNS if c not in keys]
    return (found.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_last")).select(*keys, "_last.*")
            .where(F.size("matched") > 0).select(*ALERT_COLUMNS))


# --- all messages of the lake --------------------------------------------------------

BOARD = "channel_name string, day date, messages long, medical long, urgent long, photos long"


def _board_flags() -> dict[str, Column]:
    """What the board counts besides messages."""
    low = F.col(enrichment.LOWERED)
    return {"medical": F.size(text.medical_entities(low, lowered_input=True)) > 0,
            "urgent": text.urgency_level(low, lowered_input=True) == "high",
            "photos": F.coalesce(F.col("media_type") == lexicons.PHOTO_MEDIA_TYPE, F.lit(False))}


def start_channel_board(files: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<out_root>/board`` up to date: what each channel posts per day, in the latest version of each message.

    ``files`` is a stream of lake files.  The version collected last counts,
    and of equally late ones that of the largest file path and position.
    """
    counted = _board_flags()
    loadable = files.where(lake.is_loadable_name(F.col("file_path"))).select("file_path", "content")
    messages = loading.prepare_messages(lake.file_elements(loadable)).where(F.size("reasons") == 0)
    flags = enrichment.with_lowered_text(messages).select(
        "message_id", "channel_name", F.to_date("message_date").cast("string").alias("day"), "file_path", "position",
        F.coalesce(F.col("scraped_at").cast("string"), F.lit("")).alias("collected"),
        *(c.alias(n) for n, c in counted.items()))
    changes = version_changes(flags, ["message_id"], ["collected", "file_path", "position"], ["channel_name", "day", *counted], latest=True)

    def handle(batch_changes: DataFrame, batch: int) -> None:
        changes = _put(batch_changes.withColumn("day", F.col("day").cast("date")), f"{out_root}/board_changes", batch)
        _update_totals(changes, f"{out_root}/board", batch, ["channel_name", "day"],
                       {"messages": F.lit(1)} | {n: F.col(n).cast("int") for n in counted})

    return _start(changes, handle, checkpoint, available_now)


def channel_board(spark: SparkSession, out_root: str) -> DataFrame:
    """The board as it stands now."""
    return _latest(spark, f"{out_root}/board", BOARD)
