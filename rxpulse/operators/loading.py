"""Loading lake messages into the warehouse table.

Steps: parse array elements (``sources.lake``), type the 16 fields
(``prepare_messages``), quarantine rows that cannot be stored
(``reject_reasons``), drop keys already stored or seen earlier in the batch
(``insert_new_messages``) and number the new rows after the largest stored
id in ``(file_path, position)`` order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import dates
from rxpulse.operators.keys import assign_sequential_ids, first_per_key, max_value
from rxpulse.operators.partitioning import spread_if_narrow
from rxpulse.sources import lake

LOADED_COLUMNS = [
    "id", "message_id", "chat_id", "chat_title", "sender_id", "sender_username",
    "sender_first_name", "sender_last_name", "message_text", "message_date", "has_media",
    "media_type", "media_path", "reply_to_msg_id", "forward_from", "scraped_at",
    "channel_name", "raw_data", "created_at",
]

LOADED_SCHEMA = ("id long, message_id long, chat_id long, chat_title string, sender_id long, "
                 "sender_username string, sender_first_name string, sender_last_name string, "
                 "message_text string, message_date timestamp_ntz, has_media boolean, media_type string, "
                 "media_path string, reply_to_msg_id long, forward_from string, scraped_at timestamp_ntz, "
                 "channel_name string, raw_data string, created_at timestamp_ntz")

INTEGER_KEYS = ["message_id", "chat_id", "sender_id", "reply_to_msg_id"]
BOOLEAN_KEYS = ["has_media"]
# Column width limits of the loaded table, in characters.
LENGTH_LIMITS = [("chat_title", 500), ("media_path", 500), ("forward_from", 500),
                 ("sender_username", 100), ("sender_first_name", 100), ("sender_last_name", 100),
                 ("media_type", 100), ("channel_name", 100)]


def reject_reasons(obj: Column) -> Column:
    """Every reason an element cannot be stored, in a fixed order; ``[]`` if none."""
    reasons = [F.when(lake.is_null_value(lake.field(obj, "message_id")), F.lit("missing_message_id"))]
    for key in INTEGER_KEYS:
        v = lake.field(obj, key)
        reasons.append(F.when(~lake.is_null_value(v) & ~lake.is_integer_value(v), F.lit(f"bad_type:{key}")))
    for key in BOOLEAN_KEYS:
        v = lake.field(obj, key)
        reasons.append(F.when(~lake.is_null_value(v) & ~lake.is_boolean_value(v), F.lit(f"bad_type:{key}")))
    for key, limit in LENGTH_LIMITS:
        reasons.append(F.when(F.length(lake.as_text(lake.field(obj, key))) > limit, F.lit(f"too_long:{key}")))
    checked = F.array_compact(F.array(*reasons))
    return F.when(lake.is_object(obj), checked).otherwise(F.array(F.lit("not_an_object")))


def _forward_text(v: Column) -> Column:
    return F.when(lake.is_truthy(v), lake.as_text(v))


def prepare_messages(elements: DataFrame) -> DataFrame:
    """Typed message fields, ``raw_data`` and reject ``reasons`` per element.

    Dates accept ISO-8601 with a full date and convert offsets to UTC;
    anything else is NULL.  Wrong-typed ids or flags give NULL here and a
    reason in ``reasons``.
    """
    obj = F.col("obj")

    def integer(key):
        v = lake.field(obj, key)
        return F.when(lake.is_integer_value(v), F.try_variant_get(v, "$", "bigint"))

    def text(key):
        return lake.as_text(lake.field(obj, key))

    has_media = lake.field(obj, "has_media")
    return elements.select(
        "file_path", "position",
        integer("message_id").alias("message_id"),
        integer("chat_id").alias("chat_id"),
        text("chat_title").alias("chat_title"),
        integer("sender_id").alias("sender_id"),
        text("sender_username").alias("sender_username"),
        text("sender_first_name").alias("sender_first_name"),
        text("sender_last_name").alias("sender_last_name"),
        text("message_text").alias("message_text"),
        dates.parse_iso_utc(text("message_date")).alias("message_date"),
        F.when(lake.is_boolean_value(has_media), F.try_variant_get(has_media, "$", "boolean")).alias("has_media"),
        text("media_type").alias("media_type"),
        text("media_path").alias("media_path"),
        integer("reply_to_msg_id").alias("reply_to_msg_id"),
        _forward_text(lake.field(obj, "forward_from")).alias("forward_from"),
        dates.parse_iso_utc(text("scraped_at")).alias("scraped_at"),
        text("channel_name").alias("channel_name"),
        F.col("item").alias("raw_data"),
        reject_reasons(obj).alias("reasons"),
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Spread whole-file rows over all cores when they arrive in fewer partitions.

    A lake read from a folder already has about one task per file, so it is
    left alone; a file table packed into a few Parquet row groups would
    otherwise parse every file in a handful of tasks.
    """
    return spread_if_narrow(files, "file_path")


def lake_messages(files: DataFrame) -> DataFrame:
    """Prepared messages of the loadable files (``.json``, no '_'/'.' prefix)."""
    loadable = spread_files(files.where(lake.is_loadable_name(F.col("file_path"))).select("file_path", "content"))
    return prepare_messages(lake.file_elements(loadable))


def rejected_rows(prepared: DataFrame) -> DataFrame:
    """Elements with at least one reject reason."""
    return prepared.where(F.size("reasons") > 0).select("file_path", "position", "reasons")


def key_match(keys: Sequence[str], left: str, right: str) -> Column:
    """Whether the rows of two aliased frames have equal keys; NULLs are equal."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _batch_range(batch_keys: DataFrame, key: str) -> Column:
    """A filter keeping the stored keys that can equal one of ``batch_keys``:
    inside the batch's [min, max], or NULL when the batch holds a NULL key."""
    bounds = batch_keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi"),
                            F.count_if(F.col(key).isNull()).alias("nulls")).first()
    keep = F.col(key).between(bounds["lo"], bounds["hi"]) if bounds["lo"] is not None else F.lit(False)
    return keep | F.col(key).isNull() if bounds["nulls"] else keep


def new_messages(existing: DataFrame, prepared: DataFrame, keys: Sequence[str] = ("message_id",),
                 order: Sequence[str] = ("file_path", "position")) -> DataFrame:
    """Storable messages whose key is neither stored nor earlier in the batch.

    The batch is deduplicated by aggregate (first by ``order``).
    Then the stored keys are semi-joined against the batch's keys, and only
    the few keys found are anti-joined: only key columns move, and the stored
    side stays in place when Spark finds the batch small.  NULL key parts
    compare equal.  With a single key, the batch's key range is pushed into
    the stored scan, so Parquet skips row groups (of a table written sorted by
    key) that hold no key of the batch.
    """
    keys = list(keys)
    valid = prepared.where(F.size("reasons") == 0).drop("reasons")
    firsts = first_per_key(valid, keys, order)
    batch_keys = valid.select(*keys).distinct()
    stored = existing.select(*keys)
    if len(keys) == 1:
        stored = stored.where(_batch_range(valid, keys[0]))
    known = stored.alias("s").join(batch_keys.alias("k"), key_match(keys, "s", "k"), "left_semi")
    if len(keys) > 1:
        known = known.distinct()
    return firsts.alias("b").join(known.alias("s"), key_match(keys, "b", "s"), "left_anti")


def insert_new_messages(existing: DataFrame, prepared: DataFrame, run_ts: datetime,
                        keys: Sequence[str] = ("message_id",)) -> DataFrame:
    """The rows to append: new messages numbered after the largest stored id
    in ``(file_path, position)`` order, ``created_at = run_ts``.

    Carries ``file_path`` and ``position`` for per-file reporting; select
    ``LOADED_COLUMNS`` to store.
    """
    fresh = new_messages(existing, prepared, keys)
    start = max_value(existing, "id")
    numbered = assign_sequential_ids(fresh, ["file_path", "position"], start)
    return numbered.withColumn("created_at", dates.ntz_literal(run_ts))


def latest_versions(prepared: DataFrame) -> DataFrame:
    """Of each storable message the version collected last, as ``message_id`` and a struct ``edit``.

    Ties go to the largest file path, then the latest position in the file.
    """
    fields = [c for c in LOADED_COLUMNS if c not in ("id", "created_at")]
    return (prepared.where((F.size("reasons") == 0) & F.col("scraped_at").isNotNull()).groupBy("message_id")
            .agg(F.max_by(F.struct(*fields), F.struct("scraped_at", "file_path", "position")).alias("edit")))


def _is_newer() -> Column:
    return F.col("edit").isNotNull() & (F.col("scraped_at").isNull() | (F.col("edit.scraped_at") > F.col("scraped_at")))


def outdated_messages(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """The loaded rows of which ``edits`` holds a later version."""
    return posts.join(edits, "message_id").where(_is_newer()).select(*posts.columns)


def apply_edits(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """All loaded rows, those with a later version taking its non-NULL values; ids and load times stay."""
    joined = posts.join(edits, "message_id", "left")
    return joined.select(*[
        F.when(_is_newer(), F.coalesce(F.col("edit")[c], F.col(c))).otherwise(F.col(c)).alias(c)
        if c not in ("id", "message_id", "created_at") else F.col(c) for c in posts.columns])


def load_report(files: DataFrame, prepared: DataFrame, inserted: DataFrame) -> DataFrame:
    """Inserted and skipped messages per loadable file, plus a totals row.

    Skipped = elements with absent or NULL ``message_id`` plus storable
    elements not inserted (key stored already or earlier in the batch);
    elements rejected for type or length count in neither.
    """
    loadable = files.where(lake.is_loadable_name(F.col("file_path"))).select("file_path")
    ins = inserted.groupBy("file_path").agg(F.count(F.lit(1)).alias("inserted"))
    missing = F.array_contains("reasons", "missing_message_id")
    storable = F.size("reasons") == 0
    per_file = prepared.groupBy("file_path").agg(
        F.count_if(missing).alias("_missing"), F.count_if(storable).alias("_storable"))
    rows = (loadable.join(per_file, "file_path", "left").join(ins, "file_path", "left")
            .select("file_path",
                    F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                    (F.coalesce("_missing", F.lit(0)) + F.coalesce("_storable", F.lit(0))
                     - F.coalesce("inserted", F.lit(0))).cast("long").alias("skipped")))
    totals = rows.agg(F.lit(None).cast("string").alias("file_path"),
                      F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("inserted"),
                      F.coalesce(F.sum("skipped"), F.lit(0)).cast("long").alias("skipped"))
    return rows.unionByName(totals)


def upsert_by_key(existing: DataFrame, batch: DataFrame, key: str, replace: Sequence[str],
                  run_ts: datetime | None, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``existing`` on ``key``; returns two frames.

    First: ``existing`` where every row whose key is in the batch takes the
    batch's values of ``replace`` (NULLs included) and ``processed_at =
    run_ts``, keeping its id and other columns; unmatched rows unchanged.
    Second: the batch rows (key, ``replace`` and ``keep`` columns) whose key
    is absent from ``existing``, for the caller to number and append.
    The batch must have one row per key.  Without ``run_ts``, ``replace`` names
    ``processed_at`` too, and each row takes the batch's time.
    """
    ts = dates.ntz_literal(run_ts) if run_ts else F.col("e.processed_at")
    b = batch.select(key, *replace, *keep)
    e = existing.alias("e")
    joined = e.join(b.alias("b"), F.col(f"e.{key}") == F.col(f"b.{key}"), "left")
    matched = F.col(f"b.{key}").isNotNull()
    updated = joined.select(*[
        (F.when(matched, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")) if c in replace
         else F.when(matched, ts).otherwise(F.col("e.processed_at")) if c == "processed_at"
         else F.col(f"e.{c}")).alias(c)
        for c in existing.columns])
    known = (existing.select(key).where(_batch_range(b, key))
             .join(b.select(key), key, "left_semi").distinct())
    new_keys = b.join(known, key, "left_anti")
    return updated, new_keys
