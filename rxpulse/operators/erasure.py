"""Erasing people, with their messages and everything derived from these.

A message goes if any copy of it, in any table or lake file, was sent by a
listed person; all its copies, images, detections and enrichment go with it.
Where a message of someone else was forwarded from a listed person, only that
source is cleared.  ``listed`` is a table of distinct ``sender_id`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import paths
from rxpulse.sources import lake

_FORWARDED_BY = r'("forward_from"\s*:\s*)"PeerUser\(user_id=[0-9]+\)"'


def _number(value: Column) -> Column:
    """An id in JSON, also when written as a string."""
    return lake.as_text(value).try_cast("bigint")


def _forwarder(source: Column) -> Column:
    """The person in a forward source ``PeerUser(user_id=N)``; NULL for channels."""
    return F.regexp_extract(source, r"^PeerUser\(user_id=([0-9]+)\)$", 1).try_cast("bigint")


def lake_marks(files: DataFrame) -> DataFrame:
    """Per message in a lake file: its place, id, sender and the person it was forwarded from."""
    return lake.file_elements(files.select("file_path", "content")).select(
        "file_path", "position", _number(lake.field(F.col("obj"), "message_id")).alias("message_id"),
        _number(lake.field(F.col("obj"), "sender_id")).alias("sender_id"),
        _forwarder(lake.as_text(lake.field(F.col("obj"), "forward_from"))).alias("forwarder"))


def erased_messages(listed: DataFrame, posts: DataFrame, exported: DataFrame, marks: DataFrame) -> DataFrame:
    """Ids of all messages of which a listed person sent some copy."""
    lake.allow_repeated_keys(posts.sparkSession)
    raw = _number(lake.field(F.try_parse_json("raw_data"), "sender_id"))
    senders = (posts.select("message_id", F.explode(F.array("sender_id", raw)).alias("sender_id"))
               .unionByName(exported.select(F.col("id").alias("message_id"), "sender_id"))
               .unionByName(marks.select("message_id", "sender_id")))
    return senders.join(listed, "sender_id", "left_semi").where("message_id is not null").select("message_id").distinct()


def _without(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not in the only column of ``gone``."""
    name = gone.columns[0]
    return df.alias("kept").join(gone.alias("gone"), F.col(f"kept.{column}") == F.col(f"gone.{name}"), "left_anti")


def _flag_forwards(df: DataFrame, source: Column, by: str, listed: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag`` true where ``source`` names a listed person.

    Most messages have no such source; they get various negative keys, so that
    they don't all meet in one task.
    """
    people = listed.where("sender_id >= 0").select(F.col("sender_id").alias("_person"), F.lit(True).alias(flag))
    key = F.coalesce(_forwarder(source), -1 - F.pmod(F.hash(by), F.lit(1 << 20)).cast("bigint"))
    return df.withColumn("_person", key).join(people, "_person", "left").drop("_person").fillna(False, [flag])


def _clear_raw(text: Column) -> Column:
    return F.regexp_replace(text, _FORWARDED_BY, "$1null")


def kept_posts(posts: DataFrame, erased: DataFrame, listed: DataFrame) -> DataFrame:
    """Loaded messages that stay, and in ``changed`` whether a forward source was cleared."""
    kept = _flag_forwards(_without(posts, "message_id", erased), F.col("forward_from"), "message_id", listed, "_own")
    raw = lake.as_text(lake.field(F.try_parse_json("raw_data"), "forward_from"))
    kept = _flag_forwards(kept, raw, "message_id", listed, "_raw")
    return kept.withColumns({
        "forward_from": F.when(~F.col("_own"), F.col("forward_from")),
        "raw_data": F.when(F.col("_raw"), _clear_raw(F.col("raw_data"))).otherwise(F.col("raw_data")),
        "changed": F.col("_own") | F.col("_raw")}).select(*posts.columns, "changed")


def kept_exports(exported: DataFrame, erased: DataFrame, listed: DataFrame) -> DataFrame:
    """Exported posts that stay, and whether they changed."""
    kept = _flag_forwards(_without(exported, "id", erased), F.col("forward.from_id"), "id", listed, "changed")
    cleared = F.col("forward").withField("from_id", F.lit(None).cast("string"))
    return kept.withColumn("forward", F.when(F.col("changed"), cleared).otherwise(F.col("forward"))).select(
        *exported.columns, "changed")


def kept_forwards(forwarded: DataFrame, erased: DataFrame, listed: DataFrame) -> DataFrame:
    """Forwarded posts that stay, and whether they changed."""
    kept = _flag_forwards(_without(forwarded, "message_id", erased), F.col("forward_from"), "message_id", listed, "changed")
    return kept.withColumn("forward_from", F.when(~F.col("changed"), F.col("forward_from"))).select(
        *forwarded.columns, "changed")


def kept_images(images: DataFrame, path: str, erased: DataFrame) -> DataFrame:
    """Image rows whose file is not named after an erased message."""
    named = images.select(path).where(F.col(path).isNotNull()).distinct().withColumn("_stem", paths.file_stem(F.col(path)))
    gone = named.join(erased.select(F.col("message_id").cast("string").alias("_stem")), "_stem", "left_semi").select(path)
    return _without(images, path, gone).withColumn("changed", F.lit(False))


def kept_files(files: DataFrame, marks: DataFrame, erased: DataFrame, listed: DataFrame) -> DataFrame:
    """Lake files without erased messages, and whether they changed.

    An array that loses all its messages stays as an empty one.  A damaged file
    goes if a listed id stands in it as a whole number.  Files without a listed
    person keep their bytes.
    """
    place = ["file_path", "position"]
    gone = marks.join(erased, "message_id", "left_semi").select(*place).union(
        marks.join(listed, "sender_id", "left_semi").select(*place))
    cleared = marks.join(listed.select(F.col("sender_id").alias("forwarder")), "forwarder", "left_semi").select(*place)
    edits = gone.withColumn("_gone", F.lit(True)).unionByName(cleared.withColumn("_gone", F.lit(False))).groupBy("file_path").agg(
        F.collect_set(F.when(F.col("_gone"), F.col("position"))).alias("_erased"),
        F.collect_set(F.when(~F.col("_gone"), F.col("position"))).alias("_cleared"))

    content = F.col("content")
    numbers = files.where(lake.array_items(content).isNull()).select(
        "file_path", F.explode(F.array_distinct(F.regexp_extract_all(content, F.lit("[0-9]+"), F.lit(0)))).alias("_number"))
    damaged = numbers.join(listed.select(F.col("sender_id").cast("string").alias("_number")), "_number", "left_semi").select(
        "file_path").distinct()

    def text(element: Column, position: Column) -> Column:
        # Only objects come back as JSON text; other values lose their quotes.
        json = F.when(lake.is_object(element["obj"]), element["item"]).otherwise(F.to_json(element["obj"]))
        json = F.when(F.array_contains("_cleared", position), _clear_raw(json)).otherwise(json)
        return F.when(~F.array_contains("_erased", position), json)

    elements = F.arrays_zip(lake.array_texts(content).alias("item"), lake.array_items(content).alias("obj"))
    rest = F.array_compact(F.transform(elements, text))
    kept = _without(files, "file_path", damaged).join(edits, "file_path", "left").withColumn("changed", F.col("_erased").isNotNull())
    kept = kept.withColumn("content", F.when(
        F.col("changed"), F.concat(F.lit("["), F.array_join(rest, ",\n"), F.lit("]"))).otherwise(content))
    return kept.withColumn("size_bytes", F.when(F.col("changed"), F.octet_length("content").cast("bigint")).otherwise(
        F.col("size_bytes"))).select(*files.columns, "changed")
