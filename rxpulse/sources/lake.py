"""The message lake: JSON array files of channel messages.

A lake file ``<collector>/<date>/<channel>/<channel>.json`` holds one JSON
array of message objects.  The lake is modelled as a DataFrame of files with
``file_path, modified_at, size_bytes, content``, either read from a folder
with ``read_lake_dir`` or taken from a table.  An array file cannot be split,
so parallelism comes from the number of files; files are independent and
parsed inside the JVM (``from_json`` / ``try_parse_json``), never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.functions import paths

# The 16 keys of a lake message, in file order.
MESSAGE_KEYS = [
    "message_id", "chat_id", "chat_title", "sender_id", "sender_username",
    "sender_first_name", "sender_last_name", "message_text", "message_date",
    "has_media", "media_type", "media_path", "reply_to_msg_id", "forward_from",
    "scraped_at", "channel_name",
]

FILE_COLUMNS = ["file_path", "modified_at", "size_bytes", "content"]


def read_lake_dir(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as one row: path, modification time, size, text.

    Zero-byte files yield no row, as Spark's whole-text reader skips them,
    and Spark's file listing skips names starting with '_' or '.' (which the
    loader would skip anyway); file-level checks over a folder therefore do
    not see those files.
    """
    raw = (spark.read.format("text").option("wholetext", True)
           .option("recursiveFileLookup", True).load(root))
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"))


def in_folders(files: DataFrame, day: str | None = None, channel: str | None = None, path: str = "file_path") -> DataFrame:
    """Only the files of one date folder, one channel folder or both."""
    if day:
        files = files.where(paths.grandparent_folder(F.col(path)) == str(day))
    if channel:
        files = files.where(paths.parent_folder(F.col(path)) == channel)
    return files


def is_loadable_name(path: Column) -> Column:
    """Loader file filter: name ends in '.json' and starts with neither '_' nor '.'."""
    name = paths.file_name(path)
    return name.endswith(".json") & ~name.startswith("_") & ~name.startswith(".")


def is_json_name(path: Column) -> Column:
    """Any name ending in '.json' (case-sensitive)."""
    return paths.file_name(path).endswith(".json")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects that name a key twice be read; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_STRICT = {"allowSingleQuotes": "false"}


def array_texts(content: Column) -> Column:
    """The JSON text of each element of an array; NULL when something else follows the array.

    The content is read as the value of an object's only field, so closing
    brackets too many or text after the array break the object.
    """
    held = F.from_json(F.concat(F.lit('{"a":'), content, F.lit("}")), "a array<string>", _STRICT)
    return held["a"]


def _outer_arrays(content: Column) -> Column:
    """The content read as the inside of an outer array: one array of parsed elements per value, unless it is damaged."""
    return F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<array<variant>>", _STRICT)


def array_items(content: Column) -> Column:
    """The parsed elements of a JSON array; NULL when the content is not exactly one JSON array.

    The content is read twice: as the inside of an outer array, which shows a
    second value, and as the value of a field, which shows all other damage.
    """
    outer = _outer_arrays(content)
    return F.when((F.size(outer) == 1) & array_texts(content).isNotNull(), F.get(outer, F.lit(0)))


def is_json(content: Column) -> Column:
    """Whether the content is exactly one JSON value of any kind."""
    inner = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<string>", _STRICT)
    held = F.from_json(F.concat(F.lit('{"a":'), content, F.lit("}")), "a string, _damaged string",
                       {**_STRICT, "columnNameOfCorruptRecord": "_damaged"})
    return F.coalesce((F.size(inner) == 1) & held["_damaged"].isNull(), F.lit(False))


def file_elements(files: DataFrame) -> DataFrame:
    """One row per array element of each file: ``file_path, position, item``.

    ``item`` is the element's JSON text in its original key order and ``obj``
    its parsed variant.  Files that are not one JSON array give no rows and do
    not fail the job.
    """
    allow_repeated_keys(files.sparkSession)
    # Each reading of the content is a column of its own, so that it happens once.  Zipped with NULL, a file gives no rows.
    parsed = files.select("file_path", array_texts(F.col("content")).alias("item"), _outer_arrays(F.col("content")).alias("_outer"))
    parsed = parsed.select("file_path", "item", F.when(F.size("_outer") == 1, F.get("_outer", F.lit(0))).alias("obj"))
    return parsed.select("file_path", F.posexplode(F.arrays_zip("item", "obj")).alias("position", "_element")).select(
        "file_path", "position", "_element.item", "_element.obj")


def variant_type(v: Column) -> Column:
    """Variant type name such as 'BIGINT', 'STRING', 'OBJECT<...>', 'VOID' (JSON null)."""
    return F.schema_of_variant(v)


def field(obj: Column, key: str) -> Column:
    """The variant value of ``key``; SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def has_key(obj: Column, key: str) -> Column:
    """Whether the object has ``key`` at all (a JSON null value counts)."""
    return field(obj, key).isNotNull()


def is_object(obj: Column) -> Column:
    return F.coalesce(variant_type(obj).startswith("OBJECT"), F.lit(False))


def is_null_value(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_integer_value(v: Column) -> Column:
    """A JSON number written as an integer (not ``5.0`` or ``1e3``) that fits 64 bits."""
    return variant_type(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT") & F.try_variant_get(v, "$", "bigint").isNotNull()


def is_boolean_value(v: Column) -> Column:
    return variant_type(v) == "BOOLEAN"


def as_text(v: Column) -> Column:
    """A JSON string as itself; any other non-null value as its JSON text."""
    return F.when(is_null_value(v), F.lit(None).cast("string")) \
        .when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def is_truthy(v: Column) -> Column:
    """JSON truthiness: not absent, null, false, 0, '', [] or {}."""
    t = variant_type(v)
    return (F.when(is_null_value(v), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string") != "")
            .when(t.startswith("ARRAY"), F.to_json(v) != "[]")
            .when(t.startswith("OBJECT"), F.to_json(v) != "{}")
            .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True))))


def element_count(content: Column) -> Column:
    """Number of elements of a JSON array text; NULL when not an array."""
    items = array_items(content)
    return F.when(items.isNotNull(), F.size(items))
