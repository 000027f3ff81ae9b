"""Named Parquet tables of one data folder.

A data folder holds one ``<name>.parquet`` per table.  Readers return lazy
DataFrames, so filters and column selections of the calling job reach the
Parquet scan (``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxpulse.session import scratch_path

POSTS = "channel_posts"
LAKE_FILES = "lake_files"
EXPORTED_POSTS = "exported_posts"
COLLECTION_ATTEMPTS = "collection_attempts"
ENRICHMENT = "message_enrichment"
IMAGE_FILES = "image_files"
DETECTIONS = "image_detections"
FORWARDED_POSTS = "forwarded_posts"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` below ``root`` and return its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def materialize(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Publish a model: ``view`` registers a temporary view, ``table`` writes
    Parquet below ``root`` (replacing it) and returns the written table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        path = write_table(df, root, name, mode="overwrite")
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"kind must be 'view' or 'table', got {kind!r}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation and
    no step runs twice.  Each call makes a folder of its own.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str) -> tuple:
    """A Hadoop path and the file system that it is on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` unless it exists."""
    found, fs = _folder(spark, path)
    fs.mkdirs(found)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would use for it."""
    found, fs = _folder(spark, path)
    return fs.makeQualified(found).toString()


def put_in_place(spark: SparkSession, new: str, place: str, aside: str) -> None:
    """Rename folder ``new`` to ``place``; what was there before goes to ``aside``.

    A run that stops in between leaves ``place`` empty, and the next run fills it.
    """
    moves = [(place, aside)] if path_exists(spark, place) else []
    for source, target in [*moves, (new, place)]:
        make_folder(spark, target.rsplit("/", 1)[0])
        found, fs = _folder(spark, source)
        if not fs.rename(found, _folder(spark, target)[0]):
            raise OSError(f"could not rename {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _folder(spark, path)
    return fs.exists(found)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits a path with wildcards."""
    found, fs = _folder(spark, pattern)
    return bool(fs.globStatus(found))


def complete_versions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers n of all folders ``<name>=<n>`` in ``folder`` that were written to the end, in order."""
    path, fs = _folder(spark, folder)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n.split("=")[1]) for n in names
                  if n.startswith(f"{name}=") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def newest_version(spark: SparkSession, folder: str, default: DataFrame) -> DataFrame:
    """The table that the last complete run left in ``folder``; ``default`` before the first."""
    versions = complete_versions(spark, folder, "version")
    return spark.read.schema(default.schema).parquet(f"{folder}/version={versions[-1]}") if versions else default


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version in ``folder``; it may read the one before. Returns the written table.

    A run that is cut short leaves an incomplete version, which nobody reads
    and the next run replaces.
    """
    number = max(complete_versions(df.sparkSession, folder, "version"), default=0) + 1
    df.write.mode("overwrite").parquet(f"{folder}/version={number}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/version={number}")
