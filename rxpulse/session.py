"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps in the data are UTC wall-clock
# values (TIMESTAMP_NTZ), so the session zone only matters for parsing zoned
# strings; UTC keeps ``show()`` output and zoned casts unsurprising.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rxpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sized_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partitioning settings for a job reading ``input_bytes`` on ``total_cores``.

    Shuffle partitions are sized so one holds about ``partition_bytes`` of
    input (at least two waves of tasks); AQE coalesces small ones and splits
    skewed ones at runtime, using the same target size.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(total_cores),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage-cutting checkpoints and their intermediate tables
    there.  The setting is read from the session; when it is unset and the
    session runs in local mode, a fresh folder is created so local runs work,
    otherwise the job refuses to guess a location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile
        path = tempfile.mkdtemp(prefix="rxpulse-checkpoints-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared folder for one run."""
    return f"{shared_dir(spark)}/rxpulse-{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
