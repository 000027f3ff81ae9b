"""Writing the message lake: one JSON array file per scrape date and channel.

Files are named ``<root>/<date>/<channel>/<channel>.json`` like the
collector's own output.  Each channel's file is written on an executor
through ``pyarrow.fs``, which reaches local, HDFS and object stores by URI.
A run writes all its files to a draft folder first and then puts the whole
date in its place, so readers never see half a run or a mix of two.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import dates
from rxpulse.session import local_path
from rxpulse.sources.lake import MESSAGE_KEYS
from rxpulse.sources.tables import full_path, make_folder, put_in_place, stored

WRITTEN_SCHEMA = "file_path string, messages long, size_bytes long"


def arrow_uri(path: str) -> str:
    """A URI ``pyarrow.fs`` accepts for a Spark path (``file:/x`` -> ``file:///x``)."""
    if path.startswith("file:"):
        return "file://" + local_path(path)
    if "://" in path:
        return path
    return "file://" + local_path(path)


def _lake_record(df: DataFrame) -> DataFrame:
    """Message rows as ordered 16-key structs with ISO date strings."""
    cols = []
    for key in MESSAGE_KEYS:
        if key in ("message_date", "scraped_at"):
            cols.append(dates.iso_utc_string(F.col(key)).alias(key))
        else:
            cols.append(F.col(key))
    return F.struct(*cols)


def write_message_lake(messages: DataFrame, root: str, run_date: str) -> DataFrame:
    """Write one pretty-printed UTF-8 JSON array per channel for ``run_date``.

    A rerun on the same date replaces all files of that date; the earlier ones
    move to ``<root>/_replaced``, which readers of the lake skip.  A channel
    with no messages writes nothing.  Arrays are ordered newest post first.
    Returns the written files (path, messages, bytes).

    Rows are shuffled by channel and sorted within each task, then streamed
    into their file element by element, so a task holds one Arrow batch at a
    time however large a channel is.  Each attempt of a task writes under a name
    of its own and renames the file when it is complete.
    """
    records = (messages.select("channel_name", F.col("message_id").alias("_k"),
                               F.to_json(_lake_record(messages), {"ignoreNullFields": "false"}).alias("_json"))
               .repartition("channel_name")
               .sortWithinPartitions("channel_name", F.col("_k").desc(), F.col("_json").desc())
               .select("channel_name", "_json"))
    spark, run = messages.sparkSession, uuid.uuid4().hex
    base = full_path(spark, root.rstrip("/"))
    draft = f"{base}/_drafts/{run}"
    make_folder(spark, draft)

    def write(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyarrow import fs as pafs
        filesystem, prefix = pafs.FileSystem.from_uri(arrow_uri(draft))
        done = []
        attempt = uuid.uuid4().hex
        state = {"channel": None, "handle": None, "n": 0, "bytes": 0}

        def close():
            if state["handle"] is not None:
                tail = b"\n]"
                state["handle"].write(tail)
                state["handle"].close()
                name = f"{state['channel']}/{state['channel']}.json"
                filesystem.move(f"{prefix}/{state['channel']}/_{attempt}", f"{prefix}/{name}")
                done.append((f"{base}/{run_date}/{name}", state["n"], state["bytes"] + len(tail)))
                state["handle"] = None

        for batch in batches:
            for channel, payload in zip(batch["channel_name"], batch["_json"]):
                if state["handle"] is None or channel != state["channel"]:
                    close()
                    filesystem.create_dir(f"{prefix}/{channel}", recursive=True)
                    state.update(channel=channel, n=0, bytes=0,
                                 handle=filesystem.open_output_stream(f"{prefix}/{channel}/_{attempt}"))
                    lead = "[\n  "
                else:
                    lead = ",\n  "
                # One element as it appears inside an indented array.
                element = json.dumps(json.loads(payload), ensure_ascii=False, indent=2).replace("\n", "\n  ")
                data = (lead + element).encode("utf-8")
                state["handle"].write(data)
                state["n"] += 1
                state["bytes"] += len(data)
            if done:
                yield pd.DataFrame(done, columns=["file_path", "messages", "size_bytes"])
                done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["file_path", "messages", "size_bytes"])

    written = stored(records.mapInPandas(write, WRITTEN_SCHEMA), "export")
    put_in_place(spark, draft, f"{base}/{run_date}", f"{base}/_replaced/{run_date}-{run}")
    return written
