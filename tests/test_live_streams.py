"""Streams over lake files that arrive in any order: merged tables, running counts, alerts and the channel board."""

import datetime as dt
import json
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rxpulse.streaming import incremental, live

RUN = dt.datetime(2026, 1, 10)


def write_lake(folder, files):
    """Write (name, messages) in order of arrival; times are old and run backwards."""
    for n, (name, messages) in enumerate(files):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(messages))
        when = 1_700_000_000 - 86_400 * 30 * n
        os.utime(path, (when, when))


def made_up_lake(seed, count=12):
    # Messages are made up for the test; ids repeat over files with other texts, channels and times.
    r = random.Random(seed)

    def message():
        return {"message_id": r.randrange(40), "channel_name": r.choice(["a", "b", None]), "chat_title": r.choice(["A", "B"]),
                "message_text": r.choice(["urgent fever", "calm", "Critical", None, "emergency urgent"]),
                "message_date": r.choice(["2025-01-02T00:00:00", "2025-01-03T23:00:00", None]),
                "media_type": r.choice(["MessageMediaPhoto", None]),
                "scraped_at": r.choice(["2025-02-01T00:00:00", "2025-02-01T00:00:00.5", "2025-03-01T00:00:00", None])}
    names = [f"{r.choice('mnop')}/{i}/c.json" for i in range(count)]
    return [(name, [message() for _ in range(r.randrange(8))]) for name in names]


def empty_base(spark, known=()):
    base = spark.createDataFrame([(100 + m, m) for m in known], "id long, message_id long")
    return base.select([F.col(c) if c in base.columns else F.lit(None).cast(t).alias(c) for c, t in (
        field.rsplit(" ", 1) for field in incremental.LOADED_SCHEMA.split(", "))])


def urgent_words(text):
    return [w for w in ("emergency", "urgent", "critical") if w in (text or "").lower()]


def shuffled_columns(df):
    """What the exchanges of a plan move."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return " ".join(re.findall(r"\) (?:Exchange|ShuffleQueryStage)[^\n]*\n(?:Input|Output) \[\d+\]: (\[.*?\])\n", plan))


@pytest.mark.parametrize("seed,per_batch", [(1, 1), (2, 5)])
def test_counts_alerts_and_merges_equal_the_batch_rules(spark, tmp_path, seed, per_batch):
    lake, out, source = made_up_lake(seed), str(tmp_path / "out"), tmp_path / "lake"
    known = {3, 4}
    base = empty_base(spark, known)
    seen_before = set()
    for part in (lake[:5], lake[5:9], lake[9:]):  # the stream stops and starts again between the parts
        write_lake(source, part)
        incremental.start_incremental_load(spark, incremental.lake_file_stream(spark, str(source), per_batch), base, out,
                                           str(tmp_path / "load"), RUN).awaitTermination()
        live.start_counts_and_alerts(spark, out, str(tmp_path / "counts")).awaitTermination()
        arrived = [f for f in lake if (source / f[0]).exists()]
        want = {}
        for name, messages in sorted(arrived):
            for m in messages:
                if m["message_id"] not in known:
                    want.setdefault(m["message_id"], m)

        def check():
            rows = incremental.appended_messages(spark, out)
            assert "message_text" not in shuffled_columns(rows)
            got = {r["message_id"]: r for r in rows.collect()}
            assert {k: (r["channel_name"], r["message_text"]) for k, r in got.items()} == {
                k: (m["channel_name"], m["message_text"]) for k, m in want.items()}
        check()
        incremental.merge_batches(spark, out)
        check()
        counts = {(r["channel_name"], str(r["day"])[:10]): r["new_messages"] for r in live.channel_daily_counts(spark, out).collect()}
        assert counts == Counter((m["channel_name"], str(m["message_date"])[:10]) for m in want.values())
        alerts = {r["message_id"]: (r["channel_name"], r["matched"]) for r in live.urgent_alerts(spark, out).collect()}
        assert alerts == {k: (m["channel_name"], urgent_words(m["message_text"])) for k, m in want.items() if urgent_words(m["message_text"])}
        sent = [r["message_id"] for r in spark.read.parquet(f"{out}/alerts").collect()]
        assert len(sent) == len(set(sent)) and seen_before | set(alerts) <= set(sent)
        seen_before = set(sent)


def test_a_merge_cut_short_does_not_count(spark, tmp_path):
    lake, out = made_up_lake(3), str(tmp_path / "out")
    write_lake(tmp_path / "lake", lake)
    incremental.start_incremental_load(spark, incremental.lake_file_stream(spark, str(tmp_path / "lake"), 2), empty_base(spark), out,
                                       str(tmp_path / "load"), RUN).awaitTermination()
    before = sorted(map(str, incremental.appended_messages(spark, out).collect()))
    # Rows of a merge that was stopped before its end, made up for the test.
    spark.read.parquet(f"{out}/appended").drop("batch").limit(3).write.parquet(f"{out}/merged/through=5")
    (tmp_path / "out" / "merged" / "through=5" / "_SUCCESS").rename(tmp_path / "set-aside")
    assert sorted(map(str, incremental.appended_messages(spark, out).collect())) == before
    assert incremental.merge_batches(spark, out) == 5 == incremental.merge_batches(spark, out)
    merged = incremental.appended_messages(spark, out)
    assert sorted(map(str, merged.collect())) == before
    assert len(merged.inputFiles()) < len(spark.read.parquet(f"{out}/appended").inputFiles())


@pytest.mark.parametrize("per_batch", [1, 4])
def test_board_counts_the_latest_version(spark, tmp_path, per_batch):
    lake, source = made_up_lake(4), tmp_path / "lake"
    for part in (lake[:6], lake[6:]):
        write_lake(source, part)
        live.start_channel_board(incremental.lake_file_stream(spark, str(source), per_batch), str(tmp_path / "out"),
                                 str(tmp_path / "checkpoint")).awaitTermination()
    latest = {}
    for name, messages in lake:
        for at, m in enumerate(messages):
            rank = (m["scraped_at"] or "", name, at)
            if m["message_id"] not in latest or rank > latest[m["message_id"]][0]:
                latest[m["message_id"]] = (rank, m)
    want = {}
    for _, m in latest.values():
        row = want.setdefault((m["channel_name"], str(m["message_date"])[:10]), [0, 0, 0, 0])
        low = (m["message_text"] or "").lower()
        for i, flag in enumerate((True, bool(urgent_words(low)) or "fever" in low, bool(urgent_words(low)), m["media_type"] is not None)):
            row[i] += flag
    got = {(r["channel_name"], str(r["day"])): list(r)[2:] for r in live.channel_board(spark, str(tmp_path / "out")).collect()}
    assert got == want


class HeldState:
    """A stream's state for one bundle, kept in a dictionary."""

    def __init__(self):
        self.rows = {}

    def getMapState(self, name, key_schema, value_schema):
        return self

    def getValue(self, key):
        return self.rows.get(key)

    def updateValue(self, key, value):
        self.rows[key] = value


def test_one_call_takes_the_rows_of_many_keys():
    counting = live.CountingVersion(["key"], ["rank"], ["word"], "key string", "rank int, word string", latest=True, notable="word")
    counting.init(HeldState())
    row = Row("key", "rank", "word")

    def changes(*rows):
        return [tuple(c) for c in counting.handleInputRows((7,), iter([row(*r) for r in rows]), None)]

    assert changes(("a", 1, "x"), ("b", 5, ""), ("a", 2, ""), (None, 1, None), ("a", 2, "later in the batch")) == [
        ("a", "", 1, False), ("b", "", 1, False), (None, None, 1, False)]
    assert changes(("b", 5, "same rank"), ("a", 3, "y"), (None, 2, "z")) == [
        ("a", "y", 1, False), ("a", "", -1, False), (None, "z", 1, False), (None, None, -1, False)]
    assert changes(("a", 4, ""), ("b", 4, "older")) == [("a", "", 1, True), ("a", "y", -1, True)]


def test_changes_of_keys_with_nulls_and_repeated_rows(spark, tmp_path):
    r = random.Random(5)
    rows = [(r.choice(["a", "b", None]), r.randrange(9), rank, r.choice(["x", "", None])) for rank in range(120)]
    first = {}
    for a, b, _, word in rows:
        first.setdefault((a, b), word)
    table = spark.createDataFrame(rows + rows[:40], "a string, b int, rank int, word string")
    for part in range(2):
        table.where(F.col("rank") % 2 == 1 - part).coalesce(1).write.parquet(str(tmp_path / f"in/part={part}"))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in/*"))
    changes = live.version_changes(stream, ["a", "b"], ["rank"], ["word"])
    live._start(changes, lambda batch, n: live._put(batch, str(tmp_path / "out"), n), str(tmp_path / "checkpoint"), True).awaitTermination()
    standing = Counter()
    for c in spark.read.parquet(str(tmp_path / "out")).collect():
        standing[c["a"], c["b"], c["word"]] += c["change"]
    assert {key: n for key, n in standing.items() if n} == {(*key, word): 1 for key, word in first.items()}
