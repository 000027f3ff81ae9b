"""Jobs that write: later edits, image runs, streamed loads, model tables and single-row reports."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rxpulse.operators import loading
from rxpulse.plans import reporting, runs
from rxpulse.streaming import incremental, live

RUN = dt.datetime(2026, 1, 10)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_edits_are_merged_once(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    newest = {}
    for m in loading.lake_messages(spark.read.parquet(f"{folder}/lake_files.parquet")).collect():
        if not m["reasons"] and m["scraped_at"]:
            rank = (m["scraped_at"], m["file_path"], m["position"])
            if m["message_id"] not in newest or rank > newest[m["message_id"]][0]:
                newest[m["message_id"]] = (rank, m.asDict())
    want, replaced = [], []
    for row in (r.asDict() for r in spark.read.parquet(f"{folder}/channel_posts.parquet").collect()):
        edit = newest.get(row["message_id"], (None, {}))[1]
        if edit and (row["scraped_at"] is None or edit["scraped_at"] > row["scraped_at"]):
            replaced.append(row)
            row = {k: v if edit.get(k) is None else edit[k] for k, v in row.items()}
        want.append(row)
    out = str(tmp_path / "merge")
    for _ in range(2):
        got = [r.asDict() for r in runs.message_edit_merge(spark, folder, out).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        history = [r.asDict() for r in spark.read.parquet(f"{out}/history").drop("version").collect()]
        assert sorted(history, key=repr) == sorted(replaced, key=repr)


def detector():
    # Made-up detector: fails on empty bytes, else one bottle, one car and a box below the threshold.
    def detect(data):
        if not data:
            raise ValueError("empty")
        box = [0.0, 0.0, 1.0, 1.0]
        return [(box, 0.9, 39, "bottle"), (box, 0.99, 2, "car"), (box, 0.2, 0, "person")]
    return detect


def test_image_runs_save_their_medical_analysis(spark, tmp_path):
    images = [("a/1.jpg", bytearray(b"x")), ("a/photo.PNG", bytearray(b"")), ("a/notes.txt", bytearray(b"x"))]
    spark.createDataFrame(images, "path string, content binary").write.parquet(str(tmp_path / "image_files.parquet"))
    spark.createDataFrame([], "id long, message_id long, image_path string, detection_results array<struct<bbox:array<double>,"
                          "confidence:double,class_id:int,class_name:string>>, processed_at timestamp_ntz"
                          ).write.parquet(str(tmp_path / "image_detections.parquet"))
    got = {r["image_path"]: r for r in runs.image_medical_run(spark, str(tmp_path), detector, RUN, str(tmp_path / "run")).collect()}
    assert set(got) == {"a/1.jpg", "a/photo.PNG"}
    assert got["a/1.jpg"]["medical_score"] == 0.9 * 0.8 and got["a/1.jpg"]["is_medical_content"]
    assert got["a/1.jpg"]["confidence_scores"] == {"bottle": 0.9, "car": 0.99} and got["a/1.jpg"]["total_detections"] == 2
    assert got["a/photo.PNG"]["detection_results"] == [] and "empty" in got["a/photo.PNG"]["error"]
    runs.image_detection_job(spark, str(tmp_path), detector, RUN, out=str(tmp_path / "job"))
    for name, rows in (("run", 2), ("job", 1)):
        saved = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / name / "detections" / "20260110_000000")).collect()]
        assert len(saved) == rows and {s["image_path"]: s["medical_score"] for s in saved}["a/1.jpg"] == 0.9 * 0.8


@pytest.mark.parametrize("files_per_batch", [1, 2, 500])
def test_streamed_load_does_not_depend_on_batches(spark, tmp_path, files_per_batch):
    # Made-up lake: message 9 lies in two files, and the later path arrives first.
    def message(number, channel, text):
        return {"message_id": number, "channel_name": channel, "message_text": text, "message_date": "2025-01-02T00:00:00"}

    lake = [("z/z.json", [message(9, "z", "urgent"), message(1, "z", "known"), message(5, "z", None)]), ("m/bad.json", "{"),
            ("a/deep/er/a.json", [message(9, "a", "calm"), message(7, "a", "critical")])]
    files = tmp_path / "lake"
    for n, (name, content) in enumerate(lake):
        path = files / name
        path.parent.mkdir(parents=True)
        path.write_text(content if isinstance(content, str) else json.dumps(content))
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    base = spark.createDataFrame([(40, 1)], "id long, message_id long")
    base = base.select([F.col(c) if c in base.columns else F.lit(None).cast(t).alias(c) for c, t in (
        field.rsplit(" ", 1) for field in incremental.LOADED_SCHEMA.split(", "))])
    out = str(tmp_path / "out")
    incremental.start_incremental_load(spark, incremental.lake_file_stream(spark, str(files), files_per_batch), base, out,
                                       str(tmp_path / "checkpoint"), RUN).awaitTermination()
    table = {r["message_id"]: r for r in incremental.loaded_table(spark, base, out).collect()}
    assert {m: r["channel_name"] for m, r in table.items()} == {1: None, 9: "a", 7: "a", 5: "z"}
    assert len({r["id"] for r in table.values()}) == 4 and min(table[m]["id"] for m in (5, 7, 9)) > 40
    live.start_counts_and_alerts(spark, out, str(tmp_path / "counts")).awaitTermination()
    assert [tuple(r) for r in live.urgent_alerts(spark, out).select("message_id", "matched").collect()] == [(7, ["critical"])]
    assert {tuple(r) for r in live.channel_daily_counts(spark, out).collect()} == {
        ("a", dt.date(2025, 1, 2), 2), ("z", dt.date(2025, 1, 2), 1)}


def test_model_queries_write_their_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "warehouse")
    for query, name in ((runs.channel_dimension, "dim_channels"), (runs.date_dimension, "dim_dates"),
                        (runs.message_facts, "fct_messages"), (runs.medical_insights, "fct_medical_insights")):
        first = query(spark, sf0001, out=out).collect()
        assert first and sorted(query(spark, sf0001, out=out).collect(), key=repr) == sorted(first, key=repr)
        assert spark.read.parquet(f"{out}/{name}").count() == len(first)
    rejects = runs.lake_row_rejects(spark, sf0001, out=out)
    assert spark.read.parquet(f"{out}/quarantine.parquet").count() == rejects.count()


def test_single_row_reports(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/channel_posts.parquet").collect()
    one = posts[17]
    got = reporting.message_by_id(spark, sf001, message_id=one["id"]).collect()
    assert [(r["message_id"], r["message_text"], r["channel_name"]) for r in got] == [
        (one["id"], one["message_text"], one["channel_name"])]
    share = {key: round(100 * sum(map(holds, posts)) / len(posts), 1) for key, holds in {
        "media_percentage": lambda p: bool(p["has_media"]),
        "image_percentage": lambda p: bool(p["has_media"]) and p["media_type"] in ("MessageMediaPhoto", "MessageMediaDocument")}.items()}
    got = reporting.dashboard_kpis(spark, sf001).first().asDict()
    assert got.pop("total_messages") == len(posts)
    assert got.pop("total_channels") == len({p["channel_name"] for p in posts} - {None})
    assert {k: round(float(v), 1) for k, v in got.items()} == share
