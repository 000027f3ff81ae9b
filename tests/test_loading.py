"""Lake loading, rejects, upserts, id assignment and incremental models.

All lake files, messages and names below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from rxpulse.operators import keys, loading, models, quality
from rxpulse.plans import jobs

RUN = dt.datetime(2026, 1, 10)


def message(mid, channel="ch_a", **extra):
    base = {"message_id": mid, "chat_id": -1001, "chat_title": "Channel A", "sender_id": -1001,
            "sender_username": "", "sender_first_name": "", "sender_last_name": "",
            "message_text": f"text {mid}", "message_date": "2025-07-14T18:27:36+03:00",
            "has_media": False, "media_type": None, "media_path": None, "reply_to_msg_id": None,
            "forward_from": None, "scraped_at": "2025-07-15T10:00:00.123456", "channel_name": channel}
    base.update(extra)
    return base


def lake_files(spark, files):
    rows = [(path, dt.datetime(2025, 7, 15), len(content.encode()), content) for path, content in files]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, size_bytes long, content string")


def existing_posts(spark, rows=()):
    from rxpulse.streaming.incremental import LOADED_SCHEMA
    return spark.createDataFrame(list(rows), LOADED_SCHEMA)


def sample_lake(spark):
    no_text_key = message(6)
    del no_text_key["message_text"]
    return lake_files(spark, [
        ("lake/2025-07-15/ch_a/ch_a.json", json.dumps([message(1), message(2), message(1, message_text="edited")])),
        ("lake/2025-07-15/ch_b/ch_b.json", json.dumps(message(3))),
        ("lake/2025-07-15/ch_c/ch_c.json", json.dumps([message(4)])[:-5]),
        ("lake/2025-07-15/ch_d/ch_d.json", "[]"),
        ("lake/2025-07-15/ch_e/_ch_e.json", json.dumps([message(5)])),
        ("lake/2025-07-15/ch_f/ch_f.json", json.dumps([message(None), message("n/a"), message(7, has_media="yes"),
                                                       message(8, chat_title="x" * 501), 5,
                                                       message(9, message_text=None), no_text_key])),
        ("lake/2025-07-15/ch_g/notes.txt", "partial write"),
    ])


def test_rejects_and_types(spark):
    prepared = loading.lake_messages(sample_lake(spark))
    rejects = {(r["file_path"].split("/")[-1], r["position"]): r["reasons"]
               for r in loading.rejected_rows(prepared).collect()}
    assert rejects == {("ch_f.json", 0): ["missing_message_id"], ("ch_f.json", 1): ["bad_type:message_id"],
                       ("ch_f.json", 2): ["bad_type:has_media"], ("ch_f.json", 3): ["too_long:chat_title"],
                       ("ch_f.json", 4): ["not_an_object"]}
    row = prepared.where("message_id = 2").first()
    assert row["message_date"] == dt.datetime(2025, 7, 14, 15, 27, 36)
    assert row["scraped_at"] == dt.datetime(2025, 7, 15, 10, 0, 0, 123456)
    assert json.loads(row["raw_data"])["message_id"] == 2
    assert list(json.loads(row["raw_data"]).keys())[:2] == ["message_id", "chat_id"]


def test_batch_load_is_idempotent(spark, tmp_path):
    files = sample_lake(spark)
    base = existing_posts(spark, [(10, 2, -1001, "t", None, None, None, None, "old", None, None, None, None, None,
                                   None, None, "ch_a", "{}", None)])
    first = jobs.load_lake(spark, files, base, str(tmp_path / "append"), str(tmp_path / "work"), RUN)
    new = {r["message_id"]: r for r in first.appended.collect()}
    assert sorted(new) == [1, 6, 9]
    assert new[1]["message_text"] == "text 1"
    assert sorted(r["id"] for r in new.values()) == [11, 12, 13]
    assert new[1]["id"] < new[9]["id"] < new[6]["id"]  # (file, position) order
    report = {r["file_path"]: (r["inserted"], r["skipped"]) for r in first.report.collect()}
    assert report["lake/2025-07-15/ch_a/ch_a.json"] == (1, 2)
    assert report["lake/2025-07-15/ch_f/ch_f.json"] == (2, 1)
    assert report["lake/2025-07-15/ch_c/ch_c.json"] == (0, 0)
    assert report[None] == (3, 3)
    assert "lake/2025-07-15/ch_e/_ch_e.json" not in report
    second = jobs.load_lake(spark, files, first.table, str(tmp_path / "append2"), str(tmp_path / "work2"), RUN)
    assert second.appended.count() == 0
    assert second.table.count() == first.table.count() == 4


def test_composite_key_keeps_equal_ids_in_two_channels(spark, tmp_path):
    files = lake_files(spark, [("l/d/a/a.json", json.dumps([message(1, "a")])),
                               ("l/d/b/b.json", json.dumps([message(1, "b"), message(1, None), message(2, None)]))])
    base = existing_posts(spark)
    by_id = jobs.load_lake(spark, files, base, str(tmp_path / "a1"), str(tmp_path / "w1"), RUN)
    assert by_id.appended.count() == 2
    by_channel = jobs.load_lake(spark, files, base, str(tmp_path / "a2"), str(tmp_path / "w2"), RUN,
                                keys=("channel_name", "message_id"))
    assert sorted((r["channel_name"] or "", r["message_id"]) for r in by_channel.appended.collect()) == \
        [("", 1), ("", 2), ("a", 1), ("b", 1)]


def test_lake_validation(spark):
    rows = {r["file_path"].split("/")[-1]: r for r in quality.lake_validation(sample_lake(spark)).collect()}
    assert (rows["ch_a.json"]["is_valid"], rows["ch_a.json"]["messages"]) == (True, 3)
    assert (rows["ch_b.json"]["is_valid"], rows["ch_b.json"]["messages"]) == (False, 0)
    assert (rows["ch_c.json"]["is_valid"], rows["ch_d.json"]["is_valid"]) == (False, True)
    assert rows["ch_f.json"]["missing_keys"] == 2  # the non-object and the absent text key; a null value is present
    assert "notes.txt" not in rows and "_ch_e.json" in rows


def test_sequential_ids_are_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    a = keys.assign_sequential_ids(df, ["k"], 100).collect()
    b = keys.assign_sequential_ids(df.repartition(3), ["k"], 100).collect()
    assert sorted(r["id"] for r in a) == list(range(101, 5101))
    assert sorted((r["k"], r["id"]) for r in a) == sorted((r["k"], r["id"]) for r in b)
    assert all(r["id"] == 101 + i for i, r in enumerate(sorted(a, key=lambda r: r["k"])))


def test_upserts_replace_values_and_keep_ids(spark):
    stored = spark.createDataFrame(
        [(1, 10, ["pain"], 0.2, "high", dt.datetime(2025, 1, 1)), (2, 10, [], 0.0, "normal", dt.datetime(2025, 1, 1)),
         (3, 11, [], 0.1, "normal", dt.datetime(2025, 1, 1))],
        "id long, raw_message_id long, medical_entities array<string>, sentiment_score double, "
        "urgency_level string, processed_at timestamp_ntz")
    batch = spark.createDataFrame([(10, None, None, None), (12, ["covid"], 0.0, "normal")],
                                  "raw_message_id long, medical_entities array<string>, sentiment_score double, "
                                  "urgency_level string")
    updated, fresh = loading.upsert_by_key(stored, batch, "raw_message_id",
                                           ["medical_entities", "sentiment_score", "urgency_level"], RUN)
    rows = {r["id"]: r for r in updated.collect()}
    assert rows[1]["sentiment_score"] is None and rows[2]["urgency_level"] is None
    assert rows[1]["processed_at"] == RUN and rows[3]["processed_at"] == dt.datetime(2025, 1, 1)
    assert [r["raw_message_id"] for r in fresh.collect()] == [12]


def test_warehouse_rerun_adds_nothing(spark, tmp_path, sf0001):
    posts = spark.read.parquet(f"{sf0001}/channel_posts.parquet")
    enrichment_rows = spark.read.parquet(f"{sf0001}/message_enrichment.parquet")
    first = {r["model"]: r["row_count"] for r in jobs.build_warehouse(spark, posts, enrichment_rows,
                                                                       str(tmp_path), RUN).collect()}
    dims = spark.read.parquet(str(tmp_path / "dim_channels")).collect()
    second = {r["model"]: r["row_count"] for r in jobs.build_warehouse(spark, posts, enrichment_rows,
                                                                        str(tmp_path), RUN).collect()}
    assert first == second
    assert first["fct_messages"] == first["stg_telegram_messages"] == posts.count()
    assert sorted(spark.read.parquet(str(tmp_path / "dim_channels")).collect()) == sorted(dims)


def test_channel_dimension_keeps_existing_numbers(spark):
    staged = spark.createDataFrame([(1, "b", 1, "B"), (2, "a", 2, "A"), (3, "c", 3, "C"), (4, None, 4, "N")],
                                   "message_id long, channel_name string, chat_id long, chat_title string")
    old = models.channel_dimension(staged.where("channel_name = 'b'"), RUN)
    both = {r["channel_name"]: r["channel_id"] for r in models.channel_dimension(staged, RUN, old).collect()}
    assert both == {"b": 1, "a": 2, "c": 3}


def test_generic_not_null_check_and_materialize(spark, tmp_path):
    from rxpulse.sources.tables import materialize
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "y")], "a long, b string")
    rows = {r["column_name"]: (r["null_count"], r["passed"]) for r in quality.check_not_null(df, "t", ["a", "b"]).collect()}
    assert rows == {"a": (1, False), "b": (1, False)}
    assert materialize(df, "tmp_view_for_test", "view").count() == 3
    assert spark.table("tmp_view_for_test").count() == 3
    assert materialize(df, "t", "table", str(tmp_path)).count() == 3


def test_enrich_images_isolates_failures(spark):
    from rxpulse.operators import vision

    def factory():
        # Made-up detector: fails on empty bytes, else one bottle and one car.
        def detect(data):
            if not data:
                raise ValueError("empty")
            return [([0.0, 0.0, 1.0, 1.0], 0.9, 39, "bottle"), ([0.0, 0.0, 1.0, 1.0], 0.99, 2, "car"),
                    ([0.0, 0.0, 1.0, 1.0], 0.2, 0, "person")]
        return detect

    images = spark.createDataFrame([("a/1.jpg", bytearray(b"\xff\xd8x")), ("a/2.jpg", bytearray(b""))],
                                   "path string, content binary")
    found = vision.detect_objects(images, factory)
    got = {r["image_path"]: r for r in vision.medical_analysis(found, RUN).collect()}
    assert [b["class_name"] for b in got["a/1.jpg"]["detection_results"]] == ["bottle", "car"]
    assert got["a/1.jpg"]["medical_score"] == 0.9 * 0.8
    assert got["a/1.jpg"]["is_medical_content"] is True
    assert got["a/2.jpg"]["detection_results"] == [] and "empty" in got["a/2.jpg"]["error"]


def test_equal_images_are_looked_at_once(spark):
    from rxpulse.operators import vision

    def factory():
        import random

        def detect(data):
            if data == b"broken":
                raise ValueError("no image")
            return [([0, 0, 1, 1], random.uniform(0.6, 1.0), len(data), "bottle")]
        return detect

    # Made-up bytes; a row that stands twice, a missing and an empty file are among them.
    rows = [(f"x/{i}.jpg", i, b"photo" if i % 3 else b"other photo") for i in range(60)]
    rows += [("x/90.jpg", 90, b"broken"), ("x/91.jpg", 91, b"broken"), ("x/92.jpg", 92, None), ("x/93.jpg", 93, b""), rows[0]]
    images = spark.createDataFrame(rows, "path string, message_id long, content binary").repartition(7)
    found = vision.detect_in_distinct(images, factory)
    assert found.columns == vision.detect_objects(images, factory).columns
    found = found.collect()
    assert sorted(r["path"] for r in found) == sorted(r[0] for r in rows)
    sizes = {r[0]: len(r[2] or b"") for r in rows}
    results = {}
    for r in found:
        if r["error"]:
            assert r["path"] in ("x/90.jpg", "x/91.jpg") and r["detection_results"] == []
        else:
            box, = r["detection_results"]
            assert box["class_id"] == sizes[r["path"]]
            results.setdefault(box["class_id"], set()).add(box["confidence"])
    assert {size: len(seen) for size, seen in results.items()} == {5: 1, 11: 1, 0: 1}
