"""Composed jobs checked against plain-Python versions of their rules."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from rxpulse import lexicons
from rxpulse.plans import runs
from rxpulse.session import local_path

RUN = dt.datetime(2026, 1, 10)


def python_tags(text):
    low = (text or "").lower()
    entities = [w for w in lexicons.MEDICAL_ENTITIES if w in low]
    score = (sum(w in low for w in lexicons.POSITIVE_WORDS) - sum(w in low for w in lexicons.NEGATIVE_WORDS)) / 10
    score = max(-1.0, min(1.0, score))
    if any(w in low for w in lexicons.HIGH_URGENCY_WORDS):
        urgency = "high"
    elif any(w in low for w in lexicons.MEDIUM_URGENCY_WORDS):
        urgency = "medium"
    else:
        urgency = "normal"
    return entities, score, urgency


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_text_enrichment_job_upserts(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    posts = spark.read.parquet(f"{folder}/channel_posts.parquet").collect()
    stored = spark.read.parquet(f"{folder}/message_enrichment.parquet").collect()
    newest = sorted(posts, key=lambda p: (p["message_date"] is not None,
                                          -(p["message_date"].timestamp() if p["message_date"] else 0), p["id"]))[:1000]
    tags = {p["id"]: python_tags(p["message_text"]) for p in newest}
    want = []
    stored_keys = set()
    for r in stored:
        stored_keys.add(r["raw_message_id"])
        if r["raw_message_id"] in tags:
            e, s, u = tags[r["raw_message_id"]]
            want.append((r["id"], r["raw_message_id"], tuple(e), round(s, 6), u, RUN))
        else:
            want.append((r["id"], r["raw_message_id"], tuple(r["medical_entities"]) if r["medical_entities"] is not None
                         else None, None if r["sentiment_score"] is None else round(r["sentiment_score"], 6),
                         r["urgency_level"], r["processed_at"]))
    next_id = max(r["id"] for r in stored)
    for mid in sorted(m for m in tags if m not in stored_keys):
        next_id += 1
        e, s, u = tags[mid]
        want.append((next_id, mid, tuple(e), round(s, 6), u, RUN))
    got = runs.text_enrichment_job(spark, folder, RUN, out=str(tmp_path)).collect()
    got = [(r["id"], r["raw_message_id"], tuple(r["medical_entities"]) if r["medical_entities"] is not None else None,
            None if r["sentiment_score"] is None else round(r["sentiment_score"], 6), r["urgency_level"],
            r["processed_at"]) for r in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def made_up_detector_factory():
    # A made-up detector for the test: one box per 100 bytes of input, class by size.
    def detect(data):
        if not data:
            raise ValueError("empty file")
        n = len(data) // 100
        return [([1.0, 2.0, 3.0, 4.0], 0.4 + (i % 6) / 10, i % 3, ["bottle", "person", "vase"][i % 3])
                for i in range(n)]
    return detect


def test_image_detection_job_upserts(spark, sf001, tmp_path):
    images = spark.read.parquet(f"{sf001}/image_files.parquet").collect()
    stored = spark.read.parquet(f"{sf001}/image_detections.parquet").collect()
    detect = made_up_detector_factory()
    found = {}
    for img in images:
        name = img["path"].rsplit("/", 1)[-1]
        if "." not in name or name.rsplit(".", 1)[1].lower() not in lexicons.IMAGE_EXTENSIONS:
            continue
        stem = name.rsplit(".", 1)[0]
        if not (stem.isascii() and stem.isdigit()):
            continue
        try:
            boxes = [(tuple(b), c, k, n) for b, c, k, n in detect(bytes(img["content"])) if c > 0.5]
        except ValueError:
            boxes = []
        mid = int(stem)
        if mid not in found or img["path"] > found[mid][0]:
            found[mid] = (img["path"], boxes)
    want = []
    stored_ids = set()
    for r in stored:
        stored_ids.add(r["message_id"])
        if r["message_id"] in found:
            want.append((r["id"], r["message_id"], r["image_path"], tuple(found[r["message_id"]][1]), RUN))
        else:
            boxes = None if r["detection_results"] is None else tuple(
                (tuple(b["bbox"]), b["confidence"], b["class_id"], b["class_name"]) for b in r["detection_results"])
            want.append((r["id"], r["message_id"], r["image_path"], boxes, r["processed_at"]))
    next_id = max(r["id"] for r in stored)
    for mid in sorted(m for m in found if m not in stored_ids):
        next_id += 1
        want.append((next_id, mid, found[mid][0], tuple(found[mid][1]), RUN))
    got = runs.image_detection_job(spark, sf001, made_up_detector_factory, RUN, out=str(tmp_path)).collect()
    got = [(r["id"], r["message_id"], r["image_path"],
            None if r["detection_results"] is None else tuple(
                (tuple(b["bbox"]), round(b["confidence"], 9), b["class_id"], b["class_name"])
                for b in r["detection_results"]), r["processed_at"]) for r in got]
    want = [(a, b, c, None if d is None else tuple((x[0], round(x[1], 9), x[2], x[3]) for x in d), e)
            for a, b, c, d, e in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert os.listdir(str(tmp_path / "detections"))


def test_export_files_round_trip(spark, sf001, tmp_path):
    messages = runs.post_collection_export(spark, sf001, RUN, out=str(tmp_path))
    rows = messages.collect()
    by_channel = defaultdict(list)
    for r in rows:
        by_channel[r["channel_name"]].append(r)
    lake = tmp_path / "lake" / RUN.strftime("%Y-%m-%d")
    written = {}
    for entry in lake.iterdir():
        if entry.is_file():
            # A link ending in '/' names channel '', whose file is '<date>/.json'.
            assert entry.name == ".json"
            written[""] = json.loads(entry.read_text(encoding="utf-8"))
            continue
        files = list(entry.iterdir())
        assert [f.name for f in files] == [f"{entry.name}.json"]
        raw = files[0].read_text(encoding="utf-8")
        written[entry.name] = json.loads(raw)
        # Exactly the layout of a pretty-printed array, newest post first.
        assert raw == json.dumps(written[entry.name], ensure_ascii=False, indent=2)
        ids = [m["message_id"] for m in written[entry.name]]
        assert ids == sorted(ids, reverse=True)
    assert set(written) == {c for c in by_channel}
    for channel, items in written.items():
        assert all(list(m.keys()) == ["message_id", "chat_id", "chat_title", "sender_id", "sender_username",
                                      "sender_first_name", "sender_last_name", "message_text", "message_date",
                                      "has_media", "media_type", "media_path", "reply_to_msg_id", "forward_from",
                                      "scraped_at", "channel_name"] for m in items)
        want = {r["message_id"]: r for r in by_channel[channel]}
        assert sorted(m["message_id"] for m in items) == sorted(want)
        for m in items:
            r = want[m["message_id"]]
            assert m["message_text"] == r["message_text"]
            assert dt.datetime.fromisoformat(m["message_date"]).replace(tzinfo=None) == r["message_date"]
            assert m["message_date"].endswith("+00:00")
            assert m["media_path"] == r["media_path"]
    assert local_path("file:" + str(tmp_path)) == str(tmp_path)


def test_export_streams_channels_across_batches(spark, sf001, tmp_path):
    from rxpulse.sources.export import write_message_lake
    messages = runs.post_collection_export(spark, sf001, RUN, out=str(tmp_path / "first"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        written = write_message_lake(messages, str(tmp_path / "lake"), "2026-01-10").collect()
    finally:
        spark.conf.set(key, before)
    counts = Counter(r["channel_name"] for r in messages.collect())
    assert sorted(r["messages"] for r in written) == sorted(counts.values())
    for r in written:
        path = local_path(r["file_path"]) if r["file_path"].startswith("file:") else r["file_path"]
        raw = open(path, "rb").read()
        assert len(raw) == r["size_bytes"]
        items = json.loads(raw.decode("utf-8"))
        assert len(items) == r["messages"]
        assert raw.decode("utf-8") == json.dumps(items, ensure_ascii=False, indent=2)


def test_export_rerun_replaces_the_whole_date(spark, sf0001, tmp_path):
    from rxpulse.sources.export import write_message_lake
    from rxpulse.sources.lake import read_lake_dir
    messages = runs.post_collection_export(spark, sf0001, RUN, out=str(tmp_path / "first")).where("channel_name <> ''")
    channels = sorted({r["channel_name"] for r in messages.collect()})
    lake = str(tmp_path / "lake")

    def seen():
        return sorted("/".join(r["file_path"].split("/")[-3:-1]) for r in read_lake_dir(spark, lake).collect())

    write_message_lake(messages, lake, "2026-01-09")
    write_message_lake(messages, lake, "2026-01-10")
    assert seen() == [f"{day}/{c}" for day in ("2026-01-09", "2026-01-10") for c in channels]
    few = messages.where(messages["channel_name"].isin(channels[:2]))
    written = write_message_lake(few, lake, "2026-01-10").collect()
    assert len(written) == 2
    assert seen() == [f"2026-01-09/{c}" for c in channels] + [f"2026-01-10/{c}" for c in channels[:2]]
    write_message_lake(messages.limit(0), lake, "2026-01-10")
    assert seen() == [f"2026-01-09/{c}" for c in channels]
