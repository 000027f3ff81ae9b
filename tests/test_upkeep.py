"""Archive, reconciliation, erasure and forecasts on small tables that the tests make up."""

import json
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from rxpulse.operators import forecast, history, loading
from rxpulse.operators.loading import LOADED_SCHEMA
from rxpulse.plans import upkeep
from rxpulse.plans.runs import DETECTION_SCHEMA, ENRICHMENT_SCHEMA
from rxpulse.sources.lake import MESSAGE_KEYS

FILES = "file_path string, modified_at timestamp_ntz, size_bytes long, content string"
NOON = datetime(2025, 3, 1, 12)


def message(message_id, text="hello", hour=0, **fields):
    scraped = None if hour is None else (NOON + timedelta(hours=hour)).isoformat()
    return {**dict.fromkeys(MESSAGE_KEYS), "message_id": message_id, "message_text": text, "chat_id": -5, "has_media": False,
            "channel_name": "clinic", "scraped_at": scraped, "message_date": "2025-03-01T00:00:00+00:00", **fields}


def lake_file(name, content):
    text = content if isinstance(content, str) else json.dumps(content, ensure_ascii=False, indent=2)
    return (f"lake/2025-03-01/{name}/{name}.json", NOON, len(text.encode()), text)


def expected_versions(files):
    """(message, version, text, copies, from, to) by going through each message's copies in order."""
    copies = [(m["message_id"], m["scraped_at"] or "", path, i, m["message_text"])
              for path, _, _, text in files for i, m in enumerate(json.loads(text))]
    out = []
    for mid, group in groupby(sorted(copies), key=lambda c: c[0]):
        runs = [list(g) for _, g in groupby(group, key=lambda c: c[4])]
        starts = [r[0][1] or None for r in runs]
        out += [(mid, n + 1, r[0][4], len(r), starts[n], (starts + [None])[n + 1]) for n, r in enumerate(runs)]
    return sorted(out)


def found_versions(versions):
    def iso(t):
        return t and t.isoformat()
    return sorted((r.message_id, r.version, r.message_text, r.copies, iso(r.valid_from), iso(r.valid_to)) for r in versions.collect())


def test_archive_keeps_every_version_and_reruns_add_none(spark, tmp_path):
    first = [lake_file("a", [message(1, "one", 0), message(1, "two", 2), message(2, "x", None), message(2, "x", 1)]),
             lake_file("b", [message(1, "one", 1), message(3, "", 0)]), lake_file("c", [])]
    later = [lake_file("d", [message(1, "one", 3), message(2, "y", 0), message(4, "new", 5)])]
    out = str(tmp_path)
    assert found_versions(upkeep.archive_files(spark.createDataFrame(first, FILES), out)) == expected_versions(first)
    # The second run sees old and new files, the third the new ones only.
    for files in (first + later, later):
        got = found_versions(upkeep.archive_files(spark.createDataFrame(files, FILES), out))
        assert got == expected_versions(first + later)
    at = {r.message_id: r.message_text for r in upkeep.restored_messages(spark, out, NOON + timedelta(hours=2)).collect()}
    assert at == {1: "two", 2: "x", 3: ""}


def test_restoring_needs_an_archive(spark, tmp_path):
    with pytest.raises(ValueError):
        upkeep.restored_messages(spark, str(tmp_path), NOON)


def test_lake_and_table_are_compared_field_by_field(spark):
    files = spark.createDataFrame([lake_file("a", [
        message(1), message(2, "old", 0), message(2, "new", 1), message(3, ""), message(4), message(6, chat_title="T", has_media=None)])], FILES)
    prepared = loading.lake_messages(files)
    loaded = loading.insert_new_messages(spark.createDataFrame([], LOADED_SCHEMA), prepared, NOON).select(*loading.LOADED_COLUMNS)
    assert {(r.message_id, r.status, tuple(r.fields)) for r in history.lake_differences(loaded, prepared).collect()} == {
        (2, "differs", ("message_text",))}
    changed = loaded.where("message_id <> 4").selectExpr(
        *[c for c in loaded.columns if c not in ("message_id", "message_text", "has_media", "chat_title")],
        "if(message_id = 1, 9, message_id) as message_id", "nullif(message_text, '') as message_text",
        "false as has_media", "'' as chat_title")
    assert {(r.message_id, r.status, tuple(r.fields)) for r in history.lake_differences(changed, prepared).collect()} == {
        (1, "not_loaded", ()), (2, "differs", ("message_text",)), (4, "not_loaded", ()), (9, "not_in_lake", ()),
        (6, "differs", ("chat_title", "has_media"))}


# Made-up people: 70 and 80 ask to be erased, 71 and 700 do not.
def erasure_tables(spark, root):
    def post(id, message_id, sender, forward=None, raw_sender=None, raw_forward=None):
        raw = json.dumps({"message_id": message_id, "sender_id": raw_sender or sender, "forward_from": raw_forward or forward,
                          "message_text": 'says "forward_from": "PeerUser(user_id=70)"'})
        return (id, message_id, -5, "T", sender, None, None, None, "text", NOON, False, None, None, None, forward, NOON, "clinic",
                raw, NOON)

    kept = message(30, "kept é \"quoted\"", sender_id=71, price=1.50)
    tables = {
        "channel_posts": ([post(1, 10, 70), post(2, 11, 71), post(3, 12, 71, raw_sender=80), post(4, 13, 700, "PeerUser(user_id=70)"),
                           post(5, 14, None, "PeerUser(user_id=700)"), post(6, 15, 71), post(7, 16, 71, raw_forward="PeerUser(user_id=80)")],
                          LOADED_SCHEMA),
        "exported_posts": ([("u", 15, 70, ("PeerUser(user_id=71)",)), ("u", 10, None, None), ("u", 20, 71, ("PeerUser(user_id=80)",)),
                            ("u", 21, 71, None)], "channel_url string, id long, sender_id long, forward struct<from_id:string>"),
        "forwarded_posts": ([(1, 10, None), (2, 40, "PeerUser(user_id=70)"), (3, 41, "PeerChannel(channel_id=70)")],
                            "id long, message_id long, forward_from string"),
        "lake_files": ([lake_file("a", [message(11, sender_id=80), kept, message(None, sender_id=70), "odd", None, 5]),
                        lake_file("b", [message(10)]), lake_file("c", [kept]), lake_file("d", '[{"sender_id": 70'),
                        lake_file("e", '[{"sender_id": 700'), lake_file("f", [message(31, forward_from="PeerUser(user_id=70)")])], FILES),
        "message_enrichment": ([(1, 1, None, 0.0, "normal", NOON), (2, 5, None, 0.0, "normal", NOON)], ENRICHMENT_SCHEMA),
        "image_detections": ([(1, 10, "x/99.jpg", None, NOON), (2, None, "x/11.jpg", None, NOON), (3, 14, "x/14.jpg", None, NOON),
                              (4, 14, None, None, NOON)], DETECTION_SCHEMA),
        "image_files": ([("x/10.jpg", NOON, 1, b"a"), ("x/x10.jpg", NOON, 1, b"a"), ("x/14.jpg", NOON, 1, b"a")],
                        "path string, modified_at timestamp_ntz, size_bytes long, content binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return kept


def test_erasure_removes_people_everywhere_and_nothing_else(spark, tmp_path):
    root, out, again = (str(tmp_path / n) for n in ("before", "after", "again"))
    kept = erasure_tables(spark, root)
    people = spark.createDataFrame([(70,), (80,), (80,), (None,)], "sender_id long")
    report = {r.table_name: (r.removed, r.changed) for r in upkeep.sender_erasure(spark, root, people, out).collect()}
    assert report == {"channel_posts": (4, 2), "exported_posts": (2, 1), "forwarded_posts": (1, 1), "lake_files": (1, 3),
                      "message_enrichment": (1, 0), "image_detections": (2, 0), "image_files": (1, 0)}

    posts = {r.message_id: r for r in spark.read.parquet(f"{out}/channel_posts.parquet").collect()}
    assert set(posts) == {13, 14, 16}
    assert posts[13].forward_from is None and posts[14].forward_from == "PeerUser(user_id=700)"
    raw = {k: json.loads(r.raw_data) for k, r in posts.items()}
    assert raw[13]["forward_from"] is None and raw[16]["forward_from"] is None
    assert raw[13]["message_text"] == 'says "forward_from": "PeerUser(user_id=70)"'

    files = {r.file_path.split("/")[-1][0]: r for r in spark.read.parquet(f"{out}/lake_files.parquet").collect()}
    assert set(files) == {"a", "b", "c", "e", "f"}
    assert json.loads(files["a"].content) == [kept, "odd", None, 5]
    assert json.loads(files["b"].content) == []
    assert files["c"].content == lake_file("c", [kept])[3]
    assert json.loads(files["f"].content) == [message(31)]
    assert all(r.size_bytes == len(r.content.encode()) for r in files.values())

    second = upkeep.sender_erasure(spark, out, people, again).collect()
    assert {(r.removed, r.changed) for r in second} == {(0, 0)}


def test_forecast_follows_weekdays_and_beats_repeating_a_week(spark, sf001):
    start = datetime(2025, 1, 6)  # a Monday
    posts = [("busy", start + timedelta(days=d)) for d in range(140) for _ in range(20 if d % 7 < 5 else 2)]
    posts += [("new", start + timedelta(days=139)), (None, start), ("busy", None)]
    table = spark.createDataFrame(posts, "channel_name string, message_date timestamp_ntz")
    rows = forecast.posting_forecast(table, 14).collect()
    busy = {r.day: r.expected for r in rows if r.channel_name == "busy"}
    assert min(busy) == (start + timedelta(days=140)).date() and len(busy) == 14 and len(rows) == 28
    assert all(abs(v - (20 if d.weekday() < 5 else 2)) < 3 for d, v in busy.items())
    assert all(r.expected > 0 for r in rows)

    error = forecast.forecast_error(spark.read.parquet(f"{sf001}/channel_posts.parquet")).groupBy().sum().first()
    assert error[0] <= 0.9 * error[1]
