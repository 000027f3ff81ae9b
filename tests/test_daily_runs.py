"""Daily runs that build on one another, loads from folders, and many dates replayed at once."""

import datetime as dt
import json

import pytest

from rxpulse import __main__ as command
from rxpulse.plans import runs

DAYS = ["2025-03-01", "2025-03-02", "2025-03-05"]


def detector():
    # Made-up detector: one bottle whose confidence depends on the first byte; a zero byte fails.
    return lambda data: [([0.0, 0.0, 1.0, 1.0], 1 - 1 / data[0], 39, "bottle")]


@pytest.fixture
def lakes(tmp_path):
    # Made-up messages and photos; message 2 comes again with another text, and one file is damaged.
    def message(number, text):
        return {"message_id": number, "channel_name": "clinic", "message_text": text, "message_date": "2025-02-28T10:00:00"}

    files = {
        f"z/{DAYS[0]}/clinic/clinic.json": [message(1, "fever"), message(2, "urgent")],
        f"a/{DAYS[1]}/clinic/clinic.json": [message(2, "calm"), message(3, None), {"message_id": "n/a"}],
        f"a/{DAYS[2]}/shop/shop.json": [message(4, "pain"), message(1, "again"), 7],
        "a/2025-02-30/shop/shop.json": [message(9, "no such day")]}
    for name, held in files.items():
        path = tmp_path / "lake" / name
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(held))
    (tmp_path / f"lake/a/{DAYS[2]}/shop/bad.json").write_text("[{")
    for name, data in {f"{DAYS[0]}/clinic/2.jpg": b"Z", f"{DAYS[1]}/clinic/2.jpg": b"Y", f"{DAYS[1]}/clinic/x.jpg": b"Z",
                       "2025-03-04/clinic/5.PNG": b"\0", "2025-03-04/clinic/note.txt": b"n"}.items():
        path = tmp_path / "photos" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(tmp_path / "lake"), str(tmp_path / "photos")


def loaded(spark, out):
    return sorted((r["id"], r["message_id"], r["message_text"]) for r in spark.read.parquet(f"{out}/channel_posts_appended").collect())


def test_replay_equals_runs_in_turn(spark, lakes, tmp_path):
    lake, photos = lakes
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first = [tuple(r) for r in runs.daily_runs_replay(spark, root, detector, out, lake, photos).orderBy("run_date").collect()]
    day = dt.date
    assert first == [(day(2025, 3, 1), 1, 2, 2, 1, 2), (day(2025, 3, 2), 1, 3, 1, 1, 3),
                     (day(2025, 3, 4), 0, 0, 0, 1, 3), (day(2025, 3, 5), 2, 2, 1, 0, 4)]
    for d in DAYS:
        runs.lake_batch_load(spark, root, out=str(tmp_path / "turns"), lake=lake, day=d)
    assert loaded(spark, out) == loaded(spark, str(tmp_path / "turns")) == [(1, 1, "fever"), (2, 2, "urgent"), (3, 3, None), (4, 4, "pain")]
    tags = {r["raw_message_id"]: (r["medical_entities"], r["processed_at"]) for r in spark.read.parquet(f"{out}/message_enrichment/version=1").collect()}
    assert tags == {1: (["fever"], dt.datetime(2025, 3, 1)), 2: (["urgent"], dt.datetime(2025, 3, 1)), 3: ([], dt.datetime(2025, 3, 2)),
                    4: (["pain"], dt.datetime(2025, 3, 5))}
    found = {r["message_id"]: r for r in spark.read.parquet(f"{out}/image_detections/version=1").collect()}
    assert found[2]["detection_results"][0]["confidence"] == 1 - 1 / 89 and DAYS[0] in found[2]["image_path"]
    assert found[2]["processed_at"] == dt.datetime(2025, 3, 2) and found[5]["detection_results"] == []
    assert spark.read.parquet(f"{out}/warehouse/fct_messages").count() == 4

    again = runs.daily_runs_replay(spark, root, detector, out, lake, photos).collect()
    assert {r["messages_loaded"] for r in again} == {0} and {r["total_messages"] for r in again} == {4}
    assert len(loaded(spark, out)) == 4 and spark.read.parquet(f"{out}/message_enrichment/version=2").count() == 4
    one = runs.daily_runs_replay(spark, root, detector, str(tmp_path / "one"), lake, photos, DAYS[2], "shop").collect()
    assert [tuple(r)[1:] for r in one] == [(2, 2, 2, 0, 2)]


def test_second_daily_run_adds_nothing(spark, sf0001, tmp_path):
    def state():
        out = str(tmp_path / "run")
        version = max(int(p.name.split("=")[1]) for p in (tmp_path / "run" / "message_enrichment").iterdir() if p.is_dir())
        return (loaded(spark, out), sorted(map(str, spark.read.parquet(f"{out}/message_enrichment/version={version}").collect())),
                sorted(map(str, spark.read.parquet(f"{out}/image_detections/version={version}").collect())))
    first = runs.daily_run_report(spark, sf0001, detector, out=str(tmp_path / "run")).first()
    before = state()
    second = runs.daily_run_report(spark, sf0001, detector, out=str(tmp_path / "run")).first()
    assert first["messages_loaded"] > 0 == second["messages_loaded"]
    assert state() == before


def test_command_line_loads_folders(spark, lakes, tmp_path):
    lake, photos = lakes
    load = ["lake_batch_load", str(tmp_path / "none"), "--param", f"lake={lake}", "--param", f"day={DAYS[1]}"]
    assert command.main([*load, "--output", str(tmp_path / "loaded")]) == 0
    assert {r["message_id"] for r in spark.read.parquet(str(tmp_path / "loaded")).collect()} == {2, 3}
    detect = ["image_detection_job", str(tmp_path / "none"), "--param", f"images={photos}", "--param", f"day={DAYS[0]}"]
    assert command.main([*detect, "--detector", f"{__name__}:detector", "--output", str(tmp_path / "found")]) == 0
    assert [r["message_id"] for r in spark.read.parquet(str(tmp_path / "found")).collect()] == [2]
