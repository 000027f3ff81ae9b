"""Reading the lakes from folders; the files are made up for the test."""

import json
import os

from pyspark.sql import functions as F

from rxpulse.operators import loading, vision
from rxpulse.sources import images, lake


def test_read_lake_dir_and_parse(spark, tmp_path):
    root = tmp_path / "lake"
    day = root / "collector-1" / "2025-07-15"
    for channel, content in [("a", json.dumps([{"message_id": 1, "channel_name": "a"},
                                               {"message_id": 2, "channel_name": "a"}])),
                             ("b", json.dumps({"message_id": 3})),
                             ("c", "[{\"message_id\": 4"),
                             ("d", "[]")]:
        (day / channel).mkdir(parents=True)
        (day / channel / f"{channel}.json").write_text(content, encoding="utf-8")
    (day / "e").mkdir()
    (day / "e" / "e.json").write_text("", encoding="utf-8")
    (day / "e" / "_e.json").write_text(json.dumps([{"message_id": 5}]), encoding="utf-8")
    (day / "e" / "notes.txt").write_text("partial write", encoding="utf-8")
    files = lake.read_lake_dir(spark, str(root))
    names = sorted(r["file_path"].rsplit("/", 1)[-1] for r in files.collect())
    # Spark's listing skips '_'/'.'-prefixed names and the empty file yields no row.
    assert names == ["a.json", "b.json", "c.json", "d.json", "notes.txt"]
    assert files.where(F.col("file_path").endswith("a.json")).first()["size_bytes"] == \
        os.path.getsize(day / "a" / "a.json")
    prepared = loading.lake_messages(files).collect()
    assert sorted(r["message_id"] for r in prepared) == [1, 2]


def test_read_image_dir_narrows_by_date_and_channel(spark, tmp_path):
    root = tmp_path / "images"
    for day, channel, name, data in [("2025-01-01", "a", "1.jpg", b"\xff\xd8a"), ("2025-01-01", "b", "2.JPG", b"\xff\xd8b"),
                                     ("2025-01-02", "a", "3.png", b"\x89PNG"), ("2025-01-01", "a", "x.txt", b"text")]:
        (root / day / channel).mkdir(parents=True, exist_ok=True)
        (root / day / channel / name).write_bytes(data)
    every = images.read_image_dir(spark, str(root))
    assert every.count() == 4
    one_day = images.read_image_dir(spark, str(root), day="2025-01-01")
    ids = sorted(r["message_id"] for r in vision.image_message_ids(one_day).collect())
    assert ids == [1, 2]
    one_channel = images.read_image_dir(spark, str(root), day="2025-01-01", channel="a")
    assert sorted(bytes(r["content"]) for r in one_channel.collect()) == [b"text", b"\xff\xd8a"]
