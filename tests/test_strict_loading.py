"""Lake files must be one JSON array, reruns add nothing, and impossible dates give NULL."""

import pytest
from pyspark.sql import functions as F

from rxpulse.functions.dates import parse_iso_utc
from rxpulse.operators import loading, quality, vision
from rxpulse.plans import reporting, runs
from rxpulse.sources import lake

GOOD = '{"message_id": 1, "message_text": "a"}'


def files(spark, contents):
    return spark.createDataFrame([(f"c/2024-01-01/x/f{i}.json", c) for i, c in enumerate(contents)], "file_path string, content string"
                                 ).withColumns({"modified_at": F.lit("2024-01-01").cast("timestamp_ntz"), "size_bytes": F.length("content").cast("long")})


def test_only_one_whole_array_is_a_message_file(spark):
    # Contents are made up or deliberately damaged for the test.
    given = files(spark, [f"[{GOOD}]", f"[{GOOD}] xyz", f"[{GOOD}][{GOOD}]", "[{'message_id': 1}]", GOOD, "", "[]", f"[{GOOD}", "null",
                          f"[{GOOD}],[{GOOD}]", f" [{GOOD}]\n", f"[{GOOD}]]", f"[{GOOD}]] junk", f"[{GOOD}]][[{GOOD}]", f'[{GOOD}], "b": 1',
                          f"[{GOOD}]}}", f"[{GOOD}]}} junk", f'[{GOOD}], "a": [{GOOD}]'])
    assert {r["file_path"].split("/")[-1] for r in lake.file_elements(given).collect()} == {"f0.json", "f10.json"}
    valid = {r["file_path"].split("/f")[-1][:-5]: r["is_valid"] for r in quality.lake_validation(given).collect()}
    assert {k for k, v in valid.items() if v} == {"0", "6", "10"}
    counted = quality.lake_inventory(given, spark.createDataFrame([], "path string, size_bytes long")).where("channel = 'x'").first()
    assert (counted["json_files"], counted["messages"]) == (18, 2)
    # A bare object, an empty array and a null are JSON, though no message files.
    assert counted["errors"] == 18 - 5


def test_elements_keep_their_kind(spark):
    # Elements are made up for the test.
    given = files(spark, ['["{\\"message_id\\": 9}", 7, {"message_id": 1, "message_id": 2}, {"message_id": 1e3}, {"message_id": 5.0}, {"message_id": "n/a"}]'])
    found = [r["reasons"] for r in loading.lake_messages(given).orderBy("position").collect()]
    assert found == [["not_an_object"], ["not_an_object"], [], *[["bad_type:message_id"]] * 3]


@pytest.mark.parametrize("load", [runs.lake_batch_load, runs.insert_new_messages_by_channel])
def test_second_load_adds_nothing(spark, sf0001, tmp_path, load):
    first = load(spark, sf0001, out=str(tmp_path)).select("id", "message_id", "channel_name").collect()
    second = load(spark, sf0001, out=str(tmp_path)).select("id", "message_id", "channel_name").collect()
    assert sorted(first, key=str) == sorted(second, key=str)


def test_impossible_offsets_and_folder_dates(spark):
    rows = spark.createDataFrame([(t,) for t in ("2024-01-01T00:00:00+99:00", "2024-01-01T00:00:00+25:61", "2024-01-01T03:00:00+03:00")], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_utc(F.col("t"))).collect()] == [True, True, False]
    images = spark.createDataFrame([("i/2024-02-30/x/1.jpg",), ("i/2024-02-29/x/1.jpg",)], "path string")
    assert [r["scrape_date"] is None for r in vision.image_message_ids(images).collect()] == [True, False]


def test_channel_reports_match_a_plain_count(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/channel_posts.parquet").select("channel_name", "message_text", "has_media").collect()
    names = {p["channel_name"] for p in posts if p["channel_name"] is not None}
    found = {r["channel_name"]: r for r in reporting.channel_engagement(spark, sf0001).collect()}
    for name in names:
        own = [p for p in posts if p["channel_name"] == name and p["message_text"] is not None]
        if own:
            assert (found[name]["total_messages"], found[name]["messages_with_media"]) == (len(own), sum(bool(p["has_media"]) for p in own))
