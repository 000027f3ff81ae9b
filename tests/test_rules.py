"""Hand-worked cases for the text, date, number, path and image rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxpulse.functions import dates, numeric, paths, text
from rxpulse.operators import enrichment, models, vision


def test_text_rules(spark):
    rows = [(1, "URGENT: fever and pain, pain"), (2, "Important news from Spain"), (3, None), (4, ""),
            (5, "good better improved recovered healthy"), (6, "bad worse sick pain emergency critical")]
    df = spark.createDataFrame(rows, "id long, message_text string")
    got = {r["raw_message_id"]: r for r in enrichment.message_text_tags(df).collect()}
    assert got[1]["medical_entities"] == ["fever", "pain", "urgent"]
    assert got[1]["sentiment_score"] == pytest.approx(-0.1)
    assert got[1]["urgency_level"] == "high"
    assert got[2]["medical_entities"] == ["pain"]
    assert got[2]["urgency_level"] == "medium"
    for i in (3, 4):
        assert got[i]["medical_entities"] == [] and got[i]["sentiment_score"] == 0.0
        assert got[i]["urgency_level"] == "normal"
    assert got[5]["sentiment_score"] == pytest.approx(0.5)
    assert got[6]["sentiment_score"] == pytest.approx(-0.6)
    upper = enrichment.message_text_tags(df.withColumn("message_text", F.upper("message_text"))).collect()
    assert sorted(map(tuple, upper)) == sorted(map(tuple, got.values()))


def test_product_categories(spark):
    df = spark.createDataFrame([("tablet and pill for pain",), (None,)], "t string")
    got = [r[0] for r in df.select(text.product_categories(F.col("t"))).collect()]
    assert got == [["Medical Product", "Pain Relief"], []]


def test_iso_parsing(spark):
    cases = [("2025-07-14T18:27:36+03:00", dt.datetime(2025, 7, 14, 15, 27, 36)),
             ("2025-07-14T18:27:36+00:00", dt.datetime(2025, 7, 14, 18, 27, 36)),
             ("2024-01-22T07:27:02.501744", dt.datetime(2024, 1, 22, 7, 27, 2, 501744)),
             ("2024-12-31T23:30:00-01:30", dt.datetime(2025, 1, 1, 1, 0, 0)),
             ("", None), ("junk", None), ("2025", None), ("18:27", None), ("31/12/2024", None),
             ("2024-02-30T00:00:00", None)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(dates.parse_iso_utc(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_week_labels(spark):
    days = ["2024-01-01", "2024-01-07", "2025-01-01", "2025-07-14"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    got = [r[0] for r in df.select(dates.sunday_week_label(F.col("d"))).collect()]
    assert got == ["2024-W00", "2024-W00", "2024-W52", "2025-W28"]


def test_week_labels_match_strftime_for_every_day(spark):
    df = spark.range(0, 366 * 6).select(F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = df.select("d", dates.sunday_week_label(F.col("d")).alias("l")).collect()
    for row in got:
        monday = row["d"] - dt.timedelta(days=row["d"].weekday())
        assert row["l"] == monday.strftime("%Y-W%U")


def test_exact_percentages(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 400), (0, 0), (5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(numeric.pct(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.25, None, 0.5]
    even = [r[0] for r in df.select(numeric.pct(F.col("n"), F.col("d"), half_even=True)).collect()]
    assert even == [12.5, 33.33, 66.67, 0.25, None, 0.5]
    halves = spark.createDataFrame([(1, 80000), (3, 80000)], "n long, d long")
    assert [r[0] for r in halves.select(numeric.pct(F.col("n"), F.col("d"), half_even=True)).collect()] == [0.0, 0.0]
    assert [r[0] for r in halves.select(numeric.pct(F.col("n"), F.col("d"))).collect()] == [0.0, 0.0]
    exact_half = spark.createDataFrame([(1, 800), (3, 800)], "n long, d long")
    assert [r[0] for r in exact_half.select(numeric.pct(F.col("n"), F.col("d"), half_even=True)).collect()] == [0.12, 0.38]
    assert [r[0] for r in exact_half.select(numeric.pct(F.col("n"), F.col("d"))).collect()] == [0.13, 0.38]


def test_paths(spark):
    df = spark.createDataFrame([("https://t.me/abc",), ("https://t.me/abc/",), ("@abc",)], "u string")
    assert [r[0] for r in df.select(paths.channel_from_url(F.col("u"))).collect()] == ["abc", "", "@abc"]
    imgs = spark.createDataFrame([("d/2024-01-02/ch/123.jpg",), ("d/2024-01-02/ch/x123.JPG",),
                                  ("d/x/ch/12.5.jpeg",), ("d/ch/a.txt",)], "path string")
    got = {r["path"]: r for r in vision.image_message_ids(imgs).collect()}
    assert got["d/2024-01-02/ch/123.jpg"]["message_id"] == 123
    assert got["d/2024-01-02/ch/123.jpg"]["scrape_date"] == dt.date(2024, 1, 2)
    assert got["d/2024-01-02/ch/x123.JPG"]["skipped"] is True
    assert got["d/x/ch/12.5.jpeg"]["message_id"] is None and got["d/x/ch/12.5.jpeg"]["scrape_date"] is None
    assert "d/ch/a.txt" not in got


BOX = "struct<bbox:array<double>,confidence:double,class_id:int,class_name:string>"


def test_image_scores(spark):
    rows = [(1, [([0.0, 0.0, 1.0, 1.0], 0.9, 39, "bottle"), ([0.0, 0.0, 1.0, 1.0], 0.7, 39, "bottle"),
                 ([0.0, 0.0, 1.0, 1.0], 0.99, 2, "car")]),
            (2, [([0.0, 0.0, 1.0, 1.0], 1.0, 45, "bowl")]), (3, []), (4, None),
            (5, [([0.0, 0.0, 1.0, 1.0], 0.8, 75, "vase"), ([0.0, 0.0, 1.0, 1.0], 0.6, 1, None)])]
    df = spark.createDataFrame([(i, i, f"p{i}", b) for i, b in rows],
                               f"id long, message_id long, image_path string, detection_results array<{BOX}>")
    conf = {r["id"]: r for r in vision.image_class_confidence(df).collect()}
    assert conf[1]["confidence_scores"] == pytest.approx({"bottle": 0.8, "car": 0.99})
    assert conf[1]["total_detections"] == 3 and conf[4]["total_detections"] == 0
    assert conf[4]["confidence_scores"] == {} and conf[5]["confidence_scores"] == {"vase": 0.8}
    rel = {r["id"]: r for r in vision.image_medical_relevance(df).collect()}
    assert rel[1]["medical_score"] == pytest.approx(0.64) and rel[1]["is_medical_content"] is True
    assert [o["object"] for o in rel[1]["medical_objects"]] == ["bottle", "bottle"]
    assert rel[2]["medical_score"] == pytest.approx(0.5) and rel[2]["is_medical_content"] is False
    for i in (3, 4, 5):
        assert rel[i]["medical_score"] == 0.0 and rel[i]["medical_objects"] == []


def test_staging_image_flag(spark):
    df = spark.createDataFrame([(True, "MessageMediaDocument"), (True, "MessageMediaWebPage"),
                                (None, "MessageMediaPhoto"), (True, None)], "has_media boolean, media_type string")
    assert [r[0] for r in df.select(models.has_image()).collect()] == [True, False, False, False]


def test_calendar_dimension(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 28, 10),), (dt.datetime(2024, 3, 3, 23, 59),), (None,)],
                               "message_date timestamp_ntz")
    rows = models.date_dimension(df).orderBy("date_id").collect()
    assert len(rows) == 5
    last = rows[-1]
    assert last["day_of_week"] == 0 and last["is_weekend"] and last["season"] == "Spring"
    assert last["day_name"] == "Sunday   " and last["month_name"] == "March    "


def test_sized_conf_scales_with_input():
    from rxpulse.session import sized_conf
    big = sized_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = sized_conf(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from rxpulse.__main__ import available, main
    names = available()
    assert {"top_products", "lake_batch_load", "reply_threads"} <= set(names)
    assert main(["top_products", sf0001, "--param", "limit=2"]) == 0
    assert "product_name" in capsys.readouterr().out
