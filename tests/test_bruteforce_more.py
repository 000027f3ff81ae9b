"""More queries checked against plain-Python versions, and API semantics."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from rxpulse.operators import reports, search
from rxpulse.plans import inspection, reporting, runs

RUN = dt.datetime(2026, 1, 10)


def _name(path):
    return path.rsplit("/", 1)[-1]


def _parent(path):
    parts = path.split("/")
    return parts[-2] if len(parts) >= 2 else ""


def _loadable(path):
    return _name(path).endswith(".json") and not _name(path).startswith(("_", "."))


def _parse(content):
    try:
        return True, json.loads(content)
    except ValueError:
        return False, None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lake(spark, folder):
    return spark.read.parquet(f"{folder}/lake_files.parquet").collect()


def test_lake_inventory_matches_python(spark, folder, lake):
    images = spark.read.parquet(f"{folder}/image_files.parquet").select("path", "size_bytes").collect()
    rows = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for f in lake:
        if not f["file_path"].endswith(".json"):
            continue
        r = rows[_parent(f["file_path"])]
        ok, data = _parse(f["content"])
        r[0] += 1
        r[1] += len(data) if ok and isinstance(data, list) else 0
        r[2] += f["size_bytes"]
        r[5] += 0 if ok else 1
    for img in images:
        if _name(img["path"]).endswith((".jpg", ".png", ".jpeg")):
            r = rows[_parent(img["path"])]
            r[3] += 1
            r[4] += img["size_bytes"]
    want = {k: (v[0], v[1], round(v[2] / 1048576, 9), v[3], round(v[4] / 1048576, 9), v[5]) for k, v in rows.items()}
    totals = [sum(v[i] for v in rows.values()) for i in range(6)]
    want[None] = (totals[0], totals[1], round(totals[2] / 1048576, 9), totals[3], round(totals[4] / 1048576, 9),
                  totals[5])
    got = {r["channel"]: (r["json_files"], r["messages"], round(r["message_mib"], 9), r["image_files"],
                          round(r["image_mib"], 9), r["errors"]) for r in inspection.lake_inventory(spark, folder).collect()}
    assert got == want


def test_load_report_matches_python(spark, folder, lake):
    rejected = {(r["file_path"], r["position"]): r["reasons"]
                for r in runs.lake_row_rejects(spark, folder).collect()}
    stored = {r["message_id"] for r in spark.read.parquet(f"{folder}/channel_posts.parquet").select("message_id").collect()}
    seen = set()
    want = {}
    for f in sorted(lake, key=lambda f: f["file_path"]):
        if not _loadable(f["file_path"]):
            continue
        ok, data = _parse(f["content"])
        inserted = skipped = 0
        for pos, m in enumerate(data if ok and isinstance(data, list) else []):
            reasons = rejected.get((f["file_path"], pos), [])
            if "missing_message_id" in reasons:
                skipped += 1
            elif reasons:
                continue
            elif m["message_id"] in stored or m["message_id"] in seen:
                skipped += 1
            else:
                seen.add(m["message_id"])
                inserted += 1
        want[f["file_path"]] = (inserted, skipped)
    want[None] = (sum(v[0] for v in want.values()), sum(v[1] for v in want.values()))
    got = {r["file_path"]: (r["inserted"], r["skipped"]) for r in inspection.load_report(spark, folder).collect()}
    assert got == want


def test_ingest_status_and_summary_match_python(spark, folder, lake):
    per_day = Counter()
    for f in lake:
        if not _loadable(f["file_path"]):
            continue
        ok, data = _parse(f["content"])
        for m in data if ok and isinstance(data, list) else []:
            if isinstance(m, dict) and isinstance(m.get("scraped_at"), str) and len(m["scraped_at"]) >= 10:
                try:
                    day = dt.date.fromisoformat(m["scraped_at"][:10])
                except ValueError:
                    continue
                per_day[(m.get("channel_name"), day)] += 1
    attempts = spark.read.parquet(f"{folder}/collection_attempts.parquet").collect()
    want = []
    for a in attempts:
        channel = a["channel_url"].rsplit("/", 1)[-1]
        n = per_day[(channel, a["start_time"].date())]
        status = "error" if a["error"] is not None else ("success" if n > 0 else "no_messages")
        want.append((a["channel_url"], channel, a["start_time"], n, status, a["error"],
                     round((a["end_time"] - a["start_time"]).total_seconds(), 6)))
    got = [(r["channel_url"], r["channel_name"], r["start_time"], r["message_count"], r["status"], r["error"],
            round(r["duration_s"], 6)) for r in inspection.ingest_status(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ok = [w for w in want if w[4] == "success"]
    summary = inspection.ingest_summary(spark, folder).first()
    assert (summary["successful_channels"], summary["total_channels"], summary["total_messages"]) == \
        (len(ok), len(want), sum(w[3] for w in ok))
    assert summary["total_duration_s"] == pytest.approx(sum(w[6] for w in ok))


def test_engagement_correlation_matches_pearson(spark, folder):
    rows = reporting.channel_engagement(spark, folder).collect()
    metrics = reports.ENGAGEMENT_METRICS
    cols = {m: [float(r[m]) for r in rows] for m in metrics}

    def pearson(x, y):
        n = len(x)
        if n < 2:
            return None
        mx, my = sum(x) / n, sum(y) / n
        sx = math.sqrt(sum((v - mx) ** 2 for v in x))
        sy = math.sqrt(sum((v - my) ** 2 for v in y))
        if sx == 0 or sy == 0:
            return None
        return sum((a - mx) * (b - my) for a, b in zip(x, y)) / (sx * sy)

    got = {(r["row_metric"], r["column_metric"]): r["correlation"]
           for r in inspection_correlation(spark, folder)}
    assert len(got) == 16
    for a in metrics:
        for b in metrics:
            want = pearson(cols[a], cols[b])
            if want is None:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(want, abs=1e-9)


def inspection_correlation(spark, folder):
    return reporting.engagement_correlation(spark, folder).collect()


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1, 5, 2, 3.0), (2, 5, 4, 1.0), (3, 5, 7, 2.0)],
                               "total_messages long, messages_with_images long, messages_with_media long, "
                               "avg_message_length double")
    got = {(r["row_metric"], r["column_metric"]): r["correlation"] for r in reports.engagement_correlation(df).collect()}
    assert got[("messages_with_images", "total_messages")] is None
    assert got[("messages_with_images", "messages_with_images")] is None
    assert got[("total_messages", "total_messages")] == 1.0


def test_daily_run_report_counts(spark, folder, lake, tmp_path):
    def detector_factory():
        # Made-up detector for the test: no boxes for any image.
        return lambda data: []

    report = runs.daily_run_report(spark, folder, detector_factory, RUN, out=str(tmp_path)).first()
    scraped = 0
    for f in lake:
        if _loadable(f["file_path"]):
            ok, data = _parse(f["content"])
            scraped += sum(1 for m in data if isinstance(m, dict)) if ok and isinstance(data, list) else 0
    loaded = runs.lake_batch_load(spark, folder, RUN, out=str(tmp_path / "again"))
    new_rows = loaded.where(f"created_at = timestamp_ntz'{RUN}'").count()
    images = inspection.image_message_ids(spark, folder).where("NOT skipped").count()
    has_null_channel = loaded.where("channel_name IS NULL").limit(1).count() > 0
    assert report["messages_scraped"] == scraped
    assert report["messages_loaded"] == new_rows
    assert report["messages_enriched"] == min(1000, loaded.count())
    assert report["images_processed"] == images
    assert report["checks_passed"] is (not has_null_channel)


def test_jdbc_copy_round_trips(spark, data_root):
    rows = runs.warehouse_table_copy(spark, f"{data_root}/sf0.001").collect()
    assert {r["table_name"] for r in rows} == {"raw_telegram_messages", "fct_medical_insights"}
    assert all(r["round_trip_exact"] and r["rows_sent"] == r["rows_read"] > 0 for r in rows)


# --- API semantics on made-up rows -------------------------------------------------

@pytest.fixture(scope="module")
def tiny_posts(spark):
    # Made-up messages for the API rules.
    rows = [(1, "Pill box", "Alpha", dt.datetime(2025, 1, 3)), (2, "a pill", "alpha", dt.datetime(2025, 1, 2)),
            (3, "100% cure_all", "Beta", dt.datetime(2025, 1, 1)), (4, "nothing", "Pill Channel", None),
            (5, None, None, dt.datetime(2024, 12, 31)), (6, "back\\slash", "Beta", dt.datetime(2024, 12, 30))]
    return spark.createDataFrame(
        [(i, 1000 + i, t, c, "u", d, c) for i, t, c, d in rows],
        "id long, message_id long, message_text string, chat_title string, sender_username string, "
        "message_date timestamp_ntz, channel_name string").withColumn("chat_id", __import__("pyspark.sql.functions",
                                                                                              fromlist=["lit"]).lit(1))


def test_search_wildcards_and_escapes(spark, tiny_posts):
    def ids(q):
        return [r["id"] for r in search.search_text(tiny_posts.withColumn("sender_id", tiny_posts["chat_id"])
                                                    .withColumn("has_media", tiny_posts["chat_id"] > 0)
                                                    .withColumn("media_type", tiny_posts["chat_title"])
                                                    .withColumn("media_path", tiny_posts["chat_title"])
                                                    .withColumn("created_at", tiny_posts["message_date"]), q).collect()]
    assert ids("PILL") == [1, 2]
    assert ids("p_ll") == [1, 2]
    assert ids("100%") == [3]
    assert ids("cure\\_all") == [3]
    assert ids("cure\\_x") == []
    assert ids("\\s") == [6]


def test_ranked_search_scores_and_order(spark, tiny_posts):
    staged = tiny_posts.withColumnRenamed("message_id", "telegram_message_id").withColumnRenamed("id", "message_id")
    rows = search.search_ranked(staged, "pill").collect()
    assert [(r["message_id"], r["relevance_score"]) for r in rows] == [(1, 1.5), (2, 1.0), (4, 0.0)]
    with pytest.raises(ValueError):
        search.search_ranked(staged, "   ")


def test_listing_limits_before_offset(spark, tiny_posts):
    base = tiny_posts
    assert search.list_raw_messages(base, limit=2, offset=2).count() == 0
    rows = search.list_raw_messages(base, limit=3, channel="ALPHA").collect()
    assert [r["id"] for r in rows] == [1, 2]
    first = search.list_raw_messages(base, limit=3).collect()
    assert [r["id"] for r in first] == [4, 1, 2]
    assert [r["position"] for r in first] == [1, 2, 3]


def test_channel_checks(spark, tiny_posts):
    assert search.channel_exists(tiny_posts, None).first()["exists"] is False
    assert search.channel_exists(tiny_posts, "alpha").first()["exists"] is True
    assert search.channel_exists(tiny_posts, "ALPHA ").first()["exists"] is False
    with pytest.raises(ValueError):
        reports.channel_activity(tiny_posts, "Gamma", "daily")
    with pytest.raises(ValueError):
        reports.channel_activity(tiny_posts, "Alpha", "yearly")
    with pytest.raises(ValueError):
        reports.channel_counts(tiny_posts, limit=0)
