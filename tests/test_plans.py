"""Physical-plan properties that matter at scale.

Filters reach the Parquet scan, one-pass reports scan their table once, the
fact join broadcasts the small dimension instead of shuffling messages,
per-channel top-k limits rows before the shuffle, and no report runs Python.
"""

import pytest

from rxpulse.operators import loading, models
from rxpulse.plans import inspection, reporting, runs
from rxpulse.sources import lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(reporting.message_by_id(spark, sf001, 5))
    assert "EqualTo(id,5)" in plan


def test_title_check_is_pushed_and_reads_one_column(spark, sf001):
    plan = plan_text(reporting.channel_exists(spark, sf001, "Clinic Talk Daily"))
    assert "EqualTo(chat_title,Clinic Talk Daily)" in plan
    assert "ReadSchema: struct<chat_title:string>" in plan


@pytest.mark.parametrize("name", ["top_products", "field_completeness", "raw_overview", "mart_summary",
                                  "null_counts", "media_type_share"])
def test_one_pass_reports_scan_once(spark, sf001, name):
    module = reporting if hasattr(reporting, name) else inspection
    plan = plan_text(getattr(module, name)(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_fact_join_broadcasts_the_dimension(spark, sf001):
    staged = reporting.staged_messages(spark, sf001)
    channels = runs.channel_dimension(spark, sf001)
    plan = plan_text(models.message_facts(staged, channels))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = plan_text(reporting.channel_counts(spark, sf001))
    assert "ReadSchema: struct<chat_title:string>" in plan


def test_per_channel_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(inspection.frequent_terms(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_listing_uses_top_k_not_a_full_sort(spark, sf001):
    plan = plan_text(reporting.recent_messages(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["top_products", "message_text_tags", "search_ranked", "overall_statistics",
                                  "channel_engagement", "daily_volume"])
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(reporting, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["lake_validation", "image_medical_relevance", "near_duplicate_posts",
                                  "cross_channel_reposts"])
def test_analyses_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(inspection, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rejects_stay_in_the_jvm(spark, sf001):
    plan = plan_text(loading.rejected_rows(loading.lake_messages(spark.read.parquet(f"{sf001}/lake_files.parquet"))))
    assert not any(node in plan for node in PYTHON_NODES)


def test_a_lake_file_is_parsed_once_as_texts_and_once_as_values(spark, sf001):
    plan = plan_text(lake.file_elements(spark.read.parquet(f"{sf001}/lake_files.parquet")))
    assert plan.count("from_json(") == 2


def test_new_batch_probes_stored_keys_without_shuffling_them(spark, sf001):
    files = spark.read.parquet(f"{sf001}/lake_files.parquet")
    posts = spark.read.parquet(f"{sf001}/channel_posts.parquet")
    plan = plan_text(loading.new_messages(posts, loading.lake_messages(files)))
    assert "LeftSemi, BuildRight" in plan
    stored_scan = [line for line in plan.split("\n") if "channel_posts.parquet" in line]
    assert stored_scan and all("ReadSchema: struct<message_id:bigint>" in line for line in stored_scan)


def test_new_batch_pushes_its_key_range_into_the_stored_scan(spark, sf001):
    files = spark.read.parquet(f"{sf001}/lake_files.parquet")
    posts = spark.read.parquet(f"{sf001}/channel_posts.parquet")
    plan = plan_text(loading.new_messages(posts, loading.lake_messages(files)))
    stored_scan = [line for line in plan.split("\n") if "channel_posts.parquet" in line]
    assert stored_scan and all("GreaterThanOrEqual(message_id" in line and "LessThanOrEqual(message_id" in line
                               for line in stored_scan)
