"""Data-quality, lake, image and analysis entry points over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxpulse.operators import (analytics, audience, campaigns, forecast, forwards, history, loading, models, prices, quality,
                               surges, topics, vision)
from rxpulse.session import shared_dir
from rxpulse.sources.tables import (COLLECTION_ATTEMPTS, DETECTIONS, ENRICHMENT, FORWARDED_POSTS, IMAGE_FILES,
                                    LAKE_FILES, POSTS, read_table)


def _posts(spark, root):
    return read_table(spark, root, POSTS)


# --- checks --------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_posts(spark, root), read_table(spark, root, ENRICHMENT),
                                  read_table(spark, root, DETECTIONS))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(_posts(spark, root))


def messages_without_channel(spark: SparkSession, root: str) -> DataFrame:
    return quality.messages_without_channel(models.staged_messages(_posts(spark, root)))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_posts(spark, root), read_table(spark, root, ENRICHMENT),
                                     read_table(spark, root, DETECTIONS))


def model_row_counts(spark: SparkSession, root: str) -> DataFrame:
    staged = models.staged_messages(_posts(spark, root))
    channels = models.channels_seen(staged)
    return quality.model_row_counts(staged, channels, models.date_dimension(staged), staged)


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.field_completeness(models.staged_messages(_posts(spark, root)))


def messages_pending_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return quality.messages_pending_enrichment(_posts(spark, root), read_table(spark, root, ENRICHMENT))


def pending_images(spark: SparkSession, root: str) -> DataFrame:
    return vision.pending_images(read_table(spark, root, IMAGE_FILES), read_table(spark, root, DETECTIONS))


# --- lake --------------------------------------------------------------------------

def lake_validation(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    return quality.lake_validation(read_table(spark, root, LAKE_FILES), day)


def lake_inventory(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    return quality.lake_inventory(read_table(spark, root, LAKE_FILES), read_table(spark, root, IMAGE_FILES), day)


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    prepared = loading.lake_messages(read_table(spark, root, LAKE_FILES))
    return quality.ingest_status(read_table(spark, root, COLLECTION_ATTEMPTS), prepared)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_summary(ingest_status(spark, root))


def lake_message_edits(spark: SparkSession, root: str) -> DataFrame:
    return quality.lake_message_edits(loading.lake_messages(read_table(spark, root, LAKE_FILES)))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-file inserted / skipped counts of a batch load of the lake."""
    files = read_table(spark, root, LAKE_FILES)
    shared_dir(spark)
    # Parsed once and checkpointed: the report reads it in three branches.
    prepared = loading.lake_messages(files).checkpoint(eager=True)
    inserted = loading.new_messages(_posts(spark, root), prepared)
    return loading.load_report(files, prepared, inserted)


# --- images --------------------------------------------------------------------------

def image_message_ids(spark: SparkSession, root: str) -> DataFrame:
    return vision.image_message_ids(read_table(spark, root, IMAGE_FILES).select("path"))


def image_class_confidence(spark: SparkSession, root: str) -> DataFrame:
    return vision.image_class_confidence(read_table(spark, root, DETECTIONS))


def image_medical_relevance(spark: SparkSession, root: str) -> DataFrame:
    return vision.image_medical_relevance(read_table(spark, root, DETECTIONS))


def photo_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.photo_coverage(_posts(spark, root), read_table(spark, root, IMAGE_FILES).select("path"),
                                    read_table(spark, root, DETECTIONS))


def image_text_agreement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.image_text_agreement(_posts(spark, root), read_table(spark, root, DETECTIONS))


# --- analyses ------------------------------------------------------------------------

def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reply_threads(_posts(spark, root))


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_senders(_posts(spark, root))


def message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.message_length_quantiles(_posts(spark, root))


def frequent_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return analytics.frequent_terms(_posts(spark, root), k)


def near_duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.near_duplicate_posts(_posts(spark, root))


def product_mentions_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_mentions_monthly(_posts(spark, root))


def keyword_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.keyword_weekly_trend(_posts(spark, root))


def channel_urgency_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_urgency_profile(_posts(spark, root))


def collection_lag(spark: SparkSession, root: str) -> DataFrame:
    return analytics.collection_lag(_posts(spark, root))


def cross_channel_reposts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_channel_reposts(_posts(spark, root))


def sender_activity(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return analytics.sender_activity(_posts(spark, root), limit)


def hourly_posting_pattern(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_posting_pattern(_posts(spark, root))


def channel_title_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_title_history(_posts(spark, root))


def forward_sources(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forward_sources(_posts(spark, root))


def enrichment_drift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.enrichment_drift(_posts(spark, root), read_table(spark, root, ENRICHMENT))


def enrichment_coverage_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.enrichment_coverage_by_channel(_posts(spark, root), read_table(spark, root, ENRICHMENT))


def channel_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_growth_monthly(_posts(spark, root))


def forward_chains(spark: SparkSession, root: str) -> DataFrame:
    return forwards.forward_chains(read_table(spark, root, FORWARDED_POSTS))


def advert_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.advert_campaigns(_posts(spark, root))


def medicine_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    return prices.medicine_price_comparison(_posts(spark, root))


def message_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.message_topics(_posts(spark, root))


def detection_class_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.detection_class_trend(read_table(spark, root, DETECTIONS))


def lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the loaded table and the lake don't hold alike."""
    return history.lake_differences(_posts(spark, root), loading.lake_messages(read_table(spark, root, LAKE_FILES)))


def surging_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words that appear in far more of a week's messages than in the weeks before."""
    return surges.surging_terms(_posts(spark, root))


def channel_active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Different people writing in each channel over the last 7 and 30 days, per day."""
    return audience.active_senders(_posts(spark, root))


def posting_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Messages expected of each channel on each coming day."""
    return forecast.posting_forecast(_posts(spark, root), horizon)


def posting_forecast_error(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """How far forecasts of the last ``days`` days were off, beside repeating the week before."""
    return forecast.forecast_error(_posts(spark, root), days)
