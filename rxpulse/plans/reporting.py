"""Report, listing and search entry points over the loaded tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxpulse.operators import enrichment, models, reports, search
from rxpulse.sources.tables import DETECTIONS, ENRICHMENT, POSTS, read_table

DEFAULT_RUN_TS = datetime(2026, 1, 10, 0, 0, 0)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSTS)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return models.staged_messages(_posts(spark, root))


# --- staging and marts -----------------------------------------------------

def staged_messages(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root)


def _insights(spark: SparkSession, root: str) -> DataFrame:
    return models.medical_insights(_posts(spark, root), read_table(spark, root, ENRICHMENT))


def message_text_tags(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.message_text_tags(_posts(spark, root))


# --- listings and search -----------------------------------------------------

def recent_messages(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return search.recent_messages(_posts(spark, root), limit)


def list_raw_messages(spark: SparkSession, root: str, limit: int = 100, offset: int = 0,
                      channel: str | None = None) -> DataFrame:
    return search.list_raw_messages(_posts(spark, root), limit, offset, channel)


def list_messages(spark: SparkSession, root: str, skip: int = 0, limit: int = 100,
                  channel_name: str | None = None) -> DataFrame:
    return search.list_messages(_staged(spark, root), skip, limit, channel_name)


def list_medical_insights(spark: SparkSession, root: str, skip: int = 0, limit: int = 100,
                          channel_name: str | None = None) -> DataFrame:
    return search.list_medical_insights(_insights(spark, root), skip, limit, channel_name)


def list_enriched_messages(spark: SparkSession, root: str, limit: int = 100,
                           offset: int = 0) -> DataFrame:
    return search.list_enriched_messages(read_table(spark, root, ENRICHMENT), limit, offset)


def list_image_analysis(spark: SparkSession, root: str, limit: int = 100,
                        offset: int = 0) -> DataFrame:
    return search.list_image_analysis(read_table(spark, root, DETECTIONS), limit, offset)


def search_text(spark: SparkSession, root: str, query: str = "pain", limit: int = 50) -> DataFrame:
    return search.search_text(_posts(spark, root), query, limit)


def search_ranked(spark: SparkSession, root: str, query: str = "pain", limit: int = 50) -> DataFrame:
    return search.search_ranked(_staged(spark, root), query, limit)


def message_previews(spark: SparkSession, root: str, limit: int = 10, width: int = 100) -> DataFrame:
    return search.message_previews(_posts(spark, root), limit, width)


def message_by_id(spark: SparkSession, root: str, message_id: int = 1) -> DataFrame:
    return search.message_by_id(_staged(spark, root), message_id)


def channel_exists(spark: SparkSession, root: str,
                   channel_name: str | None = "Clinic Talk Daily") -> DataFrame:
    return search.channel_exists(_posts(spark, root), channel_name)


# --- aggregates --------------------------------------------------------------

def channel_counts(spark: SparkSession, root: str, skip: int = 0, limit: int = 100) -> DataFrame:
    return reports.channel_counts(_posts(spark, root), skip, limit)


def top_channels(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.top_channels(_posts(spark, root), limit)


def top_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.top_products(_posts(spark, root), limit)


def _busiest_title(spark: SparkSession, root: str) -> str | None:
    """The title with most messages; the default channel of activity reports."""
    row = reports.top_channels(_posts(spark, root).where("chat_title IS NOT NULL"), 1).first()
    return row["channel_name"] if row else None


def channel_activity_daily(spark: SparkSession, root: str, channel: str | None = None,
                           limit: int = 30) -> DataFrame:
    channel = channel if channel is not None else _busiest_title(spark, root)
    return reports.channel_activity(_posts(spark, root), channel, "daily", limit)


def channel_activity_weekly(spark: SparkSession, root: str, channel: str | None = None,
                            limit: int = 30) -> DataFrame:
    channel = channel if channel is not None else _busiest_title(spark, root)
    return reports.channel_activity(_posts(spark, root), channel, "weekly", limit)


def channel_activity_monthly(spark: SparkSession, root: str, channel: str | None = None,
                             limit: int = 30) -> DataFrame:
    channel = channel if channel is not None else _busiest_title(spark, root)
    return reports.channel_activity(_posts(spark, root), channel, "monthly", limit)


def activity_summary(spark: SparkSession, root: str, channel: str | None = None,
                     period: str = "weekly", limit: int = 30) -> DataFrame:
    if period not in reports.PERIODS:
        raise ValueError(f"period must be one of {reports.PERIODS}")
    channel = channel if channel is not None else _busiest_title(spark, root)
    return reports.activity_summary(reports.channel_activity(_posts(spark, root), channel, period, limit))


def overall_statistics(spark: SparkSession, root: str) -> DataFrame:
    return reports.overall_statistics(_posts(spark, root), read_table(spark, root, DETECTIONS),
                                      read_table(spark, root, ENRICHMENT))


def urgency_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.urgency_distribution(read_table(spark, root, ENRICHMENT))


def mart_statistics(spark: SparkSession, root: str) -> DataFrame:
    return reports.mart_statistics(_staged(spark, root))


def channel_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_span(_posts(spark, root))


def has_media_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.has_media_share(_posts(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_range(_posts(spark, root))


def channel_image_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_image_share(_staged(spark, root))


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.detection_summary(read_table(spark, root, DETECTIONS))


def top_detected_classes(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.top_detected_classes(read_table(spark, root, DETECTIONS), limit)


def recent_detections(spark: SparkSession, root: str, as_of_date: str = "2025-06-01",
                      limit: int = 10) -> DataFrame:
    return reports.recent_detections(read_table(spark, root, DETECTIONS), as_of_date, limit)


def raw_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.raw_overview(_posts(spark, root))


def staging_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_overview(_staged(spark, root))


def channel_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_volume(_staged(spark, root), models.channels_seen(_staged(spark, root)))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    return reports.daily_volume(staged, models.date_dimension(staged))


def media_type_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.media_type_share(_posts(spark, root))


def message_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.message_length_stats(_posts(spark, root))


def channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_engagement(_staged(spark, root), models.channels_seen(_staged(spark, root)))


def engagement_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.engagement_correlation(channel_engagement(spark, root))


def mart_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.mart_summary(_staged(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_kpis(mart_summary(spark, root))


def channel_activity_from_insights(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_activity_from_insights(_posts(spark, root), read_table(spark, root, ENRICHMENT))
