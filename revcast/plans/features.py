"""Feature-table jobs: joins, daily aggregates, calendar and row-level helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions import dates
from revcast.operators import aggregates, joins, rows
from revcast.operators import features as feat
from revcast.sources import read_source, read_sources


def _sources(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    s = read_sources(spark, location)
    return s["ad_log"], s["ir_df"], s["qoe_df"]


def forecast_features(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue, distinct impressions and calendar attributes per device type."""
    return feat.forecast_features(*_sources(spark, location))


def forecast_features_single_session(spark: SparkSession, location: str) -> DataFrame:
    """The feature table with each user's sessions reduced to the earliest one.

    Revenue is then no longer multiplied by the number of sessions a user has.
    """
    ad, ir, qoe = _sources(spark, location)
    return feat.forecast_features(ad, ir, feat.first_session_per_user(qoe))


def time_features(spark: SparkSession, location: str) -> DataFrame:
    """Calendar attributes of every distinct impression timestamp."""
    return feat.time_features(read_source(spark, location, "ad_log"))


def join_identity(spark: SparkSession, location: str) -> DataFrame:
    """Impressions with the identity attributes of their user."""
    ad, ir, _ = _sources(spark, location)
    return joins.join_identity(ad, ir)


def join_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Identity-enriched impressions with every session of their user."""
    ad, ir, qoe = _sources(spark, location)
    return joins.join_viewers(ad, ir, qoe)


def revenue_by_device(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue per date and device over the joined rows."""
    return feat.device_day_revenue(*_sources(spark, location))


def impressions_by_device(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct impressions per date and device over the joined rows."""
    return feat.device_day_totals(*_sources(spark, location)).select("date", "device_type", "impressions")


def approx_impressions_by_device(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct impressions per date and device, from mergeable sketches."""
    return aggregates.approx_impressions_by_device(*_sources(spark, location))


def join_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Daily device totals with calendar columns joined from the timestamp calendar."""
    ad, ir, qoe = _sources(spark, location)
    daily = feat.device_day_totals(ad, ir, qoe)
    return joins.join_calendar(daily, feat.time_features(ad)).select(*feat.FEATURE_COLUMNS)


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Total revenue per date over all devices."""
    return aggregates.daily_revenue(feat.device_day_revenue(*_sources(spark, location)))


def device_revenue(
    spark: SparkSession, location: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """``date, device_type, revenue``: the feature table's revenue, computed without impression ids.

    The input of every revenue series; see ``operators.features.device_day_revenue``.
    With ``start``/``end`` (``yyyy-MM-dd``, end exclusive) only impressions
    whose UTC date lies inside are read; the range reaches the Parquet scan
    as a timestamp filter, so row groups outside it are skipped.
    """
    ad, ir, qoe = _sources(spark, location)
    if start is not None:
        ad = ad.where(F.col("timestamp") >= _utc_midnight(start))
    if end is not None:
        ad = ad.where(F.col("timestamp") < _utc_midnight(end))
    return feat.device_day_revenue(ad, ir, qoe)


def _utc_midnight(day: str) -> datetime:
    return datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=timezone.utc)


def distinct_timestamps(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct impression timestamp once, NULL included."""
    return rows.distinct_values(read_source(spark, location, "ad_log"), "timestamp")


def drop_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    """Impression rows with exact repeats removed."""
    return rows.drop_duplicate_rows(read_source(spark, location, "ad_log"))


def date_key(spark: SparkSession, location: str) -> DataFrame:
    """Each impression's UTC date as a ``yyyy-MM-dd`` string."""
    ad = read_source(spark, location, "ad_log")
    return ad.select("ad_impression_id", "timestamp", dates.date_key("timestamp").alias("date"))


def calendar_parts(spark: SparkSession, location: str) -> DataFrame:
    """Year, month, day, weekday and ISO week of each distinct impression date."""
    ad = read_source(spark, location, "ad_log")
    days = ad.select(dates.date_key("timestamp").alias("date")).where(F.col("date").isNotNull()).distinct()
    parts = dates.calendar_columns(dates.as_date("date"))
    return days.select("date", *[parts[c].alias(c) for c in ("year", "month", "day", "dayofweek", "weekofyear")])


def season(spark: SparkSession, location: str) -> DataFrame:
    """Meteorological season of each distinct impression date, NULL date included."""
    ad = read_source(spark, location, "ad_log")
    days = ad.select(dates.date_key("timestamp").alias("date")).distinct()
    return days.select("date", dates.season(dates.as_date("date")).alias("season"))


def watch_seconds(spark: SparkSession, location: str) -> DataFrame:
    """Elapsed seconds of every playback session."""
    qoe = read_source(spark, location, "qoe_df")
    return qoe.select(
        "session_id", "start_time", "end_time", dates.watch_seconds("start_time", "end_time").alias("watch_seconds")
    )


def project_columns(spark: SparkSession, location: str) -> DataFrame:
    """Impressions without revenue-unrelated columns and with ``timestamp`` renamed.

    Drops ``NetValue`` (absent, so ignored), ``duration`` and
    ``completion_rate``; renames ``timestamp`` to ``event_time``.
    """
    ad = read_source(spark, location, "ad_log")
    return rows.project_columns(
        ad, drop=["NetValue", "duration", "completion_rate"], rename={"timestamp": "event_time"}
    )


def pack_row(spark: SparkSession, location: str) -> DataFrame:
    """Every feature row packed into one struct column ``row`` as model input."""
    return rows.pack_row(forecast_features(spark, location))


def limit_rows(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    """The first ``n`` feature rows by date, then device type, NULLs first."""
    return rows.limit_rows(forecast_features(spark, location), n, ["date", "device_type"])


def approx_net_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net value per stored ad type."""
    ad = read_source(spark, location, "ad_log")
    return aggregates.approx_quantiles(ad, "ad_type", "net_value")


def source_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows of the impression table passing and failing each source check, in one pass."""
    from revcast.operators import quality

    return quality.rule_counts(read_source(spark, location, "ad_log"), quality.IMPRESSION_RULES)


def revenue_by_ad_type(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue and distinct impressions per ad type as stored, from impressions alone.

    No identity or session join: placement is an attribute of the impression,
    so revenue is not multiplied by sessions.  NULL date and NULL ad type are
    groups of their own.
    """
    return aggregates.daily_by_column(read_source(spark, location, "ad_log"), "ad_type")
