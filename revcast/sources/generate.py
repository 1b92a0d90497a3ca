"""Synthetic source tables for trying the pipeline without real data.

Every value is computed from a hash of ``(seed, column, row id)`` over
``spark.range(n)``, so the tables are repeatable, scale with ``n`` and do
not depend on how the rows are partitioned.  ``as_of`` is the instant the
generated history ends.  These tables are for demonstrations and tests; the
jobs in ``revcast.plans`` run on real tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import session_end, watch_seconds

# Category values of the generated columns.
AD_TYPES = ["pre-roll", "mid-roll", "post-roll", "banner"]
GENDERS = ["Male", "Female", "Other"]
SUBSCRIPTIONS = ["free", "basic", "premium"]
DEVICE_TYPES = ["mobile", "desktop", "tablet", "smart_tv"]
CONNECTION_TYPES = ["wifi", "4G", "5G", "broadband"]
# Invented city names are built from one prefix and one suffix.
CITY_PREFIXES = ["North", "East", "Lake", "Port", "Glen", "Fair", "Oak", "River"]
CITY_SUFFIXES = ["field", "ville", "haven", "ton", "burgh", "mouth", "ridge", "dale"]

_MICROS_PER_DAY = 86_400_000_000


def _uniform(seed: int, column: str) -> Column:
    """A value in [0, 1) from the row id, the column name and the seed."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _int_between(seed: int, column: str, low: int, high: int) -> Column:
    return (F.lit(low) + F.floor(_uniform(seed, column) * (high - low + 1))).cast("bigint")


def _pick(seed: int, column: str, values: list[str]) -> Column:
    index = F.floor(_uniform(seed, column) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _uuid(seed: int, column: str) -> Column:
    """A lower-case UUID-shaped string from the md5 of (seed, column, row id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string")))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)]
    return F.concat_ws("-", *parts)


def _before(as_of: datetime, seed: int, column: str, days: int) -> Column:
    end = int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp() * 1_000_000)
    offset = F.floor(_uniform(seed, column) * days * _MICROS_PER_DAY).cast("bigint")
    return F.timestamp_micros(F.lit(end) - offset)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def generate_impressions(
    spark: SparkSession, n: int = 1000, *, seed: int = 0, as_of: datetime | None = None
) -> DataFrame:
    """Impressions served over the 30 days before ``as_of``; money and rates to 2 places."""
    as_of = as_of or _now()
    return spark.range(n).select(
        _uuid(seed, "ad_impression_id").alias("ad_impression_id"),
        _uuid(seed, "ad_log.user_id").alias("user_id"),
        _uuid(seed, "ad_id").alias("ad_id"),
        F.round(1 + _uniform(seed, "net_value") * 99, 2).alias("net_value"),
        _before(as_of, seed, "timestamp", 30).alias("timestamp"),
        _int_between(seed, "duration", 5, 60).alias("duration"),
        _pick(seed, "ad_type", AD_TYPES).alias("ad_type"),
        F.round(_uniform(seed, "completion_rate"), 2).alias("completion_rate"),
    )


def generate_identities(
    spark: SparkSession, n: int = 200, *, seed: int = 0, as_of: datetime | None = None
) -> DataFrame:
    """Users with demographics, registered during the five years before ``as_of``."""
    as_of = as_of or _now()
    city = F.concat(_pick(seed, "city_prefix", CITY_PREFIXES), _pick(seed, "city_suffix", CITY_SUFFIXES))
    return spark.range(n).select(
        _uuid(seed, "ir_df.user_id").alias("user_id"),
        _uuid(seed, "household_id").alias("household_id"),
        _int_between(seed, "age", 18, 80).alias("age"),
        _pick(seed, "gender", GENDERS).alias("gender"),
        city.alias("location"),
        _pick(seed, "subscription_type", SUBSCRIPTIONS).alias("subscription_type"),
        F.date_sub(F.lit(as_of.date()), _int_between(seed, "registration_date", 0, 1826).cast("int")).alias(
            "registration_date"
        ),
    )


def generate_sessions(
    spark: SparkSession, n: int = 500, *, seed: int = 0, as_of: datetime | None = None
) -> DataFrame:
    """Playback sessions of 10 to 120 minutes started in the 30 days before ``as_of``."""
    as_of = as_of or _now()
    start = _before(as_of, seed, "start_time", 30)
    timed = spark.range(n).select(
        "id",
        start.alias("start_time"),
        _int_between(seed, "minutes", 10, 120).alias("minutes"),
    ).withColumn("end_time", session_end("start_time", "minutes"))
    return timed.select(
        _uuid(seed, "session_id").alias("session_id"),
        _uuid(seed, "qoe_df.user_id").alias("user_id"),
        "start_time",
        "end_time",
        _int_between(seed, "avg_bitrate", 1000, 10000).alias("avg_bitrate"),
        _int_between(seed, "buffering_count", 0, 10).alias("buffering_count"),
        watch_seconds("start_time", "end_time").alias("total_watch_time"),
        _pick(seed, "device_type", DEVICE_TYPES).alias("device_type"),
        _pick(seed, "connection_type", CONNECTION_TYPES).alias("connection_type"),
    )
