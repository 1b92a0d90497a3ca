"""Aggregations over impressions and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions.dates import date_key
from revcast.operators.features import sized_fanout
from revcast.operators.sizes import MAX_BROADCAST_BYTES


def daily_revenue(features: DataFrame) -> DataFrame:
    """Total revenue per date over all devices; NULL date is its own row."""
    return features.groupBy("date").agg(F.sum("revenue").alias("revenue"))


def approx_impressions_by_device(
    impressions: DataFrame,
    identities: DataFrame,
    sessions: DataFrame,
    lg_config_k: int = 14,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Approximate distinct impressions per (date, device_type) over the joined rows.

    Each (user, date) keeps a HyperLogLog sketch, which shrinks a hot user to one
    row per date before the join with its devices, and the sketches are merged per
    (date, device_type).  With ``lg_config_k`` 14 the relative standard
    error is about 0.8%, and small groups are counted exactly.
    """
    fanout, small = sized_fanout(identities, sessions, max_broadcast_bytes)
    devices = fanout.select("user_id", "device_type")
    dated = impressions.select("user_id", date_key("timestamp").alias("date"), "ad_impression_id")
    per_user_day = dated.groupBy("user_id", "date").agg(F.hll_sketch_agg("ad_impression_id", lg_config_k).alias("ids"))
    merged = (
        per_user_day.join(F.broadcast(devices) if small else devices, "user_id", "left")
        .groupBy("date", "device_type")
        .agg(F.hll_union_agg("ids").alias("ids"))
    )
    return merged.select("date", "device_type", F.hll_sketch_estimate("ids").alias("impressions"))


def approx_quantiles(
    df: DataFrame,
    group_by: str,
    value: str,
    levels: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with the exact non-NULL count.

    Groups without a non-NULL value give no row.  The rank error is at most
    ``1/accuracy`` of the group's count.
    """
    names = [f"p{round(q * 100):d}" for q in levels]
    agg = df.groupBy(group_by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(levels), accuracy).alias("q"),
    )
    return agg.where(F.col("n") > 0).select(
        group_by, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def daily_by_column(impressions: DataFrame, column: str) -> DataFrame:
    """``date, <column>, revenue, impressions`` per UTC day and value of an impression column.

    The exact distinct count runs as Spark's two-level aggregation (by
    group and impression id, then by group), both partially aggregated
    before their shuffles.
    """
    return impressions.groupBy(date_key("timestamp").alias("date"), column).agg(
        F.sum("net_value").alias("revenue"), F.count_distinct("ad_impression_id").alias("impressions")
    )
