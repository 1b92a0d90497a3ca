"""Vetted impressions, and what was true of their viewer when the ad was served.

The feature table repeats an impression for every session of its viewer.  The
operators here give each impression one row, one session and one identity.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import utc_date
from revcast.operators.sizes import broadcast_if_small

# The served span of the data; a clock outside it is wrong.
SERVED_FROM = datetime(2023, 1, 1, tzinfo=timezone.utc)
SERVED_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)
#: Parts into which a day's impressions of a viewer without any session are spread.
SPREAD = 1000


def _nulls_last(columns: list[str]) -> list[Column]:
    """Struct fields that order rows by ``columns``, NULL after every value."""
    return [f for c in columns for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def split_by_clock(
    impressions: DataFrame, start: datetime = SERVED_FROM, end: datetime = SERVED_BEFORE
) -> tuple[DataFrame, DataFrame]:
    """Impressions served in ``[start, end)``, and all others, those without a time included."""
    right = F.coalesce((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)), F.lit(False))
    return impressions.where(right), impressions.where(~right)


def first_deliveries(impressions: DataFrame) -> DataFrame:
    """The earliest row of each ``ad_impression_id``, whole and unchanged.

    Rows of the same time are ordered by their other columns, NULL last.  The
    minimum is taken before the shuffle too, so an id with very many rows sends
    one row per task.
    """
    others = [c for c in impressions.columns if c not in ("ad_impression_id", "timestamp")]
    first = F.min(F.struct("timestamp", *_nulls_last(others))).alias("first")
    rows = impressions.groupBy("ad_impression_id").agg(first)
    return rows.select(*[c if c == "ad_impression_id" else F.col(f"first.`{c}`") for c in impressions.columns])


def _carry(rows: DataFrame, *partition: str) -> DataFrame:
    """``rows(at, kind, state)`` with each missing state filled from the last row before it."""
    order = Window.partitionBy(*partition).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("state", F.last("state", ignorenulls=True).over(order))


def attribute_to_sessions(impressions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each impression with the viewer's latest session begun by the time the ad was served.

    Sessions that begin together are decided by the latest end, then the
    smallest id and device.  ``during_session`` tells whether the ad was served
    before that session's end.  Impressions without such a session get NULLs.

    Viewers are split by day, so one viewer with a large share of all impressions
    is spread over as many tasks as there are days.  The session open at the start
    of each day comes from a table of one row per viewer and day.  Viewers without
    any session, such as the logged-out one, are spread further: their impressions
    need no other row.
    """
    begun = (
        sessions.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("user_id", F.col("start_time").alias("at"))
        .agg(
            F.min(
                F.struct(
                    F.col("end_time").isNull().alias("open"),
                    (-F.unix_micros("end_time")).alias("latest"),
                    *_nulls_last(["session_id", "device_type"]),
                    "end_time",
                )
            ).alias("best")
        )
        .select(
            "user_id",
            utc_date("at").alias("day"),
            "at",
            F.lit(1).alias("kind"),
            F.struct("best.session_id", "best.device_type", "best.end_time").alias("state"),
        )
    )
    viewers = broadcast_if_small(begun.select("user_id").distinct().withColumn("known", F.lit(True)))
    alone = F.when(F.col("known").isNull(), F.pmod(F.xxhash64("ad_impression_id"), F.lit(SPREAD))).otherwise(F.lit(0))
    served = impressions.join(viewers, "user_id", "left").select(
        "user_id",
        alone.cast("int").alias("part"),
        utc_date("timestamp").alias("day"),
        F.col("timestamp").alias("at"),
        F.lit(2).alias("kind"),
        F.struct("ad_impression_id", "net_value").alias("impression"),
    )

    # kind 0: the viewer's state when a day begins, from the last session of an earlier day.
    last_of_day = begun.groupBy("user_id", "day").agg(F.max_by("state", "at").alias("state"))
    days = served.where("part = 0").select("user_id", "day").distinct().withColumn("kind", F.lit(0))
    by_day = last_of_day.withColumn("kind", F.lit(1)).unionByName(days, allowMissingColumns=True)
    opening = _carry(by_day.withColumn("at", F.col("day")), "user_id").where("kind = 0 AND state IS NOT NULL")
    opening = opening.select("user_id", "day", F.lit(None).cast("timestamp").alias("at"), "kind", "state")

    rows = served.unionByName(begun, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    return _carry(rows.fillna(0, ["part"]), "user_id", "day", "part").where("kind = 2").select(
        "impression.ad_impression_id",
        "user_id",
        F.col("at").alias("timestamp"),
        "impression.net_value",
        "state.session_id",
        "state.device_type",
        (F.col("at") <= F.col("state.end_time")).alias("during_session"),
    )


def revenue_by_plan(impressions: DataFrame, identities: DataFrame) -> DataFrame:
    """Monthly revenue, impressions, viewers and households per subscription plan.

    An impression counts for the plan its viewer had registered last by that day;
    an identity without a date counts as the oldest.  Viewers without such an
    identity form a NULL plan.  Impressions are summed per viewer and day before
    they meet the identities, so every viewer has at most one row per day.
    """
    registered = (
        identities.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.coalesce("registration_date", F.to_date(F.lit("0001-01-01"))).alias("at"))
        .agg(F.min(F.struct("household_id", "subscription_type")).alias("state"))
        .withColumn("kind", F.lit(0))
    )
    served = (
        impressions.groupBy("user_id", utc_date("timestamp").alias("at"))
        .agg(F.sum("net_value").alias("revenue"), F.count(F.lit(1)).alias("impressions"))
        .withColumn("kind", F.lit(1))
    )
    daily = _carry(served.unionByName(registered, allowMissingColumns=True), "user_id").where("kind = 1")
    viewers = daily.groupBy(
        F.last_day("at").alias("date"), "state.subscription_type", "user_id", "state.household_id"
    ).agg(F.sum("revenue").alias("revenue"), F.sum("impressions").alias("impressions"))
    return viewers.groupBy("date", "subscription_type").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("impressions").alias("impressions"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_distinct("household_id").alias("households"),
    )
