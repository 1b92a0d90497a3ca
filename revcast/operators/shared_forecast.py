"""One forecasting model for many short revenue histories, also for those it has never seen.

A series by itself may have too few impressions to forecast from.  The model learns
from all series together how revenue spreads around its recent level: for series
of about the same level, the quantiles of later months' revenue in units of that
level.  It is trained on the months that lie one year before those to forecast, so
the season is that of the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.functions.dates import utc_date

LEVELS = (0.1, 0.5, 0.9)
#: Latest months that make up a series' level.
RECENT = 6
#: Added to every level, so series without recent revenue have one too.
LEAST_LEVEL = 1.0


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def revenue_histories(impressions: DataFrame, key: str, origins: list[str], horizon: int = 6) -> DataFrame:
    """``key, origin, level, actuals`` of each series that begins before the month of ``origin``.

    ``level`` is the mean revenue of its latest ``RECENT`` months before ``origin``,
    fewer if it is younger, plus ``LEAST_LEVEL``.  ``actuals`` is the revenue of the
    ``horizon`` months from ``origin`` on.  A NULL key is a series of its own.
    Impressions are read once and summed before they are shuffled.
    """
    value = F.coalesce("net_value", F.lit(0.0))
    month = F.col("month")

    def total(rows: Column) -> Column:
        return F.sum(F.when(rows, value).otherwise(0.0))

    starts = [int(o[:4]) * 12 + int(o[5:7]) for o in origins]
    parts = [
        F.struct(
            F.lit(origin).alias("origin"),
            F.lit(start).alias("start"),
            total((month >= start - RECENT) & (month < start)).alias("recent"),
            F.array(*(total(month == start + h) for h in range(horizon))).alias("actuals"),
        ).alias(f"at_{start}")
        for origin, start in zip(origins, starts)
    ]
    summed = impressions.withColumn("month", _month_number(utc_date("timestamp"))).groupBy(key).agg(F.min("month").alias("first"), *parts)
    rows = summed.select(key, "first", F.inline(F.array(*(f"at_{s}" for s in starts)))).where("first < start")
    months = F.least(F.lit(RECENT), F.col("start") - F.col("first"))
    return rows.select(key, "origin", (F.greatest(F.col("recent") / months, F.lit(0.0)) + LEAST_LEVEL).alias("level"), "actuals")


def fit_spread(histories: DataFrame) -> DataFrame:
    """The model as one row ``season, classes``; no row if there are no histories.

    ``season`` is the revenue of each month ahead over that of the level, all series
    together.  ``classes`` has, for levels from ``least`` on, the quantiles ``LEVELS``
    of a month's revenue over level and season.
    """
    steps = histories.select("level", F.posexplode("actuals").alias("step", "actual"))
    season = steps.groupBy("step").agg(F.greatest(F.sum("actual") / F.sum("level"), F.lit(1e-6)).alias("factor"))
    ratio = F.col("actual") / F.col("level") / F.col("factor")
    size = F.floor(F.log2("level"))
    classes = (
        steps.join(F.broadcast(season), "step")  # a row per month ahead
        .groupBy(size.alias("size"))
        .agg(F.percentile_approx(ratio, list(LEVELS), 10_000).alias("ratios"))
        .select(F.struct(F.pow(F.lit(2.0), "size").alias("least"), "ratios").alias("class"))
    )
    factors = season.agg(F.transform(F.sort_array(F.collect_list(F.struct("step", "factor"))), lambda s: s["factor"]).alias("season"))
    spread = classes.agg(F.sort_array(F.collect_list("class")).alias("classes"))  # a class per power of two
    both = factors.withColumn("one", F.lit(1)).join(spread.withColumn("one", F.lit(1)), "one").drop("one")
    return both.where(F.size("classes") > 0)


def forecast_spread(histories: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """``key, step, date, quantile, actual, prediction`` for every history, by a model of ``fit_spread``.

    A level below or between the learned classes takes the next lower class, or the lowest.
    ``date`` is the last day of the month.
    """
    one = F.broadcast(model.select(F.lit(1).alias("one"), "season", "classes"))
    placed = histories.withColumn("one", F.lit(1)).join(one, "one")
    lower = F.filter("classes", lambda c: c["least"] <= F.col("level"))
    ratios = F.coalesce(F.try_element_at(lower, F.lit(-1)), F.get("classes", 0))["ratios"]
    steps = placed.withColumn("ratios", ratios).select(
        key, "origin", "level", "season", "ratios", F.posexplode("actuals").alias("h", "actual")
    )
    quantiles = F.arrays_zip(F.array(*map(F.lit, LEVELS)).alias("quantile"), F.col("ratios").alias("ratio"))
    return steps.select("*", F.inline(quantiles).alias("quantile", "ratio")).select(
        key,
        (F.col("h") + 1).alias("step"),
        F.last_day(F.add_months(F.to_date("origin"), F.col("h"))).alias("date"),
        "quantile",
        "actual",
        (F.col("level") * F.get("season", F.col("h")) * F.col("ratio")).alias("prediction"),
    )
