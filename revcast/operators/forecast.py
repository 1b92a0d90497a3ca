"""Quantile forecasts of many series at once with statistical models.

Models (Hyndman & Athanasopoulos, *Forecasting: Principles and Practice*,
3rd ed., ch. 5 and 7), for a series ``y(1..T)`` and step ``h``:

=================  ===============================  ==================================
model              median M(h)                      spread s(h)
=================  ===============================  ==================================
naive              y(T)                             sigma * sqrt(h)
seasonal_naive     y(T + h - m(k+1)), k=(h-1)//m    sigma * sqrt(k + 1)
drift              y(T) + h * c                     sigma * sqrt(h * (1 + h / (T-1)))
trend              a + b * (T + h)                  sigma * sqrt(1 + 1/T + (T+h-tm)^2 / Sxx)
=================  ===============================  ==================================

The quantile at level q is ``M(h) + z(q) * s(h)`` with ``z`` the standard
normal quantile, so quantiles never cross.  A series too short for a model
(trend and drift need 3 points, seasonal_naive m + 1) falls back to naive.

Fitting is one windowed pass per series followed by one aggregation, all in
Spark expressions.  The result is a *fitted table*: one row per series with
``model, freq, last_date, n, sigma, params``, where ``params[0]`` codes the
model actually used (0 naive, 1 seasonal_naive, 2 drift, 3 trend) and the
rest are its numbers.  Forecasts are expanded from that table alone, so a
stored fitted table reproduces the forecast without the series.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.series import SEASON_LENGTH, step_date

MODELS = ("naive", "seasonal_naive", "drift", "trend")
DEFAULT_LEVELS = (0.1, 0.5, 0.9)
_CODE = {"naive": 0, "seasonal_naive": 1, "drift": 2, "trend": 3}


def _sq(c: Column) -> Column:
    return c * c


def _statistics(series: DataFrame, keys: list[str], m: int) -> DataFrame:
    """Per-series statistics every model is fitted from, in one windowed pass."""
    ordered = Window.partitionBy(*keys).orderBy("date")
    whole = Window.partitionBy(*keys)
    y, t = F.col("value"), F.col("t")
    s = (
        series.select(*keys, "date", "value")
        .withColumn("t", F.row_number().over(ordered))
        .withColumn("n_periods", F.count(F.lit(1)).over(whole))
        .withColumn("d1", y - F.lag(y, 1).over(ordered))
        .withColumn("dm", y - F.lag(y, m).over(ordered))
        .withColumn("c", F.avg("d1").over(whole))
        .withColumn("b", F.coalesce(F.regr_slope(y, t.cast("double")).over(whole), F.lit(0.0)))
        .withColumn("tm", F.avg(t).over(whole))
    )
    s = s.withColumn("a", F.avg(y).over(whole) - F.col("b") * F.col("tm"))
    resid = y - (F.col("a") + F.col("b") * t)
    return s.groupBy(*keys).agg(
        F.max("n_periods").alias("n"),
        F.max("date").alias("last_date"),
        F.max_by(y, t).alias("y_last"),
        F.max("a").alias("a"),
        F.max("b").alias("b"),
        F.max("c").alias("c"),
        F.max("tm").alias("tm"),
        F.sum(_sq(t - F.col("tm"))).alias("sxx"),
        F.sum(_sq(resid)).alias("sse_trend"),
        F.sum(_sq(F.col("d1"))).alias("sse_naive"),
        F.sum(_sq(F.col("d1") - F.col("c"))).alias("sse_drift"),
        F.sum(_sq(F.col("dm"))).alias("sse_season"),
        F.sort_array(
            F.collect_list(F.when(t > F.col("n_periods") - m, F.struct(t.alias("t"), y.alias("y"))))
        ).alias("last_season"),
    )


def fit_models(
    series: DataFrame, keys: list[str], models: list[str] | tuple[str, ...] = MODELS, freq: str = "month"
) -> DataFrame:
    """Fit several models to every series from one pass of statistics.

    One row per series and model (column ``model``); see the module doc for
    the other columns.
    """
    unknown = [m for m in models if m not in MODELS]
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose from {MODELS}")
    m = SEASON_LENGTH[freq]
    stats = _statistics(series, keys, m)
    stats = stats.withColumn("model", F.explode(F.array(*[F.lit(x) for x in models])))
    model, n = F.col("model"), F.col("n").cast("double")
    naive_sigma = F.when(n >= 2, F.sqrt(F.try_divide(F.col("sse_naive"), n - 1))).otherwise(F.lit(0.0))
    naive_params = F.array(F.lit(0.0), F.col("y_last"))
    seasonal = (model == "seasonal_naive") & (n >= m + 1)
    drift = (model == "drift") & (n >= 3)
    trend = (model == "trend") & (n >= 3)
    sigma = (
        F.when(seasonal, F.sqrt(F.try_divide(F.col("sse_season"), n - m)))
        .when(drift, F.sqrt(F.try_divide(F.col("sse_drift"), n - 2)))
        .when(trend, F.sqrt(F.try_divide(F.col("sse_trend"), n - 2)))
        .otherwise(naive_sigma)
    )
    params = (
        F.when(
            seasonal,
            F.concat(F.array(F.lit(1.0), F.lit(float(m))), F.transform("last_season", lambda p: p["y"])),
        )
        .when(drift, F.array(F.lit(2.0), F.col("y_last"), F.col("c"), n))
        .when(trend, F.array(F.lit(3.0), F.col("a"), F.col("b"), n, F.col("tm"), F.col("sxx")))
        .otherwise(naive_params)
    )
    return stats.select(
        *keys,
        "model",
        F.lit(freq).alias("freq"),
        "last_date",
        F.col("n").cast("bigint").alias("n"),
        sigma.alias("sigma"),
        params.alias("params"),
    )


def fit(series: DataFrame, keys: list[str], model: str = "trend", freq: str = "month") -> DataFrame:
    """Fit ``model`` to every series; one row per series (see module doc)."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")
    return fit_models(series, keys, [model], freq)


def _median_and_spread(h: Column) -> tuple[Column, Column]:
    # Every division is guarded: Spark may evaluate a branch's parts for rows
    # of another model, whose params have a different layout.
    p = F.col("params")
    code = p[0]
    sigma = F.col("sigma")
    hd = h.cast("double")
    m = F.when(code == 1, p[1].cast("int")).otherwise(F.lit(1))
    k = F.floor(F.try_divide(hd - 1, m))
    season_pos = (F.pmod(h - 1, m) + 3).cast("int")
    median = (
        F.when(code == 1, F.element_at(p, season_pos))
        .when(code == 2, p[1] + hd * p[2])
        .when(code == 3, p[1] + p[2] * (p[3] + hd))
        .otherwise(p[1])
    )
    spread = (
        F.when(code == 1, sigma * F.sqrt(k + 1))
        .when(code == 2, sigma * F.sqrt(hd * (1 + F.try_divide(hd, p[3] - 1))))
        .when(code == 3, sigma * F.sqrt(1 + F.try_divide(F.lit(1.0), p[3]) + F.try_divide(_sq(p[3] + hd - p[4]), p[5])))
        .otherwise(sigma * F.sqrt(hd))
    )
    return median, spread


def _levels(levels: tuple[float, ...]) -> Column:
    z = NormalDist()
    return F.array(
        *[F.struct(F.lit(float(q)).alias("q"), F.lit(z.inv_cdf(q)).alias("z")) for q in sorted(levels)]
    )


def forecast_from_fitted(
    fitted: DataFrame, keys: list[str], horizon: int = 12, levels: tuple[float, ...] = DEFAULT_LEVELS
) -> DataFrame:
    """Expand a fitted table into ``keys..., step, date, quantile, prediction``.

    Each fitted row becomes ``horizon x len(levels)`` rows by explode, which
    needs no shuffle.
    """
    rows = fitted.select(
        *keys,
        "freq",
        "last_date",
        "sigma",
        "params",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).select("*", F.explode(_levels(levels)).alias("lv"))
    median, spread = _median_and_spread(F.col("step"))
    month_date = step_date(F.col("last_date"), F.col("step"), "month")
    day_date = step_date(F.col("last_date"), F.col("step"), "day")
    return rows.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.when(F.col("freq") == "day", day_date).otherwise(month_date).alias("date"),
        F.col("lv.q").alias("quantile"),
        (median + F.col("lv.z") * spread).alias("prediction"),
    )


def forecast_quantiles(
    series: DataFrame,
    keys: list[str],
    model: str = "trend",
    horizon: int = 12,
    levels: tuple[float, ...] = DEFAULT_LEVELS,
    freq: str = "month",
) -> DataFrame:
    """Fit ``model`` to every series and forecast ``horizon`` steps at ``levels``."""
    return forecast_from_fitted(fit(series, keys, model, freq), keys, horizon, levels)


def forecast_matrix(forecast: DataFrame, keys: list[str], horizon: int = 12) -> DataFrame:
    """One row per series and level with one column ``step_h`` per step.

    ``quantile_index`` numbers the levels of each series from 1 upward.
    """
    wide = (
        forecast.groupBy(*keys, "quantile")
        .pivot("step", list(range(1, horizon + 1)))
        .agg(F.first("prediction"))
    )
    index = F.dense_rank().over(Window.partitionBy(*keys).orderBy("quantile"))
    return wide.select(
        *keys,
        index.cast("int").alias("quantile_index"),
        "quantile",
        *[F.col(str(h)).alias(f"step_{h}") for h in range(1, horizon + 1)],
    )


def forecast_median(forecast: DataFrame, keys: list[str]) -> DataFrame:
    """The median path of each series: ``keys..., date, revenue_predictions``."""
    return forecast.where(F.col("quantile") == 0.5).select(
        *keys, "date", F.col("prediction").alias("revenue_predictions")
    )
