"""Series, forecast and backtest jobs over the revenue series of each device.

The series come from the feature table: monthly (or daily) revenue per
device type inside a window of dates, gaps filled with 0.  The window is
[2023-01-01, 2025-01-01) unless a job is given another ``start`` and ``end``
(the end is not part of it; None leaves a side open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import date_key
from revcast.operators import evaluate, forecast, series
from revcast.plans.features import device_revenue
from revcast.session import materialize
from revcast.sources import read_source

KEYS = ["device_type"]


def revenue_series(
    spark: SparkSession,
    location: str,
    keys: list[str] | tuple[str, ...] = ("device_type",),
    freq: str = "month",
    start: str | None = series.SERIES_START,
    end: str | None = series.SERIES_END,
) -> DataFrame:
    """Regular revenue series per device and period, empty periods 0."""
    return series.revenue_series(device_revenue(spark, location, start, end), list(keys), freq, start, end)


def stored_series(spark: SparkSession, location: str, freq: str = "month", **window: str | None) -> DataFrame:
    """The device revenue series computed once and kept, for jobs that read it several times."""
    return materialize(revenue_series(spark, location, freq=freq, **window))


def series_last_date(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """First date, last date (the forecast origin) and length of each monthly series."""
    return series.series_bounds(revenue_series(spark, location, **window), KEYS)


def future_dates(spark: SparkSession, location: str, horizon: int = 12) -> DataFrame:
    """Month-end dates of the forecast steps after each series' last month."""
    return series.future_dates(series.series_bounds(revenue_series(spark, location), KEYS), KEYS, horizon)


def series_context(spark: SparkSession, location: str, max_len: int | None = None) -> DataFrame:
    """Each device's daily revenue history as one array in date order."""
    return series.series_context(revenue_series(spark, location, freq="day"), KEYS, max_len)


def series_tail(spark: SparkSession, location: str, n: int = 12) -> DataFrame:
    """The last ``n`` monthly values of each series; ``pos`` 1 is the latest."""
    return series.series_tail(revenue_series(spark, location), KEYS, n)


def forecast_with_model_name(spark: SparkSession, location: str, model: str, **window: str | None) -> DataFrame:
    """12-step forecast at levels 0.1, 0.5, 0.9 of every monthly series with ``model``."""
    return forecast.forecast_quantiles(revenue_series(spark, location, **window), KEYS, model)


def forecast_trend(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Default model: least-squares trend line of each series' own history."""
    return forecast_with_model_name(spark, location, "trend", **window)


def forecast_naive(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Each series' last value repeated, spread growing with the square root of the step."""
    return forecast_with_model_name(spark, location, "naive", **window)


def forecast_seasonal_naive(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Each series' value of the same month one year earlier."""
    return forecast_with_model_name(spark, location, "seasonal_naive", **window)


def forecast_drift(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """The line from each series' first to its last value, extended."""
    return forecast_with_model_name(spark, location, "drift", **window)


def forecast_daily_by_device(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Trend forecast of each device's daily revenue, 12 days ahead."""
    return forecast.forecast_quantiles(revenue_series(spark, location, freq="day", **window), KEYS, "trend", freq="day")


def forecast_by_ad_type(spark: SparkSession, location: str) -> DataFrame:
    """Trend forecast of each ad type's daily revenue, 12 days ahead, for planning placements.

    Ad types count as stored; impressions without one form a series of their own.
    """
    impressions = read_source(spark, location, "ad_log")
    valued = impressions.select("ad_type", date_key("timestamp").alias("date"), F.col("net_value").alias("revenue"))
    return forecast.forecast_quantiles(series.revenue_series(valued, ["ad_type"], "day"), ["ad_type"], "trend", freq="day")


def forecast_matrix(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """The trend forecast as one row per series and level, one column per step."""
    return forecast.forecast_matrix(forecast_trend(spark, location, **window), KEYS)


def forecast_median(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """The median trend forecast path of each series."""
    return forecast.forecast_median(forecast_trend(spark, location, **window), KEYS)


def backtest(spark: SparkSession, location: str, model: str = "trend", holdout: bool = True, **window: str | None) -> DataFrame:
    """Last 12 actuals of each series paired with a forecast made without them."""
    return evaluate.backtest(stored_series(spark, location, **window), KEYS, model, 12, holdout)


def backtest_metrics(spark: SparkSession, location: str, model: str = "trend") -> DataFrame:
    """MAE, MSE, RMSE and MAPE of each series' held-out backtest."""
    m = evaluate.error_metrics(backtest(spark, location, model), KEYS)
    return m.select(*KEYS, "mae", "mse", "rmse", "mape", "n", "mape_n")


def _metric(spark: SparkSession, location: str, name: str, count: str = "n") -> DataFrame:
    m = evaluate.error_metrics(backtest(spark, location), KEYS)
    return m.select(*KEYS, name, F.col(count).alias("n"))


def metric_mae(spark: SparkSession, location: str) -> DataFrame:
    """Mean absolute error of each series' backtest."""
    return _metric(spark, location, "mae")


def metric_mse(spark: SparkSession, location: str) -> DataFrame:
    """Mean squared error of each series' backtest."""
    return _metric(spark, location, "mse")


def metric_rmse(spark: SparkSession, location: str) -> DataFrame:
    """Root mean squared error of each series' backtest."""
    return _metric(spark, location, "rmse")


def metric_mape(spark: SparkSession, location: str) -> DataFrame:
    """Mean absolute percentage error of each series' backtest, zero actuals skipped."""
    return _metric(spark, location, "mape", "mape_n")


def metric_smape(spark: SparkSession, location: str) -> DataFrame:
    """Symmetric mean absolute percentage error of each series' backtest."""
    return _metric(spark, location, "smape", "smape_n")


def model_leaderboard(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """All four models backtested on every series, ranked by ascending sMAPE."""
    return evaluate.model_leaderboard(stored_series(spark, location, **window), KEYS)


def rolling_origin_backtest(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Trend-model errors from six successive origins per series, 6 steps ahead."""
    return evaluate.rolling_origin_backtest(stored_series(spark, location, **window), KEYS)


def forecast_calibration(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Coverage and loss of the daily trend forecast's quantiles per device and step, over every past day."""
    return evaluate.calibration(stored_series(spark, location, freq="day", **window), KEYS)


def forecast_with_model(spark: SparkSession, location: str, model=None) -> DataFrame:
    """A caller's model run over every monthly series; by default the numpy drift model."""
    from revcast.operators.custom_models import DriftModel, forecast_with

    return forecast_with(revenue_series(spark, location), KEYS, model or DriftModel())


def fit_holt_winters(spark: SparkSession, location: str, **window: str | None) -> DataFrame:
    """Additive Holt-Winters fitted to every monthly series, 12 steps at three levels."""
    from revcast.operators.custom_models import HoltWinters, forecast_with

    return forecast_with(revenue_series(spark, location, **window), KEYS, HoltWinters(12))
