"""Backtests, error measures and model ranking over many series at once.

A backtest pairs actual values with median forecasts by step.  With
``holdout`` the model is fitted only on the values before the last
``horizon`` periods, so held-out values never influence their predictions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.forecast import DEFAULT_LEVELS, MODELS, fit, fit_models, forecast_from_fitted
from revcast.operators.series import with_index


def _pair(actuals: DataFrame, forecast: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    a, f = actuals.alias("a"), forecast.alias("f")
    cond = F.col("a.step") == F.col("f.step")
    for k in keys:
        cond = cond & F.col(f"a.{k}").eqNullSafe(F.col(f"f.{k}"))
    return a.join(f, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        *[F.col(f"f.{k}").alias(k) for k in extra],
        F.col("a.step").cast("int").alias("step"),
        F.col("a.date").alias("date"),
        F.col("a.value").alias("actual"),
        F.col("f.prediction").alias("predicted"),
    )


def backtest_models(
    series: DataFrame,
    keys: list[str],
    models: list[str] | tuple[str, ...] = MODELS,
    horizon: int = 12,
    holdout: bool = True,
    freq: str = "month",
) -> DataFrame:
    """``keys..., model, step, date, actual, predicted`` for several models in one pass.

    ``holdout=True`` fits on ``y(1..T-horizon)`` and pairs step h with
    ``y(T-horizon+h)``; series with ``T <= horizon`` give no rows.
    ``holdout=False`` fits on the whole series and pairs step h with the h-th
    of its last ``min(T, horizon)`` values.
    """
    idx = with_index(series.select(*keys, "date", "value"), keys)
    t, n = F.col("t"), F.col("n_periods")
    if holdout:
        train = idx.where(t <= n - horizon)
        cut = n - horizon
    else:
        train = idx
        cut = n - F.least(n, F.lit(horizon))
    actuals = idx.where(t > cut).withColumn("step", t - cut)
    fitted = fit_models(train.select(*keys, "date", "value"), keys, list(models), freq)
    median = forecast_from_fitted(fitted, keys + ["model"], horizon, (0.5,))
    return _pair(actuals, median, keys, ["model"])


def backtest(
    series: DataFrame,
    keys: list[str],
    model: str = "trend",
    horizon: int = 12,
    holdout: bool = True,
    freq: str = "month",
) -> DataFrame:
    """``keys..., step, date, actual, predicted`` for one model (see ``backtest_models``)."""
    return backtest_models(series, keys, [model], horizon, holdout, freq).drop("model")


def error_metrics(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, MSE, RMSE, MAPE and sMAPE per series, with the pair counts behind them.

    MAPE skips zero actuals (``mape_n`` pairs used, NULL when none); sMAPE
    skips pairs where both values are 0.
    """
    a, p = F.col("actual"), F.col("predicted")
    err = a - p
    denom = F.abs(a) + F.abs(p)
    mse = F.avg(err * err)
    return pairs.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (100 * F.avg(F.when(a != 0, F.abs(err / a)))).alias("mape"),
        (200 * F.avg(F.when(denom > 0, F.abs(err) / denom))).alias("smape"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(a != 0, 1)).alias("mape_n"),
        F.count(F.when(denom > 0, 1)).alias("smape_n"),
    )


def model_leaderboard(
    series: DataFrame, keys: list[str], models: tuple[str, ...] = MODELS, horizon: int = 12, freq: str = "month"
) -> DataFrame:
    """Held-out sMAPE of each model on each series, ranked from 1 (best) per series.

    All models are fitted and backtested in one pass.  Ties go to the model
    name in ascending order; NULL sMAPE (no held-out pairs) ranks last.
    """
    scores = error_metrics(backtest_models(series, keys, models, horizon, True, freq), keys + ["model"]).select(
        *keys, "model", "smape"
    )
    # Every series gets a row per model, even when its backtest has no pairs.
    names = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    every = series.select(*keys).distinct().select(*keys, names)
    scored = every.alias("e").join(
        scores.alias("s"),
        reduce(
            lambda c, k: c & F.col(f"e.{k}").eqNullSafe(F.col(f"s.{k}")),
            keys,
            F.col("e.model") == F.col("s.model"),
        ),
        "left",
    ).select(*[F.col(f"e.{k}").alias(k) for k in keys], F.col("e.model").alias("model"), "s.smape")
    # Scores equal to 9 decimals (such as a model and its fallback) count as ties.
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(F.round("smape", 9)), F.asc("model"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def rolling_origin_backtest(
    series: DataFrame, keys: list[str], model: str = "trend", horizon: int = 6, origins: int = 6, freq: str = "month"
) -> DataFrame:
    """Errors of forecasts made from several successive origins per series.

    For j = 0..origins-1 the origin is ``o = T - horizon - j`` (kept when
    ``o >= 3``); the model is fitted on ``y(1..o)`` and steps 1..horizon are
    paired with ``y(o+1..o+horizon)``.  One row per series and origin with
    ``origin_date`` (the date of ``y(o)``), MAE and sMAPE.
    """
    idx = with_index(series.select(*keys, "date", "value"), keys)
    rep = idx.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(origins - 1)))).withColumn(
        "o", F.col("n_periods") - horizon - F.col("j")
    ).where(F.col("o") >= 3)
    okeys = keys + ["j"]
    train = rep.where(F.col("t") <= F.col("o")).select(*okeys, "date", "value")
    actuals = rep.where((F.col("t") > F.col("o")) & (F.col("t") <= F.col("o") + horizon)).withColumn(
        "step", F.col("t") - F.col("o")
    )
    fitted = fit(train, okeys, model, freq)
    median = forecast_from_fitted(fitted, okeys, horizon, (0.5,))
    pairs = _pair(actuals, median, okeys)
    metrics = error_metrics(pairs, okeys)
    origin_dates = fitted.select(*okeys, F.col("last_date").alias("origin_date"))
    m, o = metrics.alias("m"), origin_dates.alias("o")
    cond = reduce(lambda c, k: c & F.col(f"m.{k}").eqNullSafe(F.col(f"o.{k}")), keys, F.col("m.j") == F.col("o.j"))
    return m.join(o, cond).select(
        *[F.col(f"m.{k}").alias(k) for k in keys], "o.origin_date", "m.mae", "m.smape"
    )


def calibration(
    series: DataFrame,
    keys: list[str],
    model: str = "trend",
    horizon: int = 12,
    levels: tuple[float, ...] = DEFAULT_LEVELS,
    freq: str = "day",
    margin: float = 0.001,
) -> DataFrame:
    """How often actual values fell below each forecast quantile, over every past origin.

    For every origin ``o`` from the third period to the last with ``horizon`` periods
    after it, the model is fitted on ``y(1..o)``.  One row per series, step and
    quantile: the number of ``origins``, the ``coverage`` (share of actuals at most
    ``margin`` above the forecast) and the mean ``pinball_loss``.  The rows to fit grow
    with the square of a series' length, which the number of periods bounds.
    """
    idx = with_index(series.select(*keys, "date", "value"), keys)
    last = F.col("n_periods") - horizon
    long = idx.where(last >= 3)
    train = long.where(F.col("t") <= last).withColumn("o", F.explode(F.sequence(F.greatest("t", F.lit(3)), last)))
    steps = long.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("o", F.col("t") - F.col("step"))
    fitted = fit(train.select(*keys, "o", "date", "value"), [*keys, "o"], model, freq)
    forecast = forecast_from_fitted(fitted, [*keys, "o"], horizon, levels)
    pairs = _pair(steps.where((F.col("o") >= 3) & (F.col("o") <= last)), forecast, [*keys, "o"], ["quantile"])
    q, over = F.col("quantile"), F.col("actual") - F.col("predicted")
    return pairs.groupBy(*keys, "step", "quantile").agg(
        F.count("*").alias("origins"),
        F.avg((over <= margin).cast("double")).alias("coverage"),
        F.avg(F.greatest(q * over, (q - 1) * over)).alias("pinball_loss"),
    )


__all__ = ["backtest", "backtest_models", "calibration", "error_metrics", "model_leaderboard", "rolling_origin_backtest"]
