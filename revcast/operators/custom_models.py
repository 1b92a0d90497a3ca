"""Running a caller's forecasting model over every series.

A model is any picklable object with
``predict(history: np.ndarray, horizon: int, levels: list[float]) -> array``
returning one row per level and one column per step.  An object that also
has ``load()`` is loaded once per task by calling it, which suits models
whose weights are read from shared storage.  One that has
``predict_many(histories, horizon, levels)`` gets all series of a batch at once
and returns a table like that of ``predict`` for each.  The model is shipped to
the executors once as a broadcast, whatever its size.

Each series is packed into one array (its length is bounded by the number of
periods) and the arrays are processed in Arrow batches by ``mapInPandas``,
so the work spreads over as many tasks as there are series partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.operators.forecast import DEFAULT_LEVELS
from revcast.operators.series import series_context, step_date


def _z(levels: list[float]) -> np.ndarray:
    return np.array([NormalDist().inv_cdf(q) for q in levels])


def forecast_with(
    series: DataFrame,
    keys: list[str],
    model,
    horizon: int = 12,
    levels: tuple[float, ...] = DEFAULT_LEVELS,
    freq: str = "month",
) -> DataFrame:
    """``keys..., step, date, quantile, prediction`` from ``model`` for every series.

    Predictions are made non-decreasing in level per step, so quantiles
    never cross even if the model's do.
    """
    spark = series.sparkSession
    shared = spark.sparkContext.broadcast(model)
    ordered = sorted(float(q) for q in levels)
    context = series_context(series, keys)
    schema = T.StructType(
        [context.schema[k] for k in keys]
        + [
            T.StructField("last_date", T.DateType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("quantile", T.DoubleType()),
            T.StructField("prediction", T.DoubleType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = shared.value
        predictor = held.load() if hasattr(held, "load") else held
        steps = np.arange(1, horizon + 1, dtype=np.int32)
        for batch in batches:
            histories = [np.asarray([] if v is None else list(v), dtype=float) for v in batch["context"]]
            filled = [i for i, h in enumerate(histories) if h.size]
            if not filled:
                continue
            histories = [histories[i] for i in filled]
            if hasattr(predictor, "predict_many"):
                found = predictor.predict_many(histories, horizon, ordered)
            else:
                found = [np.reshape(predictor.predict(h, horizon, ordered), (len(ordered), horizon)) for h in histories]
            rows = batch[[*keys, "last_date"]].take(np.repeat(filled, len(ordered) * horizon)).reset_index(drop=True)
            rows["step"] = np.tile(steps, len(ordered) * len(filled))
            rows["quantile"] = np.tile(np.repeat(ordered, horizon), len(filled))
            rows["prediction"] = np.maximum.accumulate(np.asarray(found, dtype=float), axis=1).ravel()
            yield rows

    out = context.mapInPandas(run, schema)
    return out.select(
        *keys, "step", step_date(F.col("last_date"), F.col("step"), freq).alias("date"), "quantile", "prediction"
    )


class DriftModel:
    """The drift model in numpy: the line from the first to the last value, extended.

    Spread ``sigma * sqrt(h * (1 + h / (T - 1)))`` with sigma from the
    one-step differences; fewer than 3 points fall back to the last value
    with spread ``sigma * sqrt(h)``.
    """

    def predict(self, history: np.ndarray, horizon: int, levels: list[float]) -> np.ndarray:
        y = np.asarray(history, dtype=float)
        n = y.size
        h = np.arange(1, horizon + 1, dtype=float)
        z = _z(levels)[:, None]
        if n >= 3:
            c = (y[-1] - y[0]) / (n - 1)
            sigma = np.sqrt(np.sum((np.diff(y) - c) ** 2) / (n - 2))
            return y[-1] + h * c + z * sigma * np.sqrt(h * (1 + h / (n - 1)))
        sigma = np.sqrt(np.sum(np.diff(y) ** 2) / (n - 1)) if n >= 2 else 0.0
        return y[-1] + 0 * h + z * sigma * np.sqrt(h)


class HoltWinters:
    """Additive Holt-Winters exponential smoothing.

    With ``fit=True`` the smoothing weights are chosen per series from a
    small grid by one-step squared error; otherwise the fixed weights are
    used as they are.  Series shorter than two seasons drop the seasonal
    term; shorter than 3 points repeat the last value.  The spread at step h
    is the one-step error's standard deviation times ``sqrt(h)``.
    """

    alphas = (0.1, 0.3, 0.5, 0.7, 0.9)
    betas = (0.01, 0.1, 0.3)
    gammas = (0.05, 0.1, 0.3)

    def __init__(self, season_length: int = 12, fit: bool = True, weights: tuple[float, float, float] = (0.5, 0.1, 0.1)):
        self.m = season_length
        self.fit = fit
        self.weights = weights

    @staticmethod
    def _run(y: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray):
        """Smooth every row of ``y`` with every weight: error, level, trend by (weight, row), season by (phase, weight, row)."""
        shape = (len(alpha), len(y))
        if m:
            trend = (y[:, m : 2 * m].mean(axis=1) - y[:, :m].mean(axis=1)) / m
            level = y[:, :m].mean(axis=1) - trend * (m + 1) / 2  # one step before the first value
            season = y[:, :m].T - level - trend * np.arange(1, m + 1)[:, None]
        else:
            level, trend, season = y[:, 0], y[:, 1] - y[:, 0], np.zeros((1, len(y)))
        season = np.repeat(season[:, None, :], len(alpha), axis=1)
        sse, start = np.zeros(shape), 0 if m else 1
        for t in range(start, y.shape[1]):
            phase = t % m if m else 0
            s, value = season[phase], y[:, t]
            sse += (value - (level + trend + s)) ** 2
            new_level = alpha * (value - s) + (1 - alpha) * (level + trend)
            trend = beta * (new_level - level) + (1 - beta) * trend
            if m:
                season[phase] = gamma * (value - new_level) + (1 - gamma) * s
            level = new_level
        return sse / (y.shape[1] - start), level, trend, season

    def _predict(self, y: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """The point forecast and the one-step spread of each row of ``y``."""
        n, rows, h = y.shape[1], np.arange(len(y)), np.arange(1, horizon + 1)
        if n < 3:
            return np.repeat(y[:, -1:], horizon, axis=1), np.abs(y[:, -1] - y[:, 0])
        m = self.m if n >= 2 * self.m else 0
        grid = (
            [(a, b, g) for a in self.alphas for b in self.betas for g in (self.gammas if m else (0.0,))]
            if self.fit
            else [self.weights]
        )
        mse, level, trend, season = self._run(y, m, *np.array(grid).T[:, :, None])
        best = mse.argmin(axis=0), rows
        point = level[best][:, None] + h * trend[best][:, None]
        if m:
            point = point + season[(n + h - 1) % m][:, best[0], rows].T
        return point, np.sqrt(mse[best])

    def predict_many(self, histories: list[np.ndarray], horizon: int, levels: list[float]) -> np.ndarray:
        """Forecasts by (history, level, step); histories of equal length are smoothed side by side."""
        sizes = np.array([h.size for h in histories])
        spread = _z(levels)[:, None] * np.sqrt(np.arange(1, horizon + 1))
        out = np.empty((len(histories), len(levels), horizon))
        for n in np.unique(sizes):
            which = np.flatnonzero(sizes == n)
            point, sigma = self._predict(np.stack([histories[i] for i in which]), horizon)
            out[which] = point[:, None, :] + sigma[:, None, None] * spread
        return out

    def predict(self, history: np.ndarray, horizon: int, levels: list[float]) -> np.ndarray:
        return self.predict_many([np.asarray(history, dtype=float)], horizon, levels)[0]


__all__ = ["DriftModel", "HoltWinters", "forecast_with"]
