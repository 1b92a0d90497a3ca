"""Series shaping, forecast models, backtests and error measures on hand-sized series."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcast.operators import evaluate, forecast, series
from revcast.operators.custom_models import DriftModel, HoltWinters, forecast_with
from revcast.plans import forecasting
from tests.helpers import assert_same_rows, rows_of_spark


def monthly(spark, values, key="a", start=(2022, 1)):
    """A made-up monthly series with the given values, one per month end."""
    y, m = start
    rows = []
    for v in values:
        rows.append((key, date(y, m, 1), float(v)))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    df = spark.createDataFrame(rows, "device_type string, d date, value double")
    return df.select("device_type", F.last_day("d").alias("date"), "value")


def test_month_end_steps(spark):
    bounds = spark.createDataFrame(
        [("a", date(2024, 1, 30)), ("b", date(2024, 2, 29))], "device_type string, last_date date"
    )
    got = {(r.device_type, r.step): r.date for r in series.future_dates(bounds, ["device_type"]).collect()}
    assert got[("a", 1)] == date(2024, 2, 29) and got[("a", 12)] == date(2025, 1, 31)
    assert got[("b", 1)] == date(2024, 3, 31) and got[("b", 12)] == date(2025, 2, 28)


def test_gap_is_filled_with_zero(spark):
    features = spark.createDataFrame(
        [("2024-01-10", "d", 5.0), ("2024-03-02", "d", 7.0), ("2024-03-03", None, None)],
        "date string, device_type string, revenue double",
    )
    got = series.revenue_series(features).orderBy("device_type", "date").collect()
    values = [(r.device_type, r.date, r.value) for r in got]
    assert values == [
        (None, date(2024, 3, 31), 0.0),
        ("d", date(2024, 1, 31), 5.0),
        ("d", date(2024, 2, 29), 0.0),
        ("d", date(2024, 3, 31), 7.0),
    ]


@pytest.mark.parametrize("model", ["trend", "drift"])
def test_exact_line_continues_at_every_level(spark, model):
    df = monthly(spark, [10, 20, 30, 40]).orderBy(F.rand(7))
    out = forecast.forecast_quantiles(df, ["device_type"], model, horizon=3).collect()
    for r in out:
        assert r.prediction == pytest.approx(40 + 10 * r.step, abs=1e-9)


def test_quantiles_never_cross_and_shape(spark):
    rnd = random.Random(3)
    df = monthly(spark, [rnd.uniform(0, 100) for _ in range(30)]).unionByName(monthly(spark, [5.0], key="b"))
    for model in forecast.MODELS:
        out = forecast.forecast_quantiles(df, ["device_type"], model).toPandas()
        assert len(out) == 2 * 12 * 3
        wide = out.pivot_table(index=["device_type", "step"], columns="quantile", values="prediction")
        assert (wide[0.1] <= wide[0.5]).all() and (wide[0.5] <= wide[0.9]).all()


def test_seasonal_naive_repeats_last_season(spark):
    values = list(range(1, 27))
    out = forecast.forecast_quantiles(monthly(spark, values), ["device_type"], "seasonal_naive", horizon=14)
    med = {r.step: r.prediction for r in out.where("quantile = 0.5").collect()}
    assert med[1] == 15 and med[12] == 26 and med[13] == 15 and med[14] == 16


def test_holdout_ignores_held_out_values(spark):
    base = [float(v) for v in range(1, 31)]
    changed = base[:18] + [999.0] * 12
    a = evaluate.backtest(monthly(spark, base), ["device_type"]).select("step", "predicted")
    b = evaluate.backtest(monthly(spark, changed), ["device_type"]).select("step", "predicted")
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))


def test_error_measures(spark):
    pairs = spark.createDataFrame(
        [("a", 100.0, 110.0), ("a", 200.0, 180.0), ("a", 400.0, 400.0), ("z", 0.0, 5.0), ("z", 100.0, 90.0)],
        "device_type string, actual double, predicted double",
    )
    m = {r.device_type: r for r in evaluate.error_metrics(pairs, ["device_type"]).collect()}
    assert m["a"].mae == pytest.approx(10) and m["a"].mse == pytest.approx(166.6667, abs=1e-4)
    assert m["a"].rmse == pytest.approx(12.9099, abs=1e-4) and m["a"].mape == pytest.approx(6.6667, abs=1e-4)
    assert m["a"].smape == pytest.approx(6.6834, abs=1e-4)
    assert m["z"].mape == pytest.approx(10) and m["z"].mape_n == 1 and m["z"].n == 2


def test_leaderboard_ranks_are_distinct(spark):
    rnd = random.Random(5)
    df = monthly(spark, [rnd.uniform(50, 100) for _ in range(30)]).unionByName(monthly(spark, [1.0, 2.0], key="b"))
    board = evaluate.model_leaderboard(df, ["device_type"]).toPandas()
    assert len(board) == 8
    for _, g in board.groupby("device_type"):
        assert sorted(g["rank"]) == [1, 2, 3, 4]
    assert board[board.device_type == "b"]["smape"].isna().all()


def test_rolling_origin_against_numpy(spark):
    rnd = random.Random(9)
    values = [rnd.uniform(0, 10) for _ in range(20)]
    got = {r.origin_date: (r.mae, r.smape) for r in evaluate.rolling_origin_backtest(monthly(spark, values), ["device_type"]).collect()}
    dates = [r.date for r in monthly(spark, values).orderBy("date").collect()]
    assert len(got) == 6
    for j in range(6):
        o = 20 - 6 - j
        t = np.arange(1, o + 1)
        b, a = np.polyfit(t, values[:o], 1)
        pred = a + b * np.arange(o + 1, o + 7)
        act = np.array(values[o : o + 6])
        mae = np.mean(np.abs(act - pred))
        smape = 200 * np.mean(np.abs(act - pred) / (np.abs(act) + np.abs(pred)))
        assert got[dates[o - 1]] == pytest.approx((mae, smape), rel=1e-9)


def test_caller_model_matches_expression_model(spark):
    rnd = random.Random(11)
    df = monthly(spark, [rnd.uniform(0, 100) for _ in range(20)]).unionByName(monthly(spark, [3.0, 4.0], key="b"))
    ours = forecast_with(df, ["device_type"], DriftModel())
    native = forecast.forecast_quantiles(df, ["device_type"], "drift")
    assert_same_rows(rows_of_spark(ours), rows_of_spark(native))


def test_holt_winters_output_laws(spark):
    rnd = random.Random(13)
    season = [10 * np.sin(i / 12 * 2 * np.pi) + 50 + i + rnd.uniform(-1, 1) for i in range(30)]
    df = monthly(spark, season).unionByName(monthly(spark, [7.0], key="b"))
    out = forecast_with(df, ["device_type"], HoltWinters(12)).toPandas()
    assert len(out) == 72 and np.isfinite(out.prediction).all()
    wide = out.pivot_table(index=["device_type", "step"], columns="quantile", values="prediction")
    assert (wide[0.1] <= wide[0.5]).all() and (wide[0.5] <= wide[0.9]).all()


def test_series_context_and_tail(spark):
    df = monthly(spark, [1, 2, 3, 4, 5]).orderBy(F.rand(1))
    ctx = series.series_context(df, ["device_type"], max_len=3).collect()[0]
    assert ctx.context == [3.0, 4.0, 5.0] and ctx.first_date == date(2022, 3, 31)
    tail = series.series_tail(df, ["device_type"], 2).orderBy("pos").collect()
    assert [(r.pos, r.value) for r in tail] == [(1, 5.0), (2, 4.0)]


def test_holt_winters_continues_lines_and_seasons(spark):
    for months in (24, 36):
        line = [100.0 + 5 * i for i in range(months + 12)]
        wave = [v + 20 * np.sin(i / 12 * 2 * np.pi) for i, v in enumerate(line)]
        got = HoltWinters(12).predict(np.array(line[:months]), 12, [0.5])[0]
        assert np.allclose(got, line[months:])
        assert np.allclose(HoltWinters(12).predict(np.array(wave[:months]), 12, [0.5])[0], wave[months:], atol=8)


def test_series_depend_only_on_their_own_history(spark):
    rnd = random.Random(17)
    a = monthly(spark, [rnd.uniform(0, 9) for _ in range(20)])
    b = monthly(spark, [rnd.uniform(0, 9) for _ in range(20)], key="b")
    c = monthly(spark, [rnd.uniform(0, 9) for _ in range(20)], key="b")
    alone = forecast_with(a, ["device_type"], HoltWinters(12)).where("device_type = 'a'")
    with_b = forecast_with(a.unionByName(b), ["device_type"], HoltWinters(12)).where("device_type = 'a'")
    with_c = forecast_with(a.unionByName(c), ["device_type"], HoltWinters(12)).where("device_type = 'a'")
    assert_same_rows(rows_of_spark(with_b), rows_of_spark(alone))
    assert_same_rows(rows_of_spark(with_c), rows_of_spark(alone))


def test_ad_type_forecast_continues_daily_sums(spark, tmp_path):
    day = "timestamp'2024-03-0{}T12:00:00Z'"
    rows = [("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, None), ("a", 2, 4.0), ("a", 4, 8.0), ("a", 3, 6.0), (None, 1, 5.0)]
    parts = [f"SELECT {i} AS n, {repr(t) if t else 'NULL'} AS ad_type, {day.format(d)} AS timestamp, {'NULL' if v is None else v} AS net_value" for i, (t, d, v) in enumerate(rows)]
    frame = spark.sql(" UNION ALL ".join(parts)).select(
        F.col("n").cast("string").alias("ad_impression_id"), F.lit("u").alias("user_id"), F.lit("x").alias("ad_id"),
        F.col("net_value").cast("double").alias("net_value"), "timestamp", F.lit(5).cast("bigint").alias("duration"),
        "ad_type", F.lit(1.0).cast("double").alias("completion_rate"),
    )
    frame.write.parquet(str(tmp_path / "ad_log.parquet"))
    got = forecasting.forecast_by_ad_type(spark, str(tmp_path)).where("quantile = 0.5").collect()
    line = {r.step: (r.date, r.prediction) for r in got if r.ad_type == "a"}
    assert len(got) == 24 and line[1][0] == date(2024, 3, 5) and np.isclose(line[1][1], 10) and np.isclose(line[12][1], 32)
    assert {r.prediction for r in got if r.ad_type is None} == {5.0}


def test_holt_winters_of_many_series_equals_each_alone():
    rng, model = np.random.default_rng(3), HoltWinters(12)
    histories = [rng.gamma(2, 50, n) for n in (24, 1, 30, 2, 24, 3, 13, 24)]
    together = model.predict_many(histories, 6, [0.1, 0.5])
    assert together.shape == (8, 2, 6)
    assert np.allclose(together, [model.predict(h, 6, [0.1, 0.5]) for h in histories])
