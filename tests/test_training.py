"""Models of single viewers and ads: better than plain guesses, blind to the future, and stored."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcast.operators import forecast, series, shared_forecast, viewer_revenue
from revcast.plans import training
from revcast.plans.impressions import vetted_impressions
from revcast.sources import read_source, write_table


def without_later_rows(spark, location, schema, day):
    """The tables as they were on a day, under names in ``schema``."""
    for name, time in (("ad_log", "timestamp"), ("qoe_df", "start_time"), ("ir_df", None)):
        rows = read_source(spark, location, name)
        write_table(rows.where(F.col(time) < day) if time else rows, f"{schema}.{name}")
    return schema


def test_viewer_model_beats_the_mean_and_sees_no_later_rows(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    got = training.predict_viewer_revenue(spark, location, schema="viewer_test").toPandas().sort_values("user_id")
    users = read_source(spark, location, "ir_df").select("user_id").distinct().count()
    assert len(got) == users == got.user_id.nunique() and np.isfinite(got.prediction).all()
    assert ((got.revenue - got.prediction) ** 2).sum() < 0.8 * ((got.revenue - got.revenue.mean()) ** 2).sum()
    served = vetted_impressions(spark, location).where("timestamp >= '2024-10-01'").join(read_source(spark, location, "ir_df").select("user_id").distinct(), "user_id")
    assert got.revenue.sum() == pytest.approx(served.agg(F.sum("net_value")).first()[0])

    past = without_later_rows(spark, location, "viewers_past", "2024-10-01")
    early = training.predict_viewer_revenue(spark, past, schema="viewer_test").toPandas().sort_values("user_id")
    assert np.allclose(early.prediction, got.prediction, rtol=1e-9) and (early.revenue == 0).all()
    stored = spark.table("viewer_test.viewer_model")
    assert {r.version for r in stored.select("version").distinct().collect()} == {1, 2}
    assert {r.metric for r in spark.table("viewer_test.forecast_metrics").collect()} >= {"MAE", "MSE", "RMSE", "MAPE"}


def test_viewer_histories_count_each_span(spark):
    # Made-up rows around one day.
    seen = [("a", "2024-10-01", 5.0), ("a", "2024-09-30", 2.0), ("a", "2024-03-01", 1.0), ("a", "2023-12-31", 9.0), ("a", "2025-01-01", 9.0), ("c", "2024-10-01", 7.0), (None, "2024-09-01", 1.0)]
    impressions = spark.createDataFrame(seen, "user_id string, d string, net_value double").withColumn("timestamp", F.to_timestamp("d"))
    sessions = spark.createDataFrame([("a", "2024-09-01", 7200.0), ("a", "2024-09-02", None), ("a", "2024-10-01", 60.0)], "user_id string, d string, total_watch_time double")
    viewers = spark.createDataFrame([("a",), ("a",), ("b",)], "user_id string")
    rows = viewer_revenue.viewer_histories(viewers, impressions, sessions.withColumn("start_time", F.to_timestamp("d")), ["2024-10-01"])
    assert {tuple(r) for r in rows.collect()} == {("a", "2024-10-01", 2.0, 3.0, 2.0, 5.0, 2.0, 2.0), ("b", "2024-10-01", *[0.0] * 6)}
    none = viewer_revenue.fit_weights(rows.limit(0))
    assert {r.prediction for r in viewer_revenue.predict_revenue(rows, none).collect()} == {0.0}


def pinball_loss(rows, prediction: str) -> float:
    q, over = F.col("quantile"), F.col("actual") - F.col(prediction)
    return rows.agg(F.sum(F.greatest(q * over, (q - 1) * over))).first()[0]


def test_shared_model_beats_a_trend_line_for_each_ad(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    got = training.train_global_forecaster(spark, location, schema="ads_test").cache()
    past = vetted_impressions(spark, location).where("timestamp < '2024-07-01'")
    ads = past.select("ad_id").distinct()
    assert got.count() == 18 * ads.count() and got.where("prediction IS NULL OR isnan(prediction)").isEmpty()
    by_quantile = got.groupBy("ad_id", "step").pivot("quantile", [0.1, 0.5, 0.9]).agg(F.first("prediction"))
    assert by_quantile.where("`0.1` > `0.5` OR `0.5` > `0.9`").isEmpty()

    revenue = past.select("ad_id", F.to_date("timestamp").alias("date"), F.col("net_value").alias("revenue"))
    until = ads.select("ad_id", F.lit("2024-06-30").cast("date").alias("date"), F.lit(0.0).alias("revenue"))
    lines = forecast.forecast_quantiles(series.revenue_series(revenue.union(until), ["ad_id"], "month"), ["ad_id"], "trend")
    lines = lines.select(F.coalesce("ad_id", F.lit("")).alias("ad"), "date", "quantile", F.col("prediction").alias("trend"))
    both = got.withColumn("ad", F.coalesce("ad_id", F.lit(""))).join(lines, ["ad", "date", "quantile"])
    assert both.count() == got.count() and pinball_loss(both, "prediction") < 0.95 * pinball_loss(both, "trend")

    # An ad the model has not seen, with the past of one that it has, gets the same forecast.
    known = past.where("ad_id IS NOT NULL").groupBy("ad_id").count().orderBy(F.desc("count")).first().ad_id
    unseen = past.where(F.col("ad_id") == known).withColumn("ad_id", F.lit("new"))
    forecasts = training.forecast_new_ads(spark, unseen, 1, "2024-07-01", schema="ads_test")
    path = lambda rows: [r.prediction for r in rows.orderBy("step", "quantile").collect()]
    assert path(forecasts) == pytest.approx(path(got.where(F.col("ad_id") == known)))


def test_level_of_a_young_series_and_an_empty_table(spark):
    # Made-up impressions: one ad begins two months before the forecast, one after it.
    rows = [("a", "2024-05-03", 4.0), ("a", "2024-06-30", 2.0), ("a", "2024-08-01", 8.0), ("b", "2024-07-01", 1.0), (None, "2023-01-01", None)]
    impressions = spark.createDataFrame(rows, "ad_id string, d string, net_value double").withColumn("timestamp", F.to_timestamp("d"))
    got = shared_forecast.revenue_histories(impressions, "ad_id", ["2024-07-01"], 2)
    assert {(r.ad_id, r.level, tuple(r.actuals)) for r in got.collect()} == {("a", 4.0, (0.0, 8.0)), (None, 1.0, (0.0, 0.0))}
    model = shared_forecast.fit_spread(got.limit(0))
    assert model.isEmpty() and shared_forecast.forecast_spread(got, model, "ad_id").isEmpty()
