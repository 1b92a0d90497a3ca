"""Scoring by join, SQL function and zero-shot table function; key sampling and alignment."""

import uuid
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcast.operators import sampling, scoring
from revcast.operators import series as ser
from revcast.operators.sizes import broadcast_bytes
from revcast.plans import features, models, scoring as scoring_jobs
from revcast.plans import sampling as sampling_jobs
from revcast.sources import read_sources


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


def test_batch_scores_keep_rows_and_nulls(spark, location):
    scored = scoring_jobs.batch_score_features(spark, location)
    assert scored.count() == features.forecast_features(spark, location).count()
    assert scored.where("date IS NULL AND predictions IS NOT NULL").count() == 0


def test_unknown_series_scores_null(spark):
    # Made-up feature rows and one fitted line.
    rows = spark.createDataFrame([("2024-01-02", "x"), ("2024-01-03", None), (None, "x")], "date string, device_type string")
    lines = spark.createDataFrame([("x", date(2024, 1, 1), 1.0, 2.0)], "device_type string, first_date date, a double, b double")
    got = {(r.date, r.device_type): r.predictions for r in scoring.score_rows(rows, lines, ["device_type"]).collect()}
    assert got == {("2024-01-02", "x"): 5.0, ("2024-01-03", None): None, (None, "x"): None}


def test_sql_scores_equal_batch_scores_as_float(spark, location):
    batch = scoring_jobs.batch_score_features(spark, location).select(
        "date", "device_type", F.col("predictions").cast("float").alias("p")
    )
    sql = scoring_jobs.sql_score_features(spark, location).withColumnRenamed("predicted_revenue", "p")
    assert batch.exceptAll(sql).count() == 0 and sql.exceptAll(batch).count() == 0


def test_zero_shot_laws(spark):
    # Made-up daily revenue of one device, plus a NULL date and a NULL device.
    rows = spark.createDataFrame(
        [("2024-01-01", "a", 5.0), ("2024-01-02", "a", 5.0), ("2024-01-03", "a", 5.0), ("2024-01-04", "a", 100.0),
         (None, "a", 1.0), ("2024-01-01", None, 3.0)],
        "date string, device_type string, revenue double",
    )
    got = {
        (r.date, r.device_type): r.predicted_revenue
        for r in spark.sql(scoring.ZERO_SHOT_SQL, features=rows).collect()
    }
    assert got[("2024-01-01", "a")] is None and got[(None, "a")] is None and got[("2024-01-01", None)] is None
    assert got[("2024-01-03", "a")] == pytest.approx(5.0) and got[("2024-01-04", "a")] == pytest.approx(5.0)


def test_caller_model_sees_whole_rows_and_may_return_none(spark):
    # Made-up feature rows.
    rows = spark.createDataFrame([("a", 2, 1.5), ("b", None, 4.0), (None, 3, None)], "name string, n int, v double")

    class Product:
        def predict(self, rows):
            return [None if name == "b" else n for name, n in zip(rows["name"], rows["n"])]

    got = {r.name: r.predictions for r in scoring.score_with(rows, Product()).select(F.col("name"), "predictions").collect()}
    assert got == {"a": 2.0, "b": None, None: 3.0}


def test_stored_versions_score_in_sql_by_alias_or_number(spark, location):
    series = ser.revenue_series(features.forecast_features(spark, location), ["device_type"], "day")
    table = "scoring_test.revenue_forecast_daily"
    models.store_model_version(spark, series, ["device_type"], 5, "trend", table, "day")
    models.store_model_version(spark, series, ["device_type"], 6, "naive", table, "day")
    by_alias = scoring_jobs.sql_score_stored_model(spark, location, schema="scoring_test").toPandas()
    by_number = scoring_jobs.sql_score_stored_model(spark, location, 5, schema="scoring_test").toPandas()
    want = scoring_jobs.batch_score_features(spark, location).toPandas()
    keys = ["date", "device_type"]
    for got in (by_alias, by_number):
        both = got.merge(want, on=keys)
        assert len(got) == len(want) == len(both)
        assert np.allclose(both.predicted_revenue, both.predictions, rtol=1e-5, equal_nan=True)
    for absent in ("challenger", 7):
        with pytest.raises(Exception, match=f"no stored version or alias {absent}"):
            scoring_jobs.sql_score_stored_model(spark, location, absent, schema="scoring_test").collect()


def test_feature_model_beats_device_means_and_is_stored(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    got = models.train_feature_model(spark, location, schema="feature_model_test").toPandas()
    rows = features.forecast_features(spark, location).where("date >= '2023-01-01' AND revenue IS NOT NULL").toPandas()
    train = rows[rows.date < "2024-10-01"]
    means = train.groupby("device_type", dropna=False).revenue.mean()
    plain = got.device_type.map(means).fillna(train.revenue.mean())
    assert np.isfinite(got.prediction).all()
    assert (got.revenue - got.prediction).abs().sum() < (got.revenue - plain).abs().sum()
    assert spark.table("feature_model_test.feature_model").where("overall").count() == 1
    assert {r.metric for r in spark.table("feature_model_test.forecast_metrics").collect()} == {"MAE", "MSE", "RMSE", "MAPE", "sMAPE"}


def test_sample_keys_repeatable_and_distinct(spark, location):
    a = [r.user_id for r in sampling_jobs.sample_keys(spark, location, n=20, seed=3).collect()]
    b = [r.user_id for r in sampling_jobs.sample_keys(spark, location, n=20, seed=3).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 20
    every = sampling_jobs.sample_keys(spark, location, n=10**6, seed=3).count()
    ir = read_sources(spark, location, names=("ir_df",))["ir_df"]
    assert every == ir.select("user_id").distinct().count()


@pytest.mark.parametrize("n", [1, 700, 2999, 3000, 5000])
def test_large_samples_are_those_of_small_ones(spark, monkeypatch, n):
    keys = spark.range(6000).select((F.col("id") % 3000).cast("string").alias("k")).union(spark.sql("SELECT CAST(NULL AS string)"))
    want = {r.k for r in sampling.sample_keys(keys, "k", n, 5).collect()}
    monkeypatch.setattr(sampling, "DRAWN_AT_ONCE", 0)
    got = [r.k for r in sampling.sample_keys(keys, "k", n, 5).collect()]
    assert len(got) == len(want) == min(n, 3000) and set(got) == want


def test_global_row_numbers_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("v"))
    numbered = sampling.global_row_numbers(df, ["v"]).toPandas().sort_values("row_number")
    assert list(numbered.row_number) == list(range(1, 5001))
    assert list(numbered.v) == sorted(numbered.v)


def test_first_rows_are_cut_off_with_few_others(spark):
    df = spark.range(0, 50_000, numPartitions=5).select(F.when(F.col("id") % 100 > 0, F.col("id") * 7919 % 50_021).alias("v"))
    for n in (1, 2_000, 20_000):
        first = df.where(sampling.holds_first(df, "v", n, 50_000))
        kept = first.count()
        assert n <= kept < 1.3 * n + 1_000
        assert first.where("v is null").count() == 500
        assert df.exceptAll(first).agg(F.min("v")).first()[0] > first.agg(F.max("v")).first()[0]
    same = spark.range(100).select(F.lit("x").alias("v"))
    assert same.where(sampling.holds_first(same, "v", 3, 100)).count() == 100
    assert same.limit(0).where(sampling.holds_first(same.limit(0), "v", 0, 0)).count() == 0


def test_align_user_keys(spark, location):
    s = read_sources(spark, location)
    ad, qoe = sampling.align_user_keys(s["ad_log"], s["qoe_df"], s["ir_df"], seed=5)
    users = s["ir_df"].select("user_id").distinct().count()
    k = min(s["ad_log"].count(), s["qoe_df"].count(), users)
    ad_first = sampling.global_row_numbers(ad, ["ad_impression_id", "timestamp", "net_value"]).where(f"row_number <= {k}")
    qoe_first = sampling.global_row_numbers(qoe, ["session_id", "start_time"]).where(f"row_number <= {k}")
    a = {r.row_number: r.user_id for r in ad_first.collect()}
    q = {r.row_number: r.user_id for r in qoe_first.collect()}
    assert a == q and len(set(a.values())) == k
    known = {r.user_id for r in s["ir_df"].select("user_id").collect()}
    assert set(a.values()) <= known
    assert ad.drop("user_id").exceptAll(s["ad_log"].drop("user_id")).count() == 0
    assert ad.count() == s["ad_log"].count()


class StoredModel:
    """A made-up model that notes every time it is loaded."""

    def __init__(self, folder: str):
        self.folder = folder

    def load(self):
        open(f"{self.folder}/{uuid.uuid4().hex}", "x").close()
        return scoring.ImpressionRate()


def test_model_is_loaded_once_per_task(spark, tmp_path):
    rows = spark.range(0, 50_000, numPartitions=3).selectExpr("CAST(id % 7 + 1 AS int) AS dayofweek", "id AS impressions")
    assert scoring.score_with(rows, StoredModel(str(tmp_path))).where("predictions IS NULL").count() == 0
    assert len(list(tmp_path.iterdir())) == 3  # each task has several batches


def test_broadcasts_are_limited_by_bytes(spark):
    wide = spark.range(2000).selectExpr("id", "repeat('x', 1000) AS text", "array(id, id) AS pair")
    narrow = spark.range(20_000).selectExpr("id")
    assert 2_000_000 < broadcast_bytes(wide) < 2_500_000 and broadcast_bytes(narrow) < 1_000_000
    assert broadcast_bytes(narrow.limit(0)) == 0
