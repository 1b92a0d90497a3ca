"""Models of single viewers and ads: trained on the past, tested on the latest months, stored as versions.

Tables (in schema ``revcast`` unless told otherwise): ``viewer_model`` and ``ad_model``,
both partitioned by version, and ``forecast_metrics`` with the errors of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import shared_forecast, viewer_revenue
from revcast.plans.impressions import vetted_impressions
from revcast.plans.models import log_test_errors, store_as_new_version
from revcast.session import DEFAULT_SCHEMA, materialize
from revcast.sources import read_source


def _year_before(day: str) -> str:
    return f"{int(day[:4]) - 1}{day[4:]}"


def predict_viewer_revenue(
    spark: SparkSession, location: str, test_from: str = "2024-10-01", schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Predict every viewer's revenue in the quarter from ``test_from`` on, which is the first of a month.

    The model learns from the same quarter of the year before, so it knows the season.
    Nothing from ``test_from`` on affects a prediction.  Returns ``user_id, revenue,
    prediction`` for every viewer with an identity.
    """
    train_from = _year_before(test_from)
    histories = materialize(
        viewer_revenue.viewer_histories(
            read_source(spark, location, "ir_df"),
            vetted_impressions(spark, location),
            read_source(spark, location, "qoe_df"),
            [train_from, test_from],
        )
    )
    weights = viewer_revenue.fit_weights(histories.where(F.col("day") == train_from))
    stored = store_as_new_version(spark, weights, f"{schema}.viewer_model")
    tested = viewer_revenue.predict_revenue(histories.where(F.col("day") == test_from), stored)
    tested = tested.select("user_id", "revenue", "prediction")
    log_test_errors(spark, tested.withColumnsRenamed({"revenue": "actual", "prediction": "predicted"}), "viewer_model", schema)
    return tested


def train_global_forecaster(
    spark: SparkSession, location: str, test_from: str = "2024-07-01", horizon: int = 6, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Forecast every ad's monthly revenue from ``test_from`` on with one model of all ads.

    The model learns from the same months of the year before; ads that began since
    then are new to it.  The medians' errors are logged.  Returns ``ad_id, step, date,
    quantile, actual, prediction`` for each ad with an impression before ``test_from``.
    """
    train_from = _year_before(test_from)
    histories = materialize(
        shared_forecast.revenue_histories(vetted_impressions(spark, location), "ad_id", [train_from, test_from], horizon)
    )
    model = shared_forecast.fit_spread(histories.where(F.col("origin") == train_from))
    stored = store_as_new_version(spark, model, f"{schema}.ad_model")
    tested = shared_forecast.forecast_spread(histories.where(F.col("origin") == test_from), stored, "ad_id")
    medians = tested.where("quantile = 0.5").withColumnRenamed("prediction", "predicted")
    log_test_errors(spark, medians, "ad_model", schema)
    return tested


def forecast_new_ads(
    spark: SparkSession, impressions: DataFrame, version: int, first_month: str, horizon: int = 6, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Forecast ads from their impressions before ``first_month`` with a stored version of the model, without training."""
    past = impressions.where(F.col("timestamp") < F.lit(f"{first_month}T00:00:00Z").cast("timestamp"))
    histories = shared_forecast.revenue_histories(past, "ad_id", [first_month], horizon)
    stored = spark.table(f"{schema}.ad_model").where(F.col("version") == version)
    return shared_forecast.forecast_spread(histories, stored, "ad_id").drop("actual")
