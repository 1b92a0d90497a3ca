"""Scoring jobs: feature rows scored with trend lines, stored versions or a caller's model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import registry, scoring
from revcast.operators import series as ser
from revcast.plans.features import forecast_features
from revcast.session import DEFAULT_SCHEMA, materialize
from revcast.sources import read_source

KEYS = ["device_type"]
MODEL_NAME = "daily_revenue_trend"
STORED_MODEL = "revenue_forecast_daily"

SCORE_SQL = """
SELECT date, device_type,
       CAST(predict_revenue('{model}', '{version}', date, device_type) AS FLOAT) AS predicted_revenue
FROM {view}
"""


def _lines(features: DataFrame) -> DataFrame:
    return scoring.trend_lines(ser.revenue_series(features, KEYS, "day"), KEYS)


def batch_score_features(spark: SparkSession, location: str) -> DataFrame:
    """Every feature row with ``predictions`` from its device's fitted daily trend line."""
    features = materialize(forecast_features(spark, location))
    return scoring.score_rows(features, _lines(features), KEYS)


def score_with_model(spark: SparkSession, location: str, model=None) -> DataFrame:
    """Every feature row with ``predictions`` from a model object that sees the whole row.

    See ``operators.scoring.score_with`` for what a model is; without one, each
    impression counts 20, and 1.2 times that at weekends.
    """
    return scoring.score_with(forecast_features(spark, location), model or scoring.ImpressionRate())


def sql_score_features(spark: SparkSession, location: str, view: str = "revcast_scored_features") -> DataFrame:
    """The trend-line scores through SQL, with lines fitted to the current tables."""
    features = materialize(forecast_features(spark, location))
    features.createOrReplaceTempView(view)
    lines = materialize(_lines(features))
    scoring.register_predict_function(lines.select(F.lit(MODEL_NAME).alias("model_name"), F.lit("latest").alias("version"), "*"))
    return spark.sql(SCORE_SQL.format(model=MODEL_NAME, version="latest", view=view))


def sql_score_stored_model(
    spark: SparkSession,
    location: str,
    version: str | int = "champion",
    model_name: str = STORED_MODEL,
    schema: str = DEFAULT_SCHEMA,
    view: str = "revcast_scored_features",
) -> DataFrame:
    """Every feature row scored in SQL with a stored daily model, named by alias or version number.

    Nothing is fitted or stored.  An alias or version that is not stored raises
    an error when the result is computed.
    """
    forecast_features(spark, location).createOrReplaceTempView(view)
    aliases = read_source(spark, location, "model_aliases")
    scoring.register_predict_function(registry.stored_lines(spark.table(f"{schema}.{model_name}"), aliases, model_name))
    return spark.sql(SCORE_SQL.format(model=model_name, version=version, view=view))


def sql_score_zero_shot(spark: SparkSession, location: str) -> DataFrame:
    """Each feature row predicted from earlier rows of its device without fitting, via SQL."""
    return spark.sql(scoring.ZERO_SHOT_SQL, features=forecast_features(spark, location))
