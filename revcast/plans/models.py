"""Model registry jobs: fit and store versions, move aliases, log metrics, train.

Tables (in schema ``revcast`` unless told otherwise):

- ``<model_name>``: fitted parameters per version and series, partitioned by version;
- ``alias_moves``: alias moves made here, a partition for each, added to those of the source log;
- ``forecast_metrics``: backtest metrics per run and series, partitioned by run id;
- ``feature_model``: lines from impressions to revenue, partitioned by version.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import evaluate, forecast, registry, revenue_lines
from revcast.operators import series as ser
from revcast.plans.features import device_revenue, forecast_features
from revcast.plans.tables import refresh_feature_tables
from revcast.session import DEFAULT_SCHEMA, materialize
from revcast.sources import SOURCE_SCHEMAS, claim_version, has_source, read_source
from revcast.sources.tables import table_exists, write_partition

KEYS = ["device_type"]
MODEL_NAME = "revenue_forecast"


def _series(
    spark: SparkSession,
    location: str,
    keys: list[str] = KEYS,
    start: str | None = ser.SERIES_START,
    end: str | None = ser.SERIES_END,
) -> DataFrame:
    return materialize(ser.revenue_series(device_revenue(spark, location, start, end), keys, "month", start, end))


def store_model_version(
    spark: SparkSession,
    series: DataFrame,
    keys: list[str],
    version: int,
    model: str = "trend",
    table: str = f"{DEFAULT_SCHEMA}.{MODEL_NAME}",
    freq: str = "month",
) -> DataFrame:
    """Fit ``model`` to every series and write it as ``version``, replacing only that version."""
    fitted = forecast.fit(series, keys, model, freq)
    rows = registry.as_model_rows(fitted, keys, version)
    if not keys:
        rows = rows.withColumn("device_type", F.lit(None).cast("string"))
    ordered = rows.select("model", "device_type", "freq", "last_date", "n", "sigma", "params", "version")
    write_partition(ordered, table, "version", version)
    return spark.table(table).where(F.col("version") == version).select(
        "version", "model", "device_type", "freq", "last_date", "n", "sigma", "params"
    )


def fit_model_table(
    spark: SparkSession, location: str, version: int = 1, model: str = "trend", schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Fit a model to every monthly device series and store it under ``version``."""
    return store_model_version(spark, _series(spark, location), KEYS, version, model, f"{schema}.{MODEL_NAME}")


def resolve_model_alias(spark: SparkSession, location: str) -> DataFrame:
    """The version each alias of each model currently points to."""
    return registry.resolve_aliases(read_source(spark, location, "model_aliases"))


def forecast_champion(
    spark: SparkSession,
    location: str,
    model_name: str = MODEL_NAME,
    alias: str = "champion",
    schema: str = DEFAULT_SCHEMA,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Forecast every stored series with the version the alias points to.

    ``aliases`` is the log of alias moves, by default the one in ``location``;
    ``alias_log`` adds the moves that training made.  Nothing is fitted: there
    are no rows if the alias is absent or its version is not stored.
    """
    log = read_source(spark, location, "model_aliases") if aliases is None else aliases
    table = f"{schema}.{model_name}"
    if not table_exists(spark, table):
        return forecast.forecast_quantiles(_series(spark, location).limit(0), KEYS)
    return registry.forecast_alias(spark.table(table), log, KEYS, model_name, alias)


def metrics_log(
    spark: SparkSession, location: str, run_id: str = "manual", model: str = "trend", schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Backtest MAE, MSE, RMSE and MAPE of every series, recorded under ``run_id``.

    Rewriting a run id replaces that run's rows and no other run's.
    """
    pairs = evaluate.backtest(_series(spark, location), KEYS, model)
    rows = registry.metrics_rows(evaluate.error_metrics(pairs, KEYS), KEYS, run_id, model)
    table = f"{schema}.forecast_metrics"
    write_partition(rows.select("model", "device_type", "metric", "value", "run_id"), table, "run_id", run_id)
    return spark.table(table).where(F.col("run_id") == run_id).select(
        "run_id", "model", "device_type", "metric", "value"
    )


def train_feature_model(
    spark: SparkSession,
    location: str,
    test_from: str = "2024-10-01",
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Learn revenue from the impressions of each device's days, and test it on the latest months.

    Feature rows before ``test_from`` train the model.  Side outputs: the model as
    a new version of ``<schema>.feature_model``, and the errors of all test rows in
    ``<schema>.forecast_metrics`` under a new run id.  Returns the test rows'
    ``date, device_type, revenue, prediction``.
    """
    known = (F.col("date") >= ser.SERIES_START) & (F.col("date") < ser.SERIES_END) & F.col("revenue").isNotNull()
    rows = materialize(forecast_features(spark, location).where(known))
    stored = store_as_new_version(spark, revenue_lines.fit(rows.where(F.col("date") < test_from)), f"{schema}.feature_model")
    tested = revenue_lines.predict(rows.where(F.col("date") >= test_from), stored)
    tested = materialize(tested.select("date", "device_type", "revenue", "prediction"))
    log_test_errors(spark, tested.withColumnsRenamed({"revenue": "actual", "prediction": "predicted"}), "feature_model", schema)
    return tested


def store_as_new_version(spark: SparkSession, model: DataFrame, table: str) -> DataFrame:
    """Add the rows of ``model`` to ``table`` under a version number of their own, and read them back."""
    latest = spark.table(table).agg(F.max("version")).collect()[0][0] if table_exists(spark, table) else 0
    version = claim_version(spark, table, int(latest or 0) + 1)
    write_partition(model.withColumn("version", F.lit(version).cast("bigint")), table, "version", version)
    return spark.table(table).where(F.col("version") == version)


def log_test_errors(spark: SparkSession, pairs: DataFrame, model: str, schema: str = DEFAULT_SCHEMA) -> None:
    """Record the errors of all ``pairs`` of ``actual`` and ``predicted`` under a new run id."""
    run_id = _new_run_id()
    errors = evaluate.error_metrics(pairs, [])
    logged = registry.metrics_rows(errors, [], run_id, model, registry.METRICS | {"sMAPE": "smape"})
    logged = logged.withColumn("device_type", F.lit(None).cast("string"))
    write_partition(
        logged.select("model", "device_type", "metric", "value", "run_id"), f"{schema}.forecast_metrics", "run_id", run_id
    )


def _new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def alias_log(spark: SparkSession, location: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """All alias moves: those of the source log, if ``location`` has one, and those made by training."""
    moves = spark.createDataFrame([], SOURCE_SCHEMAS["model_aliases"])
    if has_source(spark, location, "model_aliases"):
        moves = read_source(spark, location, "model_aliases")
    made = f"{schema}.alias_moves"
    if table_exists(spark, made):
        spark.sql(f"ALTER TABLE {made} RECOVER PARTITIONS")  # moves of other sessions
        moves = moves.unionByName(spark.table(made).drop("move"))
    return moves


def move_alias(spark: SparkSession, model_name: str, alias: str, version: int | None, schema: str = DEFAULT_SCHEMA) -> None:
    """Point ``alias`` at ``version`` from now on; None removes it.  Earlier moves stay, also those made meanwhile."""
    move = spark.createDataFrame([(alias, model_name, version)], "alias string, model_name string, version bigint")
    move_id = _new_run_id()
    timed = move.select("*", F.current_timestamp().alias("set_at"), F.lit(move_id).alias("move"))
    write_partition(timed, f"{schema}.alias_moves", "move", move_id)


def store_new_version(spark: SparkSession, total: DataFrame, model: str, aliases: DataFrame, schema: str = DEFAULT_SCHEMA) -> int:
    """Fit ``model`` to one series and store it under a number above all versions stored or named by an alias."""
    table = f"{schema}.{MODEL_NAME}"
    known = aliases.where(F.col("model_name") == MODEL_NAME).select("version")
    if table_exists(spark, table):
        known = known.unionByName(spark.table(table).select("version"))
    version = claim_version(spark, table, int(known.agg(F.max("version")).collect()[0][0] or 0) + 1)
    store_model_version(spark, total, [], version, model, table)
    return version


def train_on_series(spark: SparkSession, total: DataFrame, aliases: DataFrame, model: str = "trend", schema: str = DEFAULT_SCHEMA) -> int:
    """Backtest ``model`` on one monthly series, store it as a new version and make that the champion.

    The held-out errors go to ``<schema>.forecast_metrics`` under a new run id.
    Returns the version.
    """
    run_id = _new_run_id()
    pairs = evaluate.backtest(total, [], model)
    rows = registry.metrics_rows(evaluate.error_metrics(pairs, []), [], run_id, model).withColumn(
        "device_type", F.lit(None).cast("string")
    )
    write_partition(
        rows.select("model", "device_type", "metric", "value", "run_id"), f"{schema}.forecast_metrics", "run_id", run_id
    )
    version = store_new_version(spark, total, model, aliases, schema)
    move_alias(spark, MODEL_NAME, "champion", version, schema)
    return version


def train_revenue_forecast(
    spark: SparkSession,
    location: str,
    model: str = "trend",
    schema: str = DEFAULT_SCHEMA,
    start: str | None = ser.SERIES_START,
    end: str | None = ser.SERIES_END,
) -> DataFrame:
    """Forecast total monthly revenue 12 months ahead and register the model (see ``train_on_series``).

    Only revenue of dates in ``[start, end)`` counts.  Returns the median path
    ``date, revenue_predictions``.
    """
    total = _series(spark, location, [], start, end)
    train_on_series(spark, total, alias_log(spark, location, schema), model, schema)
    return forecast.forecast_median(forecast.forecast_quantiles(total, [], model), [])


def run_project(
    spark: SparkSession, schema: str, start: str | None = "2023-04-01", end: str | None = "2024-12-01", model: str = "trend"
) -> DataFrame:
    """The whole run over the tables ``ad_log``, ``ir_df`` and ``qoe_df`` of a catalog schema.

    Refreshes the feature tables in the same schema, trains on their revenue of
    dates in ``[start, end)``, and forecasts 12 months with the stored model that the
    champion alias then points to.  Returns ``date, revenue_predictions``.
    """
    features = refresh_feature_tables(spark, schema, schema)
    total = materialize(ser.revenue_series(features, [], "month", start, end))
    train_on_series(spark, total, alias_log(spark, schema, schema), model, schema)
    stored = spark.table(f"{schema}.{MODEL_NAME}")
    return forecast.forecast_median(registry.forecast_alias(stored, alias_log(spark, schema, schema), [], MODEL_NAME), [])


def promote_challenger(spark: SparkSession, location: str, schema: str = DEFAULT_SCHEMA, horizon: int = 6) -> DataFrame:
    """Test all models on the latest months of total revenue and make the best one champion if it beats the present one.

    Every model is fitted without the last ``horizon`` months and judged by its sMAPE
    there.  A new champion is fitted to the whole series, stored as a new version,
    and the alias moves to it; if the champion stays, or the series is too short to
    tell, nothing is stored or moved.  Returns ``model, smape, was_champion, is_champion``.
    """
    total = _series(spark, location, [])
    aliases = materialize(alias_log(spark, location, schema))
    table = f"{schema}.{MODEL_NAME}"
    old = None
    if table_exists(spark, table):
        holder = registry.resolve_aliases(aliases).where((F.col("model_name") == MODEL_NAME) & (F.col("alias") == "champion"))
        old = next((r.model for r in spark.table(table).join(F.broadcast(holder), "version").select("model").limit(1).collect()), None)

    errors = evaluate.error_metrics(evaluate.backtest_models(total, [], forecast.MODELS, horizon), ["model"])
    smape = dict.fromkeys(sorted(forecast.MODELS)) | {r.model: r.smape for r in errors.collect()}  # a row a model
    tested = {m: round(value, 9) for m, value in smape.items() if value is not None}
    new = old
    if tested:
        best = min(tested, key=lambda m: (tested[m], m))
        if old is None or tested.get(old, float("inf")) > tested[best]:
            new = best
            move_alias(spark, MODEL_NAME, "champion", store_new_version(spark, total, new, aliases, schema), schema)
    rows = [(m, value, m == old, m == new) for m, value in smape.items()]
    return spark.createDataFrame(rows, "model string, smape double, was_champion boolean, is_champion boolean")
