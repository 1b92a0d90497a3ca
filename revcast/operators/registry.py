"""Model versions stored as tables, and aliases resolved from a log of moves.

A model table holds one row per (version, series) with the fitted numbers
of ``revcast.operators.forecast.fit``; it is partitioned by ``version`` so a
version can be rewritten without touching the others.  Aliases such as
``champion`` live in an append-only log ``(alias, model_name, version,
set_at)``: an alias points at the version of its latest move, and a move
with NULL version removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.forecast import DEFAULT_LEVELS, forecast_from_fitted

MODEL_TABLE_COLUMNS = ["version", "model", "freq", "last_date", "n", "sigma", "params"]


def as_model_rows(fitted: DataFrame, keys: list[str], version: int) -> DataFrame:
    """A fitted table labelled with its version, in stored column order."""
    return fitted.select(
        F.lit(version).cast("bigint").alias("version"),
        "model",
        *keys,
        "freq",
        "last_date",
        "n",
        "sigma",
        "params",
    )


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """The version each (model_name, alias) currently points to.

    The latest move wins; among moves at the same time the largest version
    wins, NULL lowest.  An alias whose latest move has NULL version is
    removed.  The log holds one row per move, so it stays small.
    """
    latest = Window.partitionBy("model_name", "alias").orderBy(
        F.desc("set_at"), F.desc_nulls_last("version")
    )
    return (
        aliases.withColumn("_rank", F.row_number().over(latest))
        .where((F.col("_rank") == 1) & F.col("version").isNotNull())
        .select("model_name", "alias", "version", "set_at")
    )


def forecast_alias(
    models: DataFrame,
    aliases: DataFrame,
    keys: list[str],
    model_name: str,
    alias: str = "champion",
    horizon: int = 12,
    levels: tuple[float, ...] = DEFAULT_LEVELS,
) -> DataFrame:
    """Forecast every stored series with the version ``alias`` points to.

    Only the model table's rows of that version are used.  No rows when the
    alias is absent or its version is not stored.  The resolved alias is a
    single row, so the join to the model table is a broadcast.
    """
    target = resolve_aliases(aliases).where(
        (F.col("model_name") == model_name) & (F.col("alias") == alias)
    ).select("version")
    chosen = models.join(F.broadcast(target), "version", "left_semi")
    return forecast_from_fitted(chosen, keys, horizon, levels)


def stored_lines(models: DataFrame, aliases: DataFrame, model_name: str) -> DataFrame:
    """``model_name, version, device_type, first_date, a, b`` of every stored daily line.

    ``version`` is text: each version appears under its number and under every
    alias that points to it.  Models without a line (seasonal ones) have NULLs.
    """
    code, p, n = F.col("params")[0], F.col("params"), F.col("n")
    slope = F.when(code == 0, F.lit(0.0)).when(code.isin(2, 3), p[2])
    start = F.when(code == 2, p[1] - p[2] * n).when(code.isin(0, 3), p[1])
    lines = models.where(F.col("freq") == "day").select(
        F.lit(model_name).alias("model_name"),
        "version",
        "device_type",
        F.date_sub("last_date", (n - 1).cast("int")).alias("first_date"),
        start.alias("a"),
        slope.alias("b"),
    )
    named = resolve_aliases(aliases.where(F.col("model_name") == model_name)).select("version", "alias")
    by_alias = lines.join(F.broadcast(named), "version").withColumn("version", F.col("alias")).drop("alias")
    return lines.withColumn("version", F.col("version").cast("string")).unionByName(by_alias)


METRICS = {"MAE": "mae", "MSE": "mse", "RMSE": "rmse", "MAPE": "mape"}


def metrics_rows(
    metrics: DataFrame, keys: list[str], run_id: str, model: str, names: dict[str, str] = METRICS
) -> DataFrame:
    """Per-series metrics as long rows ``run_id, model, keys..., metric, value``.

    ``names`` maps the logged names to columns of ``metrics``.
    """
    long = metrics.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                    for name, col in names.items()
                ]
            )
        ).alias("m"),
    )
    return long.select(
        F.lit(run_id).alias("run_id"), F.lit(model).alias("model"), *keys, "m.metric", "m.value"
    )
