"""Scoring feature rows with fitted models, from DataFrames or from SQL.

* ``trend_lines`` fits a least-squares line ``a + b*t`` to each series, with
  ``t = 1`` on the series' first date and +1 per period.
* ``score_rows`` joins each row to its series' line (NULL device matches NULL)
  and evaluates it at the row's date; the join keeps every row and has no
  size limit on the model.
* ``score_with`` runs a caller's model object over whole rows.
* ``register_predict_function`` exposes lines to SQL as
  ``predict_revenue(model, version, date, device_type)``.  Spark turns the call
  into joins, so the number of series is not limited.
* ``ZERO_SHOT_SQL`` predicts each row of a device from that device's earlier
  rows, without any fitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from revcast.functions.dates import as_date

LINE_COLUMNS = ["first_date", "a", "b"]

# The mean of the last seven earlier days, or the last known value if they have
# none; ``features`` is the frame passed along with the statement.
ZERO_SHOT_SQL = """
SELECT date, device_type,
       CAST(IF(date IS NULL, NULL, coalesce(avg(revenue) OVER last_days, last_value(revenue) IGNORE NULLS OVER earlier))
            AS FLOAT) AS predicted_revenue
FROM {features}
WINDOW last_days AS (PARTITION BY device_type, date IS NULL ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY device_type, date IS NULL ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def trend_lines(series: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., first_date, a, b`` per series; a one-point series has ``b = 0``."""
    whole = Window.partitionBy(*keys)
    t = F.datediff("date", F.min("date").over(whole)) + 1
    indexed = series.withColumn("t", t.cast("double")).withColumn("first_date", F.min("date").over(whole))
    b = F.coalesce(F.regr_slope("value", "t"), F.lit(0.0))
    return indexed.groupBy(*keys).agg(
        F.min("first_date").alias("first_date"), b.alias("b"), F.avg("value").alias("ybar"), F.avg("t").alias("tbar")
    ).select(*keys, "first_date", (F.col("ybar") - F.col("b") * F.col("tbar")).alias("a"), "b")


def line_value(first_date: Column, a: Column, b: Column, date: Column) -> Column:
    return a + b * (F.datediff(date, first_date) + 1).cast("double")


def score_rows(rows: DataFrame, lines: DataFrame, keys: list[str], name: str = "predictions") -> DataFrame:
    """Every row of ``rows`` once, unchanged, plus its series' line at its date.

    NULL when the date is NULL or the row's series has no line.
    """
    r, l = rows.alias("r"), lines.alias("l")
    cond = None
    for k in keys:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}"))
        cond = c if cond is None else cond & c
    joined = r.join(l, cond, "left")
    value = line_value(F.col("l.first_date"), F.col("l.a"), F.col("l.b"), as_date(F.col("r.date")))
    return joined.select(*[F.col(f"r.`{c}`") for c in rows.columns], value.alias(name))


class ImpressionRate:
    """A model that values every impression alike, with more or less at weekends."""

    def __init__(self, value: float = 20.0, weekend_factor: float = 1.2):
        self.value = value
        self.weekend_factor = weekend_factor

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        weekend = rows["dayofweek"].isin([1, 7])
        return self.value * rows["impressions"] * weekend.map({True: self.weekend_factor, False: 1.0})


def score_with(rows: DataFrame, model, name: str = "predictions") -> DataFrame:
    """Every row once, unchanged, plus what ``model`` returns for it.

    ``model`` is any picklable object with ``predict(rows)``: it gets a pandas
    frame with all columns of some rows and returns a number or None for each.  One
    that has ``load()`` is asked once per task for the object that predicts, so a
    model read from shared storage is read once for all rows of the task.
    """

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predictor = model.load() if hasattr(model, "load") else model
        for batch in batches:
            yield pd.Series(predictor.predict(batch), dtype="float64")

    return rows.withColumn(name, predict(F.struct(*[F.col(f"`{c}`") for c in rows.columns])))


def register_predict_function(lines: DataFrame, name: str = "predict_revenue") -> None:
    """Register ``name(model, version, date, device_type)`` for SQL, a row's predicted revenue.

    ``lines`` has ``model_name, version, device_type, first_date, a, b``, where
    ``version`` is a number or an alias as text.  A series that the version lacks
    and a NULL date give NULL; a version without any line raises an error that
    names it.
    """
    spark = lines.sparkSession
    lines.createOrReplaceTempView(f"{name}_lines")
    stored = f"FROM {name}_lines l WHERE l.model_name = wanted_model AND l.version = wanted_version"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_series(wanted_model STRING, wanted_version STRING)
        RETURNS BIGINT RETURN (SELECT count(*) {stored})"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_line(wanted_model STRING, wanted_version STRING, device STRING)
        RETURNS STRUCT<first_date DATE, a DOUBLE, b DOUBLE>
        RETURN (SELECT max(struct(l.first_date, l.a, l.b)) {stored} AND l.device_type <=> device)"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(model STRING, version STRING, day STRING, device STRING)
        RETURNS DOUBLE RETURN if(
            {name}_series(model, version) = 0,
            raise_error(concat('model ', model, ' has no stored version or alias ', version)),
            transform(array({name}_line(model, version, device)),
                      l -> l.a + l.b * (datediff(to_date(day, 'yyyy-MM-dd'), l.first_date) + 1))[0])"""
    )
