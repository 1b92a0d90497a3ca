"""A viewer's revenue in the quarter after a date, from what was seen of them before it."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions.dates import utc_date

#: Months before the date that count, and those of them that count as recent.
HISTORY, RECENT = 9, 3
#: Months of revenue to predict.
TARGET = 3
FEATURES = ["impressions", "past_revenue", "recent_revenue", "sessions", "watch_hours"]
INTERCEPT = "intercept"


def _months_around(day: str, first: int, last: int):
    """Whether a row's ``date`` is from ``first`` months after ``day`` to before ``last`` months after it."""
    start = F.to_date(F.lit(day))
    return (F.col("date") >= F.add_months(start, first)) & (F.col("date") < F.add_months(start, last))


def viewer_histories(viewers: DataFrame, impressions: DataFrame, sessions: DataFrame, days: list[str]) -> DataFrame:
    """``user_id, day``, the ``FEATURES`` from before that day, and ``revenue`` of the quarter from it on.

    There is a row for every distinct viewer and day; what a viewer lacks is 0.
    Impressions and sessions are read once for all days and summed before they
    are shuffled, so a viewer with very many of them is no burden.
    """
    value = F.coalesce("net_value", F.lit(0.0))
    hours = F.greatest(F.coalesce("total_watch_time", F.lit(0.0)), F.lit(0.0)) / 3600

    def total(what, day: str, first: int, last: int):
        return F.sum(F.when(_months_around(day, first, last), what).otherwise(0.0))

    served = impressions.withColumn("date", utc_date("timestamp")).groupBy("user_id").agg(
        *(
            F.struct(
                total(F.lit(1.0), day, -HISTORY, 0).alias("impressions"),
                total(value, day, -HISTORY, 0).alias("past_revenue"),
                total(value, day, -RECENT, 0).alias("recent_revenue"),
                total(value, day, 0, TARGET).alias("revenue"),
            ).alias(f"served_{i}")
            for i, day in enumerate(days)
        )
    )
    watched = sessions.withColumn("date", utc_date("start_time")).groupBy("user_id").agg(
        *(
            F.struct(total(F.lit(1.0), day, -HISTORY, 0).alias("sessions"), total(hours, day, -HISTORY, 0).alias("watch_hours")).alias(f"watched_{i}")
            for i, day in enumerate(days)
        )
    )
    known = viewers.select("user_id").distinct().join(served, "user_id", "left").join(watched, "user_id", "left")
    rows = (F.struct(F.lit(day).alias("day"), F.col(f"served_{i}").alias("served"), F.col(f"watched_{i}").alias("watched")) for i, day in enumerate(days))
    of_day = known.select("user_id", F.inline(F.array(*rows))).select("user_id", "day", "served.*", "watched.*")
    return of_day.fillna(0.0, [*FEATURES, "revenue"])


def fit_weights(histories: DataFrame) -> DataFrame:
    """``feature, weight``: a linear model of ``revenue``; all weights are 0 if there are no rows."""
    weights = dict.fromkeys([*FEATURES, INTERCEPT], 0.0)
    if not histories.isEmpty():
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories)
        # A slight penalty settles features that always agree, as in very small tables.
        model = LinearRegression(labelCol="revenue", regParam=0.01, solver="normal").fit(rows)
        weights = dict(zip(weights, [*map(float, model.coefficients), float(model.intercept)]))
    return histories.sparkSession.createDataFrame(list(weights.items()), "feature string, weight double")


def predict_revenue(histories: DataFrame, weights: DataFrame) -> DataFrame:
    """``histories`` with ``prediction``, never below 0, by weights as ``fit_weights`` gives them."""
    weight = {r.feature: r.weight for r in weights.collect()}  # a row per feature
    line = sum((F.col(name) * weight[name] for name in FEATURES), F.lit(weight[INTERCEPT]))
    return histories.withColumn("prediction", F.greatest(line, F.lit(0.0)))
