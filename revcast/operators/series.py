"""Regular revenue series built from the feature table, and their shapes.

A series is a long DataFrame ``(keys..., date, value)`` with one row per
period.  Many series are processed at once: every operator here works per
key with grouping or windows partitioned by the key columns, so the work
spreads over as many tasks as there are series.  A single series is small
(one row per day or month), so per-series windows and collected arrays stay
bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import as_date

SEASON_LENGTH = {"month": 12, "day": 7}
# The revenue window the series cover: start inclusive, end exclusive.
SERIES_START, SERIES_END = "2023-01-01", "2025-01-01"


def _check_freq(freq: str) -> None:
    if freq not in SEASON_LENGTH:
        raise ValueError(f"freq must be 'month' or 'day', not {freq!r}")


def period_of(d: Column, freq: str) -> Column:
    """The period a date falls in: its month end for ``month``, itself for ``day``."""
    _check_freq(freq)
    return F.last_day(d) if freq == "month" else d


def step_date(last: Column, step: Column, freq: str) -> Column:
    """Date of forecast step ``step`` after ``last``: month end ``step`` months on, or ``step`` days on."""
    _check_freq(freq)
    if freq == "month":
        return F.last_day(F.add_months(last, step))
    return F.date_add(last, step)


def fill_gaps(series: DataFrame, keys: list[str], freq: str) -> DataFrame:
    """Every period from each key's first to its last, with value 0 where none is present.

    Each row expands to itself plus the empty periods before the next row of
    its series (found with ``lead``), so the series is read in one pass.
    Input has at most one row per key and period.
    """
    _check_freq(freq)
    nxt = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    if freq == "month":
        start = F.trunc("date", "MM")
        stop = F.coalesce(F.add_months(F.trunc("next", "MM"), -1), start)
        periods = F.transform(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))
    else:
        stop = F.coalesce(F.date_sub("next", 1), F.col("date"))
        periods = F.sequence(F.col("date"), stop, F.expr("INTERVAL 1 DAY"))
    expanded = series.withColumn("next", nxt).select(*keys, "date", "value", F.explode(periods).alias("period"))
    return expanded.select(
        *keys,
        F.col("period").alias("date"),
        F.when(F.col("period") == F.col("date"), F.col("value")).otherwise(F.lit(0.0)).alias("value"),
    )


def revenue_series(
    features: DataFrame,
    keys: list[str] | tuple[str, ...] = ("device_type",),
    freq: str = "month",
    start: str | None = SERIES_START,
    end: str | None = SERIES_END,
) -> DataFrame:
    """Regular revenue series per key and period inside ``[start, end)``; None leaves a side open.

    Feature rows outside the window (including wrong clocks and NULL dates)
    are ignored; NULL revenue counts as 0; periods without rows get 0.  An
    empty ``keys`` gives one total series without key columns.
    """
    keys = list(keys)
    d = as_date("date")
    inside = features.where(d.isNotNull())
    if start is not None:
        inside = inside.where(d >= F.to_date(F.lit(start)))
    if end is not None:
        inside = inside.where(d < F.to_date(F.lit(end)))
    summed = inside.groupBy(*keys, period_of(d, freq).alias("date")).agg(
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("value")
    )
    return fill_gaps(summed, keys, freq)


def series_bounds(series: DataFrame, keys: list[str]) -> DataFrame:
    """Each series' first and last date and number of periods."""
    return series.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n")
    )


def future_dates(bounds: DataFrame, keys: list[str], horizon: int = 12, freq: str = "month") -> DataFrame:
    """One row per series and step 1..horizon with the step's date."""
    steps = bounds.select(*keys, "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, "step", step_date(F.col("last_date"), F.col("step"), freq).alias("date"))


def with_index(series: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``t`` (1 at the first date, +1 per row in date order) and the length ``n_periods``."""
    ordered = Window.partitionBy(*keys).orderBy("date")
    whole = Window.partitionBy(*keys)
    return series.withColumn("t", F.row_number().over(ordered)).withColumn(
        "n_periods", F.count(F.lit(1)).over(whole)
    )


def series_context(series: DataFrame, keys: list[str], max_len: int | None = None) -> DataFrame:
    """Each series' values as one array in ascending date order.

    With ``max_len`` only the last ``max_len`` values are kept.  The array
    has one element per period, so its size is bounded by the series length.
    """
    points = F.sort_array(F.collect_list(F.struct("date", "value")))
    packed = series.groupBy(*keys).agg(points.alias("p"))
    if max_len is not None:
        start = F.greatest(F.size("p") - F.lit(max_len) + 1, F.lit(1))
        packed = packed.withColumn("p", F.slice("p", start, F.lit(max_len)))
    return packed.select(
        *keys,
        F.col("p")[0]["date"].alias("first_date"),
        F.element_at("p", -1)["date"].alias("last_date"),
        F.transform("p", lambda x: x["value"]).alias("context"),
    )


def series_tail(series: DataFrame, keys: list[str], n: int = 12) -> DataFrame:
    """The last ``n`` periods of each series; ``pos`` 1 is the latest."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("date"))
    return (
        series.withColumn("pos", F.row_number().over(latest_first))
        .where(F.col("pos") <= n)
        .select(*keys, "date", "value", "pos")
    )
