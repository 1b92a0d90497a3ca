"""Revenue of a feature row from its impressions: a least-squares line per device.

A device that was not seen in training takes the line over all devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(rows: DataFrame) -> DataFrame:
    """``overall, device_type, intercept, slope``: a row per device, and one over all of them.

    Too few different impression counts give a flat line at the mean revenue.
    """
    x, y = F.col("impressions").cast("double"), F.col("revenue")
    slope = F.coalesce(F.regr_slope(y, x), F.lit(0.0))
    return (
        rows.rollup("device_type")
        .agg((F.grouping_id() == 1).alias("overall"), (F.avg(y) - slope * F.avg(x)).alias("intercept"), slope.alias("slope"))
        .select("overall", "device_type", "intercept", "slope")
    )


def predict(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``, which no row's revenue affects."""
    of_device = lines.where(~F.col("overall")).select(F.col("device_type").alias("_device"), F.struct("intercept", "slope").alias("_own"))
    of_all = lines.where("overall").select("overall", F.struct("intercept", "slope").alias("_all"))
    found = (
        rows.join(of_device, F.col("device_type").eqNullSafe(F.col("_device")), "left")
        .withColumn("overall", F.lit(True))
        .join(F.broadcast(of_all), "overall", "left")  # one row
    )
    line = F.coalesce("_own", "_all")
    return found.select(*rows.columns, (line["intercept"] + line["slope"] * F.col("impressions")).alias("prediction"))
