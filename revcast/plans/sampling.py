"""Key sampling and alignment jobs over the identity, impression and session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.operators import sampling
from revcast.session import DEFAULT_SCHEMA
from revcast.sources import read_source, read_sources, write_table


def sample_keys(spark: SparkSession, location: str, n: int = 200, seed: int = 42) -> DataFrame:
    """``n`` distinct identity user ids drawn without replacement, repeatably by seed."""
    return sampling.sample_keys(read_source(spark, location, "ir_df"), "user_id", n, seed)


def align_user_keys(spark: SparkSession, location: str, seed: int = 42, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Impressions whose first rows carry sampled identity keys; sessions written likewise.

    The changed sessions are written to ``<schema>.qoe_df_aligned`` and the
    changed impressions to ``<schema>.ad_log_aligned``, which is returned.
    """
    s = read_sources(spark, location)
    ad, qoe = sampling.align_user_keys(s["ad_log"], s["qoe_df"], s["ir_df"], seed)
    write_table(qoe, f"{schema}.qoe_df_aligned")
    write_table(ad, f"{schema}.ad_log_aligned")
    return spark.table(f"{schema}.ad_log_aligned")
