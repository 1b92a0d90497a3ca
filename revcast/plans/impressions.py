"""Jobs over vetted impressions: cleaning, session attribution and revenue per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.operators import homes
from revcast.operators import impressions as imp
from revcast.session import DEFAULT_SCHEMA
from revcast.sources import read_source, write_table


def vetted_impressions(spark: SparkSession, location: str) -> DataFrame:
    """Each impression once, at its first delivery inside the served span; nothing is written."""
    served, _ = imp.split_by_clock(read_source(spark, location, "ad_log"))
    return imp.first_deliveries(served)


def clean_impressions(spark: SparkSession, location: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Each impression once, at its first delivery inside the served span.

    Rows with a wrong or missing clock are written, without repeats, to
    ``<schema>.impressions_set_aside``.
    """
    served, set_aside = imp.split_by_clock(read_source(spark, location, "ad_log"))
    write_table(set_aside.distinct(), f"{schema}.impressions_set_aside")
    return imp.first_deliveries(served)


def attribute_impressions(spark: SparkSession, location: str) -> DataFrame:
    """Each clean impression with the viewer's latest session begun by then, so its revenue counts once."""
    return imp.attribute_to_sessions(vetted_impressions(spark, location), read_source(spark, location, "qoe_df"))


def revenue_by_plan(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue and reach of clean impressions per subscription plan held when the ad was served."""
    return imp.revenue_by_plan(vetted_impressions(spark, location), read_source(spark, location, "ir_df"))


def link_households(spark: SparkSession, location: str) -> DataFrame:
    """Every viewer's home, so that a home with several household ids is counted once."""
    return homes.link_households(read_source(spark, location, "ir_df"))


def ad_frequency(spark: SparkSession, location: str) -> DataFrame:
    """How many homes saw each ad once, twice, three times and so on, for setting frequency caps."""
    return homes.ad_frequency(vetted_impressions(spark, location), link_households(spark, location))
