"""Homes: viewers linked through the household ids they registered under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.operators.sizes import broadcast_if_small
from revcast.session import materialize


def group_linked(links: DataFrame) -> DataFrame:
    """``node, group`` for every value in ``links(a, b)``; ``group`` is the smallest value that links reach.

    In each round every node points to its smallest neighbour.  Pointers are followed
    to their ends, which halves their length each time, and the groups found so far
    become the nodes of the next round, until no link is left between two groups.
    """
    groups, left = None, materialize(links.where("a != b").distinct())
    while groups is None or not left.isEmpty():
        both = left.select("a", "b").union(left.select("b", "a"))
        found = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("group")))
        while True:
            ends = found.select(F.col("node").alias("group"), F.col("group").alias("end"))
            followed = materialize(found.join(ends, "group").select("node", F.col("end").alias("group"), (F.col("end") != F.col("group")).alias("moved")))
            found = followed.select("node", "group")
            if followed.where("moved").isEmpty():
                break
        step = found.select(F.col("node").alias("group"), F.col("group").alias("next"))
        if groups is None:
            groups = found
        else:
            groups = materialize(groups.join(step, "group", "left").select("node", F.coalesce("next", "group").alias("group")))
        of_a, of_b = (found.select(F.col("node").alias(c), F.col("group").alias(f"group_{c}")) for c in "ab")
        left = materialize(left.join(of_a, "a").join(of_b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).where("a != b").distinct())
    return groups


def link_households(identities: DataFrame) -> DataFrame:
    """``user_id, home_id, viewers, households`` for every viewer.

    A viewer with several household ids joins those households into one home, named
    after its smallest household id.  Only such viewers make links, so the link table
    is far smaller than the identities.
    """
    held = materialize(identities.select("user_id", "household_id").distinct())
    viewers = held.groupBy("user_id").agg(F.min("household_id").alias("first"))
    links = held.join(viewers, "user_id").select(F.col("household_id").alias("a"), F.col("first").alias("b"))
    homes = group_linked(links)

    def named(rows: DataFrame, household: str) -> DataFrame:
        return rows.join(homes, F.col(household) == F.col("node"), "left").withColumn("home_id", F.coalesce("group", household)).drop("node", "group")

    households = named(held.select("household_id").distinct(), "household_id").groupBy("home_id").agg(F.count("*").alias("households"))
    placed = materialize(named(viewers, "first").select("user_id", "home_id"))
    counts = placed.groupBy("home_id").agg(F.count("*").alias("viewers")).join(households, "home_id")
    return placed.join(counts, "home_id").select("user_id", "home_id", "viewers", "households")


def ad_frequency(impressions: DataFrame, homes: DataFrame) -> DataFrame:
    """``ad_id, exposures, homes, impressions, revenue``: how many homes saw an ad exactly that often.

    Impressions of viewers without a home form one row per ad, with NULL exposures
    and 0 homes.  Impressions are counted per ad and viewer before they meet the homes.
    """
    seen = impressions.groupBy("ad_id", "user_id").agg(F.count("*").alias("n"), F.sum("net_value").alias("revenue"))
    of_home = seen.join(broadcast_if_small(homes.select("user_id", "home_id")), "user_id", "left")
    per_home = of_home.groupBy("ad_id", "home_id").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    exposures = F.when(F.col("home_id").isNotNull(), F.col("n")).alias("exposures")
    return per_home.groupBy("ad_id", exposures).agg(
        F.count("home_id").alias("homes"), F.sum("n").alias("impressions"), F.sum("revenue").alias("revenue")
    )
