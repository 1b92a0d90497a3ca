"""Vetted impressions: what is kept and set aside, and sessions across days."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revcast.operators import homes
from revcast.operators import impressions as imp
from revcast.plans import impressions as jobs
from revcast.sources import read_source


def at(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_every_impression_is_kept_or_set_aside(spark, data_dir):
    location = f"{data_dir}/odd"
    clean = jobs.clean_impressions(spark, location, schema="clean_test")
    aside = spark.table("clean_test.impressions_set_aside")
    ids = read_source(spark, location, "ad_log").select("ad_impression_id").distinct()
    assert clean.select("ad_impression_id").union(aside.select("ad_impression_id")).distinct().count() == ids.count()
    assert aside.count() == aside.distinct().count() > 0
    assert imp.first_deliveries(clean).exceptAll(clean).isEmpty()


def test_sessions_carry_over_days_and_later_ones_do_not_count(spark):
    # Made-up viewers: v has sessions on 1 and 9 May, w has none.
    served = spark.createDataFrame(
        [("a", "v", at(2024, 4, 30), 1.0), ("b", "v", at(2024, 5, 1, 12), 1.0), ("c", "v", at(2024, 5, 8), 1.0),
         ("d", "v", at(2024, 5, 9, 8), 1.0), ("e", "w", at(2024, 5, 9), 1.0), ("f", None, at(2024, 5, 9), 1.0)],
        "ad_impression_id string, user_id string, timestamp timestamp, net_value double",
    )
    sessions = spark.createDataFrame(
        [("s1", "v", at(2024, 5, 1, 12), at(2024, 5, 1, 13), "tablet"), ("s2", "v", at(2024, 5, 9, 8), None, None),
         ("s0", "v", at(2024, 5, 1, 12), at(2024, 5, 1, 12), "mobile"), ("s3", None, at(2024, 5, 1), None, "mobile")],
        "session_id string, user_id string, start_time timestamp, end_time timestamp, device_type string",
    )
    got = {r.ad_impression_id: (r.session_id, r.during_session) for r in imp.attribute_to_sessions(served, sessions).collect()}
    assert got == {
        "a": (None, None), "b": ("s1", True), "c": ("s1", False), "d": ("s2", None), "e": (None, None), "f": (None, None),
    }


def test_viewers_without_sessions_are_spread_within_a_day(spark):
    served = spark.range(2000).selectExpr("CAST(id AS string) AS ad_impression_id", "'logged-out' AS user_id", "TIMESTAMP '2024-05-09 08:00:00' AS timestamp", "1.0D AS net_value")
    sessions = spark.createDataFrame([("s", "v", at(2024, 5, 1), None, "tablet")], "session_id string, user_id string, start_time timestamp, end_time timestamp, device_type string")
    found = imp.attribute_to_sessions(served, sessions)
    assert found.where("session_id IS NULL").count() == 2000
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan and (len(sizes) > 1 or "AQEShuffleRead coalesced" in plan)


def test_homes_of_a_long_chain_and_a_star(spark):
    chain = [(f"u{i}", f"h{(i + d) * 7919 % 1009:04}") for i in range(200) for d in (0, 1)]
    star = [(f"s{i}", h) for i in range(30) for h in ("z-middle", f"y{i:02}")]
    rows = spark.createDataFrame([*chain, *star, ("alone", "x"), ("alone", "x")], "user_id string, household_id string")
    found = {r.user_id: tuple(r)[1:] for r in homes.link_households(rows).collect()}
    least = min(h for _, h in chain)
    assert found == {u: (least, 200, 201) for u, _ in chain} | {u: ("y00", 30, 31) for u, _ in star} | {"alone": ("x", 1, 1)}
    assert homes.link_households(rows.limit(0)).count() == 0
