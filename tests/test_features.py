"""Feature table on hand-sized rows, and the fan-out decomposition against a brute-force join."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revcast.functions.dates import date_key
from revcast.operators import features as feat
from revcast.operators import joins
from revcast.sources.schemas import AD_LOG_SCHEMA, IDENTITY_SCHEMA, SESSION_SCHEMA
from tests.helpers import assert_same_rows, rows_of_spark


def ad_rows(spark, rows):
    full = [(i, u, "ad", v, ts, 10, "banner", 0.5) for i, u, v, ts in rows]
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def identity_rows(spark, users):
    return spark.createDataFrame([(u, "h", 30, "Male", "X", "free", None) for u in users], IDENTITY_SCHEMA)


def session_rows(spark, rows):
    t = datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(f"s{n}", u, t, t, 1000, 0, 60.0, d, "wifi") for n, (u, d) in enumerate(rows)], SESSION_SCHEMA
    )


@pytest.fixture
def small(spark):
    # Made-up impressions, identities and sessions sized to check by hand.
    ad = ad_rows(
        spark,
        [
            ("i1", "u1", 10.0, datetime(2024, 1, 7, 9)),
            ("i2", "u1", 5.0, datetime(2024, 1, 7, 10)),
            ("i3", "u2", 7.5, datetime(2024, 1, 7, 10)),
            ("i4", "u9", 2.25, datetime(2024, 3, 1)),
            ("i5", "u2", 1.0, datetime(2022, 1, 1, 12)),
            ("i6", "u2", 4.0, None),
        ],
    )
    ir = identity_rows(spark, ["u1", "u3"])
    qoe = session_rows(spark, [("u1", "mobile"), ("u1", "mobile"), ("u1", "tablet"), ("u2", "desktop"), ("u8", "smart_tv")])
    return ad, ir, qoe


def test_feature_table_hand_case(spark, small):
    got = rows_of_spark(feat.forecast_features(*small))
    want = [
        ("2022-01-01", "desktop", 1.0, 1, 2022, 1, 1, 7, 52, "Winter"),
        ("2024-01-07", "desktop", 7.5, 1, 2024, 1, 7, 1, 1, "Winter"),
        ("2024-01-07", "mobile", 30.0, 2, 2024, 1, 7, 1, 1, "Winter"),
        ("2024-01-07", "tablet", 15.0, 2, 2024, 1, 7, 1, 1, "Winter"),
        ("2024-03-01", None, 2.25, 1, 2024, 3, 1, 6, 9, "Spring"),
        (None, "desktop", 4.0, 1, None, None, None, None, None, None),
    ]
    assert_same_rows(got, want)


def test_join_calendar_route_equals_feature_table(spark, small):
    ad = small[0]
    daily = feat.device_day_totals(*small)
    routed = joins.join_calendar(daily, feat.time_features(ad)).select(*feat.FEATURE_COLUMNS)
    assert_same_rows(rows_of_spark(routed), rows_of_spark(feat.forecast_features(*small)))


def brute_force(ad, ir, qoe):
    joined = joins.join_sessions(joins.join_identity(ad, ir), qoe)
    return joined.groupBy(date_key("timestamp").alias("date"), "device_type").agg(
        F.sum("net_value").alias("revenue"), F.count_distinct("ad_impression_id").alias("impressions")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, feat.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_decomposition_equals_brute_force_join(spark, seed, max_broadcast_bytes):
    # Made-up rows: few users, ids reused across users and days, repeats, NULLs.
    rnd = random.Random(seed)
    users = ["u1", "u2", "u3", "u4", None]
    ids = [f"i{n}" for n in range(25)]
    ad = ad_rows(
        spark,
        [
            (
                rnd.choice(ids),
                rnd.choice(users),
                rnd.choice([None, 1.25, 2.5, -1.0, 10.0]),
                rnd.choice([None, datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2), datetime(1970, 1, 1)]),
            )
            for _ in range(120)
        ],
    )
    ir = identity_rows(spark, [rnd.choice(users[:4]) for _ in range(5)])
    qoe = session_rows(spark, [(rnd.choice(users), rnd.choice(["mobile", "Mobile", None, "tv"])) for _ in range(8)])
    want = rows_of_spark(brute_force(ad, ir, qoe))
    got = feat.device_day_totals(ad, ir, qoe, max_broadcast_bytes)
    assert_same_rows(rows_of_spark(got), want)
    revenue = feat.device_day_revenue(ad, ir, qoe, max_broadcast_bytes)
    assert_same_rows(rows_of_spark(revenue), [row[:3] for row in want])


def test_first_session_per_user(spark):
    # Made-up sessions: two tie on start time, one has no user.
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [
        ("b", "u1", t1, None, None, None, None, "tv", None),
        ("a", "u1", t1, None, None, None, None, "mobile", None),
        ("c", "u1", t2, None, None, None, None, "tablet", None),
        ("d", None, t1, None, None, None, None, "desktop", None),
    ]
    first = feat.first_session_per_user(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()
    assert [(r.user_id, r.session_id, r.device_type) for r in first] == [("u1", "a", "mobile")]


def test_result_ignores_row_order_and_partitioning(spark, data_dir):
    from revcast.sources import read_sources

    s = read_sources(spark, f"{data_dir}/odd")
    base = rows_of_spark(feat.forecast_features(s["ad_log"], s["ir_df"], s["qoe_df"]))
    shuffled = feat.forecast_features(
        s["ad_log"].repartition(13).orderBy(F.rand(3)), s["ir_df"].coalesce(1), s["qoe_df"].repartition(5)
    )
    assert_same_rows(rows_of_spark(shuffled), base)


def test_joins_agree_with_and_without_broadcast(spark, data_dir):
    from revcast.sources import read_sources

    s = read_sources(spark, f"{data_dir}/odd")
    shuffled = joins.join_sessions(joins.join_identity(s["ad_log"], s["ir_df"], 0), s["qoe_df"], 0)
    broadcast = joins.join_sessions(joins.join_identity(s["ad_log"], s["ir_df"]), s["qoe_df"])
    assert shuffled.columns == broadcast.columns
    assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0


def test_viewer_join_splits_a_hot_user(spark):
    # Made-up tables: one user has nearly all impressions.
    ad = spark.range(200_000).select(F.when(F.col("id") % 50 > 0, "hot").otherwise(F.col("id").cast("string")).alias("user_id"), "id")
    ir = spark.range(0, 200_000, 50).select(F.col("id").cast("string").alias("user_id"), F.lit("h").alias("household_id"))
    qoe = spark.createDataFrame([("hot", "s1"), ("hot", "s2"), ("50", "s3")], "user_id string, session_id string")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        split = joins.join_viewers(ad, ir, qoe, max_broadcast_bytes=0)
        got = split.collect()
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    want = joins.join_sessions(joins.join_identity(ad, ir), qoe).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_viewer_join_deals_a_crowded_user_over_tasks(spark, monkeypatch):
    # Made-up tables: one known user, one unknown id and NULL have most impressions.
    monkeypatch.setattr(joins, "ROWS_AT_ONCE", 1_000)
    user = F.when(F.col("id") % 4 == 0, "hot").when(F.col("id") % 4 == 1, "nobody").when(F.col("id") % 4 == 2, F.col("id").cast("string"))
    ad = spark.range(40_000).select(user.alias("user_id"), "id")
    ir = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("6", "h3")], "user_id string, household_id string")
    qoe = spark.createDataFrame([("hot", "s1"), ("hot", "s2"), ("10", "s3"), (None, "s4")], "user_id string, session_id string")
    dealt, copied = joins._deal_crowded_users(ad, qoe)
    assert dealt.groupBy("user_id", "__part").count().agg(F.max("count")).first()[0] <= 2_000
    assert copied.where("user_id = 'hot'").count() == 20 and copied.where("user_id is null").count() == 1
    want = joins.join_sessions(joins.join_identity(ad, ir), qoe).collect()
    assert sorted(map(str, joins.join_viewers(ad, ir, qoe, max_broadcast_bytes=0).collect())) == sorted(map(str, want))
