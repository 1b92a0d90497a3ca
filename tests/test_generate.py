"""Synthetic source tables: shapes, ranges, repeatability, and the pipeline running on them."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revcast.operators import features as feat
from revcast.operators import sampling
from revcast.sources import generate
from revcast.sources.schemas import SOURCE_SCHEMAS

AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def test_shapes_and_ranges(spark):
    ad = generate.generate_impressions(spark, 2000, seed=1, as_of=AS_OF)
    ir = generate.generate_identities(spark, 300, seed=1, as_of=AS_OF)
    qoe = generate.generate_sessions(spark, 700, seed=1, as_of=AS_OF)
    for df, name in ((ad, "ad_log"), (ir, "ir_df"), (qoe, "qoe_df")):
        assert [f.name for f in df.schema] == [f.name for f in SOURCE_SCHEMAS[name]]
    a = ad.agg(F.min("net_value"), F.max("net_value"), F.min("duration"), F.max("duration"),
               F.min("timestamp"), F.max("timestamp"), F.countDistinct("ad_impression_id")).collect()[0]
    assert 1 <= a[0] and a[1] <= 100 and a[2] >= 5 and a[3] <= 60 and a[6] == 2000
    assert a[4] >= datetime(2024, 5, 31) and a[5] <= datetime(2024, 6, 30)
    q = qoe.select(((F.unix_seconds("end_time") - F.unix_seconds("start_time")) / 60).alias("m"), "total_watch_time").collect()
    assert all(10 <= r.m <= 120 and r.total_watch_time == r.m * 60 for r in q)
    assert {r.device_type for r in qoe.select("device_type").distinct().collect()} <= set(generate.DEVICE_TYPES)


def test_repeatable_and_independent_of_partitioning(spark):
    a = generate.generate_impressions(spark, 500, seed=7, as_of=AS_OF)
    b = generate.generate_impressions(spark, 500, seed=7, as_of=AS_OF).repartition(3)
    c = generate.generate_impressions(spark, 500, seed=8, as_of=AS_OF)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() == 500


def test_pipeline_runs_on_generated_tables(spark):
    ad = generate.generate_impressions(spark, 1000, seed=3, as_of=AS_OF)
    ir = generate.generate_identities(spark, 200, seed=3, as_of=AS_OF)
    qoe = generate.generate_sessions(spark, 500, seed=3, as_of=AS_OF)
    ad2, qoe2 = sampling.align_user_keys(ad, qoe, ir, seed=3)
    out = feat.forecast_features(ad2, ir, qoe2)
    total = out.agg(F.sum("revenue")).collect()[0][0]
    joined = ad2.join(ir, "user_id").count()
    assert joined == 200
    assert out.where("device_type IS NULL").count() > 0 and total > 0
