"""Streaming jobs fed the impression table as ordered files, checked against batch results."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from revcast.functions.dates import utc_date
from revcast.operators import features as feat
from revcast.session import new_checkpoint_path
from revcast.sources import read_sources
from revcast.streaming import impressions as streams
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001")


def arriving_files(spark, ad, folder, parts, start=0):
    """Writes ``ad`` in stored order as ``parts`` files named in arrival order."""
    numbered = ad.withColumn("_n", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("_n"), F.max("_n")).collect()[0]
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = numbered.where((F.col("_n") >= lo + i * step) & (F.col("_n") < lo + (i + 1) * step)).drop("_n")
        chunk.coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")
        os.replace(
            next(f"{folder}/part-{start + i:03d}/{n}" for n in os.listdir(f"{folder}/part-{start + i:03d}") if n.endswith(".parquet")),
            f"{folder}/ad_log-{start + i:03d}.parquet",
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / f"stream-{uuid.uuid4().hex[:6]}")


def test_daily_revenue_survives_restart(spark, sources, folder):
    ad = sources["ad_log"]
    arriving_files(spark, ad.limit(800), folder, 3)
    cp = new_checkpoint_path(spark, "test-daily")
    streams.daily_revenue_stream(spark, folder, cp, table="t_stream.daily", files_per_batch=1)
    arriving_files(spark, ad.subtract(ad.limit(800)), folder, 2, start=3)
    got = streams.daily_revenue_stream(spark, folder, cp, table="t_stream.daily", files_per_batch=1)
    want = ad.groupBy(utc_date("timestamp").alias("date")).agg(
        F.sum("net_value").alias("revenue"), F.count(F.lit(1)).alias("records")
    )
    # ``subtract`` drops repeated rows, so compare against what was written.
    written = spark.read.parquet(*[f"{folder}/{n}" for n in os.listdir(folder) if n.endswith(".parquet")])
    want = written.groupBy(utc_date("timestamp").alias("date")).agg(
        F.sum("net_value").alias("revenue"), F.count(F.lit(1)).alias("records")
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_dedup_emits_each_id_once(spark, sources, folder):
    ad = sources["ad_log"]
    arriving_files(spark, ad, folder, 3)
    arriving_files(spark, ad.limit(200), folder, 1, start=3)
    got = streams.dedup_stream(spark, folder, table="t_stream.unique", files_per_batch=1)
    assert got.count() == ad.select("ad_impression_id").distinct().count()
    assert got.select("ad_impression_id").distinct().count() == got.count()
    assert got.exceptAll(ad).count() == 0


def test_approx_impressions_within_bound(spark, sources, folder):
    ad = sources["ad_log"]
    arriving_files(spark, ad, folder, 2)
    arriving_files(spark, ad, folder, 1, start=2)
    got = {r.date: r.impressions for r in streams.approx_impressions_stream(spark, folder, table="t_stream.approx").collect()}
    exact = ad.where("timestamp IS NOT NULL").groupBy(utc_date("timestamp").alias("date")).agg(
        F.count_distinct("ad_impression_id").alias("n")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.date] - r.n) <= 0.05 * r.n


def test_streamed_feature_table_equals_batch(spark, sources, folder):
    ad, ir, qoe = sources["ad_log"], sources["ir_df"], sources["qoe_df"]
    arriving_files(spark, ad, folder, 4)
    cp = new_checkpoint_path(spark, "test-features")
    got = streams.forecast_features_stream(spark, folder, ir, qoe, cp, table="t_stream.features", files_per_batch=1)
    want = feat.forecast_features(ad, ir, qoe)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    again = streams.forecast_features_stream(spark, folder, ir, qoe, cp, table="t_stream.features", files_per_batch=1)
    assert_same_rows(rows_of_spark(again), rows_of_spark(want))


def test_approx_device_counts_within_bound(spark, data_dir):
    from revcast.plans import features

    location = f"{data_dir}/sf0.01"
    approx = features.approx_impressions_by_device(spark, location).withColumnRenamed("impressions", "approx")
    exact = features.impressions_by_device(spark, location)
    joined = exact.join(approx, ["date", "device_type"], "full").collect()
    bad = [r for r in joined if r.approx is None or r.impressions is None or abs(r.approx - r.impressions) > 0.05 * r.impressions]
    # Keys with NULL parts do not match in an ordinary join; compare counts separately.
    assert approx.count() == exact.count()
    assert not [r for r in bad if r.date is not None and r.device_type is not None]


def test_streamed_features_restart_after_more_files(spark, sources, folder):
    ad, ir, qoe = sources["ad_log"], sources["ir_df"], sources["qoe_df"]
    first = ad.limit(700)
    arriving_files(spark, first, folder, 2)
    cp = new_checkpoint_path(spark, "test-features-restart")
    streams.forecast_features_stream(spark, folder, ir, qoe, cp, table="t_stream.features2", files_per_batch=1)
    arriving_files(spark, ad.exceptAll(first), folder, 2, start=2)
    got = streams.forecast_features_stream(spark, folder, ir, qoe, cp, table="t_stream.features2", files_per_batch=1)
    written = spark.read.parquet(*[f"{folder}/{n}" for n in os.listdir(folder) if n.endswith(".parquet")])
    assert written.count() == ad.count()
    assert_same_rows(rows_of_spark(got), rows_of_spark(feat.forecast_features(written, ir, qoe)))


def test_streamed_features_on_an_empty_folder(spark, sources, folder):
    os.makedirs(folder)
    got = streams.forecast_features_stream(spark, folder, sources["ir_df"], sources["qoe_df"], table="t_stream.empty")
    assert got.count() == 0 and got.columns == feat.FEATURE_COLUMNS


def test_approx_device_counts_agree_on_both_join_paths(spark, data_dir):
    from revcast.operators import aggregates

    s = read_sources(spark, f"{data_dir}/odd")
    exact = {
        (r.date, r.device_type): r.impressions
        for r in feat.device_day_totals(s["ad_log"], s["ir_df"], s["qoe_df"]).collect()
    }
    for limit in (0, feat.MAX_BROADCAST_BYTES):
        got = aggregates.approx_impressions_by_device(s["ad_log"], s["ir_df"], s["qoe_df"], max_broadcast_bytes=limit)
        rows = {(r.date, r.device_type): r.impressions for r in got.collect()}
        assert rows.keys() == exact.keys()
        assert all(abs(rows[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_fresh_dedup_run_does_not_see_an_earlier_run(spark, sources, tmp_path):
    ad = sources["ad_log"]
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    arriving_files(spark, ad, first, 3)
    streams.dedup_stream(spark, first, table="t_stream.unique_again", files_per_batch=1)
    part = ad.limit(100)
    arriving_files(spark, part, second, 1)
    got = streams.dedup_stream(spark, second, table="t_stream.unique_again", files_per_batch=1)
    assert got.count() == part.select("ad_impression_id").distinct().count()


def test_streams_read_a_table_stored_as_a_folder_and_survive_a_lost_catalog(spark, sources, folder):
    ad, ir, qoe = sources["ad_log"], sources["ir_df"], sources["qoe_df"]
    ad.repartition(3).write.parquet(f"{folder}/ad_log.parquet")
    ad.limit(5).coalesce(1).write.parquet(f"{folder}/ad_log_old.parquet")
    daily_cp, features_cp = new_checkpoint_path(spark, "test-daily"), new_checkpoint_path(spark, "test-features")

    def run():
        daily = streams.daily_revenue_stream(spark, folder, daily_cp, table="t_stream.by_folder")
        features = streams.forecast_features_stream(spark, folder, ir, qoe, features_cp, table="t_stream.features_by_folder")
        return daily.collect(), features.count()

    daily, n_features = run()
    assert sum(r.records for r in daily) == ad.count() and n_features > 0
    spark.sql("DROP VIEW t_stream.features_by_folder")
    for t in spark.catalog.listTables("t_stream"):  # as in a new process with an empty catalog
        if t.name == "by_folder" or "_state_" in t.name:
            spark.sql(f"DROP TABLE t_stream.{t.name}")
    again, n_again = run()
    assert sorted(map(str, again)) == sorted(map(str, daily)) and n_again == n_features
