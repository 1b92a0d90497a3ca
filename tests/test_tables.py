"""Table writes, typed reads, quality-checked refreshes and the model registry."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revcast.operators import registry
from revcast.plans import models
from revcast.sources import readers, write_partitions, write_table
from revcast.sources.readers import SourceSchemaError
from revcast.sources.tables import write_partition


def test_write_twice_keeps_one_copy_and_failed_write_keeps_previous(spark):
    name = "t_write.numbers"
    write_table(spark.range(5), name)
    write_table(spark.range(5), name)
    assert spark.table(name).count() == 5
    failing = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("boom")).alias("id"))
    with pytest.raises(Exception):
        write_table(failing, name)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2, 3, 4]


def test_partition_rewrite_replaces_only_that_partition(spark):
    name = "t_write.runs"
    rows = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b")], "value double, run_id string")
    write_partitions(rows, name, ["run_id"])
    write_partitions(spark.createDataFrame([(9.0, "a")], "value double, run_id string"), name, ["run_id"])
    got = sorted((r.run_id, r.value) for r in spark.table(name).collect())
    assert got == [("a", 9.0), ("b", 3.0)]


def test_typed_read_checks_columns(spark, tmp_path):
    # A made-up impression row stored under the older revenue column name.
    good = spark.createDataFrame([("i", "u", "a", 1.5, datetime(2024, 1, 1), 5, "banner", 0.5)],
                                 "ad_impression_id string, user_id string, ad_id string, NetValue double, "
                                 "timestamp timestamp, duration int, ad_type string, completion_rate double")
    good.write.parquet(str(tmp_path / "legacy"))
    read = readers.read_source(spark, str(tmp_path), "ad_log", path=str(tmp_path / "legacy"))
    assert read.schema == readers.SOURCE_SCHEMAS["ad_log"] and read.collect()[0].net_value == 1.5
    good.drop("ad_type").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(SourceSchemaError, match="ad_type"):
        readers.read_source(spark, str(tmp_path), "ad_log", path=str(tmp_path / "missing"))
    good.withColumn("duration", F.lit("x")).write.parquet(str(tmp_path / "mistyped"))
    with pytest.raises(SourceSchemaError, match="duration"):
        readers.read_source(spark, str(tmp_path), "ad_log", path=str(tmp_path / "mistyped"))


def test_scan_table_unknown_name_raises(spark):
    with pytest.raises(AnalysisException):
        spark.read.table("no_such_schema.no_such_table").collect()


def test_alias_resolution(spark):
    # A made-up log of alias moves with a tie and removals.
    t = datetime
    log = spark.createDataFrame(
        [
            ("champion", "m", 1, t(2024, 1, 1)),
            ("champion", "m", 3, t(2024, 2, 1)),
            ("champion", "m", None, t(2024, 2, 1)),
            ("challenger", "m", 2, t(2024, 1, 1)),
            ("challenger", "m", None, t(2024, 3, 1)),
        ],
        "alias string, model_name string, version bigint, set_at timestamp",
    )
    got = [(r.alias, r.version) for r in registry.resolve_aliases(log).collect()]
    assert got == [("champion", 3)]


def test_champion_forecasts_the_stored_version_and_changes_nothing(spark, data_dir):
    from revcast.plans import forecasting

    location = f"{data_dir}/sf0.001"
    schema = "t_models"
    assert models.forecast_champion(spark, location, schema=schema).count() == 0
    models.fit_model_table(spark, location, version=1, model="naive", schema=schema)
    assert models.forecast_champion(spark, location, schema=schema).count() == 0
    models.fit_model_table(spark, location, version=8, model="drift", schema=schema)
    before = spark.table(f"{schema}.revenue_forecast").collect()
    champion = models.forecast_champion(spark, location, schema=schema)
    drift = forecasting.forecast_drift(spark, location)
    assert champion.exceptAll(drift).count() == 0 and drift.exceptAll(champion).count() == 0
    assert sorted(map(str, spark.table(f"{schema}.revenue_forecast").collect())) == sorted(map(str, before))


def test_write_table_replaces_columns_and_rows(spark):
    write_table(spark.createDataFrame([(1, "x")], "a int, b string"), "t_columns.t")
    second = spark.createDataFrame([(2, 0.5, True), (3, None, False)], "a int, c double, d boolean")
    write_table(second, "t_columns.t")
    got = spark.table("t_columns.t")
    assert got.columns == ["a", "c", "d"] and sorted(got.collect()) == sorted(second.collect())


def test_rewriting_a_partition_without_rows_clears_it(spark):
    rows = spark.createDataFrame([(1, "a b/c"), (2, "other")], "x int, run_id string")
    for run in ("a b/c", "other"):
        write_partition(rows.where(F.col("run_id") == run), "t_empty.runs", "run_id", run)
    write_partition(rows.limit(0), "t_empty.runs", "run_id", "a b/c")
    assert [tuple(r) for r in spark.table("t_empty.runs").collect()] == [(2, "other")]


def test_metrics_log_rerun_replaces_only_its_run(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    schema = "t_metrics"
    a = models.metrics_log(spark, location, run_id="a", schema=schema).count()
    models.metrics_log(spark, location, run_id="b", schema=schema)
    models.metrics_log(spark, location, run_id="a", schema=schema)
    table = spark.table(f"{schema}.forecast_metrics")
    assert table.where("run_id = 'a'").count() == a and table.where("run_id = 'b'").count() == a


def test_training_adds_a_version_and_moves_champion(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    schema = "t_train"
    first = models.train_revenue_forecast(spark, location, schema=schema).collect()
    second = models.train_revenue_forecast(spark, location, schema=schema).collect()
    assert len(first) == 12 and sorted(first) == sorted(second)
    champion = registry.resolve_aliases(models.alias_log(spark, location, schema)).where(
        "model_name = 'revenue_forecast' AND alias = 'champion'"
    ).collect()[0]
    assert champion.version == 10
    runs = spark.table(f"{schema}.forecast_metrics").select("run_id").distinct().count()
    assert runs == 2


def test_json_sources_read_with_declared_types(spark, data_dir, tmp_path):
    location = f"{data_dir}/sf0.001"
    ad = readers.read_source(spark, location, "ad_log")
    ad.write.json(str(tmp_path / "ad_log.json"))
    back = readers.read_source(spark, str(tmp_path), "ad_log", fmt="json")
    assert back.schema == ad.schema
    assert back.exceptAll(ad).count() == 0 and ad.exceptAll(back).count() == 0
