"""Jobs over named tables and chosen dates, versions claimed by several runs, and the champion's promotion."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcast.operators import registry
from revcast.plans import features, forecasting, impressions, models
from revcast.sources import claim_version, register_external_table, source_path


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def schema(spark, location):
    for name in ("ad_log", "ir_df", "qoe_df", "model_aliases"):
        register_external_table(spark, f"named_tables.{name}", source_path(location, name))
    return "named_tables"


@pytest.mark.parametrize("job", [features.forecast_features, impressions.attribute_impressions, forecasting.forecast_trend, models.resolve_model_alias])
def test_named_tables_give_the_same_rows_as_files(spark, location, schema, job):
    by_name, by_path = job(spark, schema), job(spark, location)
    assert by_name.count() > 0
    assert by_name.exceptAll(by_path).isEmpty() and by_path.exceptAll(by_name).isEmpty()


def test_window_bounds_the_series(spark, location):
    dates = lambda **window: forecasting.revenue_series(spark, location, [], **window).agg(F.min("date"), F.max("date")).first()
    assert [str(d) for d in dates(start="2023-05-10", end="2024-03-01")] == ["2023-05-31", "2024-02-29"]
    assert str(dates(start=None, end=None)[0]) < "2023"  # wrong clocks count without a window
    first = forecasting.forecast_trend(spark, location, start="2023-01-01", end="2024-07-01").agg(F.min("date")).first()[0]
    assert str(first) == "2024-07-31"


def test_runs_at_the_same_time_claim_different_versions(spark):
    with ThreadPoolExecutor(8) as pool:
        claimed = list(pool.map(lambda _: claim_version(spark, "claims.m", 5), range(40)))
    assert sorted(claimed) == list(range(5, 45))


def test_alias_moves_made_at_the_same_time_are_all_kept(spark, location):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda v: models.move_alias(spark, "m", f"alias{v}", v, "moves"), range(6)))
    made = models.alias_log(spark, location, "moves")
    assert {(r.alias, r.version) for r in made.where("model_name = 'm'").collect()} == {(f"alias{v}", v) for v in range(6)}
    assert made.count() == 6 + spark.read.parquet(source_path(location, "model_aliases")).count()


def smape_of_line(values: np.ndarray, held_out: int) -> float:
    t = np.arange(1, len(values) + 1)
    slope, start = np.polyfit(t[:-held_out], values[:-held_out], 1)
    actual, guess = values[-held_out:], (start + slope * t)[-held_out:]
    return 200 * np.mean(np.abs(actual - guess) / (np.abs(actual) + np.abs(guess)))


def test_champion_changes_only_for_a_better_model(spark, location):
    schema = "promotion"
    champion = models.resolve_model_alias(spark, location).where("model_name = 'revenue_forecast' AND alias = 'champion'").first().version
    models.fit_model_table(spark, location, champion, "trend", schema)
    tested = {r.model: r for r in models.promote_challenger(spark, location, schema).collect()}
    values = np.array([r.value for r in forecasting.revenue_series(spark, location, []).orderBy("date").collect()])
    assert tested["trend"].smape == pytest.approx(smape_of_line(values, 6))
    assert [m for m, r in tested.items() if r.was_champion] == ["trend"]
    best = min(tested.values(), key=lambda r: (round(r.smape, 9), r.model)).model
    assert [m for m, r in tested.items() if r.is_champion] == [best]

    stored, moves = spark.table(f"{schema}.revenue_forecast").count(), models.alias_log(spark, location, schema).count()
    again = {r.model: r for r in models.promote_challenger(spark, location, schema).collect()}
    assert again[best].was_champion and again[best].is_champion
    assert spark.table(f"{schema}.revenue_forecast").count() == stored
    assert models.alias_log(spark, location, schema).count() == moves
    named = registry.resolve_aliases(models.alias_log(spark, location, schema)).where("model_name = 'revenue_forecast' AND alias = 'champion'")
    assert spark.table(f"{schema}.revenue_forecast").join(named, "version").first().model == best
