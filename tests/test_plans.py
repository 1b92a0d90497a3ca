"""Physical plans: no Python in the hot path, pruned scans, one pass over impressions."""

import pytest

from revcast.plans import features, forecasting


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


def test_feature_table_reads_impressions_once_with_pruned_columns(spark, location):
    plan = plan_of(features.forecast_features(spark, location))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ad_log" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<ad_impression_id:string,user_id:string,net_value:double,timestamp:timestamp>" in scans[0]


def test_forecasts_run_without_python(spark, location):
    for df in (forecasting.forecast_trend(spark, location), forecasting.backtest_metrics(spark, location)):
        plan = plan_of(df)
        assert "Python" not in plan


def test_no_window_without_partition_key_over_impressions(spark, location):
    import re

    for df in (features.forecast_features(spark, location), features.forecast_features_single_session(spark, location)):
        for line in plan_of(df).splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\](, \[|$)", line.strip()), line
