"""Approximate aggregates checked against exact values computed in numpy."""

import numpy as np
import pytest

from revcast.plans import features
from revcast.sources import read_source


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_lie_between_neighbouring_exact_quantiles(spark, data_dir, scale):
    location = f"{data_dir}/{scale}"
    got = {r.ad_type: r for r in features.approx_net_value_quantiles(spark, location).collect()}
    values = read_source(spark, location, "ad_log").select("ad_type", "net_value").toPandas()
    values = values[values.net_value.notna()]
    groups = dict(list(values.groupby(values.ad_type.fillna("<null>"))))
    assert len(got) == len(groups)
    for key, frame in groups.items():
        row = got[None if key == "<null>" else key]
        v = np.sort(frame.net_value.to_numpy())
        assert row.n == len(v)

        def lower(q):
            return v[max(int(np.ceil(q * len(v))) - 1, 0)]

        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert lower(max(q - 0.01, 0)) <= getattr(row, name) <= lower(min(q + 0.01, 1))
