"""Exact quantiles against NumPy; all values are made up here."""

import numpy as np
import pytest

from riskframe.operators.cumulative import exact_quantile_edges


def edges(spark, groups, bins, **settings):
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("null", None), (None, 3.0)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(5)
    return {r.g: (r.n, r.edges) for r in exact_quantile_edges(table, ["g"], "v", bins, **settings).collect()}


@pytest.mark.parametrize("bins,accuracy", [(10, 10_000), (10, 50), (2, 100), (7, 20)])
def test_quantiles_equal_numpy(spark, bins, accuracy):
    rng = np.random.default_rng(bins)
    groups = {"outlier": np.append(rng.normal(size=3000), 1e15), "ties": rng.integers(0, 4, 2000), "crowded": np.append(np.zeros(2500), rng.random(100)),
              "one": [5.0], "two": [1.0, 2.0], "equal": [7.0] * 500, "odd": rng.exponential(size=1237)}
    got = edges(spark, groups, bins, accuracy=accuracy)
    assert set(got) == {*groups, None}
    for key, values in groups.items():
        assert got[key][0] == len(values)
        assert got[key][1] == pytest.approx(np.quantile(values, np.arange(bins + 1) / bins).tolist(), rel=1e-12, abs=1e-12)


def test_quantiles_of_many_rows(spark):
    table = spark.range(200_000).selectExpr("xxhash64(id) * 1.0D AS v")
    assert exact_quantile_edges(table, [], "v").first().edges == pytest.approx(np.quantile([r.v for r in table.collect()], np.arange(11) / 10).tolist())
