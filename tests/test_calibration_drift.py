"""Calibration and drift operators against direct NumPy computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators.cumulative import exact_quantile_edges
from riskframe.operators.drift import categorical_psi, numeric_psi


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in np.round(rng.normal(size=301), 1)] + [("b", 1.0), ("b", 2.0), ("b", 4.0),
                                                                          ("b", 8.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["edges"] for r in exact_quantile_edges(df, ["g"], "v", 10).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g] == pytest.approx(list(np.quantile(vals, np.linspace(0, 1, 11))), rel=1e-12)
    med = exact_quantile_edges(df.filter("g = 'b'"), [], "v", 2).first()["edges"][1]
    assert med == 3.0


def _pava(x, y):
    xs = sorted(set(x))
    blocks = [[sum(b for a, b in zip(x, y) if a == v), sum(1 for a in x if a == v), v, v] for v in xs]
    out = []
    for blk in blocks:
        out.append(blk)
        while len(out) > 1 and out[-2][0] / out[-2][1] >= out[-1][0] / out[-1][1]:
            b2 = out.pop()
            out[-1] = [out[-1][0] + b2[0], out[-1][1] + b2[1], out[-1][2], b2[3]]
    return out


def _long(spark, values, feature="f", by=None):
    rows = [(by, feature, v) for v in values]
    return spark.createDataFrame(rows, "m string, feature string, value double")


def test_psi_zero_on_identical_and_growing_with_shift(spark):
    rng = np.random.default_rng(4)
    base = [float(v) for v in rng.normal(size=2000)]
    same = numeric_psi(_long(spark, base), _long(spark, base)).first()["psi"]
    assert same == pytest.approx(0.0, abs=1e-12)
    shifted = numeric_psi(_long(spark, base), _long(spark, [v + 2.5 for v in base])).first()["psi"]
    small = numeric_psi(_long(spark, base), _long(spark, [v + 0.1 for v in base])).first()["psi"]
    assert shifted > 0.25 and small < shifted


def test_two_valued_column_collapses_to_one_bin(spark):
    # 75/25: every decile position falls inside a block, so only 36 and 60 remain.
    base = [36.0] * 75 + [60.0] * 25
    cur = [36.0] * 10 + [60.0] * 90
    assert numeric_psi(_long(spark, base), _long(spark, cur)).first()["psi"] == 0.0


def test_categorical_psi_counts_categories_of_either_side(spark):
    b = spark.createDataFrame([("c", "x")] * 50 + [("c", "y")] * 50 + [("c", None)] * 10, "feature string, value string")
    c = spark.createDataFrame([("c", "x")] * 80 + [("c", "z")] * 20, "feature string, value string")
    got = categorical_psi(b, c).first()["psi"]
    p = {"x": 50 / 110, "y": 50 / 110, None: 10 / 110, "z": 1e-6}
    q = {"x": 0.8, "y": 1e-6, None: 1e-6, "z": 0.2}
    assert got == pytest.approx(sum((q[k] - p[k]) * np.log(q[k] / p[k]) for k in p))
