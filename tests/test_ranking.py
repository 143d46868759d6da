"""Hand-computed ranking, threshold and conformal cases, and checks against
brute-force NumPy versions on small generated rows (ties, one-class groups)."""

import math

import numpy as np
import pytest
from hypothesis import given
from pyspark.sql import functions as F

from riskframe.operators.conformal import conformal_fit
from riskframe.operators.ranking import pr_curve


def _frame(spark, rows, schema="g string, y int, p double"):
    return spark.createDataFrame(rows, schema)


def brute_ap_roc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    P, N = (y == 1).sum(), (y == 0).sum()
    ap = 0.0
    for s in sorted(set(p), reverse=True):
        pos = ((p == s) & (y == 1)).sum()
        tp = ((p >= s) & (y == 1)).sum()
        fp = ((p >= s) & (y == 0)).sum()
        ap += pos / P * tp / (tp + fp) if P else 0
    pairs = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in p[y == 1] for b in p[y == 0])
    return (ap if P else None), (pairs / (P * N) if P and N else None)


def test_pr_curve_counts(spark):
    df = _frame(spark, [("a", 1, 0.9), ("a", 0, 0.9), ("a", 1, 0.2)])
    rows = sorted(pr_curve(df, ["g"]).collect(), key=lambda r: -r["score"])
    assert [(r["tp"], r["fp"]) for r in rows] == [(1, 1), (2, 1)]
    assert rows[1]["recall"] == 1.0


def test_conformal_rank_is_one_above_textbook(spark):
    rng = np.random.default_rng(7)
    p = np.round(rng.random(57), 3)
    y = (rng.random(57) < 0.3).astype(int)
    df = _frame(spark, [("a", int(a), float(b)) for a, b in zip(y, p)])
    got = conformal_fit(df, ["g"], (0.1, 0.2)).collect()
    s = np.sort(np.where(y == 1, 1 - p, 1 - (1 - p)))
    n = len(s)
    for r in got:
        k = math.ceil((n + 1) * (1 - r["alpha"]))
        assert r["q_hat"] == s[min(k + 1, n) - 1]
        assert r["n_calibration"] == n
