"""Stacking on held-out scores made up here, against a fit by plain gradient steps."""

import datetime as dt
import json

import numpy as np
import pytest

from riskframe.plans import stacking


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 held-out loans; loan 1000 is not in the book, loan 1001 lacks a model."""
    path, rng = str(tmp_path_factory.mktemp("stack")), np.random.default_rng(3)
    y = {i: int(rng.random() < 0.3) for i in range(400)}
    now, rows = dt.datetime(2020, 1, 1), []
    for loan in [*y, 1000, 1001]:
        for k, model in enumerate(stacking.BASES):
            if loan != 1001 or k:
                score = float(np.clip(0.3 * y.get(loan, 0) + rng.random() * (0.3 + 0.1 * k), 0, 1))
                rows.append((len(rows), k, loan, model, "validation" if loan % 2 else "test", score, now, now))
    rows += rows[:30] + [(10_000 + i, *r[1:5], r[5] / 2, now + dt.timedelta(days=1), now) for i, r in enumerate(rows[:20])]
    schema = "score_id long, run_id long, loan_id long, model string, split string, score double, scored_at timestamp_ntz, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/holdout_scores.parquet")
    spark.createDataFrame(list(y.items()), "loan_id long, default int").write.parquet(f"{path}/loan_book.parquet")
    latest = {}
    for r in sorted(rows, key=lambda r: (r[6], r[0])):
        latest.setdefault(r[2], {})[r[3]] = r[5]
    return path, y, {i: [m[b] for b in stacking.BASES] for i, m in latest.items() if len(m) == 5}


def plain_fit(x, y):
    """Weights and intercept by many small steps downhill."""
    x, w = np.column_stack((x, np.ones(len(x)))), np.zeros(6)
    for _ in range(60_000):
        w -= 0.02 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) + w * [1, 1, 1, 1, 1, 0])
    return w


def test_stack_equals_plain_fit(spark, folder):
    path, y, scores = folder
    fit = [i for i in scores if i % 2 and i in y]
    w = plain_fit(np.array([scores[i] for i in fit]), np.array([y[i] for i in fit]))
    got = stacking.stack_weights(spark, path).collect()
    assert [r.weight for r in sorted(got, key=lambda r: r.model)] == pytest.approx(w[:5].tolist(), abs=1e-8)
    assert [r.rank for r in got] == [1, 2, 3, 4, 5] and sorted((r.weight for r in got), reverse=True) == [r.weight for r in got]
    want = {i: 1 / (1 + np.exp(-(np.dot(s, w[:5]) + w[5]))) for i, s in scores.items() if i % 2 == 0}
    assert 1000 in want and {r.loan_id: r.stack_score for r in stacking.stacked_scores(spark, path).collect()} == pytest.approx(want, abs=1e-8)


def test_release_job(spark, folder, tmp_path):
    path, y, scores = folder
    out = str(tmp_path / "release")
    got = {r.model: r for r in stacking.stack_release_job(spark, path, out).collect()}
    tested = spark.read.parquet(f"{out}/test_scores").filter("y IS NOT NULL").collect()
    assert len(tested) == 200 and set(got) == {*stacking.BASES, "stacked"}
    for model, row in got.items():
        cost = lambda t: sum(5 * (r.y == 1 and r[model] < t) + (r.y == 0 and r[model] >= t) for r in tested)
        grid = [i * ((0.95 - 0.05) / 90) + 0.05 for i in range(91)]
        best = min(grid, key=cost)
        assert (row.threshold, row.cost, row.cost_at_half) == (round(best, 2), cost(best), cost(0.5))
        assert row.saving == pytest.approx((cost(0.5) - cost(best)) / cost(0.5))
    assert {r.n for r in stacking.stack_comparison(spark, path).collect()} == {200}
    lines = [json.loads(line) for file in (tmp_path / "release" / "correlations").glob("part-*") for line in file.read_text().splitlines()]
    both = np.corrcoef(np.array(list(scores.values())).T)
    assert len(lines) == 10 and lines[0]["correlation"] == pytest.approx(both[0, 1])


def test_no_stack_without_both_outcomes(spark, folder, tmp_path):
    path = folder[0]
    for name, table in (("loan_book", spark.read.parquet(f"{path}/loan_book.parquet").selectExpr("loan_id", "0 AS default")), ("holdout_scores", spark.read.parquet(f"{path}/holdout_scores.parquet"))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (stacking.stacked_scores, stacking.stack_weights, stacking.stack_comparison, stacking.stack_release_job):
        assert job(spark, str(tmp_path)).collect() == []
