"""Neural operator checks: gradients against finite differences, overfitting a
few rows, and distributed scoring equal to a local forward pass."""

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators import neural
from riskframe.plans.neural import validation_metrics


def _batch(seed=0, n=32):
    rng = np.random.default_rng(seed)
    xn = rng.normal(size=(n, 4))
    xc = rng.integers(0, 3, size=(n, 2))
    y = (xn[:, 0] + rng.normal(size=n) * 0.3 > 0).astype(float)
    return xn, xc, y


def test_gradients_match_finite_differences():
    xn, xc, y = _batch()
    p = neural.init_params(4, [3, 3], seed=1, embed=2, hidden=(5, 4))
    logit, cache = neural.forward(p, xn, xc)
    _, dlogit = neural.loss_and_grad(logit, y, 2.0)
    g = neural.backward(p, cache, xc, dlogit)

    def loss(q):
        lg, _ = neural.forward(q, xn, xc)
        return neural.loss_and_grad(lg, y, 2.0)[0].mean()

    rng = np.random.default_rng(3)
    for k in p:
        for _ in range(3):
            idx = tuple(rng.integers(0, s) for s in p[k].shape)
            q = {a: b.copy() for a, b in p.items()}
            q[k][idx] += 1e-6
            up = loss(q)
            q[k][idx] -= 2e-6
            down = loss(q)
            assert g[k][idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)


def test_overfits_a_small_batch():
    xn, xc, y = _batch(n=32)
    p = neural.init_params(4, [3, 3], seed=2)
    state = {}
    first = None
    for step in range(1, 401):
        logit, cache = neural.forward(p, xn, xc)
        loss, d = neural.loss_and_grad(logit, y, 1.0)
        first = loss.mean() if first is None else first
        neural.adamw(p, neural.backward(p, cache, xc, d), state, 1e-3, step)
    final = neural.loss_and_grad(neural.forward(p, xn, xc)[0], y, 1.0)[0].mean()
    assert final < first / 2 and final < 0.3


def test_distributed_score_equals_local_forward(spark):
    xn, xc, _ = _batch(n=50)
    p = neural.init_params(4, [3, 3], seed=4)
    rows = spark.createDataFrame([(i, [float(v) for v in a], [int(v) for v in b]) for i, (a, b) in
                                  enumerate(zip(xn, xc))], "loan_id long, numerics array<float>, categories array<bigint>")
    got = {r["loan_id"]: r["p"] for r in neural.score(rows, p).collect()}
    local = 1 / (1 + np.exp(-neural.forward(p, xn.astype(np.float32).astype(np.float64), xc)[0]))
    assert [got[i] for i in range(50)] == pytest.approx(list(local), rel=1e-12)


def test_large_tables_are_trained_in_more_shards():
    assert neural.shard_count(40_000) == 4
    assert neural.shard_count(4_000_000) == 10 * neural.shard_count(400_000)


def test_mini_batches_run_on_over_arrow_batches():
    xn, xc, y = _batch(n=50)
    rows = pa.table({"numerics": list(xn), "categories": list(xc), "label": y})
    got = list(neural._mini_batches(iter(rows.to_batches(max_chunksize=7)), 16))
    assert [len(part[2]) for part in got] == [16, 16, 16, 2]
    for i, whole in enumerate((xn, xc, y)):
        assert (np.concatenate([part[i] for part in got]) == whole).all()


def test_steps_stay_in_single_precision():
    xn, xc, y = _batch()
    xn, y = xn.astype(np.float32), y.astype(np.float32)
    p = {k: v.astype(np.float32) for k, v in neural.init_params(4, [3, 3], seed=5).items()}
    logit, cache = neural.forward(p, xn, xc, np.random.default_rng(1), 0.2)
    _, dlogit = neural.loss_and_grad(logit, y, 2.0)
    grads = neural.backward(p, cache, xc, dlogit)
    assert {a.dtype for a in (logit, dlogit, *grads.values())} == {np.dtype(np.float32)}


def test_validation_loans_are_scored_once_per_epoch(spark, monkeypatch):
    xn, xc, y = _batch(n=60)
    rows = spark.createDataFrame([(i, [float(v) for v in a], [int(v) for v in b], int(c)) for i, (a, b, c) in enumerate(zip(xn, xc, y))],
                                 "loan_id long, numerics array<float>, categories array<bigint>, label int")
    scored, score = spark.sparkContext.accumulator(0), neural.score

    def counted(*args, **kwargs):
        def count(batches):
            for batch in batches:
                scored.add(batch.num_rows)
                yield batch

        found = score(*args, **kwargs)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(neural, "score", counted)
    p = neural.init_params(4, [3, 3], seed=6)
    ap, roc = validation_metrics(rows, p)
    assert scored.value == len(y)
    logit = neural.forward(p, xn.astype(np.float32).astype(np.float64), xc)[0]
    assert roc == pytest.approx((logit[y == 1][:, None] > logit[y == 0]).mean())
    assert 0 < ap <= 1
