"""Embedding MLP for default risk, trained data-parallel on Spark.

Rows are encoded loans (standardised numerics, integer category codes). Each
epoch the current weights travel to every shard in the task closure; a shard
streams its rows in a seeded order (a sort within the partition, no shuffle),
takes AdamW steps over mini-batches with NumPy, and returns its weights and
loss. The driver averages the shard weights by row count. Only weights reach
the driver. Scoring is a forward pass per Arrow batch.

Network: a 16-wide embedding per categorical column joined to the numerics,
three Linear-ReLU-Dropout layers (128, 64, 32) and one logit; loss is binary
cross-entropy with the positive class weighted by negatives / positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.draws import key_hash

SHARD_ROWS = 100_000  # training rows of one task


def init_params(n_numeric: int, cardinalities: Sequence[int], seed: int, embed: int = 16,
                hidden: Sequence[int] = (128, 64, 32)) -> dict:
    rng = np.random.default_rng(seed)
    p = {}
    for i, card in enumerate(cardinalities):
        p[f"emb{i}"] = rng.normal(0, 1, (card, embed))
    sizes = [n_numeric + embed * len(cardinalities), *hidden, 1]
    for k in range(len(sizes) - 1):
        bound = 1 / math.sqrt(sizes[k])
        p[f"W{k}"] = rng.uniform(-bound, bound, (sizes[k], sizes[k + 1]))
        p[f"b{k}"] = rng.uniform(-bound, bound, sizes[k + 1])
    return p


def _layers(p: dict) -> int:
    return sum(1 for k in p if k.startswith("W"))


def forward(p: dict, xn: np.ndarray, xc: np.ndarray, rng=None, dropout: float = 0.0):
    """Logits, and the cache needed by ``backward`` when training."""
    n_cat = sum(1 for k in p if k.startswith("emb"))
    embs = [p[f"emb{i}"][np.clip(xc[:, i], 0, p[f"emb{i}"].shape[0] - 1)] for i in range(n_cat)]
    h = np.concatenate([xn] + embs, axis=1)
    cache = [(h, None, None)]
    L = _layers(p)
    for k in range(L):
        z = h @ p[f"W{k}"] + p[f"b{k}"]
        if k == L - 1:
            return z[:, 0], cache
        a = np.maximum(z, 0)
        mask = None
        if rng is not None and dropout > 0:
            mask = (rng.random(a.shape) >= dropout) * a.dtype.type(1 / (1 - dropout))
            a *= mask
        cache.append((a, z, mask))
        h = a
    raise ValueError("network without layers")


def backward(p: dict, cache, xc: np.ndarray, dlogit: np.ndarray) -> dict:
    g = {}
    L = _layers(p)
    delta = dlogit[:, None]
    for k in range(L - 1, -1, -1):
        h_in = cache[k][0]
        g[f"W{k}"] = h_in.T @ delta
        g[f"b{k}"] = delta.sum(axis=0)
        dh = delta @ p[f"W{k}"].T
        if k > 0:
            _, z, mask = cache[k]
            if mask is not None:
                dh = dh * mask
            delta = dh * (z > 0)
        else:
            delta = dh
    n_cat = sum(1 for k in p if k.startswith("emb"))
    embed = p["emb0"].shape[1] if n_cat else 0
    n_num = cache[0][0].shape[1] - embed * n_cat
    for i in range(n_cat):
        table = p[f"emb{i}"]
        cells = np.clip(xc[:, i], 0, len(table) - 1)[:, None] * embed + np.arange(embed)
        part = delta[:, n_num + i * embed: n_num + (i + 1) * embed]
        g[f"emb{i}"] = np.bincount(cells.ravel(), part.ravel(), table.size).reshape(table.shape).astype(table.dtype)
    return g


def loss_and_grad(logit: np.ndarray, y: np.ndarray, pos_weight: float):
    s = 1 / (1 + np.exp(-logit))
    w = pos_weight * y + (1 - y)
    loss = -(pos_weight * y * np.log(np.clip(s, 1e-12, 1)) + (1 - y) * np.log(np.clip(1 - s, 1e-12, 1)))
    return loss, (s * w - pos_weight * y) / len(y)


def adamw(p: dict, g: dict, state: dict, lr: float, step: int, wd: float = 1e-4, b1: float = 0.9,
          b2: float = 0.999, eps: float = 1e-8) -> None:
    for k in p:
        m = state.setdefault(("m", k), np.zeros_like(p[k]))
        v = state.setdefault(("v", k), np.zeros_like(p[k]))
        m *= b1
        m += (1 - b1) * g[k]
        v *= b2
        v += (1 - b2) * g[k] * g[k]
        mhat = m / (1 - b1 ** step)
        vhat = v / (1 - b2 ** step)
        p[k] -= lr * (mhat / (np.sqrt(vhat) + eps) + wd * p[k])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return _matrix(batch.column("numerics"), np.float64), _matrix(batch.column("categories"), np.int64)


def shard_count(rows: int, least: int = 4) -> int:
    """Shards for so many training rows: an epoch takes as long on a large table, given the cores."""
    return max(least, math.ceil(rows / SHARD_ROWS))


def shard_rows(rows: DataFrame, shards: int, seed: int, key: str = "loan_id") -> DataFrame:
    """Fix the shard of each row by a keyed hash, so training does not depend on input partitioning."""
    return rows.repartition(shards, (key_hash(seed, "shard", F.col(key)) % shards).alias("_s"))


def _mini_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numerics, categories and labels of ``size`` rows at a time; the last may have fewer."""
    left = None
    for batch in batches:
        part = (*_arrays(batch), batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64))
        if left is not None and len(left[2]):
            part = tuple(np.concatenate(pair) for pair in zip(left, part))
        full = len(part[2]) // size * size
        for start in range(0, full, size):
            yield tuple(x[start : start + size] for x in part)
        left = tuple(x[full:] for x in part)
    if left is not None and len(left[2]):
        yield left


def train_epoch(rows: DataFrame, params: dict, epoch: int, lr: float, pos_weight: float, seed: int,
                batch: int = 256, dropout: float = 0.2, key: str = "loan_id") -> tuple[dict, float, int]:
    """One data-parallel epoch; returns averaged weights, mean loss and rows seen.

    Steps are taken in single precision, as is usual for networks, and the
    weights of all layers lie in one vector, so that a step updates them at once."""
    names = sorted(params)
    shapes = {k: params[k].shape for k in names}
    order = rows.sortWithinPartitions(key_hash(seed, f"epoch{epoch}", F.col(key)))

    def run(batches):
        weights, start = np.concatenate([params[k].reshape(-1) for k in names]).astype(np.float32), 0
        p = {}
        for k in names:
            p[k] = weights[start : start + params[k].size].reshape(shapes[k])
            start += params[k].size
        state, step, n, total = {}, 0, 0, 0.0
        rng = np.random.default_rng([seed, epoch])
        for xn, xc, y in _mini_batches(batches, batch):
            xn, y = xn.astype(np.float32), y.astype(np.float32)
            logit, cache = forward(p, xn, xc, rng, dropout)
            loss, dlogit = loss_and_grad(logit, y, pos_weight)
            step += 1
            grads = backward(p, cache, xc, dlogit)
            adamw({"all": weights}, {"all": np.concatenate([grads[k].reshape(-1) for k in names])}, state, lr, step)
            n += len(y)
            total += float(loss.sum(dtype=np.float64))
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total]), pa.array([weights.astype(np.float64)])], ["n", "loss", "w"])

    parts = order.select(key, "numerics", "categories", "label").mapInArrow(run, "n long, loss double, w array<double>").toArrow()
    sizes = parts["n"].to_numpy()
    n_all = int(sizes.sum())
    avg = np.zeros(sum(int(np.prod(shapes[k])) for k in names))
    for size, weights in zip(sizes, parts["w"]):
        avg += weights.values.to_numpy() * (size / n_all)
    out, pos = {}, 0
    for k in names:
        size = int(np.prod(shapes[k]))
        out[k] = avg[pos:pos + size].reshape(shapes[k])
        pos += size
    return out, sum(parts["loss"].to_pylist()) / max(n_all, 1), n_all


def score(rows: DataFrame, params: dict, key: str = "loan_id", keep: Sequence[str] = ()) -> DataFrame:
    """(key, p) and the columns ``keep``, by a forward pass over each Arrow batch."""
    names = [key, *keep]
    schema = T.StructType([rows.schema[c] for c in names] + [T.StructField("p", T.DoubleType())])

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                logit, _ = forward(params, *_arrays(batch))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(1 / (1 + np.exp(-logit)))], [*names, "p"])

    return rows.select(*names, "numerics", "categories").mapInArrow(run, schema)


def params_frame(spark, params: dict) -> DataFrame:
    return spark.createDataFrame([(k, list(v.shape), v.reshape(-1).tolist()) for k, v in sorted(params.items())],
                                 "name string, shape array<int>, value array<double>")


def params_from_frame(df: DataFrame) -> dict:
    return {r["name"]: np.asarray(r["value"]).reshape(r["shape"]) for r in df.collect()}
