"""Exact path-dependent TreeSHAP for MLlib tree ensembles, over whole tables.

The tree structure (splits, leaf values, training counts per node) is read
from the saved model's node table; it is as large as the model, never as the
data, and travels to the tasks inside the function closure. Rows are scored in
Arrow batches by ``mapInPandas``.

For a leaf with value v reached through conditions on the distinct features
F (|F| = d), let z_j be the product of the training-count ratios of the
conditions on feature j and o_j(x) = 1 when x meets all of them. The
path-dependent value function of the leaf is v * prod_{j in S} o_j *
prod_{j not in S} z_j, whose Shapley value for feature i is

    v * (o_i - z_i) * sum_k k! (d - k - 1)! / d! * [t^k] prod_{j != i} (z_j + o_j t).

Summing over leaves and trees (times the tree weight, and times 2 for MLlib's
boosted log-odds) gives attributions that add up, with the expected value, to
the model's log-odds margin (Lundberg et al., 2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_trees(spark: SparkSession, model_path: str) -> list[dict]:
    """Nodes of every tree of a saved MLlib tree-ensemble model, as plain lists."""
    rows = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        t = trees.setdefault(r["treeID"], {})
        thr = r["leftCategoriesOrThreshold"]
        t[r["id"]] = (r["prediction"], float(r["rawCount"]), r["leftChild"], r["rightChild"], r["featureIndex"],
                      thr[0] if thr else None)
    return [trees[k] for k in sorted(trees)]


def rule_tree(rule: tuple, names: Sequence[str]) -> dict:
    """The nodes of a tree that is given as data, in the form of :func:`read_trees`.

    A rule is (feature, cut, yes, no), with rules for loans below the cut and for
    the others, or a leaf (value, cover); cover is the number of loans behind it."""
    nodes: dict[int, tuple] = {}

    def add(part: tuple) -> int:
        number = len(nodes)
        nodes[number] = ()
        if len(part) == 2:
            nodes[number] = (part[0], float(part[1]), -1, -1, -1, None)
        else:
            yes, no = add(part[2]), add(part[3])
            nodes[number] = (0.0, nodes[yes][1] + nodes[no][1], yes, no, names.index(part[0]), part[1])
        return number

    add(rule)
    return nodes


def leaf_paths(nodes: dict) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """(leaf value, [(feature, threshold, goes_left, count_ratio), ...]) per leaf."""
    out = []
    stack = [(0, [])]
    while stack:
        nid, path = stack.pop()
        pred, count, left, right, feat, thr = nodes[nid]
        if left < 0:
            out.append((pred, path))
            continue
        for child, go_left in ((left, True), (right, False)):
            ratio = nodes[child][1] / count if count > 0 else 0.0
            stack.append((child, path + [(feat, thr, go_left, ratio)]))
    return out


def compile_ensemble(trees: list[dict], weights: Sequence[float], scale: float) -> list[tuple]:
    """Per leaf: (scaled value, features, per-feature zero fractions, conditions)."""
    leaves = []
    for nodes, w in zip(trees, weights):
        for value, path in leaf_paths(nodes):
            feats = sorted({f for f, _, _, _ in path})
            z = [math.prod(r for f, _, _, r in path if f == j) for j in feats]
            leaves.append((value * w * scale, feats, z, [(f, t, g) for f, t, g, _ in path]))
    return leaves


def expected_value(leaves: list[tuple]) -> float:
    return float(sum(v * math.prod(z) for v, _, z, _ in leaves))


def shap_values(x: np.ndarray, leaves: list[tuple], n_features: int, strict: bool = False) -> np.ndarray:
    """Attributions (rows x features) for a batch of feature rows.

    MLlib's trees send values up to the threshold left; with ``strict`` only those below it go there."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for value, feats, z, conds in leaves:
        d = len(feats)
        if d == 0:
            continue
        ones = {j: np.ones(n, dtype=bool) for j in feats}
        for f, thr, left in conds:
            below = x[:, f] < thr if strict else x[:, f] <= thr
            ones[f] &= below if left else ~below
        o = [ones[j].astype(float) for j in feats]
        weights = [math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)]
        for a, i in enumerate(feats):
            poly = np.zeros((n, d))
            poly[:, 0] = 1.0
            deg = 0
            for b in range(d):
                if b == a:
                    continue
                nxt = poly * z[b]
                nxt[:, 1:deg + 2] += poly[:, :deg + 1] * o[b][:, None]
                poly, deg = nxt, deg + 1
            s = poly @ np.array(weights)
            phi[:, i] += value * (o[a] - z[a]) * s
    return phi


def attributions(rows: DataFrame, features_col: str, names: Sequence[str], leaves: list[tuple],
                 key: str = "loan_id", strict: bool = False) -> DataFrame:
    """Long table (key, feature, feature_value, attribution) for every row; ``features_col`` is a vector or an array."""
    names = list(names)
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("feature", T.StringType()),
                           T.StructField("feature_value", T.DoubleType()), T.StructField("attribution", T.DoubleType())])
    is_array = isinstance(rows.schema[features_col].dataType, T.ArrayType)
    arr = rows.select(key, (F.col(features_col) if is_array else vector_to_array(features_col)).alias("_x"))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy()).astype(float)
            phi = shap_values(x, leaves, len(names), strict)
            n, m = x.shape
            yield pd.DataFrame({key: np.repeat(pdf[key].to_numpy(), m), "feature": np.tile(np.array(names), n),
                                "feature_value": x.reshape(-1), "attribution": phi.reshape(-1)})

    return arr.mapInPandas(run, schema)
