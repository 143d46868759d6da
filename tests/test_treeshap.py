"""TreeSHAP attributions on a small boosted ensemble: they add up to the
model's log-odds and equal brute-force Shapley values of the path-dependent
value function."""

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators import treeshap


def _value(nodes, x, subset, nid=0):
    pred, count, left, right, feat, thr = nodes[nid]
    if left < 0:
        return pred
    if feat in subset:
        return _value(nodes, x, subset, left if x[feat] <= thr else right)
    return sum(nodes[c][1] / count * _value(nodes, x, subset, c) for c in (left, right))


def _brute(trees, weights, x, m):
    phi = np.zeros(m)
    for nodes, w in zip(trees, weights):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for k in range(m):
                for s in itertools.combinations(others, k):
                    wt = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    phi[i] += 2 * w * wt * (_value(nodes, x, set(s) | {i}) - _value(nodes, x, set(s)))
    return phi


def test_attributions_sum_to_margin_and_match_brute_force(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.normal(size=(3, 400))
    y = (rng.random(400) < 1 / (1 + np.exp(-(1.5 * a - b)))).astype(float)
    df = spark.createDataFrame([(i, float(p), float(q), float(r), float(t)) for i, (p, q, r, t) in
                                enumerate(zip(a, b, c, y))], "loan_id long, a double, b double, c double, label double")
    feats = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(feats)
    path = os.path.join(tempfile.mkdtemp(prefix="treeshap-"), "m")
    model.write().save(path)
    trees = treeshap.read_trees(spark, path)
    leaves = treeshap.compile_ensemble(trees, model.treeWeights, 2.0)
    base = treeshap.expected_value(leaves)
    att = treeshap.attributions(feats, "features", ["a", "b", "c"], leaves)
    sums = {r["loan_id"]: r["s"] for r in att.groupBy("loan_id").agg(F.sum("attribution").alias("s")).collect()}
    probs = model.transform(feats).select("loan_id", vector_to_array("probability")[1].alias("p"), "a", "b", "c").collect()
    for r in probs[:50]:
        assert base + sums[r["loan_id"]] == pytest.approx(math.log(r["p"] / (1 - r["p"])), abs=1e-9)
    x = np.array([[r["a"], r["b"], r["c"]] for r in probs[:10]])
    got = treeshap.shap_values(x, leaves, 3)
    for row, g in zip(x, got):
        assert g == pytest.approx(_brute(trees, model.treeWeights, row, 3), abs=1e-9)
