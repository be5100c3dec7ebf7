"""Tree SHAP of MLlib boosted trees: additivity and agreement with brute-force Shapley values."""

import itertools
import math
import random
import tempfile

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from mercato.operators import explain
from mercato.operators.explain import pack_trees, read_trees, tree_shap_batch


def _nodes(rows, tid):
    out = {}
    for r in rows:
        if r["treeID"] == tid:
            nd = r["nodeData"]
            out[nd["id"]] = nd
    return out


def _cond_expectation(nodes, x, present, nid=0):
    """E[f(x) | x_S] under the path-dependent (cover-weighted) rule, by recursion."""
    n = nodes[nid]
    if n["leftChild"] < 0:
        return n["prediction"]
    f = n["split"]["featureIndex"]
    thr = n["split"]["leftCategoriesOrThreshold"][0]
    if f in present:
        child = n["leftChild"] if x[f] <= thr else n["rightChild"]
        return _cond_expectation(nodes, x, present, child)
    lc, rc = nodes[n["leftChild"]], nodes[n["rightChild"]]
    cover = n["impurityStats"][0]
    return (lc["impurityStats"][0] * _cond_expectation(nodes, x, present, n["leftChild"])
            + rc["impurityStats"][0] * _cond_expectation(nodes, x, present, n["rightChild"])) / cover


def _brute(rows, weights, x, k):
    phi = np.zeros(k)
    for tid, w in enumerate(weights):
        nodes = _nodes(rows, tid)
        for i in range(k):
            others = [j for j in range(k) if j != i]
            for size in range(k):
                for s in itertools.combinations(others, size):
                    wt = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
                    phi[i] += 2 * w * wt * (_cond_expectation(nodes, x, set(s) | {i}) - _cond_expectation(nodes, x, set(s)))
    return phi


def test_tree_shap_additive_and_exact(spark):
    rng = random.Random(11)
    data = []
    for _ in range(300):
        x = [rng.random() for _ in range(4)]
        y = float(x[0] + 0.5 * x[1] * x[2] + 0.2 * rng.random() > 0.8)
        data.append((Vectors.dense(x), y, 1.0 + y * 0.25))
    df = spark.createDataFrame(data, ["features", "label", "w"])
    model = GBTClassifier(maxIter=5, maxDepth=3, weightCol="w", seed=42).fit(df)
    path = tempfile.mkdtemp(prefix="mercato-shap-")
    rows, weights, depth = read_trees(spark, model, path + "/m")
    trees, expected = pack_trees(rows, weights, depth)
    scored = model.transform(df).select(vector_to_array("features").alias("x"), vector_to_array("rawPrediction").alias("raw")).collect()
    x = np.array([r["x"] for r in scored])
    phi = tree_shap_batch(x, trees, 4)
    margin = np.array([2 * r["raw"][1] for r in scored])
    assert np.allclose(phi.sum(axis=1) + expected, margin, rtol=1e-6, atol=1e-9)
    for i in range(3):
        assert np.allclose(phi[i], _brute(rows, weights, x[i], 4), atol=1e-9)


def _random_nodes(rng, depth, n_features):
    """Node rows of one made-up tree, as a saved model lists them."""
    rows = []

    def grow(level, cover):
        split = {"featureIndex": rng.randrange(n_features), "leftCategoriesOrThreshold": [rng.random()]}
        node = {"id": len(rows), "prediction": rng.random(), "impurityStats": [cover], "leftChild": -1, "rightChild": -1, "split": split}
        rows.append({"treeID": 0, "nodeData": node})
        if level < depth:
            share = rng.uniform(0.2, 0.8)
            node["leftChild"], node["rightChild"] = grow(level + 1, cover * share), grow(level + 1, cover * (1 - share))
        return node["id"]

    grow(0, 100.0)
    return rows


def test_rows_with_equal_paths_share_their_values(monkeypatch):
    rng = random.Random(3)
    rows = _random_nodes(rng, 5, 4)
    trees, _ = explain.pack_trees(rows, [1.0], 5)
    x = np.array([[rng.random() for _ in range(4)] for _ in range(3)] * 200)
    worked_out, leaf_values = [], explain.leaf_values
    monkeypatch.setattr(explain, "leaf_values", lambda tree, leaf, pattern: worked_out.append(len(leaf)) or leaf_values(tree, leaf, pattern))
    phi = explain.tree_shap_batch(x, trees, 4)
    assert worked_out[0] <= 3 * 32, "at most one value per distinct row and leaf"
    assert np.allclose(phi[:3], [_brute(rows, [1.0], row, 4) for row in x[:3]], atol=1e-9)
    monkeypatch.setattr(explain, "LOOKUP_SIZE", 0)
    monkeypatch.setattr(explain, "CELLS", 1)
    assert np.allclose(explain.tree_shap_batch(x, trees, 4), phi, atol=1e-12)
