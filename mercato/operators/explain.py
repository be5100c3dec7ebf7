"""Explanations of the churn models: linear and tree SHAP values for every scored person.

Linear SHAP is column arithmetic. Tree SHAP (path-dependent, Lundberg, Erion
and Lee 2018) needs the trees' structure: it is read from the saved model
(bounded by the model's size, not the data's), shipped to the executors with
the task closure, and evaluated per Arrow batch with NumPy in ``mapInPandas``.
For each leaf, the conditional expectation over a feature set S is a product
game, so the Shapley value of a feature is an elementary symmetric polynomial
of the other path features' "on path" indicators and cover fractions. These
indicators take few values at a leaf, so each combination that occurs in a
batch is worked out once and the rows look their values up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.features import PERSON
from mercato.operators.models import RFM_FEATURES, boosted_fit, logistic_fit

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- linear


def linear_values(model: PipelineModel, background: DataFrame, rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per person and feature: coefficient × (scaled value − background mean of the scaled feature)."""
    coefficients = [float(c) for c in model.stages[-1].coefficients]
    scaler = PipelineModel(stages=model.stages[:-1])
    means = scaler.transform(background).select(vector_to_array("features").alias("v")).agg(
        F.array(*[F.avg(F.col("v")[i]) for i in range(len(features))])
    )
    scored = scaler.transform(rows).select(PERSON, vector_to_array("features").alias("v")).withColumn("mean", means.scalar())
    cells = F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.lit(coefficients[i]) * (F.col("v")[i] - F.col("mean")[i])).alias("shap"))
        for i, f in enumerate(features)
    ])
    return scored.select(PERSON, F.explode(cells).alias("x")).select(PERSON, "x.feature", "x.shap")


def shap_linear(t) -> DataFrame:
    """The contributions of each RFM feature to the logistic churn score of every test person, in log-odds."""
    model, train, test = logistic_fit(t)
    return linear_values(model, train, test, RFM_FEATURES)


# ---------------------------------------------------------------- trees


@dataclass
class PackedTree:
    """One tree as arrays over its S splits and L leaves, with one slot for each of the up to D features on a leaf's path.

    A row's pattern at a leaf has one bit per split on the path, set if the row would follow the path there.
    """

    value: np.ndarray  # (L,) leaf value already scaled to log-odds
    zero: np.ndarray  # (L, D) product of cover fractions of the slot's splits (1 for padding)
    feat: np.ndarray  # (L, D) feature index of the slot (-1 for padding)
    slot: np.ndarray  # (L, depth) slot of each split on the path (-1 past its end)
    split_feat: np.ndarray  # (S,) feature tested by each split
    split_thr: np.ndarray  # (S,) its threshold; rows up to it go left
    left_bits: np.ndarray  # (S, L) what going left at a split adds to the pattern
    right_bits: np.ndarray  # (L,) pattern of a row that goes right everywhere


def _pack_tree(nodes: dict[int, dict], scale: float) -> list[tuple[list, float, float]]:
    """Leaves of one tree: (path [(split node, went_left, fraction)], value, cover)."""
    out = []
    stack = [(0, [])]
    while stack:
        nid, path = stack.pop()
        n = nodes[nid]
        if n["left"] < 0:
            out.append((path, n["prediction"] * scale, n["cover"]))
            continue
        for child, left in ((n["left"], True), (n["right"], False)):
            frac = nodes[child]["cover"] / n["cover"] if n["cover"] > 0 else 0.0
            stack.append((child, path + [(nid, left, frac)]))
    return out


def pack_trees(node_rows: list, tree_weights: list[float], depth: int) -> tuple[list[PackedTree], float]:
    """Pack trees read from a saved model's node table; returns the trees and the expected margin."""
    by_tree: dict[int, dict[int, dict]] = {}
    for r in node_rows:
        nd = r["nodeData"]
        split = nd["split"]
        thr = split["leftCategoriesOrThreshold"]
        by_tree.setdefault(r["treeID"], {})[nd["id"]] = {
            "prediction": nd["prediction"], "cover": nd["impurityStats"][0],
            "left": nd["leftChild"], "right": nd["rightChild"],
            "feature": split["featureIndex"], "threshold": thr[0] if thr else 0.0,
        }
    packed, expected_total = [], 0.0
    for tid in sorted(by_tree):
        nodes = by_tree[tid]
        # MLlib's boosted classifier predicts log-odds of 2 · Σ weight · tree.
        leaves = _pack_tree(nodes, 2.0 * tree_weights[tid])
        splits = {nid: i for i, nid in enumerate(n for n in nodes if nodes[n]["left"] >= 0)}
        slots = [{f: i for i, f in enumerate(dict.fromkeys(nodes[nid]["feature"] for nid, _, _ in path))} for path, _, _ in leaves]
        L, D = len(leaves), max(1, *map(len, slots))
        value, zero = np.zeros(L), np.ones((L, D))
        feat, slot = np.full((L, D), -1), np.full((L, depth), -1)
        left_bits, right_bits = np.zeros((len(splits), L)), np.zeros(L)
        root_cover = nodes[0]["cover"]
        for li, (path, val, cover) in enumerate(leaves):
            value[li] = val
            expected_total += val * (cover / root_cover if root_cover > 0 else 0.0)
            for k, (nid, left, frac) in enumerate(path):
                f = nodes[nid]["feature"]
                s = slot[li, k] = slots[li][f]
                zero[li, s] *= frac
                feat[li, s] = f
                left_bits[splits[nid], li] = 2.0**k if left else -(2.0**k)
                right_bits[li] += 0.0 if left else 2.0**k
        packed.append(PackedTree(
            value, zero, feat, slot, np.array([nodes[n]["feature"] for n in splits], dtype=np.int64),
            np.array([nodes[n]["threshold"] for n in splits]), left_bits, right_bits,
        ))
    return packed, expected_total


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - 1 - k) / factorial(d) for k in range(d)])


def leaf_values(tree: PackedTree, leaf: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Shapley value of every slot (n × D) for n pairs of a leaf and a pattern there."""
    zero = tree.zero[leaf]
    one = np.ones_like(zero)
    for k in range(tree.slot.shape[1]):
        slot = tree.slot[leaf, k]
        off = np.flatnonzero((slot >= 0) & (pattern >> k & 1 == 0))
        one[off, slot[off]] = 0.0
    n, D = zero.shape
    weights = _shapley_weights(D)
    out = np.empty((n, D))
    for i in range(D):
        coef = np.zeros((n, D))
        coef[:, 0] = 1.0
        for j in range(D):
            if j != i:
                shifted = np.concatenate([np.zeros((n, 1)), coef[:, :-1]], axis=1)
                coef = coef * zero[:, j : j + 1] + shifted * one[:, j : j + 1]
        out[:, i] = tree.value[leaf] * (one[:, i] - zero[:, i]) * (coef @ weights)
    return out


# Pairs of leaf and pattern that a lookup by position may cover, and numbers held at once while values are added up.
LOOKUP_SIZE = 2**22
CELLS = 2**20


def _distinct(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys below ``size`` and the place of every key among them."""
    if size > LOOKUP_SIZE:
        found, place = np.unique(keys, return_inverse=True)
        return found, place.reshape(keys.shape)
    seen = np.zeros(size, dtype=bool)
    seen[keys] = True
    found = np.flatnonzero(seen)
    place = np.zeros(size, dtype=np.int64)
    place[found] = np.arange(found.size)
    return found, place[keys]


def tree_shap_batch(x: np.ndarray, trees: list[PackedTree], n_features: int) -> np.ndarray:
    """Path-dependent SHAP values (rows × features) of a batch for packed trees."""
    phi = np.zeros((x.shape[0], n_features))
    for tree in trees:
        (L, D), depth = tree.zero.shape, tree.slot.shape[1]
        rows = max(1, CELLS // (L * D))
        to_feature = (tree.feat.reshape(-1, 1) == np.arange(n_features)).astype(np.float64)
        left = (x[:, tree.split_feat] <= tree.split_thr).astype(np.float64)
        keys = (left @ tree.left_bits + tree.right_bits).astype(np.int64) + (np.arange(L) << depth)
        found, place = _distinct(keys, L << depth)
        values = leaf_values(tree, found >> depth, found & ((1 << depth) - 1))
        for start in range(0, x.shape[0], rows):
            part = slice(start, start + rows)
            phi[part] += values[place[part]].reshape(-1, L * D) @ to_feature
    return phi


def read_trees(spark: SparkSession, gbt_model, path: str) -> tuple[list, list[float], int]:
    """Save a fitted boosted model under ``path`` and read back its node table."""
    gbt_model.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    return rows, list(gbt_model.treeWeights), gbt_model.getMaxDepth()


def shap_values(scored_rows: DataFrame, features: tuple[str, ...], trees: list[PackedTree], key: str = PERSON) -> DataFrame:
    """Long (key, feature, shap) table from ``mapInPandas`` over rows carrying the feature columns."""
    names = list(features)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=np.float64)
            phi = tree_shap_batch(x, trees, len(names))
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "shap": phi.reshape(-1),
            })

    return scored_rows.select(key, *names).mapInPandas(explain, f"{key} string, feature string, shap double")


@dataclass
class TreeExplanation:
    values: DataFrame
    expected_value: float
    features: tuple[str, ...]


def shap_tree(t, model_path: str) -> TreeExplanation:
    """Tree SHAP of the boosted churn model for every test-cohort person (no sampling)."""
    fit = boosted_fit(t)
    rows, weights, depth = read_trees(t.spark, fit.model.stages[-1], model_path)
    trees, expected = pack_trees(rows, weights, depth)
    values = shap_values(fit.test.frame, fit.features, trees)
    return TreeExplanation(values, expected, fit.features)


def mean_abs_shap(values: DataFrame) -> DataFrame:
    """Mean absolute SHAP value per feature."""
    return values.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))

