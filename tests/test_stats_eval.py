"""Tail probabilities, curve metrics and the rank test against direct computations."""

import math
import random

import numpy as np

from mercato.functions.stats import betainc, normal_sf, t_two_sided
from mercato.operators.evaluation import best_threshold, confusion_metrics, pr_curve_auc, roc_curve_auc


def test_normal_tail():
    assert abs(2 * normal_sf(1.959963984540054) - 0.05) < 1e-12
    assert abs(normal_sf(0.0) - 0.5) < 1e-15


def test_student_t_two_sided():
    # Two-sided 5% critical values of Student's t.
    for t, df in ((12.706204736174707, 1), (2.2281388519649385, 10), (1.9839715184496334, 100)):
        assert abs(t_two_sided(t, df) - 0.05) < 1e-9
    assert abs(betainc(2.0, 3.0, 0.4) - 0.5248) < 1e-12


def separable(spark):
    data = [(0, 0.1), (0, 0.2), (0, 0.3), (0, 0.4), (1, 0.75), (1, 0.8), (1, 0.9), (1, 0.95)]
    return spark.createDataFrame(data, "label int, score double")


def test_separable_scores(spark):
    s = separable(spark)
    roc = roc_curve_auc(s).collect()
    assert all(abs(r["auc"] - 1.0) < 1e-12 for r in roc)
    best = {r["metric"]: r["threshold"] for r in best_threshold(s).collect()}
    assert best == {"youden": 0.75, "f1": 0.75}
    cm = confusion_metrics(s, 0.8).collect()[0]
    assert (cm["tp"], cm["fp"], cm["tn"], cm["fn"]) == (3, 0, 4, 1)


def test_auc_matches_rank_statistic(spark):
    rng = random.Random(3)
    data = [(int(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(400)]
    s = spark.createDataFrame(data, "label int, score double")
    auc = roc_curve_auc(s).first()["auc"]
    pos = [x for y, x in data if y == 1]
    neg = [x for y, x in data if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(auc - brute) < 1e-12
    pr = pr_curve_auc(s).collect()
    # Points in descending threshold order, as the curve is traced.
    pts = [(r["recall"], r["precision"]) for r in sorted(pr, key=lambda r: -r["threshold"])]
    area, prev = 0.0, (0.0, 1.0)
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    assert math.isclose(pr[0]["pr_auc"], area, rel_tol=1e-9)
    assert np.isclose(pr[0]["base_rate"], len(pos) / len(data))
