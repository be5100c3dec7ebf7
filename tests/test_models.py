"""The balanced logistic model reaches the optimum of its stated objective; scaling uses the population deviation."""

import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline

from mercato.operators.models import churn_probability, fit_logistic, fit_tasks, scaling_stages, spread_rows


def _data(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.gauss(0, 1), rng.gauss(2, 3), 7.0  # the third feature is constant
        y = int(rng.random() < 1 / (1 + np.exp(-(0.8 * a - 0.3 * b + 1.5))))
        rows.append((f"p{i}", a, b, c, y))
    return spark.createDataFrame(rows, "customer_unique_id string, a double, b double, c double, churn int"), rows


def test_scaling_uses_population_deviation(spark):
    df, rows = _data(spark)
    model = Pipeline(stages=scaling_stages(("a", "b", "c"), len(rows))).fit(df)
    x = np.array([r["v"] for r in model.transform(df).select(vector_to_array("features").alias("v")).collect()])
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(x[:, :2].var(axis=0), 1, atol=1e-9)
    assert np.allclose(x[:, 2], 0)


def test_logistic_matches_newton_solution(spark):
    df, rows = _data(spark)
    model = fit_logistic(df, ("a", "b", "c"), c=1.0)
    raw = np.array([[r[1], r[2], r[3]] for r in rows])
    y = np.array([r[4] for r in rows], dtype=float)
    mu, sd = raw.mean(axis=0), raw.std(axis=0)
    x = np.where(sd > 0, (raw - mu) / np.where(sd > 0, sd, 1), 0.0)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    # Newton's method on sum(w * logloss) + |beta|^2 / 2 with an unpenalised intercept.
    xb = np.hstack([np.ones((len(y), 1)), x])
    theta = np.zeros(xb.shape[1])
    reg = np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = xb.T @ (w * (p - y)) + reg @ theta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(hess, grad)
    expected = 1 / (1 + np.exp(-xb @ theta))
    got = {r["customer_unique_id"]: r["score"] for r in churn_probability(model, df).select("customer_unique_id", "score").collect()}
    got = np.array([got[r[0]] for r in rows])
    assert np.allclose(got, expected, atol=1e-5)


def test_fits_run_on_few_equal_parts(spark):
    df, _ = _data(spark)
    spread = spread_rows(df.repartition(50))
    assert spread.rdd.getNumPartitions() == 1
    assert spread.exceptAll(df).isEmpty() and spread.count() == df.count()
    spread.unpersist()
    assert [fit_tasks(n, 12) for n in (0, 20_001, 3_000_000, 60_000_000)] == [1, 2, 12, 120]
