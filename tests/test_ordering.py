"""The global-order helpers agree with a plain sort, including a hot group."""

import random

import numpy as np
from pyspark.sql import functions as F

from mercato.functions.ordering import exact_percentiles, global_rank, prefix_sums, previous_values


def make(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of all rows; values repeat, and some values and groups are NULL.
        g = "hot" if rng.random() < 0.34 else rng.choice([None, *(f"g{k}" for k in range(20))])
        v = None if rng.random() < 0.02 else float(rng.randint(-50, 500)) / 4
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v double"), rows


def test_exact_percentiles_match_numpy(spark):
    df, rows = make(spark)
    got = {r["g"]: (r["p50"], r["p90"], r["p0"]) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p0": 0.0}).collect()}
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None])
        exp = (np.quantile(vals, 0.5), np.quantile(vals, 0.9), np.quantile(vals, 0.0))
        assert np.allclose(got[g], exp), (g, got[g], exp)


def test_prefix_sums_and_rank(spark):
    df, rows = make(spark)
    df = df.where("v IS NOT NULL")
    res = prefix_sums(df, ["g"], ["v", "id"], {"n_before": F.lit(1), "v_before": F.col("v")}, bucket=F.floor(F.col("v") / 10)).collect()
    by = {}
    for r in sorted((r for r in rows if r[2] is not None), key=lambda r: (r[1] or "", r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    expected = {}
    for g, lst in by.items():
        acc = 0.0
        for k, r in enumerate(lst):
            expected[r[0]] = (k, acc)
            acc += r[2]
    for r in res:
        k, acc = expected[r["id"]]
        assert r["n_before"] == k and abs(r["v_before"] - acc) < 1e-9
    ranked = {r["id"]: r["rank"] for r in global_rank(df, ["v", "id"], bucket=F.floor(F.col("v") / 10)).collect()}
    order = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[0]))
    assert all(ranked[r[0]] == i + 1 for i, r in enumerate(order))


def test_previous_values(spark):
    df, rows = make(spark)
    df = df.where("v IS NOT NULL")
    res = {r["id"]: r["prev_id"] for r in previous_values(df, ["g"], ["v", "id"], {"prev_id": F.col("id")}, bucket=F.floor(F.col("v") / 10)).collect()}
    by = {}
    for r in sorted((r for r in rows if r[2] is not None), key=lambda r: (r[1] or "", r[2], r[0])):
        by.setdefault(r[1], []).append(r[0])
    for lst in by.values():
        assert res[lst[0]] is None
        for a, b in zip(lst, lst[1:]):
            assert res[b] == a
