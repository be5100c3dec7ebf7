"""Scores depend only on what was known and on what training fixed."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import late_delivery, matrices, models
from mercato.operators.explain import linear_values
from mercato.operators.scoring import save_churn_scorer, score_customers
from mercato.sources.tables import Tables, load_tables
from tests.fixtures import make_tables, money, ts


def test_seller_record_against_brute_force(spark):
    """Made-up orders of two sellers; some deliveries precede their purchase."""
    rng, start = random.Random(3), ts("2018-01-01 00:00:00")
    orders, lines = [], []
    for n in range(80):
        bought = start + timedelta(hours=rng.randrange(600))
        done = bought + timedelta(hours=rng.randrange(-30, 200)) if rng.random() < 0.8 else None
        orders.append((f"o{n}", f"c{n}", "delivered" if done else "shipped", bought, None, None, done, bought + timedelta(hours=90)))
        lines += [(f"o{n}", i, "p", s, start, money(1), money(1)) for i, s in enumerate(rng.choice(["a", "b", "ab", "aa"]))]
    sellers = {o[0]: {x[3] for x in lines if x[0] == o[0]} for o in orders}

    def share(order, seller):
        known = [o for o in orders if o[6] and o[6] < order[3] and o is not order and seller in sellers[o[0]]]
        return (sum(o[6] > o[7] for o in known) + late_delivery.PRIOR_LATE) / (len(known) + late_delivery.PRIOR_DELIVERIES)

    got = {r[0]: r[1] for r in late_delivery.seller_record(make_tables(spark, shop_orders=orders, order_items=lines)).collect()}
    assert got == {o[0]: pytest.approx(np.mean([share(o, s) for s in sellers[o[0]]])) for o in orders}


def test_test_cohort_takes_the_fills_of_training(spark, sf001):
    t = load_tables(spark, sf001)
    train = matrices.lifetime_feature_matrix(t)
    test = matrices.lifetime_feature_matrix(t, models.TEST_CUTOFF, like=train)
    assert test.features == train.features and test.fills == train.fills
    nobody = Tables.from_frames({**t.by_name(), "sellers": t.sellers.limit(0)})
    blind = matrices.lifetime_feature_matrix(nobody, models.TEST_CUTOFF, like=train)
    assert [r[0] for r in blind.frame.select("distance_km").distinct().collect()] == [train.fills["distance_km"]]
    nulls = train.frame.agg(*[F.count_if(F.col(f).isNull()) for f in train.features]).first()
    assert not any(nulls)


def test_customers_score_alike_in_any_company(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    save_churn_scorer(t, str(tmp_path))
    everyone = {r["customer_unique_id"]: r for r in score_customers(t, str(tmp_path)).collect()}
    ranks = sorted(everyone.values(), key=lambda r: (-r["score"], r["customer_unique_id"]))
    assert [r["risk_rank"] for r in ranks] == list(range(1, len(ranks) + 1))
    assert [r["at_risk"] for r in ranks] == sorted((r["at_risk"] for r in ranks), reverse=True)
    # The latest purchase sets the date of scoring, so its buyer stays in the smaller table.
    last = max(everyone.values(), key=lambda r: r["last_order"])["customer_unique_id"]
    half = t.buyers.where((F.pmod(F.xxhash64("customer_unique_id"), F.lit(2)) == 0) | (F.col("customer_unique_id") == last))
    fewer = score_customers(Tables.from_frames({**t.by_name(), "buyers": half}), str(tmp_path)).collect()
    assert 0 < len(fewer) < len(everyone)
    assert all(r["score"] == pytest.approx(everyone[r["customer_unique_id"]]["score"], abs=1e-9) for r in fewer)


def test_halving_keeps_the_best_third_and_linear_values_add_up(spark):
    rng = random.Random(2)
    rows = [(f"p{i}", x := rng.gauss(0, 1), rng.gauss(0, 1), int(x + rng.gauss(0, 1) > 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_unique_id string, a double, b double, churn int")
    plan = [models.Candidate(f"c{i}", "logistic", {"C": c}) for i, c in enumerate((1e-6, 0.1, 1.0, 10.0))]
    results = models.successive_halving(df, df, ("a", "b"), plan, trees=2)
    assert [r.trees for r in results] == [18, 6, 6, 2, 2, 2, 2]
    assert results[0].name in {r.name for r in results[1:3]} and results[1].auc >= results[2].auc > 0.7
    model = models.fit_candidate(results[0], df, ("a", "b"), 20)
    sums = linear_values(model, df, df, ("a", "b")).groupBy("customer_unique_id").agg(F.sum("shap").alias("s"))
    joined = models.churn_probability(model, df).join(sums, "customer_unique_id").select("s", "score").collect()
    base = {round(np.log(r["score"] / (1 - r["score"])) - r["s"], 6) for r in joined}
    assert len(base) == 1
