"""Forecasts, promises, expected spend and offers use the past only, and their actual values are right."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import shift_days, ts_lit
from mercato.operators import customer_value, forecast, offers, promises
from mercato.operators.orders import DELIVERED_AT, ESTIMATE, PURCHASE
from mercato.sources.tables import Tables, load_tables
from tests.compare import duck
from tests.fixtures import make_tables, money, ts


def with_orders(t, orders):
    return Tables.from_frames({**t.by_name(), "shop_orders": orders})


def shop(spark, sales):
    """Made-up tables with one order per (customer, purchase time, product, price); product p1 is of category n1."""
    names = sorted({s[2] for s in sales})
    return make_tables(
        spark,
        shop_orders=[(f"o{i}", f"c{i}", "shipped", at, None, None, None, None) for i, (_, at, _, _) in enumerate(sales)],
        buyers=[(f"c{i}", person, 1, "x", "SP") for i, (person, *_) in enumerate(sales)],
        order_items=[(f"o{i}", 1, product, "s", at, money(price), money(0)) for i, (_, at, product, price) in enumerate(sales)],
        products=[(p, f"n{p[1:]}", None, None) for p in names],
    )


def test_forecasts_of_steady_new_and_fading_categories(spark, tmp_path):
    now = ts("2018-06-04 00:00:00")
    weeks = [(now - timedelta(weeks=w, hours=-5), w) for w in range(1, 31)]
    sales = [("a", at, "p1", 70) for at, _ in weeks] + [("a", at, "p2", 9) for at, w in weeks if w <= 3]
    sales += [("a", at, "p3", 64) for at, w in weeks if w == 30] + [("a", now, "p4", 5)]
    found = forecast.revenue_forecast(shop(spark, sales), f"{tmp_path}/a").collect()
    assert len(found) == 3 * 16 and {r["week"].weekday() for r in found} == {0}
    by = {(r["part"], r["category_english"], (now.date() - r["week"]).days // 7): r for r in found}
    assert all(by[p, "n1", w]["forecast"] == pytest.approx(70) for p, w in (("test", 8), ("test", 1), ("future", 0), ("future", -7)))
    assert [by["test", "n2", w]["revenue"] for w in (4, 3, 1)] == [0, 9, 9] and by["test", "n2", 1]["forecast"] == 0
    assert by["future", "n2", 0]["forecast"] > 0 and by["future", "n2", 0]["revenue"] is None
    assert 0 <= by["future", "n3", 0]["forecast"] < 64 / 20
    # Ten times the sales within the test weeks leave their forecasts as they are.
    more = [(p, at, c, price * 10 if at >= now - timedelta(weeks=8) else price) for p, at, c, price in sales]
    again = forecast.revenue_forecast(shop(spark, more), f"{tmp_path}/b").where("part = 'test'").collect()
    assert all(r["forecast"] == by["test", r["category_english"], (now.date() - r["week"]).days // 7]["forecast"] for r in again)


def test_level_is_the_weighted_mean_over_all_weeks(spark):
    start = ts("2018-01-01 00:00:00").date()
    revenue = [5.0, 0, 0, 7.0, 1.0, 0]
    rows = [("a", start + timedelta(weeks=i), r) for i, r in enumerate(revenue) if r]
    weekly = spark.createDataFrame(rows, "category_english string, week date, revenue double")
    got = {r["half_life"]: r["level"] for r in forecast.levels(weekly, F.lit(start + timedelta(weeks=6))).collect()}
    for h in forecast.HALF_LIVES:
        weights = [0.5 ** ((5 - i) / h) for i in range(6)]
        assert got[h] == pytest.approx(sum(w * r for w, r in zip(weights, revenue)) / sum(weights))


def test_offers_follow_what_similar_customers_bought_next(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(offers, "PRIOR_CUSTOMERS", 1)
    before, later, after = ts("2018-01-01 00:00:00"), ts("2018-02-01 00:00:00"), ts("2018-05-01 00:00:00")
    sales = [(f"x{i}", at, p, 1) for i in range(4) for at, p in ((before, "p1"), (later, "p7"))]
    sales += [(f"y{i}", before, f"p{2 + i % 5}", 1) for i in range(20)] + [("new", before, "p1", 1), ("new", after, "p7", 1), ("late", after, "p1", 1)]
    found = offers.second_offers(shop(spark, sales), str(tmp_path)).collect()
    per = {}
    for r in sorted(found, key=lambda r: r["offer_rank"]):
        per.setdefault(r["customer_unique_id"], []).append(r)
    assert "late" not in per and all([r["offer_rank"] for r in rows] == [1, 2, 3, 4, 5] for rows in per.values())
    assert all(len({r["category"] for r in rows}) == 5 for rows in per.values())
    first = per["new"][0]
    assert (first["category"], first["bought_before"], first["bought_after"]) == ("n7", False, True)
    assert spark.read.parquet(f"{tmp_path}/hit_rates").first()["hit_rate"] == 1


def test_offers_ignore_what_comes_after_the_cutoff(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    known = with_orders(t, t.orders.where(F.col(PURCHASE) < ts_lit(offers.CUTOFF)))
    full, past = (offers.second_offers(x, f"{tmp_path}/{i}").drop("bought_after") for i, x in enumerate((t, known)))
    assert full.count() > 0 and full.exceptAll(past).isEmpty() and past.exceptAll(full).isEmpty()


def test_promises_are_kept_and_ignore_the_orders_own_fate(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    found = promises.delivery_promises(t, f"{tmp_path}/a")
    summary = spark.read.parquet(f"{tmp_path}/a/summary").first()
    assert abs(summary["new_kept"] - summary["kept_before"]) < 0.05 and summary["new_days"] < summary["stored_days"]
    new = F.col(PURCHASE) >= ts_lit(promises.CUTOFF)
    moved = {c: F.when(new, shift_days(c, d)).otherwise(F.col(c)) for c, d in ((DELIVERED_AT, 9), (ESTIMATE, 4))}
    other = promises.delivery_promises(with_orders(t, t.orders.withColumns(moved)), f"{tmp_path}/b")
    assert found.select("order_id", "new_promise").exceptAll(other.select("order_id", "new_promise")).isEmpty()
    assert found.join(t.orders, "order_id").where((F.col("new_promise") < F.col(PURCHASE)) | F.col("new_promise").isNull()).isEmpty()
    nothing = promises.delivery_promises(with_orders(t, t.orders.where(new)), f"{tmp_path}/c")
    assert nothing.count() == found.count() and nothing.where("new_promise is null").isEmpty()


SPEND = """
SELECT customer_unique_id, sum(CASE WHEN payment_value > 0 THEN payment_value ELSE 0 END) AS spend
FROM shop_orders JOIN buyers USING (customer_id) JOIN order_payments USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp > '2018-05-01' AND order_purchase_timestamp <= '2018-07-30' GROUP BY 1
"""


def test_expected_spend_ignores_the_future(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    found = {r["customer_unique_id"]: r for r in customer_value.customer_value(t, f"{tmp_path}/a").collect()}
    spent = dict(duck(sf001, SPEND).itertuples(index=False))
    assert all(r["spend"] == pytest.approx(float(spent.get(p, 0))) for p, r in found.items())
    ranked = sorted(found.values(), key=lambda r: (-r["expected_spend"], r["customer_unique_id"]))
    assert [r["value_rank"] for r in ranked] == list(range(1, len(found) + 1)) and ranked[-1]["expected_spend"] >= 0
    past = with_orders(t, t.orders.where(F.col(PURCHASE) <= ts_lit("2018-05-02 00:00:00")))
    for r in customer_value.customer_value(past, f"{tmp_path}/b").collect():
        assert r["expected_spend"] == pytest.approx(found[r["customer_unique_id"]]["expected_spend"], abs=1e-9)
