"""Overdue orders are alerted once each, whatever the order of arrival and wherever the watch stops."""

import random
from datetime import timedelta

import pytest

from mercato.sources.tables import SCHEMAS
from mercato.streaming import overdue
from tests.fixtures import ts

START = ts("2018-03-01 00:00:00")


def made_up_orders(n=60, seed=4):
    rng = random.Random(seed)
    for i in range(n):
        bought = START + timedelta(hours=rng.randrange(1500))
        promised = bought + timedelta(hours=rng.randrange(20, 400)) if i % 9 else None
        done = bought + timedelta(hours=rng.randrange(10, 600)) if i % 3 else None
        status = rng.choice(["delivered", "shipped", "canceled", None, "Delivered", "unavailable"])
        yield (f"o{i}", f"c{i}", status, bought, None, None, done, promised)


def expected(orders):
    clock = max(o[3] for o in orders)
    return {
        o[0] for o in orders
        if o[2] not in ("canceled", "unavailable") and o[7] and o[7] < clock and (o[6] > o[7] if o[6] else o[2] != "delivered")
    }


def deliver(spark, folder, number, orders):
    spark.createDataFrame(orders, SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{folder}/source/{number}")


@pytest.fixture
def buyers(spark):
    return spark.createDataFrame([(f"c{i}", f"p{i}", 1, "x", "SP") for i in range(50)], SCHEMAS["buyers"])


@pytest.mark.parametrize("seed", [None, 1])
def test_alerts_follow_the_clock_over_batches_and_runs(spark, tmp_path, buyers, seed):
    orders = list(made_up_orders())
    orders.sort(key=lambda o: o[3]) if seed is None else random.Random(seed).shuffle(orders)
    seen = []
    for run in range(2):
        for part in range(2):
            new = orders[(2 * run + part) * 15 :][:15]
            deliver(spark, tmp_path, 2 * run + part, new)
            seen += new
        overdue.watch_orders(spark, f"{tmp_path}/source/*", buyers, f"{tmp_path}/checkpoint", f"{tmp_path}/store")
        got = overdue.alerts(spark, f"{tmp_path}/store").collect()
        assert sorted(r["order_id"] for r in got) == sorted(expected(seen))
    assert {r["customer_unique_id"] for r in got} == {f"p{o[1:]}" if int(o[1:]) < 50 else None for o in expected(orders)}
    assert all((r["days_late"] is None) == (r["delivered"] is None) for r in got)


def test_a_repeated_batch_raises_nothing_twice(spark, tmp_path, buyers):
    orders = list(made_up_orders(seed=7))
    batches = [spark.createDataFrame(orders[i::3], SCHEMAS["shop_orders"]) for i in range(3)]
    empty = batches[0].limit(0)
    for number, batch in enumerate([empty, *batches, empty]):
        for _ in range(2):
            overdue.alert_batch(batch, number, buyers, str(tmp_path))
    assert sorted(r["order_id"] for r in overdue.alerts(spark, str(tmp_path)).collect()) == sorted(expected(orders))


def test_buyers_are_picked_out_before_any_shuffle(spark, buyers):
    overdue_orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "unknown")], "order_id string, customer_id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = overdue.with_customers(overdue_orders, buyers)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [customer_id" in plan and "LeftSemi, BuildRight" in plan
        assert {(r["order_id"], r["customer_unique_id"]) for r in found.collect()} == {("o1", "p1"), ("o2", "p2"), ("o3", None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
