"""The stored order facts follow their batches, whatever stops in between."""

import pytest

from mercato.operators.facts import order_fact
from mercato.plans import refresh
from tests.compare import assert_same
from tests.fixtures import make_tables, story, ts


def _orders(t, *ids):
    return t.orders.where(t.orders["order_id"].isin(*ids))


def test_batches_replace_move_and_withdraw_orders(spark, tmp_path):
    t, store = story(spark), str(tmp_path)
    assert refresh.current_facts(spark, store).count() == 0
    assert refresh.apply_batch(t, store, 1, _orders(t, "o1", "o2", "o4"))
    january, february = (refresh.month_folders(spark, store)[m] for m in ("2018-01", "2018-02"))
    # Made-up corrections: one order is canceled, one turns out to be bought a month later, one is new.
    changed = spark.createDataFrame([
        ("o1", "c1", "canceled", ts("2018-01-01 10:00:00"), None, None, None, None),
        ("o2", "c2", "delivered", ts("2018-03-15 12:00:00"), None, None, ts("2018-03-20 10:00:00"), ts("2018-03-25 00:00:00")),
        ("o3", "c3", "delivered", ts("2018-03-20 14:00:00"), None, None, ts("2018-03-26 10:00:00"), ts("2018-03-21 00:00:00")),
    ], t.orders.schema)
    assert refresh.apply_batch(t, store, 2, changed)
    folders = refresh.month_folders(spark, store)
    assert "2018-01" not in folders and january not in folders.values()
    assert folders["2018-02"] == february, "a month without changes is not written again"
    newest = changed.where("order_id != 'o1'").union(_orders(t, "o4"))
    want = order_fact(make_tables(spark, shop_orders=newest.collect(), buyers=t.buyers.collect(), order_payments=t.payments.collect()))
    assert_same(refresh.current_facts(spark, store), want.toPandas())
    assert not refresh.apply_batch(t, store, 2, changed)
    assert_same(refresh.current_facts(spark, store), want.toPandas())


def test_a_batch_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    t, store = story(spark), str(tmp_path)
    refresh.apply_batch(t, store, 1, _orders(t, "o1"))
    with monkeypatch.context() as m:
        m.setattr(refresh, "COMMIT_SCHEMA", "broken")
        with pytest.raises(Exception):
            refresh.apply_batch(t, store, 2, _orders(t, "o2", "o3"))
    assert {r["order_id"] for r in refresh.current_facts(spark, store).collect()} == {"o1"}
    assert refresh.apply_batch(t, store, 2, _orders(t, "o2", "o3"))
    assert {r["order_id"] for r in refresh.current_facts(spark, store).collect()} == {"o1", "o2", "o3"}
