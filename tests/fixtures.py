"""Small hand-built marketplace tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from mercato.sources.tables import SCHEMAS, TABLE_NAMES, Tables


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of tuples per table name; missing tables are empty."""
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return Tables.from_frames(frames)


def story(spark) -> Tables:
    """Three persons in 2018: person 1 pays 100 on 1 January and 50 at noon on 15 January;
    person 2 pays 200 at 14:00 on 20 January; person 3 has a delivered order on
    10 February and a canceled one on 25 February."""
    orders = [
        ("o1", "c1", "delivered", ts("2018-01-01 10:00:00"), None, None, ts("2018-01-05 10:00:00"), ts("2018-01-10 00:00:00")),
        ("o2", "c2", "delivered", ts("2018-01-15 12:00:00"), None, None, ts("2018-01-20 10:00:00"), ts("2018-01-25 00:00:00")),
        ("o3", "c3", "delivered", ts("2018-01-20 14:00:00"), None, None, ts("2018-01-26 10:00:00"), ts("2018-02-01 00:00:00")),
        ("o4", "c4", "delivered", ts("2018-02-10 09:00:00"), None, None, ts("2018-02-15 10:00:00"), ts("2018-02-20 00:00:00")),
        ("o5", "c5", "canceled", ts("2018-02-25 09:00:00"), None, None, None, None),
    ]
    buyers = [
        ("c1", "p1", 1000, "a", "SP"), ("c2", "p1", 1000, "a", "SP"), ("c3", "p2", 2000, "b", "RJ"),
        ("c4", "p3", 3000, "c", "MG"), ("c5", "p3", 3000, "c", "MG"),
    ]
    payments = [
        ("o1", 1, "credit_card", 1, money(100)), ("o2", 1, "credit_card", 1, money(50)),
        ("o3", 1, "boleto", 1, money(200)), ("o4", 1, "voucher", 1, money(80)), ("o5", 1, "credit_card", 1, money(30)),
    ]
    return make_tables(spark, shop_orders=orders, buyers=buyers, order_payments=payments)
