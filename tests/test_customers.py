"""Repurchase curve, category pairs, complaint words and clean tables on hand-worked rows."""

import itertools
import unicodedata
from datetime import timedelta

import pytest

from mercato.operators import affinity, cleaning, comments, retention
from tests.fixtures import make_tables, money, ts

START = ts("2018-01-01 10:00:00")


def _order(n, person, days, status="delivered"):
    """A made-up order and its buyer row."""
    at = START + timedelta(days=days)
    return (f"o{n:03d}", f"c{n:03d}", status, at, None, None, at + timedelta(days=3), at + timedelta(days=9)), (f"c{n:03d}", person, 1, "x", "SP")


def _tables(spark, purchases, **others):
    rows = [_order(n, *p) for n, p in enumerate(purchases)]
    return make_tables(spark, shop_orders=[r[0] for r in rows], buyers=[r[1] for r in rows], **others)


def test_curve_with_ties_and_censoring(spark):
    # Waits of 0, 5 and 5 days; two customers are censored after 5 and 40 days. Third purchases don't matter.
    t = _tables(spark, [("a", 0), ("a", 0), ("b", 1), ("b", 6.5), ("b", 9), ("c", 2), ("c", 7), ("d", 35), ("e", 0), ("f", 40)])
    got = [tuple(r) for r in retention.repurchase_curve(t).orderBy("day").collect()]
    # Customer f is censored at once, on day 0.
    assert [r[:3] for r in got] == [(0, 6, 1), (5, 4, 2)]
    assert [r[3] for r in got] == pytest.approx([5 / 6, 5 / 12])


def test_category_pairs_against_brute_force(spark):
    basket = {"a": "xyx", "b": "yx", "c": "z", "d": "xz?", "e": "xyz"}
    purchases, lines = [], []
    for person, bought in basket.items():
        for product in bought:
            lines.append((f"o{len(purchases):03d}", 1, product, "s", START, money(1), money(0)))
            purchases.append((person, len(purchases)))
    t = _tables(spark, purchases, order_items=lines, products=[(p, p.upper(), 1, 1) for p in "xyz"])
    have = {c: {p for p, bought in basket.items() if c.lower() in bought} for c in "XYZ"}
    want = {
        (a, b): (len(have[a] & have[b]), len(have[a]), len(have[b]), len(have[a] & have[b]) * 5 / (len(have[a]) * len(have[b])))
        for a, b in itertools.combinations("XYZ", 2)
    }
    got = {(r["category_a"], r["category_b"]): (r["customers"], r["customers_a"], r["customers_b"], r["lift"]) for r in affinity.category_affinity(t).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_words_with_accents_copies_and_repeats(spark):
    text = "NÃO chegou!! não, 2x péssimo"
    # Made-up reviews: the second spells the accents with combining marks, the third is a copy of the first.
    rows = [
        ("r1", "o1", 1, text, START, None),
        ("r2", "o1", 5, unicodedata.normalize("NFD", text) + " \U0001f600ok", START, None),
        ("r1", "o1", 1, text, START, None),
        ("r3", "o2", 4, "", START, None),
        ("r4", "o2", 1, None, START, None),
    ]
    got = {r["word"]: (r["low_comments"], r["other_comments"], r["odds_ratio"]) for r in comments.complaint_words(make_tables(spark, order_reviews=rows)).collect()}
    both = (1, 1, pytest.approx((1.5 / 0.5) / (1.5 / 1.5)))
    assert got == {"não": both, "chegou": both, "x": both, "péssimo": both, "ok": (0, 1, pytest.approx((0.5 / 1.5) / (1.5 / 1.5)))}


def test_clean_tables_are_clean_when_judged_again(spark, odd, tmp_path):
    from mercato.sources.tables import Tables, load_tables

    t = load_tables(spark, odd)
    first = cleaning.clean_tables(t, str(tmp_path / "first")).collect()
    assert len(first) == 16 and sum(r["rows"] for r in first if r["table"] == "order_items") == t.items.count()
    clean = {n: spark.read.parquet(str(tmp_path / "first" / n / "outcome=clean")) for n in cleaning.CLEANED_TABLES}
    assert all(clean[n].schema == df.schema for n, df in t.by_name().items() if n in clean)
    again = cleaning.clean_tables(Tables.from_frames({**t.by_name(), **clean}), str(tmp_path / "second")).collect()
    assert {(r["table"], r["rows"]) for r in again if r["outcome"] == "clean"} == {(r["table"], r["rows"]) for r in first if r["outcome"] == "clean"}
    assert not any(r["rows"] for r in again if r["outcome"] != "clean")
