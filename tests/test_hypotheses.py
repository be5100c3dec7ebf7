"""Test statistics and correlations against direct calculations on rows that DuckDB selects."""

import math

import numpy as np
import pytest
from mercato.plans import folder as plans
from tests.compare import duck

DELIVERED = "order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
REVIEWED = f"""
SELECT customer_state AS state, month(order_purchase_timestamp) AS month, avg(review_score) AS score,
       greatest(0, any_value(epoch_us(order_delivered_customer_date - order_estimated_delivery_date)) / 86400e6) AS late
FROM shop_orders JOIN order_reviews USING (order_id) LEFT JOIN buyers USING (customer_id) WHERE {DELIVERED}
GROUP BY order_id, customer_state, order_purchase_timestamp
"""


def normal_p(z):
    return math.erfc(abs(z) / math.sqrt(2))


def student_p(t, df):
    x = np.linspace(abs(t), abs(t) + 60, 600_001)
    logs = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi) - (df + 1) / 2 * np.log1p(x * x / df)
    return 2 * float(np.trapezoid(np.exp(logs), x))


def z_of(c1, n1, c2, n2):
    pooled = (c1 + c2) / (n1 + n2)
    return (c1 / n1 - c2 / n2) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))


def test_rank_test_counts_all_pairs(spark, sf001):
    rows = duck(sf001, REVIEWED)
    on_time = rows[rows["late"] <= 0]["score"].to_numpy()
    late = {"late_light": rows[(rows["late"] > 0) & (rows["late"] <= 7)], "late_heavy": rows[rows["late"] > 7]}
    for got in plans.mann_whitney(spark, sf001).collect():
        other = late[got["late_group"]]["score"].to_numpy()
        wins = (on_time[:, None] > other).sum() + 0.5 * (on_time[:, None] == other).sum()
        n1, n2 = len(on_time), len(other)
        ties = np.unique(np.concatenate([on_time, other]), return_counts=True)[1].astype(float)
        spread = math.sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - (ties**3 - ties).sum() / ((n1 + n2) * (n1 + n2 - 1))))
        z = (abs(wins - n1 * n2 / 2) - 0.5) / spread
        assert (got["n1"], got["n2"], got["u"]) == (n1, n2, pytest.approx(wins))
        assert got["p_value"] == pytest.approx(normal_p(z), rel=1e-6)


def _residuals(values, controls):
    return values - controls @ np.linalg.lstsq(controls, values, rcond=None)[0]


def test_partial_correlation_with_numeric_controls(spark, sf001):
    rows = duck(sf001, REVIEWED).dropna(subset=["state"])
    codes = rows["state"].astype("category").cat.codes
    controls = np.column_stack([np.ones(len(rows)), codes, rows["month"]]).astype(float)
    x, y = (_residuals(rows[c].to_numpy(float), controls) for c in ("late", "score"))
    got = plans.partial_corr_numeric(spark, sf001).first()
    assert (got["n"], got["r"]) == (len(rows), pytest.approx(np.corrcoef(x, y)[0, 1]))


def test_partial_correlations_with_group_controls(spark, sf001):
    rows = duck(sf001, f"""
    WITH d AS (SELECT * FROM shop_orders JOIN buyers USING (customer_id) WHERE {DELIVERED}),
    line AS (SELECT order_id, arg_min(product_id, (order_item_id, product_id)) AS product_id FROM order_items GROUP BY order_id)
    SELECT date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS late_days, review_score,
           coalesce((SELECT sum(greatest(payment_value, 0)) FROM order_payments p WHERE p.order_id = d.order_id), 0) AS payment,
           (SELECT count(*) FROM d x WHERE x.customer_unique_id = d.customer_unique_id) > 1 AS is_repeat,
           month(order_purchase_timestamp) AS month, customer_state AS state, product_category_name AS category
    FROM d JOIN line USING (order_id) JOIN products USING (product_id) JOIN order_reviews USING (order_id)
    """).dropna()
    controls = np.column_stack([(rows[f] == v).to_numpy(float) for f in ("month", "state", "category") for v in rows[f].unique()])
    names = ("late_days", "review_score", "payment", "is_repeat")
    left = {c: _residuals(rows[c].to_numpy(float), controls) for c in names}
    for got in plans.partial_corr_matrix(spark, sf001).collect():
        a, b = left[got["var_x"]], left[got["var_y"]]
        r = float(a @ b / math.sqrt((a @ a) * (b @ b)))
        assert (got["n"], got["r"]) == (len(rows), pytest.approx(r, abs=1e-9))
        if 0 < abs(r) < 0.05:
            assert got["p_value"] == pytest.approx(student_p(r * math.sqrt((len(rows) - 2) / (1 - r * r)), len(rows) - 2), rel=1e-4)
