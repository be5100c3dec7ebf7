"""Grain changes and fact tables: per-order and per-customer summaries.

Child tables (payments, lines, reviews) are always aggregated to order grain
before they are joined to orders, so joins never multiply rows and the
aggregation is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import money, month_label, ts_lit
from mercato.operators.orders import (
    PURCHASE,
    delivered_orders,
    exact_delivery_columns,
    purchases,
    with_buyer,
)
from mercato.sources.tables import Tables, reusable

PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def category_translate(t: Tables, missing: str = "unknown", native_fallback: bool = True) -> DataFrame:
    """English category per product.

    Falls back to the native name when there is no translation (unless
    ``native_fallback`` is false), then to ``missing``.
    """
    names = t.categories.select("product_category_name", "product_category_name_english")
    j = t.products.select("product_id", "product_category_name").join(
        names, on="product_category_name", how="left"
    )
    english = F.col("product_category_name_english")
    if native_fallback:
        english = F.coalesce(english, F.col("product_category_name"))
    return j.select(
        "product_id", "product_category_name", F.coalesce(english, F.lit(missing)).alias("category_english")
    )


@reusable
def order_lines(t: Tables) -> DataFrame:
    """Every order line with its product's native category; ``listed`` is NULL if the product has no row."""
    products = t.products.select("product_id", "product_category_name", F.lit(True).alias("listed"))
    return t.items.join(products, "product_id", "left")


def payment_totals(t: Tables, clamp: bool) -> DataFrame:
    """Sum of payment_value per order over rows as stored; negatives count 0 if ``clamp``."""
    v = F.col("payment_value")
    if clamp:
        v = F.when(v < 0, F.lit(0).cast("decimal(18,2)")).otherwise(v)
    return t.payments.groupBy("order_id").agg(F.sum(v).alias("payment_total"))


@reusable
def order_fact(t: Tables) -> DataFrame:
    """One row per delivered order with buyer, state, exact delivery measures and payments."""
    orders = exact_delivery_columns(delivered_orders(t))
    buyers = t.buyers.select("customer_id", "customer_unique_id", "customer_state")
    pay = payment_totals(t, clamp=False)
    j = orders.join(buyers, on="customer_id", how="left").join(pay, on="order_id", how="left")
    return j.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        PURCHASE,
        month_label(PURCHASE).alias("purchase_month"),
        "actual_days",
        "estimated_days",
        "delay_days",
        "is_late",
        "days_late",
        F.coalesce(money("payment_total"), F.lit(0.0)).alias("total_payment"),
    )


@reusable
def item_fact(t: Tables) -> DataFrame:
    """Every order line with English category ('Unknown' if none), price, freight and total."""
    cats = category_translate(t, missing="Unknown", native_fallback=False).select("product_id", "category_english")
    j = t.items.join(cats, on="product_id", how="left")
    return j.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.coalesce(F.col("category_english"), F.lit("Unknown")).alias("category_english"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
        money(F.col("price") + F.col("freight_value")).alias("line_total"),
    )


@reusable
def order_revenue(t: Tables) -> DataFrame:
    """Per order in payments or lines: clamped payment total, product value (price) and freight."""
    pay = payment_totals(t, clamp=True)
    items = t.items.groupBy("order_id").agg(
        F.sum("price").alias("product_value"), F.sum("freight_value").alias("freight")
    )
    j = pay.join(items, on="order_id", how="full")
    return j.select(
        "order_id",
        F.coalesce(money("payment_total"), F.lit(0.0)).alias("payment_total"),
        F.coalesce(money("product_value"), F.lit(0.0)).alias("product_value"),
        F.coalesce(money("freight"), F.lit(0.0)).alias("freight"),
    )


@reusable
def order_review_summary(t: Tables) -> DataFrame:
    """Per reviewed order: mean score over rows as stored, row count, any comment present."""
    return t.reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("mean_score"),
        F.count(F.lit(1)).alias("reviews"),
        F.bool_or(F.col("review_comment_message").isNotNull()).alias("has_comment"),
    )


def order_item_summary(t: Tables) -> DataFrame:
    """Per order with lines: line count, distinct products, price, freight and their total."""
    return t.items.groupBy("order_id").agg(*item_measures())


def item_measures() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("product_id").alias("distinct_products"),
        money(F.sum("price")).alias("price_total"),
        money(F.sum("freight_value")).alias("freight_total"),
        money(F.sum(F.col("price") + F.col("freight_value"))).alias("order_total"),
    ]


def order_payment_summary(t: Tables) -> DataFrame:
    """Per order with payments: largest instalments, total value, row count per payment type."""
    counts = [F.count_if(F.col("payment_type") == p).alias(f"n_{p}") for p in PAYMENT_TYPES]
    return t.payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("max_installments"),
        money(F.sum("payment_value")).alias("payment_total"),
        *counts,
    )


def _time_before_epoch(c: str) -> F.Column:
    """The interval from ``c`` to the epoch, so that larger times sort first in every session time zone."""
    return ts_lit("1970-01-01 00:00:00") - F.col(c)


@reusable
def latest_review(t: Tables) -> DataFrame:
    """The last review of each order by answer time; a NULL answer time counts as last.

    Ties go to the smallest review_id. A ``min`` over an ordering struct lets
    Spark combine map-side, so an order with many reviews never needs a sort.
    """
    r = t.reviews
    key = F.struct(
        F.col("review_answer_timestamp").isNotNull().alias("k1"),
        _time_before_epoch("review_answer_timestamp").alias("k2"),
        F.col("review_id").alias("k3"),
        F.col("review_score").alias("score"),
        F.col("review_answer_timestamp").alias("answer"),
    )
    best = r.groupBy("order_id").agg(F.min(key).alias("b"))
    return best.select(
        "order_id",
        F.col("b.k3").alias("review_id"),
        F.col("b.score").alias("review_score"),
        F.col("b.answer").alias("review_answer_timestamp"),
    )


def first_order(t: Tables) -> DataFrame:
    """Each person's earliest order (ties: smallest order_id) of any status."""
    o = with_buyer(t.orders, t)
    best = o.groupBy("customer_unique_id").agg(
        F.min(F.struct(PURCHASE, "order_id", "order_status")).alias("f")
    )
    return best.select(
        "customer_unique_id",
        F.col("f.order_id").alias("order_id"),
        F.col(f"f.{PURCHASE}").alias(PURCHASE),
        F.col("f.order_status").alias("order_status"),
    )


@reusable
def customer_summary(t: Tables) -> DataFrame:
    """Per person over delivered orders: orders, spend, first and last dates, cohort, repeat flag."""
    pay = payment_totals(t, clamp=True)
    j = purchases(t).select("order_id", "customer_unique_id", PURCHASE).join(pay, on="order_id", how="left")
    agg = j.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money(F.sum("payment_total")), F.lit(0.0)).alias("spend"),
        F.min(PURCHASE).alias("_first"),
        F.max(PURCHASE).alias("_last"),
    )
    return agg.select(
        "customer_unique_id",
        "orders",
        "spend",
        F.to_date("_first").alias("first_order_date"),
        F.to_date("_last").alias("last_order_date"),
        month_label("_first").alias("cohort_month"),
        (F.col("orders") >= 2).alias("is_repeat"),
    )

