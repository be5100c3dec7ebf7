"""Revenue totals, trends, mixes and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import money, month_label, ratio
from mercato.functions.ordering import top_k
from mercato.operators.facts import customer_summary, item_fact, order_fact, order_lines, order_revenue
from mercato.operators.orders import PURCHASE, delivered_orders, purchases, valid_orders
from mercato.sources.tables import Tables

TOP_N = 15
SALES_MONTHS = ("2017-01", "2018-08")


def _valid_lines(t: Tables) -> DataFrame:
    v = valid_orders(t).select("order_id", PURCHASE)
    return t.items.join(v, on="order_id", how="inner")


def revenue_kpis_items(t: Tables) -> DataFrame:
    """Item price and freight over valid orders, freight share and mean price per order."""
    lines = _valid_lines(t)
    agg = lines.agg(
        money(F.coalesce(F.sum("price"), F.lit(0))).alias("price_total"),
        money(F.coalesce(F.sum("freight_value"), F.lit(0))).alias("freight_total"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.select(
        "price_total",
        "freight_total",
        ratio(F.col("freight_total"), F.col("price_total") + F.col("freight_total")).alias("freight_share"),
        "orders",
        ratio(F.col("price_total"), F.col("orders")).alias("mean_price_per_order"),
    )


def _delivered_revenue(t: Tables, keep_unmatched: bool) -> DataFrame:
    d = delivered_orders(t).select("order_id", "customer_id", PURCHASE)
    r = order_revenue(t)
    if keep_unmatched:
        j = d.join(r, on="order_id", how="left")
        return j.fillna(0.0, subset=["payment_total", "product_value", "freight"])
    return d.join(r, on="order_id", how="inner")


def monthly_revenue_payments(t: Tables) -> DataFrame:
    """Per purchase month of delivered orders: payments, freight, orders, mean value, ratio, growth."""
    j = _delivered_revenue(t, keep_unmatched=True)
    g = j.groupBy(month_label(PURCHASE).alias("month")).agg(
        F.sum("payment_total").alias("payments"),
        F.sum("freight").alias("freight"),
        F.count(F.lit(1)).alias("orders"),
    )
    # One row per month present: a small, bounded series.
    w = Window.orderBy("month")
    prev = F.lag("payments").over(w)
    growth = F.when(prev.isNull(), F.lit(0.0)).otherwise(100.0 * F.try_divide(F.col("payments") - prev, F.when(prev != 0, prev)))
    return g.select(
        "month",
        "payments",
        "freight",
        "orders",
        ratio(F.col("payments"), F.col("orders")).alias("mean_order_value"),
        ratio(F.col("freight"), F.col("payments")).alias("freight_ratio"),
        growth.alias("growth_pct"),
    )


def revenue_kpis_payments(t: Tables) -> DataFrame:
    """Delivered payment and freight totals, freight ratio, mean monthly growth and overall totals."""
    j = _delivered_revenue(t, keep_unmatched=True)
    base = j.agg(
        F.coalesce(F.sum("payment_total"), F.lit(0.0)).alias("delivered_payments"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("delivered_freight"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )
    monthly = monthly_revenue_payments(t)
    w = Window.orderBy("month")
    growth = monthly.withColumn("_i", F.row_number().over(w)).agg(
        F.avg(F.when(F.col("_i") > 1, F.col("growth_pct"))).alias("mean_growth_pct")
    )
    customers = customer_summary(t).agg(F.count(F.lit(1)).alias("customers"))
    total = order_revenue(t).agg(F.coalesce(F.sum("payment_total"), F.lit(0.0)).alias("all_status_payments"))
    one = F.lit(1)
    row = (
        base.withColumn("_k", one)
        .join(growth.withColumn("_k", one), "_k")
        .join(customers.withColumn("_k", one), "_k")
        .join(total.withColumn("_k", one), "_k")
    )
    return row.select(
        "delivered_payments",
        "delivered_freight",
        ratio(F.col("delivered_freight"), F.col("delivered_payments")).alias("freight_ratio"),
        "delivered_orders",
        "mean_growth_pct",
        "customers",
        "all_status_payments",
    )


def payment_mix(t: Tables) -> DataFrame:
    """Per payment type over all payment rows: rows, value, share of value, orders, mean instalments."""
    g = t.payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        money(F.sum("payment_value")).alias("value"),
        F.countDistinct("order_id").alias("orders"),
        F.avg("payment_installments").alias("mean_installments"),
    )
    # One row per payment type: the share's window spans a handful of rows.
    total = F.sum("value").over(Window.partitionBy())
    return g.select(
        "payment_type", "payments", "value", ratio(F.col("value"), total).alias("value_share"), "orders",
        "mean_installments",
    )


def monthly_sales_items(t: Tables, months: tuple[str, str] = SALES_MONTHS) -> DataFrame:
    """Per purchase month of valid orders within ``months``: price, freight, total, orders, growth."""
    lines = _valid_lines(t).withColumn("month", month_label(PURCHASE))
    lines = lines.where(F.col("month").between(months[0], months[1]))
    g = lines.groupBy("month").agg(
        money(F.sum("price")).alias("price"),
        money(F.sum("freight_value")).alias("freight"),
        F.countDistinct("order_id").alias("orders"),
    ).withColumn("total", F.col("price") + F.col("freight"))
    prev = F.lag("total").over(Window.orderBy("month"))
    return g.select(
        "month", "price", "freight", "total", "orders",
        (100.0 * F.try_divide(F.col("total") - prev, F.when(prev != 0, prev))).alias("growth_pct"),
    )


def revenue_share_by_state(t: Tables) -> DataFrame:
    """Delivered-order payments per buyer state and each state's share of the total."""
    f = order_fact(t).where(F.col("customer_state").isNotNull())
    g = f.groupBy("customer_state").agg(F.sum("total_payment").alias("payments"))
    total = F.sum("payments").over(Window.partitionBy())
    return g.select("customer_state", "payments", F.try_divide(F.col("payments"), F.when(total != 0, total)).alias("share"))


REVENUE_DIMENSIONS = ("state", "category", "payment_type")


def revenue_units(t: Tables, dimension: str) -> DataFrame:
    """(value, revenue, freight) units of delivered orders for one dimension."""
    r = _delivered_revenue(t, keep_unmatched=False)
    if dimension == "state":
        u = purchases(t).select("order_id", F.col("customer_state").alias("value")).join(order_revenue(t), "order_id", "inner")
        u = u.select("value", F.col("payment_total").alias("revenue"), "freight")
    elif dimension == "category":
        lines = order_lines(t).select("order_id", F.col("product_category_name").alias("value"), "freight_value")
        u = r.select("order_id", "payment_total").join(lines, "order_id", "inner")
        u = u.select("value", F.col("payment_total").alias("revenue"), money("freight_value").alias("freight"))
    elif dimension == "payment_type":
        p = t.payments.select("order_id", F.col("payment_type").alias("value"), money("payment_value").alias("revenue"))
        u = p.join(r.select("order_id"), "order_id", "left_semi").withColumn("freight", F.lit(0.0))
    else:
        raise ValueError(f"unknown dimension {dimension!r}; use one of {REVENUE_DIMENSIONS}")
    return u.where(F.col("value").isNotNull())


def revenue_by_dimension(
    t: Tables, dimensions: tuple[str, ...] = REVENUE_DIMENSIONS, top_n: int = TOP_N
) -> DataFrame:
    """Top values by delivered revenue per dimension, with freight, rows, mean value and freight ratio."""
    out = None
    for dim in dimensions:
        g = revenue_units(t, dim).groupBy("value").agg(
            F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"), F.count(F.lit(1)).alias("rows")
        ).select(
            F.lit(dim).alias("dimension"), "value", "revenue", "freight", "rows",
            ratio(F.col("revenue"), F.col("rows")).alias("mean_value"),
            ratio(F.col("freight"), F.col("revenue")).alias("freight_ratio"),
        )
        out = g if out is None else out.unionByName(g)
    w = Window.partitionBy("dimension").orderBy(F.desc("revenue"), F.asc("value"))
    return out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)


def revenue_concentration(t: Tables, threshold_pct: float = 10.0) -> DataFrame:
    """Top category's percent of category revenue, flagged at ``threshold_pct`` or more."""
    g = revenue_units(t, "category").groupBy("value").agg(F.sum("revenue").alias("revenue"))
    agg = g.agg(
        F.min_by("value", F.struct(-F.col("revenue"), F.col("value"))).alias("top_category"),
        F.max("revenue").alias("_top"),
        F.sum("revenue").alias("_all"),
    )
    pct = 100.0 * ratio(F.col("_top"), F.col("_all"))
    return agg.select("top_category", pct.alias("top_pct"), (pct >= threshold_pct).alias("concentrated"))


def item_revenue_ranking(t: Tables, top_categories: int = 10, top_states: int = 5) -> DataFrame:
    """Item price and distinct orders of valid orders for the top categories and buyer states."""
    category = F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown"))
    listed = order_lines(t).where("listed").join(valid_orders(t).select("order_id"), "order_id", "inner")
    by_cat = listed.join(t.categories, "product_category_name", "left").groupBy(category.alias("value")).agg(
        money(F.sum("price")).alias("revenue"), F.countDistinct("order_id").alias("orders")
    ).withColumn("dimension", F.lit("category")).withColumn("_n", F.lit(top_categories))
    states = purchases(t, valid_orders).select("order_id", F.col("customer_state").alias("value"))
    by_state = t.items.join(states, "order_id", "inner").where(F.col("value").isNotNull()).groupBy("value").agg(
        money(F.sum("price")).alias("revenue"), F.countDistinct("order_id").alias("orders")
    ).withColumn("dimension", F.lit("state")).withColumn("_n", F.lit(top_states))
    both = by_cat.unionByName(by_state)
    w = Window.partitionBy("dimension").orderBy(F.desc("revenue"), F.asc("value"))
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("_n"))
    return ranked.select("dimension", "value", "revenue", "orders", F.col("rank").cast("int").alias("rank"))


def category_revenue_share(t: Tables, top_n: int = 10) -> DataFrame:
    """Top English categories of all lines by price, with shares of the overall price total."""
    f = item_fact(t)
    g = f.groupBy("category_english").agg(F.sum("price").alias("revenue"))
    total = g.agg(F.sum("revenue").alias("_total")).withColumn("_k", F.lit(1))
    shared = g.withColumn("_k", F.lit(1)).join(total, "_k").select(
        "category_english", "revenue",
        F.try_divide(F.col("revenue"), F.when(F.col("_total") != 0, F.col("_total"))).alias("share"),
    )
    return top_k(shared, top_n, [F.desc("revenue"), F.asc("category_english")])


def top_categories_gross(t: Tables, top_n: int = 5) -> DataFrame:
    """Top native categories by price plus freight over lines of delivered orders."""
    d = delivered_orders(t).select("order_id")
    lines = order_lines(t).withColumnRenamed("product_category_name", "category").where(F.col("category").isNotNull())
    lines = lines.join(d, "order_id", "left_semi")
    g = lines.groupBy("category").agg(money(F.sum(F.col("price") + F.col("freight_value"))).alias("gross"))
    return top_k(g, top_n, [F.desc("gross"), F.asc("category")])
