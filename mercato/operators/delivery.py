"""Delivery performance and its link to review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import month_label, ratio
from mercato.functions.ordering import exact_percentiles
from mercato.operators.facts import item_fact, latest_review, order_fact, order_lines, order_review_summary
from mercato.operators.geo import order_seller_distance
from mercato.operators.orders import (
    DELIVERED,
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    calendar_delivery_columns,
    delivered_orders,
    exact_delivery_columns,
    purchases,
)
from mercato.sources.tables import Tables

TOP_N = 15
MIN_UNITS = 10
STATE_MIN_ORDERS = 100


def _exact(t: Tables) -> DataFrame:
    return exact_delivery_columns(delivered_orders(t))


def _calendar(t: Tables) -> DataFrame:
    return calendar_delivery_columns(delivered_orders(t))


def delivery_kpis_exact(t: Tables) -> DataFrame:
    """Mean actual and estimated days, exact late rate and mean delay of late orders."""
    return _exact(t).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("actual_days").alias("mean_actual_days"),
        F.avg("estimated_days").alias("mean_estimated_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        F.avg(F.when(F.col("is_late"), F.col("delay_days"))).alias("mean_late_delay_days"),
    )


def delivery_kpis_calendar(t: Tables) -> DataFrame:
    """Calendar late percentage and mean late days; late, on-time and excluded counts.

    One pass over the orders: conditional counts replace a join between the
    delivered subset and the whole table.
    """
    o = t.orders
    delivered = (
        (F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATE).isNotNull()
    )
    late = F.to_date(DELIVERED_AT) > F.to_date(ESTIMATE)
    late_days = F.datediff(F.to_date(DELIVERED_AT), F.to_date(ESTIMATE))
    agg = o.agg(
        F.count_if(delivered & late).alias("late_orders"),
        F.count_if(delivered & ~late).alias("on_time_orders"),
        F.count_if(~F.coalesce(delivered, F.lit(False))).alias("excluded_orders"),
        F.avg(F.when(delivered & late, late_days)).alias("_mean_late"),
    )
    return agg.select(
        F.coalesce(
            100.0 * ratio(F.col("late_orders"), F.col("late_orders") + F.col("on_time_orders")), F.lit(0.0)
        ).alias("late_pct"),
        F.coalesce(F.col("_mean_late").cast("double"), F.lit(0.0)).alias("mean_late_days"),
        "late_orders",
        "on_time_orders",
        "excluded_orders",
    )


def delivery_by_state(t: Tables, min_orders: int = STATE_MIN_ORDERS) -> DataFrame:
    """Per buyer state with more than ``min_orders`` delivered orders; ranked worst and best."""
    e = exact_delivery_columns(purchases(t))
    g = (
        e.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("actual_days").alias("mean_actual_days"),
            F.avg("estimated_days").alias("mean_estimated_days"),
            F.avg("delay_days").alias("mean_delay_days"),
            F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        )
        .where(F.col("orders") > min_orders)
    )
    # The ranked input has one row per state, a bounded set.
    worst = Window.orderBy(F.desc("late_rate"), F.asc("customer_state"))
    best = Window.orderBy(F.asc("late_rate"), F.asc("customer_state"))
    return g.withColumn("rank_worst", F.row_number().over(worst)).withColumn(
        "rank_best", F.row_number().over(best)
    )


def late_severity_by_state(t: Tables) -> DataFrame:
    """Per state: orders, late orders, rate, exact median and p90 of days late among late orders."""
    f = order_fact(t).where(F.col("customer_state").isNotNull())
    g = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_late")).alias("late_orders"),
    ).withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    pct = exact_percentiles(
        f.where(F.col("is_late")), ["customer_state"], "days_late", {"median_days_late": 0.5, "p90_days_late": 0.9}
    )
    j = g.join(pct, on="customer_state", how="left")
    return j.select(
        "customer_state", "orders", "late_orders", "late_rate",
        F.coalesce("median_days_late", F.lit(0.0)).alias("median_days_late"),
        F.coalesce("p90_days_late", F.lit(0.0)).alias("p90_days_late"),
    )


def late_rate_monthly(t: Tables) -> DataFrame:
    """Delivered orders, exact late orders and late rate per purchase month."""
    return monthly_late_counts(_exact(t)).withColumn(
        "late_rate", ratio(F.col("late_orders"), F.col("orders"))
    )


def monthly_late_counts(exact: DataFrame) -> DataFrame:
    """Orders and exact late orders per purchase month of rows carrying ``is_late``."""
    return exact.groupBy(month_label(PURCHASE).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late")).alias("late_orders")
    )


DELAY_BANDS = ("on_time", "up_to_7", "up_to_14", "over_14")


def review_by_delay_band(t: Tables) -> DataFrame:
    """Mean and count of the latest review score per exact delay band; empty bands stay."""
    e = _exact(t).select("order_id", "delay_days")
    j = e.join(latest_review(t).select("order_id", "review_score"), on="order_id", how="inner")
    d = F.col("delay_days")
    band = (
        F.when(d <= 0, "on_time").when(d <= 7, "up_to_7").when(d <= 14, "up_to_14").otherwise("over_14")
    )
    g = j.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score")
    )
    bands = t.spark.createDataFrame([(b,) for b in DELAY_BANDS], "band string")
    return bands.join(g, on="band", how="left").select(
        "band", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_score"
    )


def delay_group(days_late: F.Column, is_late: F.Column) -> F.Column:
    return F.when(~is_late, "on_time").when(days_late <= 7, "late_light").otherwise("late_heavy")


def reviewed_order_groups(t: Tables) -> DataFrame:
    """Order facts with a review: per-order mean score, payment and delay group."""
    f = order_fact(t)
    s = order_review_summary(t).select("order_id", "mean_score")
    j = f.join(s, on="order_id", how="inner")
    return j.withColumn("delay_group", delay_group(F.col("days_late"), F.col("is_late")))


def delay_group_impact(t: Tables) -> DataFrame:
    """For on-time, lightly and heavily late reviewed orders: score, revenue and low-rating share."""
    j = reviewed_order_groups(t)
    return j.groupBy("delay_group").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("mean_score").alias("mean_score"),
        F.sum("total_payment").alias("revenue"),
        F.avg("total_payment").alias("mean_order_value"),
        F.avg((F.col("mean_score") <= 2).cast("double")).alias("low_rating_share"),
    )


def review_by_late_severity(t: Tables) -> DataFrame:
    """Review rows, orders, mean score and share of scores ≤ 3 per calendar delay band."""
    c = _calendar(t).select("order_id", "late_days")
    r = t.reviews.select("order_id", "review_score")
    j = c.join(r, on="order_id", how="left")
    ld = F.col("late_days")
    band = (
        F.when(ld.isNull() | (ld <= 0), "on_time").when(ld <= 7, "1_7").when(ld <= 30, "8_30").otherwise("over_30")
    )
    score = F.col("review_score")
    return j.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"),
        F.avg(score).alias("mean_score"),
        ratio(F.count_if(score <= 3), F.count(score)).alias("low_share"),
    )


DIMENSIONS = ("state", "category", "seller")


def late_units(t: Tables, dimension: str) -> DataFrame:
    """Calendar-late units of one dimension: (value, is_late, late_days) per unit."""
    c = _calendar(t).select("order_id", "is_late", "late_days")
    if dimension == "state":
        u = calendar_delivery_columns(purchases(t)).withColumnRenamed("customer_state", "value")
    elif dimension == "category":
        u = c.join(order_lines(t).select("order_id", F.col("product_category_name").alias("value")), "order_id", "inner")
    elif dimension == "seller":
        pairs = order_lines(t).select("order_id", F.col("seller_id").alias("value")).distinct()
        u = c.join(pairs, "order_id", "inner")
    else:
        raise ValueError(f"unknown dimension {dimension!r}; use one of {DIMENSIONS}")
    return u.where(F.col("value").isNotNull()).select("value", "is_late", "late_days")


def late_rate_by_dimension(
    t: Tables, dimensions: tuple[str, ...] = DIMENSIONS, top_n: int = TOP_N, min_units: int = MIN_UNITS
) -> DataFrame:
    """Top groups by calendar late rate among groups of at least ``min_units`` units."""
    out = None
    for dim in dimensions:
        g = (
            late_units(t, dim)
            .groupBy("value")
            .agg(
                F.count(F.lit(1)).alias("units"),
                F.count_if(F.col("is_late")).alias("late_units"),
                F.avg(F.when(F.col("is_late"), F.col("late_days"))).alias("_mean_late"),
            )
            .where(F.col("units") >= min_units)
            .select(
                F.lit(dim).alias("dimension"),
                "value",
                "units",
                "late_units",
                ratio(F.col("late_units"), F.col("units")).alias("late_rate"),
                F.coalesce(F.col("_mean_late").cast("double"), F.lit(0.0)).alias("mean_late_days"),
            )
        )
        out = g if out is None else out.unionByName(g)
    # row_number() <= n is planned as a per-partition group limit before the shuffle.
    w = Window.partitionBy("dimension").orderBy(F.desc("late_rate"), F.asc("value"))
    return out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)


def delay_top_categories(t: Tables, top_n: int = TOP_N) -> DataFrame:
    """The categories with most delivered lines, re-ranked by exact late rate."""
    e = _exact(t).select("order_id", "is_late", "actual_days")
    lines = order_lines(t).select("order_id", F.col("product_category_name").alias("category")).where(F.col("category").isNotNull())
    j = lines.join(e, on="order_id", how="inner")
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        F.avg("actual_days").alias("mean_delivery_days"),
    )
    top = g.orderBy(F.desc("lines"), F.asc("category")).limit(top_n)
    # At most top_n rows are renumbered.
    w = Window.orderBy(F.desc("late_rate"), F.asc("category"))
    return top.withColumn("rank", F.row_number().over(w))


def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller over delivered orders: orders, lines, item revenue, freight, calendar late rate,
    mean delivery days and mean review score of its orders.

    Lines are first reduced to one row per (order, seller) with map-side
    combining, so a seller holding a large share of all lines never gathers
    its lines in one task before the final per-seller aggregate.
    """
    d = calendar_delivery_columns(exact_delivery_columns(delivered_orders(t))).select(
        "order_id", F.col("is_late").alias("late"), "actual_days"
    )
    per_order = t.items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    scores = order_review_summary(t).select("order_id", "mean_score")
    j = per_order.join(d, "order_id", "inner").join(scores, "order_id", "left")
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("price").cast("double").alias("revenue"),
        F.sum("freight").cast("double").alias("freight"),
        F.avg(F.col("late").cast("double")).alias("late_rate"),
        F.avg("actual_days").alias("mean_delivery_days"),
        F.avg("mean_score").alias("mean_review"),
    )


# Upper bounds (km) of the buyer-to-seller distance bands; the last band is open.
DISTANCE_BOUNDS_KM = (100, 500, 1000, 2000)
DISTANCE_BANDS = ("under_100", "100_to_500", "500_to_1000", "1000_to_2000", "over_2000", "unknown")


def delivery_by_distance(t: Tables) -> DataFrame:
    """Delivery time, exact late rate and latest review score per buyer-to-seller distance band.

    Every delivered order counts once, at the mean distance of its lines;
    orders without coordinates on either side (or without lines) form the
    ``unknown`` band. Distances come from order-grain aggregates, so the join
    with the delivery measures is one-to-one; empty bands stay with 0 orders.
    """
    e = _exact(t).select("order_id", "actual_days", "estimated_days", "is_late")
    d = order_seller_distance(t).select("order_id", "mean_distance_km")
    r = latest_review(t).select("order_id", "review_score")
    j = e.join(d, "order_id", "left").join(r, "order_id", "left")
    km = F.col("mean_distance_km")
    band = F.when(km.isNull(), F.lit(DISTANCE_BANDS[-1]))
    for bound, name in zip(DISTANCE_BOUNDS_KM, DISTANCE_BANDS):
        band = band.when(km < bound, F.lit(name))
    band = band.otherwise(F.lit(DISTANCE_BANDS[-2]))
    g = j.groupBy(band.alias("distance_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(km).alias("mean_distance_km"),
        F.avg("actual_days").alias("mean_delivery_days"),
        F.avg("estimated_days").alias("mean_estimated_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").alias("mean_review_score"),
    )
    bands = t.spark.createDataFrame(list(enumerate(DISTANCE_BANDS)), "band_order int, distance_band string")
    return bands.join(g, "distance_band", "left").select(
        "band_order", "distance_band",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "mean_distance_km", "mean_delivery_days", "mean_estimated_days", "late_rate",
        F.coalesce("reviewed_orders", F.lit(0)).cast("long").alias("reviewed_orders"),
        "mean_review_score",
    )


def delivery_by_route(t: Tables) -> DataFrame:
    """Per (seller state, buyer state): shipments, lines, delivery days and exact late rate of delivered orders.

    A shipment is a delivered order's lines from sellers of one state, so an
    order with sellers in two states counts once on each route. Lines are
    reduced to (order, seller state) first, which combines map-side and keeps
    a large order to one row per state before the join. A seller or buyer
    without a row, or without a state, counts as ``unknown``.
    """
    sellers = t.sellers.select("seller_id", "seller_state")
    lines = t.items.select("order_id", "seller_id").join(sellers, "seller_id", "left")
    routes = lines.groupBy("order_id", F.coalesce("seller_state", F.lit("unknown")).alias("seller_state")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    e = _exact(t).select("order_id", "customer_id", "actual_days", "estimated_days", "is_late")
    buyers = t.buyers.select("customer_id", "customer_state")
    e = e.join(buyers, "customer_id", "left").withColumn(
        "customer_state", F.coalesce("customer_state", F.lit("unknown"))
    )
    g = e.join(routes, "order_id", "inner").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("lines").alias("lines"),
        F.avg("actual_days").alias("mean_delivery_days"),
        F.avg("estimated_days").alias("mean_estimated_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
    )
    return g.select(
        "seller_state", "customer_state", (F.col("seller_state") == F.col("customer_state")).alias("same_state"),
        "shipments", "lines", "mean_delivery_days", "mean_estimated_days", "late_rate",
    )


LOW_RATING = 2


def review_by_category(t: Tables) -> DataFrame:
    """Per English category of delivered orders' lines: orders, lines, latest-review score, low-rating share, late rate.

    An order counts once in each category it holds; its latest review and its
    exact lateness are order-level, joined after the lines are reduced to
    (order, category). Scores of orders without a review are not averaged.
    """
    e = _exact(t).select("order_id", "is_late")
    cats = item_fact(t).groupBy("order_id", "category_english").agg(F.count(F.lit(1)).alias("_lines"))
    r = latest_review(t).select("order_id", "review_score")
    j = cats.join(e, "order_id", "inner").join(r, "order_id", "left")
    score = F.col("review_score")
    return j.groupBy(F.col("category_english").alias("category")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.count(score).alias("reviewed_orders"),
        F.avg(score).alias("mean_review_score"),
        ratio(F.count_if(score <= LOW_RATING), F.count(score)).alias("low_rating_share"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
    )
