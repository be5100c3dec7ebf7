"""Which orders will arrive late, from what is known when they are placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_number, frac_days, ts_lit
from mercato.functions.ordering import prefix_sums
from mercato.operators.facts import order_item_summary, order_payment_summary
from mercato.operators.geo import order_seller_distance
from mercato.operators.orders import DELIVERED, DELIVERED_AT, ESTIMATE, PURCHASE, delivered_orders, valid_orders
from mercato.sources.tables import Tables

SPLIT = "2018-05-01 00:00:00"
#: A seller without known deliveries counts as one with so many, of which so many were late.
PRIOR_DELIVERIES, PRIOR_LATE = 10, 1

ORDER_FEATURES = (
    "promised_days", "purchase_month", "purchase_weekday", "purchase_hour", "items", "distinct_products", "price_total", "freight_total",
    "product_weight", "max_installments", "n_boleto", "distance_km", "seller_late_share",
)


def seller_record(t: Tables) -> DataFrame:
    """Per order with lines: the late share among its sellers' deliveries that were complete when it was placed.

    Outcomes and purchases form one timeline per seller, and running sums over it give what was known at each purchase; a seller
    with many orders is cut by day. An order's own outcome never counts, even if its recorded delivery precedes the purchase.
    """
    done = delivered_orders(t).select("order_id", DELIVERED_AT, (F.col(DELIVERED_AT) > F.col(ESTIMATE)).cast("long").alias("late"))
    shipped = t.items.select("order_id", "seller_id").distinct()
    placed = shipped.join(t.orders.select("order_id", PURCHASE), "order_id").join(done, "order_id", "left")
    own = F.coalesce(F.col(DELIVERED_AT) < F.col(PURCHASE), F.lit(False)).cast("long")
    purchases = placed.select(
        "seller_id", "order_id", F.col(PURCHASE).alias("at"), F.lit(0).alias("outcome"), F.lit(0).cast("long").alias("late"),
        own.alias("own"), (own * F.coalesce("late", F.lit(0))).alias("own_late"),
    )
    none = F.lit(0).cast("long")
    outcomes = placed.where(F.col(DELIVERED_AT).isNotNull()).select(
        "seller_id", "order_id", F.col(DELIVERED_AT).alias("at"), F.lit(1).alias("outcome"), "late", none.alias("own"), none.alias("own_late")
    )
    # At the same instant the purchase comes first, so only earlier outcomes are known to it.
    known = prefix_sums(
        purchases.unionByName(outcomes), ["seller_id"], ["at", "outcome", "order_id"],
        {"deliveries": F.col("outcome").cast("long"), "late_deliveries": F.col("late")}, bucket=day_number("at"),
    ).where("outcome = 0")
    share = (F.col("late_deliveries") - F.col("own_late") + PRIOR_LATE) / (F.col("deliveries") - F.col("own") + PRIOR_DELIVERIES)
    return known.groupBy("order_id").agg(F.avg(share).alias("seller_late_share"))


def lateness_rows(t: Tables, split: str = SPLIT) -> DataFrame:
    """Orders to learn from ('train'), to test on ('test') and still under way ('open'), with the features known at purchase.

    Training orders were both bought and delivered before ``split``; test orders were bought from then on.
    """
    at = ts_lit(split)
    complete = (F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATE).isNotNull()
    under_way = F.col(DELIVERED_AT).isNull() & ~F.col("order_status").eqNullSafe(DELIVERED)
    part = (
        F.when(complete & (F.col(PURCHASE) >= at), "test")
        .when(complete & (F.col(DELIVERED_AT) < at), "train")
        .when(under_way, "open")
    )
    orders = valid_orders(t).withColumn("part", part).where("part is not null").select(
        "order_id", "part",
        F.when(F.col("part") != "open", F.col(DELIVERED_AT) > F.col(ESTIMATE)).alias("is_late"),
        frac_days(ESTIMATE, PURCHASE).alias("promised_days"),
        F.month(PURCHASE).alias("purchase_month"), F.weekday(PURCHASE).alias("purchase_weekday"), F.hour(PURCHASE).alias("purchase_hour"),
    )
    weight = t.items.select("order_id", "product_id").join(t.products.select("product_id", "product_weight_g"), "product_id")
    for features in (
        order_item_summary(t), order_payment_summary(t), weight.groupBy("order_id").agg(F.sum("product_weight_g").alias("product_weight")),
        order_seller_distance(t).select("order_id", F.col("mean_distance_km").alias("distance_km")), seller_record(t),
    ):
        orders = orders.join(features, "order_id", "left")
    return orders.select("order_id", "part", "is_late", *[F.col(f).cast("double").alias(f) for f in ORDER_FEATURES])


def mean_fills(train: DataFrame) -> dict[str, float]:
    """The training mean of every feature, 0 for one that is never known."""
    return train.agg(*[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in ORDER_FEATURES]).first().asDict()
