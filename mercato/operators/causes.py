"""Who makes deliveries late, and what a late first delivery costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import month_label, ratio, shift_days
from mercato.functions.ordering import join_null_safe
from mercato.operators.delivery import delay_group
from mercato.operators.orders import DELIVERED_AT, PURCHASE, delivered_orders, exact_delivery_columns, with_buyer
from mercato.sources.tables import Tables

HANDED_OVER = "order_delivered_carrier_date"
RETURN_DAYS = 90


def delay_causes(t: Tables) -> DataFrame:
    """Per seller over delivered orders: late hand-overs, and late arrivals by whether the seller or the carrier was late.

    An order counts once per seller, against the earliest deadline among that seller's lines.
    """
    deadlines = t.items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("deadline"))
    orders = exact_delivery_columns(delivered_orders(t)).select("order_id", HANDED_OVER, "is_late")
    late_handover = F.coalesce(F.col(HANDED_OVER) > F.col("deadline"), F.lit(False))
    unknown = F.col(HANDED_OVER).isNull()
    return deadlines.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late_handover).alias("late_handovers"),
        F.count_if("is_late").alias("late_orders"),
        F.count_if(F.col("is_late") & late_handover).alias("seller_late"),
        F.count_if(F.col("is_late") & ~late_handover & ~unknown).alias("carrier_late"),
        F.count_if(F.col("is_late") & unknown).alias("unknown_late"),
    )


def late_first_effect(t: Tables, days: int = RETURN_DAYS) -> DataFrame:
    """Return rate of customers whose first delivery was late against on-time ones of the same state and purchase month.

    Everyone gets the same ``days`` from their delivery to buy again; customers delivered too recently for that are left out, and late
    ones without an on-time counterpart are only counted.
    """
    o = with_buyer(exact_delivery_columns(delivered_orders(t)), t, "customer_state").select(
        "customer_unique_id", PURCHASE, "order_id", DELIVERED_AT, "delay_days", "customer_state"
    )
    first = F.min(F.struct(PURCHASE, "order_id", DELIVERED_AT, "delay_days", "customer_state")).alias("first")
    firsts = o.groupBy("customer_unique_id").agg(first, F.count(F.lit(1)).alias("n")).select(
        "customer_unique_id", "n", "first.order_id", F.col(f"first.{DELIVERED_AT}").alias("d"), delay_group(F.col("first.delay_days"), F.col("first.delay_days") > 0).alias("delay_group"),
        F.col("first.customer_state").alias("state"), month_label(f"first.{PURCHASE}").alias("month"),
    ).where(F.col("d") <= shift_days(o.agg(F.max(PURCHASE)).scalar(), -days))
    # Only customers with several orders can have come back.
    again = o.select("customer_unique_id", F.col("order_id").alias("later"), F.col(PURCHASE).alias("at")).join(firsts.where("n > 1"), "customer_unique_id")
    back = again.where((F.col("later") != F.col("order_id")) & (F.col("at") > F.col("d")) & (F.col("at") <= shift_days("d", days)))
    people = firsts.join(back.select("customer_unique_id").distinct().withColumn("back", F.lit(1.0)), "customer_unique_id", "left").fillna(0.0, ["back"])
    on_time = people.where("delay_group = 'on_time'").groupBy("state", "month").agg(F.avg("back").alias("expected"))
    matched = F.col("expected").isNotNull()
    late = join_null_safe(people.where("delay_group != 'on_time'"), on_time, ["state", "month"])
    return late.groupBy("delay_group").agg(
        F.count_if(matched).alias("customers"),
        F.count_if(~matched).alias("unmatched"),
        F.avg(F.when(matched, F.col("back"))).alias("return_rate"),
        F.avg("expected").alias("expected_rate"),
    ).withColumn("effect", F.col("return_rate") - F.col("expected_rate"))
