"""Order populations and per-order delivery and calendar measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, floor_days, frac_days, month_label, parsed_timestamp
from mercato.sources.tables import Tables, reusable

DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"

PURCHASE = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def delivered_orders(t: Tables) -> DataFrame:
    """Orders whose status is exactly 'delivered' with delivery and estimate times present."""
    o = t.orders
    return o.where(
        (F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATE).isNotNull()
    )


def valid_orders(t: Tables) -> DataFrame:
    """Orders neither 'canceled' nor 'unavailable'; other spellings and NULL status are kept."""
    s = F.col("order_status")
    return t.orders.where(s.isNull() | ~s.isin(CANCELED, UNAVAILABLE))


def with_buyer(orders: DataFrame, t: Tables, *cols: str) -> DataFrame:
    """Inner join of orders to their buyer row; adds ``customer_unique_id`` and ``cols``."""
    b = t.buyers.select("customer_id", "customer_unique_id", *cols)
    return orders.join(b, on="customer_id", how="inner")


@reusable
def bought_orders(t: Tables) -> DataFrame:
    """Every order that has a buyer row, with the person, their zip and their state."""
    return with_buyer(t.orders, t, "customer_zip_code_prefix", "customer_state")


def purchases(t: Tables, orders: Callable[[Tables], DataFrame] = delivered_orders) -> DataFrame:
    """The rows of :func:`bought_orders` that ``orders`` chooses."""
    return orders(t.with_frames(orders=bought_orders(t)))


def exact_delivery_columns(df: DataFrame) -> DataFrame:
    """Add fractional actual, estimated and signed delay days and exact lateness."""
    delay = frac_days(DELIVERED_AT, ESTIMATE)
    return (
        df.withColumn("actual_days", frac_days(DELIVERED_AT, PURCHASE))
        .withColumn("estimated_days", frac_days(ESTIMATE, PURCHASE))
        .withColumn("delay_days", delay)
        .withColumn("is_late", F.col("delay_days") > 0)
        .withColumn("days_late", F.when(F.col("is_late"), F.col("delay_days")).otherwise(F.lit(0.0)))
    )


def calendar_delivery_columns(df: DataFrame) -> DataFrame:
    """Add calendar lateness, signed late days and floored delivery and estimate days."""
    return (
        df.withColumn("is_late", F.to_date(DELIVERED_AT) > F.to_date(ESTIMATE))
        .withColumn("late_days", calendar_days(DELIVERED_AT, ESTIMATE))
        .withColumn("delivery_days", floor_days(DELIVERED_AT, PURCHASE))
        .withColumn("estimated_days", floor_days(ESTIMATE, PURCHASE))
        .withColumn("negative_duration", (F.col("delivery_days") < 0) | (F.col("estimated_days") < 0))
    )


def delivered_orders_view(t: Tables) -> DataFrame:
    return delivered_orders(t).select("order_id", "customer_id", PURCHASE, DELIVERED_AT, ESTIMATE)


def valid_orders_view(t: Tables) -> DataFrame:
    return valid_orders(t).select("order_id", "customer_id", "order_status", PURCHASE)


def delivery_metrics_exact(t: Tables) -> DataFrame:
    """Per delivered order: fractional actual, estimated and delay days, exact lateness."""
    return exact_delivery_columns(delivered_orders(t)).select(
        "order_id", "actual_days", "estimated_days", "delay_days", "is_late", "days_late"
    )


def delivery_metrics_calendar(t: Tables) -> DataFrame:
    """Per delivered order: calendar lateness and floored durations."""
    return calendar_delivery_columns(delivered_orders(t)).select(
        "order_id", "is_late", "late_days", "delivery_days", "estimated_days", "negative_duration"
    )


def calendar_features(t: Tables) -> DataFrame:
    """Purchase month (1–12), weekday (Monday 0) and hour of every order."""
    return t.orders.select("order_id", *calendar_columns())


def calendar_columns() -> list[F.Column]:
    return [F.month(PURCHASE).alias("purchase_month"), F.weekday(PURCHASE).alias("purchase_weekday"), F.hour(PURCHASE).alias("purchase_hour")]


TIMESTAMP_SUFFIXES = ("_timestamp", "_date", "_at")


def timestamp_normalize(orders_text: DataFrame) -> DataFrame:
    """Parse every text column named ``*_timestamp``, ``*_date`` or ``*_at``.

    Text that does not parse becomes NULL (see ``parsed_timestamp``), and
    ``purchase_date`` is the calendar date of the purchase. Other columns pass
    through unchanged.
    """
    out = []
    for name in orders_text.columns:
        if name.endswith(TIMESTAMP_SUFFIXES):
            parsed = parsed_timestamp(F.trim(F.col(name)))
            out.append(parsed.alias(name))
        else:
            out.append(F.col(name))
    df = orders_text.select(*out)
    return df.withColumn("purchase_date", F.to_date(PURCHASE))


def purchase_month(df: DataFrame) -> DataFrame:
    return df.withColumn("purchase_month", month_label(PURCHASE))
