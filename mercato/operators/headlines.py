"""Headline figures of the three insight jobs in one long table, so that their definitions can be compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ratio
from mercato.operators.delivery import delivery_kpis_calendar, delivery_kpis_exact
from mercato.operators.facts import order_fact
from mercato.operators.features import PERSON
from mercato.operators.orders import valid_orders, with_buyer
from mercato.operators.quality import dq_timestamps
from mercato.operators.retention import repeat_rate
from mercato.operators.revenue import revenue_kpis_items, revenue_kpis_payments
from mercato.operators.stats import delay_review_corr
from mercato.sources.tables import Tables


def _long(job: str, one_row: DataFrame, *figures: str) -> DataFrame:
    """(job, figure, value) for the named columns of a one-row table, all by default."""
    cells = [F.struct(F.lit(f).alias("figure"), F.col(f).cast("double").alias("value")) for f in figures or one_row.columns]
    return one_row.select(F.lit(job).alias("job"), F.explode(F.array(*cells)).alias("x")).select("job", "x.*")


def _valid_customers(t: Tables) -> DataFrame:
    per = with_buyer(valid_orders(t).select("customer_id"), t).groupBy(PERSON).agg(F.count(F.lit(1)).alias("n"))
    counts = per.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
    return counts.withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))


def insight_headlines(t: Tables) -> DataFrame:
    """One row per job and figure.

    'direct' counts valid orders and item prices, 'fact' delivered orders by the minute and all payments, and 'dimensional' delivered
    orders by calendar day and payments without negative ones.
    """
    summary = repeat_rate(t)
    facts = order_fact(t).agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_payment"), F.lit(0.0)).alias("payments"))
    errors = dq_timestamps(t).where(F.col("check") == "purchase_after_delivery").select(F.col("offenders").alias("time_errors"))
    payments = revenue_kpis_payments(t).drop("customers")
    parts = [
        _long("direct", _valid_customers(t)),
        _long("direct", delivery_kpis_exact(t), "mean_actual_days", "mean_estimated_days", "late_rate", "mean_late_delay_days"),
        _long("direct", delay_review_corr(t).select(F.col("r").alias("delay_review_corr"))),
        _long("direct", revenue_kpis_items(t), "price_total", "freight_total", "freight_share", "mean_price_per_order"),
        _long("fact", facts),
        _long("fact", summary, "customers", "repeat_customers", "repeat_rate"),
        _long("fact", delivery_kpis_exact(t), "late_rate"),
        _long("fact", errors),
        _long("dimensional", summary),
        _long("dimensional", delivery_kpis_calendar(t)),
        _long("dimensional", payments),
    ]
    return reduce(DataFrame.unionByName, parts)
