"""Retention, cohorts and lifetime value of persons (customer_unique_id)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import day_number, floor_days, month_number, ratio
from mercato.functions.ordering import exact_percentiles, previous_values
from mercato.operators.facts import customer_summary, order_fact
from mercato.operators.orders import (
    CANCELED,
    DELIVERED,
    ESTIMATE,
    DELIVERED_AT,
    PURCHASE,
    bought_orders,
    delivered_orders,
    exact_delivery_columns,
    purchases,
    valid_orders,
    with_buyer,
)
from mercato.sources.tables import Tables

MATRIX_AGES = tuple(range(7))


def _month_label(m: F.Column) -> F.Column:
    """'YYYY-MM' of a month number (12·year + month)."""
    return F.format_string("%04d-%02d", ((m - 1) / 12).cast("int"), ((m - 1) % 12 + 1).cast("int"))


def cohort_retention(t: Tables, orders: Callable[[Tables], DataFrame] = delivered_orders) -> DataFrame:
    """Active persons, cohort size and retention rate per (first-purchase month, age in months).

    ``orders`` chooses which orders count as purchases.
    Orders are reduced to distinct (person, month) pairs first (combined
    map-side), so the per-person window that finds the cohort sees at most one
    row per month even for a very active person.
    """
    months = purchases(t, orders).select("customer_unique_id", month_number(PURCHASE).alias("m")).distinct()
    person = Window.partitionBy("customer_unique_id")
    aged = months.withColumn("c", F.min("m").over(person)).withColumn("age", (F.col("m") - F.col("c")).cast("int"))
    cells = aged.groupBy("c", "age").agg(F.count(F.lit(1)).alias("active"))
    cohort = Window.partitionBy("c")
    sized = cells.withColumn("cohort_size", F.sum(F.when(F.col("age") == 0, F.col("active"))).over(cohort))
    return sized.select(
        _month_label(F.col("c")).alias("cohort_month"),
        "age",
        F.col("active").cast("long").alias("active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        ratio(F.col("active"), F.col("cohort_size")).alias("retention_rate"),
    )


def cohort_retention_by_state(t: Tables) -> DataFrame:
    """Cohort retention split by the buyer state of each person's first delivered order.

    A person may buy from several states; the cohort's state is the one on the
    earliest order (ties: smaller order id, then smaller state). Orders are
    first reduced map-side to one row per (person, month) holding that month's
    earliest order, so the per-person window sees at most one row per calendar
    month however many orders a person places.
    """
    d = with_buyer(delivered_orders(t).select("order_id", "customer_id", PURCHASE), t, "customer_state")
    d = d.where(F.col(PURCHASE).isNotNull())
    months = d.groupBy("customer_unique_id", month_number(PURCHASE).alias("m")).agg(
        F.min(F.struct(PURCHASE, "order_id", "customer_state")).alias("_early")
    )
    person = Window.partitionBy("customer_unique_id")
    aged = months.select(
        "m",
        F.min("_early").over(person)["customer_state"].alias("customer_state"),
        F.min("m").over(person).alias("c"),
    ).withColumn("age", (F.col("m") - F.col("c")).cast("int"))
    cells = aged.groupBy("c", "customer_state", "age").agg(F.count(F.lit(1)).alias("active"))
    cohort = Window.partitionBy("c", "customer_state")
    sized = cells.withColumn("cohort_size", F.sum(F.when(F.col("age") == 0, F.col("active"))).over(cohort))
    return sized.select(
        _month_label(F.col("c")).alias("cohort_month"),
        "customer_state",
        "age",
        F.col("active").cast("long").alias("active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        ratio(F.col("active"), F.col("cohort_size")).alias("retention_rate"),
    )


def cohort_retention_valid(t: Tables) -> DataFrame:
    """As :func:`cohort_retention`, over all dated orders but canceled and unavailable ones."""
    return cohort_retention(t, orders=dated_valid_orders)


def dated_valid_orders(t: Tables) -> DataFrame:
    return valid_orders(t).where(F.col(PURCHASE).isNotNull())


def cohort_matrix(
    t: Tables, ages: tuple[int, ...] = MATRIX_AGES, orders: Callable[[Tables], DataFrame] = delivered_orders
) -> DataFrame:
    """Wide retention: one row per cohort, one column per age (NULL where nobody was active)."""
    long = cohort_retention(t, orders).where(F.col("age").isin(*ages))
    wide = long.groupBy("cohort_month").pivot("age", list(ages)).agg(F.first("retention_rate"))
    cohorts = cohort_retention(t, orders).select("cohort_month").distinct()
    wide = cohorts.join(wide, on="cohort_month", how="left")
    return wide.select("cohort_month", *[F.col(str(a)).cast("double").alias(f"age_{a}") for a in ages])


def repeat_rate(t: Tables) -> DataFrame:
    """Repeat and one-time persons, repeat rate and mean first-to-last span of repeaters."""
    return repeat_rate_of(customer_summary(t))


def valid_repeat_rate(t: Tables) -> DataFrame:
    """As :func:`repeat_rate`, over all orders but canceled and unavailable ones."""
    day = F.to_date(PURCHASE)
    persons = purchases(t, valid_orders).groupBy("customer_unique_id")
    return repeat_rate_of(persons.agg(
        F.min(day).alias("first_order_date"), F.max(day).alias("last_order_date"), (F.count(F.lit(1)) > 1).alias("is_repeat")
    ))


def repeat_rate_of(s: DataFrame) -> DataFrame:
    """Repeat figures of persons with first_order_date, last_order_date and is_repeat."""
    span = F.datediff("last_order_date", "first_order_date")
    agg = s.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_repeat")).alias("repeat_customers"),
        F.avg(F.when(F.col("is_repeat"), span)).alias("span"),
    )
    return agg.select(
        "customers",
        "repeat_customers",
        (F.col("customers") - F.col("repeat_customers")).alias("one_time_customers"),
        F.coalesce(ratio(F.col("repeat_customers"), F.col("customers")), F.lit(0.0)).alias("repeat_rate"),
        F.coalesce(F.col("span").cast("double"), F.lit(0.0)).alias("mean_repeat_span_days"),
    )


def cohort_clv(t: Tables) -> DataFrame:
    """Per cohort month: persons and mean, exact median and exact 90th percentile of spend."""
    s = customer_summary(t)
    base = s.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("mean_spend"))
    pct = exact_percentiles(s, ["cohort_month"], "spend", {"median_spend": 0.5, "p90_spend": 0.9})
    return base.join(pct, on="cohort_month", how="left").select(
        "cohort_month", "customers", "mean_spend", "median_spend", "p90_spend"
    )


def _first_delivered(delivered: DataFrame, *measures: F.Column) -> DataFrame:
    """Per person over delivered orders: first order's exact lateness, orders and further ``measures``."""
    return delivered.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.min(F.struct(PURCHASE, "order_id", "is_late"))["is_late"].alias("first_late"), F.count(F.lit(1)).alias("orders"), *measures
    )


def repeat_by_first_delivery(t: Tables) -> DataFrame:
    """Repeat rate by lateness of each person's first delivered order, with the relative drop."""
    facts = t.stored("order_fact")
    per = _first_delivered(exact_delivery_columns(purchases(t)) if facts is None else facts)
    g = per.groupBy("first_late").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeaters"),
    ).withColumn("repeat_rate", ratio(F.col("repeaters"), F.col("customers")))
    both = Window.partitionBy()
    on_time = F.max(F.when(~F.col("first_late"), F.col("repeat_rate"))).over(both)
    late = F.max(F.when(F.col("first_late"), F.col("repeat_rate"))).over(both)
    return g.withColumn("relative_drop", F.try_divide(on_time - late, F.when(on_time != 0, on_time)))


def clv_by_first_delivery(t: Tables) -> DataFrame:
    """Spend and order counts of persons by lateness of their first delivered order."""
    per = _first_delivered(order_fact(t), F.sum("total_payment").alias("spend"))
    base = per.groupBy("first_late").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("spend").alias("mean_spend"),
        F.avg("orders").alias("mean_orders"),
    )
    pct = exact_percentiles(per, ["first_late"], "spend", {"median_spend": 0.5, "p90_spend": 0.9})
    return base.join(pct, on="first_late", how="left").select(
        "first_late", "customers", "mean_spend", "median_spend", "p90_spend", "mean_orders"
    )


def repeat_by_first_experience(t: Tables) -> DataFrame:
    """Repeat percentage by the first order's experience: canceled, late (calendar) or on time."""
    first = bought_orders(t).groupBy("customer_unique_id").agg(
        F.min(F.struct(PURCHASE, "order_id", "order_status", DELIVERED_AT, ESTIMATE)).alias("f")
    )
    status = F.col("f.order_status")
    delivered = (status == DELIVERED) & F.col(f"f.{DELIVERED_AT}").isNotNull() & F.col(f"f.{ESTIMATE}").isNotNull()
    late = delivered & (F.to_date(F.col(f"f.{DELIVERED_AT}")) > F.to_date(F.col(f"f.{ESTIMATE}")))
    exp = (
        F.when(F.coalesce(status == CANCELED, F.lit(False)), F.lit("canceled"))
        .when(F.coalesce(late, F.lit(False)), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    firsts = first.select("customer_unique_id", exp.alias("experience"))
    s = customer_summary(t).select("customer_unique_id", "is_repeat")
    j = s.join(firsts, on="customer_unique_id", how="inner")
    g = j.groupBy("experience").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_repeat")).alias("repeaters")
    )
    return g.withColumn("repeat_pct", 100.0 * ratio(F.col("repeaters"), F.col("customers")))


def repurchase_intervals(t: Tables) -> DataFrame:
    """Distribution of floored days between consecutive delivered orders of a person."""
    d = purchases(t).select("order_id", "customer_unique_id", PURCHASE)
    prev = previous_values(
        d, ["customer_unique_id"], [PURCHASE, "order_id"], {"prev_ts": F.col(PURCHASE)}, day_number(PURCHASE)
    )
    gaps = prev.where(F.col("prev_ts").isNotNull()).select(
        "customer_unique_id", floor_days(PURCHASE, "prev_ts").alias("gap")
    )
    stats = gaps.agg(
        F.count(F.lit(1)).alias("gaps"),
        F.countDistinct("customer_unique_id").alias("customers_with_gap"),
        F.avg("gap").alias("mean_gap"),
    ).withColumn("_all", F.lit(0))
    probs = {"median_gap": 0.5, "p25_gap": 0.25, "p75_gap": 0.75}
    pct = exact_percentiles(gaps.withColumn("_all", F.lit(0)), ["_all"], "gap", probs)
    j = stats.join(pct, on="_all", how="left")
    return j.select("gaps", "customers_with_gap", "mean_gap", "median_gap", "p25_gap", "p75_gap")


def repurchase_curve(t: Tables) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers that have not bought again after each number of days.

    A customer counts from their first delivered order to their second, or, without one, to the latest purchase of all (censored). Only
    customers who came back are joined to their orders again, and the curve itself runs over one row per day.
    """
    o = with_buyer(delivered_orders(t).select("order_id", "customer_id", PURCHASE), t).select("customer_unique_id", F.struct(PURCHASE, "order_id").alias("buy"))
    firsts = o.groupBy("customer_unique_id").agg(F.min("buy").alias("first"), F.count(F.lit(1)).alias("n"))
    latest = o.agg(F.max(F.col("buy")[PURCHASE])).scalar()
    back = firsts.where("n > 1").join(o, "customer_unique_id").where("buy > first").groupBy("customer_unique_id").agg(
        F.min("buy").alias("second"), F.first("first").alias("first")
    )
    waits = back.select(floor_days(F.col("second")[PURCHASE], F.col("first")[PURCHASE]).alias("day"), F.lit(1).alias("returned"))
    censored = firsts.where("n = 1").select(floor_days(latest, F.col("first")[PURCHASE]).alias("day"), F.lit(0).alias("returned"))
    days = waits.unionByName(censored).groupBy("day").agg(F.count(F.lit(1)).alias("leaving"), F.sum("returned").alias("returned"))
    onwards = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    risk = days.withColumn("at_risk", F.sum("leaving").over(onwards)).where("returned > 0")
    return risk.select("day", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(until).alias("not_returned"))


ORDER_BUCKETS = ("1", "2", "3+")


def order_count_distribution(t: Tables) -> DataFrame:
    """Persons with 1, 2 and 3+ delivered orders; percent and cumulative percent."""
    s = customer_summary(t)
    one = s.agg(
        F.count_if(F.col("orders") == 1).alias("b1"),
        F.count_if(F.col("orders") == 2).alias("b2"),
        F.count_if(F.col("orders") >= 3).alias("b3"),
    )
    total = F.col("b1") + F.col("b2") + F.col("b3")
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(b).alias("bucket"), F.col(f"b{i}").alias("customers"))
                    for i, b in enumerate(ORDER_BUCKETS, start=1)
                ]
            )
        ).alias("r"),
        total.alias("all"),
    ).select("r.i", "r.bucket", "r.customers", "all")
    pct = F.coalesce(100.0 * ratio(F.col("customers"), F.col("all")), F.lit(0.0))
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("pct", pct).withColumn("cum_pct", F.sum("pct").over(running)).select(
        "bucket", "customers", "pct", "cum_pct"
    )

