"""Data-quality checks, schema profiles and audits of derived results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import money
from mercato.operators.facts import customer_summary, order_revenue
from mercato.operators.orders import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    calendar_delivery_columns,
    delivered_orders,
    purchases,
)
from mercato.sources.tables import SCHEMAS, Tables, check_columns

NULL_SHARE_LIMIT = 0.05
REVENUE_TOLERANCE = 0.05
PROFILED_TABLES = ("shop_orders", "buyers", "order_items", "order_payments", "order_reviews", "products")
TIMESTAMP_CHECKS = ("order_approved_at", "order_delivered_carrier_date", DELIVERED_AT)


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def purchase_after_delivery(t: Tables) -> DataFrame:
    """The offending orders: bought after their (non-NULL) customer delivery."""
    return t.orders.where(F.col(DELIVERED_AT).isNotNull() & (F.col(PURCHASE) > F.col(DELIVERED_AT)))


def dq_timestamps(t: Tables) -> DataFrame:
    """Purchases after delivery (WARN if any) and NULL approval, carrier and delivery times."""
    o = t.orders
    agg = o.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(DELIVERED_AT).isNotNull() & (F.col(PURCHASE) > F.col(DELIVERED_AT))).alias("_after"),
        sum(F.count_if(F.col(c).isNull()) for c in TIMESTAMP_CHECKS).alias("_nulls"),
    )
    rows = F.array(
        F.struct(
            F.lit("purchase_after_delivery").alias("check"), F.col("_after").alias("offenders"), F.col("total"),
            F.when(F.col("_after") > 0, "WARN").otherwise("PASS").alias("status"),
        ),
        F.struct(
            F.lit("null_timestamps").alias("check"), F.col("_nulls").alias("offenders"), F.col("total"),
            F.when(F.col("_nulls") < F.col("total") * NULL_SHARE_LIMIT, "PASS").otherwise("WARN").alias("status"),
        ),
    )
    return agg.select(F.explode(rows).alias("x")).select(
        "x.check", F.col("x.offenders").cast("long").alias("offenders"), F.col("x.total").cast("long").alias("total"), "x.status"
    )


def dq_amounts(t: Tables) -> DataFrame:
    """Negative prices or payments (FAIL if any) and the gap between payments and price plus freight."""
    items = t.items.agg(
        F.count_if(F.col("price") < 0).alias("_neg_items"),
        F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0)).alias("_goods"),
    )
    pays = t.payments.agg(
        F.count_if(F.col("payment_value") < 0).alias("_neg_pay"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).alias("_paid"),
    )
    j = _one(items).join(_one(pays), "_k")
    neg = (F.col("_neg_items") + F.col("_neg_pay")).cast("double")
    rows = F.array(
        F.struct(F.lit("negative_amounts").alias("check"), neg.alias("value"),
                 F.when(neg > 0, "FAIL").otherwise("PASS").alias("status")),
        F.struct(F.lit("payment_gap").alias("check"), money(F.col("_paid") - F.col("_goods")).alias("value"),
                 F.lit("INFO").alias("status")),
    )
    return j.select(F.explode(rows).alias("x")).select("x.check", "x.value", "x.status")


def dq_customer_keys(t: Tables) -> DataFrame:
    """Distinct customer ids of orders against buyers, and distinct persons."""
    o = t.orders.agg(F.countDistinct("customer_id").alias("order_customer_ids"))
    b = t.buyers.agg(
        F.countDistinct("customer_id").alias("buyer_customer_ids"), F.countDistinct("customer_unique_id").alias("persons")
    )
    j = _one(o).join(_one(b), "_k")
    diff = F.col("order_customer_ids") - F.col("buyer_customer_ids")
    return j.select(
        "order_customer_ids", "buyer_customer_ids", diff.alias("difference"), "persons",
        F.when(diff != 0, "WARN").otherwise("PASS").alias("status"),
    )


def dq_report(t: Tables) -> DataFrame:
    """One row per data-quality check with its value and status, plus the delivered sample size."""
    ts = dq_timestamps(t).select("check", F.col("offenders").cast("double").alias("value"), "status")
    keys = dq_customer_keys(t).select(
        F.lit("customer_keys").alias("check"), F.col("difference").cast("double").alias("value"), "status"
    )
    sample = delivered_orders(t).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("delivered_sample").alias("check"), "value", F.lit("INFO").alias("status")
    )
    return ts.unionByName(dq_amounts(t)).unionByName(keys).unionByName(sample)


def write_dq_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report and its counts by status as Parquet under ``path``; return the counts."""
    report.write.mode("overwrite").parquet(f"{path}/checks")
    counts = report.sparkSession.read.parquet(f"{path}/checks").groupBy("status").agg(F.count(F.lit(1)).alias("checks"))
    counts.write.mode("overwrite").parquet(f"{path}/by_status")
    return report.sparkSession.read.parquet(f"{path}/by_status")


def audit_customers(t: Tables) -> DataFrame:
    """Persons in the customer summary against distinct persons of delivered orders with a buyer."""
    summary = customer_summary(t).agg(F.count(F.lit(1)).alias("summary_customers"))
    src = purchases(t).agg(F.countDistinct("customer_unique_id").alias("source_customers"))
    j = _one(summary).join(_one(src), "_k")
    diff = F.col("summary_customers") - F.col("source_customers")
    return j.select("summary_customers", "source_customers", diff.alias("difference"), (diff == 0).alias("valid"))


def audit_revenue(t: Tables) -> DataFrame:
    """Aggregated delivered revenue against raw zero-clamped payments of delivered orders."""
    d = delivered_orders(t).select("order_id")
    agg = order_revenue(t).join(d, "order_id", "left_semi").agg(
        F.coalesce(F.sum("payment_total"), F.lit(0.0)).alias("aggregated")
    )
    v = F.col("payment_value")
    raw = t.payments.join(d, "order_id", "left_semi").agg(
        F.coalesce(money(F.sum(F.when(v < 0, F.lit(0)).otherwise(v))), F.lit(0.0)).alias("raw")
    )
    j = _one(agg).join(_one(raw), "_k")
    gap = F.abs(F.col("aggregated") - F.col("raw"))
    return j.select("aggregated", "raw", gap.alias("gap"), (gap < REVENUE_TOLERANCE).alias("valid"))


def audit_late_flags(t: Tables) -> DataFrame:
    """Recompute calendar lateness, count wrong flags, and combine with the other audits' status."""
    flags = calendar_delivery_columns(delivered_orders(t)).select("order_id", "is_late")
    fresh = t.orders.select(
        "order_id", (F.to_date(DELIVERED_AT) > F.to_date(ESTIMATE)).alias("_recomputed")
    )
    j = flags.join(fresh, "order_id", "left")
    check = j.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("is_late").eqNullSafe(F.col("_recomputed"))).alias("wrong_flags"),
    ).withColumn("valid", F.col("wrong_flags") == 0)
    others = _one(audit_customers(t).select(F.col("valid").alias("_c"))).join(
        _one(audit_revenue(t).select(F.col("valid").alias("_r"))), "_k"
    )
    all_ok = F.col("valid") & F.col("_c") & F.col("_r")
    return _one(check).join(others, "_k").select(
        "checked", "wrong_flags", "valid", F.when(all_ok, "PASS").otherwise("FAIL").alias("status")
    )


def schema_profile(t: Tables) -> DataFrame:
    """Null counts and rates of every column of the six order-side tables, plus order status counts.

    Raises if a required column is missing. Each table is scanned once with
    one conditional aggregate; the wide result is unpivoted.
    """
    frames = t.by_name()
    parts = []
    for name in PROFILED_TABLES:
        df = frames[name]
        check_columns(name, df)
        cols = [f.name for f in SCHEMAS[name].fields]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
        parts.append(
            agg.select(F.lit(name).alias("table"), "_rows", F.explode(cells).alias("x")).select(
                "table", "x.column", F.col("_rows").alias("rows"), F.col("x.nulls").alias("nulls"),
                F.try_divide(F.col("x.nulls").cast("double"), F.col("_rows").cast("double")).alias("null_rate"),
            )
        )
    status = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit("status:"), F.coalesce(F.col("order_status"), F.lit("NULL"))).alias("table"),
        F.lit("order_status").alias("column"), "rows", F.lit(0).cast("long").alias("nulls"), F.lit(0.0).alias("null_rate"),
    )
    out = parts[0]
    for p in parts[1:] + [status]:
        out = out.unionByName(p)
    return out


def dataset_catalog(t: Tables) -> DataFrame:
    """Rows, columns and an emptiness flag for every table."""
    parts = []
    for name, df in t.by_name().items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"), (F.col("rows") == 0).alias("is_empty")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

