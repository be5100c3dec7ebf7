"""Trusted copies of the order tables: every row is either clean or set aside with the first reason that applies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import stored
from mercato.sources.tables import Tables

CLEAN = "clean"
OUTCOMES = ("copy", "negative", "no_link", CLEAN)
CLEANED_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def _linked(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Note in ``_linked`` whether the value of ``column`` is one of ``keys``, beside earlier such checks."""
    known = keys.select(F.col(key).alias("_key"), F.lit(True).alias("_found")).distinct()
    joined = rows.join(known, F.col(column) == F.col("_key"), "left")
    return joined.withColumn("_linked", F.col("_linked") & F.coalesce("_found", F.lit(False))).drop("_key", "_found")


def judged(rows: DataFrame, amounts: tuple[str, ...], links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """All rows with their ``outcome``: 'copy' for all but one of equal rows, then 'negative', 'no_link' or 'clean'.

    Equal rows are counted before anything else, so a row with countless copies is checked once.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_linked", F.lit(True))
    for column, keys, key in links:
        counted = _linked(counted, column, keys, key)
    negative: Column = reduce(Column.__or__, [F.coalesce(F.col(a) < 0, F.lit(False)) for a in amounts], F.lit(False))
    verdict = F.when(negative, "negative").when(~F.col("_linked"), "no_link").otherwise(CLEAN)
    once = counted.select(*rows.columns, verdict.alias("outcome"))
    copies = counted.where("_rows > 1").select(*rows.columns, F.explode(F.sequence(F.lit(2), F.col("_rows"))).alias("_copy"))
    return once.unionByName(copies.select(*rows.columns, F.lit("copy").alias("outcome")))


def clean_tables(t: Tables, out: str) -> DataFrame:
    """Write the judged order tables below ``out`` and return the rows per table and outcome, 0 included.

    Each table is written once, in a folder per outcome: ``<out>/<table>/outcome=clean`` is the clean table with its own
    columns, and the other folders hold the rows set aside. A line, payment or review is only clean if its order is.
    """
    links = {
        "shop_orders": [("customer_id", t.buyers, "customer_id")],
        "order_items": [("product_id", t.products, "product_id"), ("seller_id", t.sellers, "seller_id")],
    }
    amounts = {"order_items": ("price", "freight_value"), "order_payments": ("payment_value",)}
    tables, orders, counts = t.by_name(), None, []
    for name in CLEANED_TABLES:
        checks = links.get(name, []) + ([] if orders is None else [("order_id", orders, "order_id")])
        rows = judged(tables[name], amounts.get(name, ()), checks)
        written = stored(rows, f"{out}/{name}", partition_by="outcome")
        if orders is None:
            orders = written.where(F.col("outcome") == CLEAN)
        cells = F.array(*[F.struct(F.lit(o).alias("outcome"), F.count_if(F.col("outcome") == o).alias("rows")) for o in OUTCOMES])
        counts.append(written.agg(cells.alias("x")).select(F.lit(name).alias("table"), F.inline("x")))
    return reduce(DataFrame.unionByName, counts)
