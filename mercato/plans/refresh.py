"""Keep the stored order facts current as batches of new, corrected and withdrawn orders arrive.

The table is a set of monthly folders. A batch writes new folders for the months that it touches and then one commit record that
puts them in place of the old ones; all other months stay as they are. Nothing is changed in place, so a run that stops at any
point leaves the table of the last commit, and the batch can simply be applied again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import month_label
from mercato.operators.facts import order_fact
from mercato.operators.orders import PURCHASE
from mercato.sources.tables import Tables

COMMIT_SCHEMA = "batch int, month string, folder string"
FACT_SCHEMA = (
    "order_id string, customer_unique_id string, customer_state string, order_purchase_timestamp timestamp_ntz, purchase_month string, "
    "actual_days double, estimated_days double, delay_days double, is_late boolean, days_late double, total_payment double"
)


def commits(spark: SparkSession, store: str) -> DataFrame:
    """The months that each committed batch replaced and where their rows are; a NULL folder means that none are left."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def month_folders(spark: SparkSession, store: str) -> dict[str, str]:
    """The current folder of every month with rows: that of the latest batch that touched it."""
    latest = commits(spark, store).groupBy("month").agg(F.max_by("folder", "batch").alias("folder"))
    return {r["month"]: r["folder"] for r in latest.where("folder is not null").collect()}


def read_facts(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(*folders)


def apply_batch(t: Tables, store: str, batch: int, orders: DataFrame) -> bool:
    """Put the batch's versions of its orders in place of older ones; False if this batch was committed before.

    ``orders`` has the columns of the orders table. An order that is no longer a delivered one leaves the table. Batches must be
    applied in order.
    """
    spark = t.spark
    if commits(spark, store).where(F.col("batch") == batch).limit(1).count():
        return False
    folders = month_folders(spark, store)
    changed = orders.select("order_id").distinct()
    new = order_fact(Tables.from_frames({**t.by_name(), "shop_orders": orders}))
    # A corrected purchase time may move an order to another month, so the stored ids decide as well.
    held = read_facts(spark, list(folders.values())).join(changed, "order_id", "left_semi")
    arriving = orders.select(month_label(PURCHASE))
    touched = {r[0] for r in held.select("purchase_month").union(arriving).distinct().collect()}
    kept = read_facts(spark, [folders[m] for m in sorted(touched & folders.keys())]).join(changed, "order_id", "left_anti")
    target = f"{store}/months/{batch:06d}-{uuid.uuid4().hex[:12]}"
    rows = kept.unionByName(new).withColumn("month", F.col("purchase_month"))
    rows.repartition("month").write.partitionBy("month").parquet(target)
    full = {r[0] for r in spark.read.parquet(target).select("month").distinct().collect()} if touched else set()
    record = [(batch, m, f"{target}/month={m}" if m in full else None) for m in sorted(touched)] or [(batch, None, None)]
    # One file, which appears under its name only when it is complete.
    spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def current_facts(spark: SparkSession, store: str) -> DataFrame:
    """The stored table after the last committed batch."""
    return read_facts(spark, list(month_folders(spark, store).values()))
