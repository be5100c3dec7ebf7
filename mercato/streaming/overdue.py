"""Alerts for orders whose promised delivery date passes while they are still under way.

Orders arrive as Parquet files, some long after their purchase. The clock is the latest purchase time read so far. An order is
alerted by the first batch at whose end the clock is past its promised date: either the batch that brings the order, or a later
one that moves the clock. Orders that still wait lie in a folder per batch and promised day, so a batch reads only the days that the
clock has just passed.

Every batch writes its own folders and overwrites them when it is repeated. What a batch reads was written by earlier ones, so a
stop at any point neither loses an alert nor raises one twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import frac_days, ts_lit
from mercato.operators.orders import CANCELED, DELIVERED, DELIVERED_AT, ESTIMATE, PURCHASE, UNAVAILABLE
from mercato.sources.tables import SCHEMAS

WAITING_SCHEMA = "order_id string, customer_id string, promised timestamp_ntz, delivered timestamp_ntz, batch_id long, due date"
ALERT_SCHEMA = "order_id string, customer_unique_id string, promised timestamp_ntz, delivered timestamp_ntz, days_late double"
CLOCK_SCHEMA = "clock timestamp_ntz, batch_id long"


def can_be_overdue(orders: DataFrame) -> DataFrame:
    """Orders with a promised date that they have not kept so far: not canceled or unavailable, and delivered late or not yet.

    An order marked as delivered without a delivery time has arrived at an unknown time and is left out.
    """
    status = F.coalesce("order_status", F.lit(""))
    late = F.when(F.col(DELIVERED_AT).isNull(), status != DELIVERED).otherwise(F.col(DELIVERED_AT) > F.col(ESTIMATE))
    return orders.where(~status.isin(CANCELED, UNAVAILABLE) & F.col(ESTIMATE).isNotNull() & late).select(
        "order_id", "customer_id", F.col(ESTIMATE).alias("promised"), F.col(DELIVERED_AT).alias("delivered")
    )


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before this one wrote; nothing if there were none."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_customers(overdue: DataFrame, buyers: DataFrame) -> DataFrame:
    """The overdue orders with their customers.

    One batch has few overdue orders, so their buyers are picked out where the buyers are read. Otherwise every batch would
    shuffle all buyers.
    """
    wanted = F.broadcast(overdue.select("customer_id"))
    known = buyers.select("customer_id", "customer_unique_id").join(wanted, "customer_id", "left_semi")
    return overdue.join(known, "customer_id", "left")


def alert_batch(batch: DataFrame, batch_id: int, buyers: DataFrame, store: str) -> None:
    """Write the alerts that this batch of orders raises, the orders it leaves waiting, and the clock after it."""
    spark = batch.sparkSession
    before = _earlier(spark, f"{store}/clock", CLOCK_SCHEMA, batch_id).agg(F.max("clock").cast("string")).first()[0]
    latest = batch.agg(F.max(PURCHASE).cast("string")).first()[0]
    # Written alike, so text orders the two times; an empty batch leaves the clock where it is.
    clock = max((x for x in (before, latest) if x), default=None)
    now = ts_lit(clock)
    found = can_be_overdue(batch)
    due = F.coalesce(F.col("promised") < now, F.lit(False))
    later = found.where(~due).withColumn("due", F.to_date("promised")).hint("rebalance", "due")
    later.write.mode("overwrite").partitionBy("due").parquet(f"{store}/waiting/batch_id={batch_id}")
    waiting = _earlier(spark, f"{store}/waiting", WAITING_SCHEMA, batch_id).where((F.col("due") <= F.to_date(now)) & (F.col("promised") < now))
    if before:
        waiting = waiting.where((F.col("due") >= F.to_date(ts_lit(before))) & (F.col("promised") >= ts_lit(before)))
    overdue = found.where(due).unionByName(waiting.select(*found.columns))
    alerts = with_customers(overdue, buyers).select(
        "order_id", "customer_unique_id", "promised", "delivered", frac_days("delivered", "promised").alias("days_late")
    )
    alerts.write.mode("overwrite").parquet(f"{store}/alerts/batch_id={batch_id}")
    spark.range(1).select(now.alias("clock")).coalesce(1).write.mode("overwrite").parquet(f"{store}/clock/batch_id={batch_id}")


def watch_orders(spark: SparkSession, source: str, buyers: DataFrame, checkpoint: str, store: str, files_per_batch: int = 1) -> None:
    """Read all order files that are new in ``source`` since the last call with this ``checkpoint``, and write their alerts."""
    stream = spark.readStream.schema(SCHEMAS["shop_orders"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, buyers, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts so far, one row per order."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{store}/alerts").select("order_id", "customer_unique_id", "promised", "delivered", "days_late")
