"""Monthly exact late rate of delivered orders, maintained over a stream of order files.

Orders arrive as Parquet files; a row may arrive long after its purchase
month and still updates that month (there is deliberately no watermark: the
state is one row per purchase month, a bounded key space). Each micro-batch
writes the months it changed to ``result_dir/batch_id=<id>`` with overwrite,
so a replayed batch after a failure rewrites the same folder instead of
adding rows; the checkpoint holds offsets and state, so a stopped job resumes
where it left off. The current table is the latest row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.columns import month_label
from mercato.operators.orders import DELIVERED, DELIVERED_AT, ESTIMATE, PURCHASE, exact_delivery_columns
from mercato.sources.tables import SCHEMAS


def monthly_late_updates(orders: DataFrame) -> DataFrame:
    """Running delivered and exact-late counts per purchase month of a (streaming) order frame."""
    delivered = orders.where(
        (F.col("order_status") == DELIVERED) & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATE).isNotNull()
    )
    exact = exact_delivery_columns(delivered)
    return exact.groupBy(month_label(PURCHASE).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late")).alias("late_orders")
    )


def start_late_rate_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``source_dir``; returns the running query.

    With ``available_now`` the query processes every file present, in
    batches of ``files_per_batch`` files, and then stops.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    updates = monthly_late_updates(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_late_rate_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_dir: str, files_per_batch: int = 1) -> None:
    """Process all files now available and wait for the query to finish."""
    q = start_late_rate_stream(spark, source_dir, checkpoint_dir, result_dir, files_per_batch, available_now=True)
    q.awaitTermination()


def late_rate_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current monthly table: the latest written counts of each month and their late rate."""
    updates = spark.read.parquet(result_dir)
    latest = updates.groupBy("purchase_month").agg(
        F.max_by(F.struct("orders", "late_orders"), F.col("batch_id")).alias("x")
    )
    return latest.select(
        "purchase_month",
        F.col("x.orders").alias("orders"),
        F.col("x.late_orders").alias("late_orders"),
        F.try_divide(F.col("x.late_orders").cast("double"), F.col("x.orders").cast("double")).alias("late_rate"),
    )
