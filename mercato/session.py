"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "mercato") -> SparkSession:
    """A session with the settings these jobs expect.

    AQE re-plans joins and shuffle partition counts from runtime sizes, the
    session time zone is pinned so that calendar functions do not shift, and
    the web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables.

    This is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). When the session names none, the warehouse folder
    (``spark.sql.warehouse.dir``, the cluster's shared table storage) is used;
    no machine-local temporary folder is ever invented here.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_mercato_work"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/mercato-out/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, in a folder per value of ``partition_by`` if given, and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``df`` to a new folder in buckets of ``key`` and read it back.

    Joins and aggregates on ``key`` take the rows where they lie, however often they are used, so only the other side of a
    join is shuffled. The table's name in the catalog goes again at once; the files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
    out = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return out
