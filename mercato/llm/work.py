"""Shared storage for intermediate tables and binary files, and ranks inside large groups."""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_rank(
    rows: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str
) -> DataFrame:
    """Add the gapless rank (from 0) of every row within its keys.

    ``bucket`` cuts each key into parts that are ordered like the rows; every
    part is sorted on its own and starts at the summed sizes of the parts before
    it, so a key with a third of all rows is still sorted by many tasks. Keys and
    buckets must not be null, and ``rows`` should be a written table, because it is
    read twice.
    """
    rows = rows.withColumn("_bucket", bucket)
    parts = [*keys, "_bucket"]
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*parts, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
    return (
        rows.withColumn("_place", place.cast("long"))
        .join(starts, parts)
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_start", "_place")
    )


class SharedFile:
    """A file that appears under its final name only when it is complete.

    Bytes go to a name of this task attempt. ``commit`` renames it; if an earlier
    attempt of the same task has left the same file already, that one stays.
    """

    def __init__(self, folder: str, name: str):
        self.fs, root = pafs.FileSystem.from_uri(folder)
        self.fs.create_dir(root, recursive=True)
        self.path = posixpath.join(root, name)
        self.temporary = posixpath.join(root, f"_{TaskContext.get().taskAttemptId()}-{name}.part")
        self.stream = self.fs.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.stream.close()
        there = self.fs.get_file_info(self.path)
        if there.type == pafs.FileType.File and there.size == self.size:
            self.fs.delete_file(self.temporary)
        else:
            self.fs.move(self.temporary, self.path)


def open_shared(folder: str, name: str):
    """A readable stream on a committed file."""
    fs, root = pafs.FileSystem.from_uri(folder)
    return fs.open_input_stream(posixpath.join(root, name), compression=None)
