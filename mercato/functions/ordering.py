"""Global order without a single-task window.

Running sums, ranks, previous rows, exact quantiles and time-ordered splits need "what comes before this row".
Every row belongs to a *bucket* that the caller names: a coarse form of its sort key, such as the purchase day or the whole
currency unit. Windows run per group and bucket. Totals per bucket become offsets that are joined back, so the only rows
that one task must order together are those of one bucket, or the bucket totals of one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import col
from mercato.session import output_dir, stored


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of ``left`` with the other columns of ``right``; NULL keys match each other."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    on = reduce(Column.__and__, same) if same else F.lit(True)
    return left.join(named, on, "left").drop(*[f"_right_{k}" for k in keys])


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: dict[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add one column per entry of ``sums``: its total over strictly earlier rows of the group.

    ``order_cols`` must order rows uniquely within a group, and ``bucket`` must never decrease along them. Sums over no
    rows are 0 (NULL inputs are skipped). NULL groups and keys are kept.
    """
    keys = [*group_cols, "_bucket"]
    base = df.withColumns({"_bucket": bucket} | {f"_own_{n}": c for n, c in sums.items()})
    earlier = Window.unboundedPreceding, -1
    here = Window.partitionBy(*keys).orderBy(*map(col, order_cols)).rowsBetween(*earlier)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(*earlier)
    offsets = (
        base.groupBy(*keys)
        .agg(*[F.sum(f"_own_{n}").alias(f"_all_{n}") for n in sums])
        .select(*keys, *[F.coalesce(F.sum(f"_all_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in sums])
    )
    local = base.withColumns({f"_own_{n}": F.coalesce(F.sum(f"_own_{n}").over(here), F.lit(0)) for n in sums})
    joined = join_null_safe(local, offsets, keys)
    return joined.withColumns({n: F.col(f"_offset_{n}") + F.col(f"_own_{n}") for n in sums}).drop(
        "_bucket", *[f"_{kind}_{n}" for n in sums for kind in ("own", "offset")]
    )


def global_rank(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    bucket: Column,
    out: str = "rank",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """1-based row number in ``order_cols`` order (unique keys), without gaps."""
    ranked = prefix_sums(df, group_cols, order_cols, {"_before": F.lit(1).cast("long")}, bucket)
    return ranked.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before")


def range_rank(df: DataFrame, order_cols: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """1-based row number over the whole table, whose rows are range-partitioned by their order and written first.

    Each range is a bucket of its own. Spark cuts the ranges by the data, so their number follows the cluster's shuffle
    partitions and not the values, and many rows with one score are still spread over tasks by the columns after it.
    """
    placed = df.repartitionByRange(*map(col, order_cols)).withColumn("_range", F.spark_partition_id())
    placed = stored(placed, output_dir(df.sparkSession, "ranges"))
    return global_rank(placed, order_cols, bucket=F.col("_range"), out=out).drop("_range")


def previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    carry: dict[str, Column],
    bucket: Column,
    last_key: Column | None = None,
    last_is_min: bool = False,
) -> DataFrame:
    """Add one column per entry of ``carry``: its value on the previous row of the group.

    The first row of a group gets NULL. For the next row, pass descending orders. Only the last row of each group and
    bucket crosses into the next bucket. ``last_key`` (default: the struct of the order columns) picks that row
    by its maximum, or by its minimum when ``last_is_min``; use it when ``order_cols`` hold descending orders.
    """
    keys = [*group_cols, "_bucket"]
    base = df.withColumns({"_bucket": bucket, "_carried": F.struct(*[c.alias(n) for n, c in carry.items()])})
    here = Window.partitionBy(*keys).orderBy(*map(col, order_cols))
    key = last_key if last_key is not None else F.struct(*map(col, order_cols))
    last = (F.min_by if last_is_min else F.max_by)(F.col("_carried"), key)
    across = Window.partitionBy(*group_cols).orderBy("_bucket")
    crossing = base.groupBy(*keys).agg(last.alias("_last")).select(*keys, F.lag("_last").over(across).alias("_crossing"))
    local = base.withColumn("_previous", F.lag("_carried").over(here))
    previous = F.coalesce("_previous", "_crossing")
    return (
        join_null_safe(local, crossing, keys)
        .withColumns({n: previous[n] for n in carry})
        .drop("_bucket", "_carried", "_previous", "_crossing")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact percentiles with linear interpolation at 0-based position p·(n − 1).

    Values are counted per group with a map-side combine and then ranked in buckets of one unit, so no group is ever
    gathered in one task. NULL values are ignored; a NULL group is a group. One row per group with one column
    per entry of ``probs``.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counted, group_cols, [value], {"_b": F.col("_c")}, bucket=F.floor(value))
    sizes = counted.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    j = join_null_safe(ranked, sizes, group_cols)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_b") <= lo) & (lo < F.col("_b") + F.col("_c"))
        at_hi = (F.col("_b") <= hi) & (hi < F.col("_b") + F.col("_c"))
        aggs += [
            F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_f"),
        ]
    res = j.groupBy(*group_cols).agg(*aggs)
    out = [F.col(g) for g in group_cols]
    for name in probs:
        lo_v, hi_v = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + F.col(f"_{name}_f") * (hi_v - lo_v)).alias(name))
    return res.select(*out)


def top_k(df: DataFrame, k: int, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows), so only k rows per task ever move; the numbering window then sees
    at most k rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
