"""Weekly revenue per product category, forecast eight weeks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import money
from mercato.operators.facts import category_translate
from mercato.operators.orders import PURCHASE, valid_orders
from mercato.session import stored
from mercato.sources.tables import Tables

WEEKS = 8
#: After so many weeks, a week's revenue counts half as much in a forecast. The best of these is chosen for every forecast.
HALF_LIVES = (1, 2, 4, 8, 16, 52)


def monday(at: str | Column) -> Column:
    return F.date_trunc("week", at).cast("date")


def weekly_revenue(t: Tables) -> DataFrame:
    """Item revenue of valid orders per category and Monday; weeks without sales have no row."""
    orders = valid_orders(t).select("order_id", monday(PURCHASE).alias("week"))
    names = category_translate(t).select("product_id", "category_english")
    lines = t.items.select("order_id", "product_id", "price").join(orders, "order_id").join(names, "product_id", "left")
    category = F.coalesce("category_english", F.lit("unknown")).alias("category_english")
    return lines.groupBy(category, "week").agg(F.coalesce(money(F.sum("price")), F.lit(0.0)).alias("revenue"))


def levels(weekly: DataFrame, origin: Column) -> DataFrame:
    """Per category and half-life: the weighted mean of its weeks before ``origin``, from its first sale on.

    A week without sales adds nothing to the sum of revenue but its full weight to the sum of weights. That one is a
    geometric series, so empty weeks need no rows.
    """
    age = F.datediff(origin, "week") / 7
    decay = [F.pow(F.lit(0.5), F.lit(1 / h)) for h in HALF_LIVES]
    sums = [F.sum(F.col("revenue") * F.pow(d, age - 1)).alias(f"_{h}") for d, h in zip(decay, HALF_LIVES)]
    known = weekly.where(F.col("week") < origin).groupBy("category_english").agg(F.max(age).alias("_weeks"), *sums)
    mean = [
        F.struct(F.lit(h).alias("half_life"), F.greatest(F.col(f"_{h}") * (1 - d) / (1 - F.pow(d, F.col("_weeks"))), F.lit(0.0)).alias("level"))
        for d, h in zip(decay, HALF_LIVES)
    ]
    return known.select("category_english", F.explode(F.array(*mean)).alias("_l")).select("category_english", "_l.*")


def with_weeks(categories: DataFrame, weekly: DataFrame, start: Column) -> DataFrame:
    """The eight weeks from ``start`` on for every row of ``categories``, with their revenue, 0 without sales."""
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.date_add(start, i * 7)))
    return categories.withColumn("week", weeks).join(weekly, ["category_english", "week"], "left").fillna(0.0, ["revenue"])


def best_half_life(weekly: DataFrame, origin: Column) -> int:
    """The half-life whose forecasts of the eight weeks before ``origin``, made before them, were closest over all categories."""
    start = F.date_sub(origin, 7 * WEEKS)
    tried = with_weeks(levels(weekly, start), weekly, start)
    errors = tried.groupBy("half_life").agg(F.round(F.sum(F.abs(F.col("revenue") - F.col("level"))), 2).alias("error"))
    best = errors.orderBy("error", "half_life").first()
    return best["half_life"] if best else HALF_LIVES[-1]


def revenue_forecast(t: Tables, out: str) -> DataFrame:
    """Forecasts of the last eight whole weeks ('test') and of the eight from the latest order's week on ('future').

    Every forecast uses revenue before its first week only, also to choose its half-life. A category without sales by then
    is forecast at 0. Below ``out``, ``errors`` has per category the mean absolute error of the test weeks, beside that of
    repeating the last known week.
    """
    latest = t.orders.agg(monday(F.max(PURCHASE)).cast("string")).first()[0]
    now = F.lit(latest).cast("date")
    weekly = stored(weekly_revenue(t).where(F.col("week") < now), f"{out}/weekly_revenue")
    categories = weekly.select("category_english").distinct()
    parts = []
    for part, start in (("test", F.date_sub(now, 7 * WEEKS)), ("future", now)):
        level = levels(weekly, start).where(F.col("half_life") == best_half_life(weekly, start))
        rows = with_weeks(categories.join(level, "category_english", "left"), weekly, start)
        parts.append(rows.select(
            F.lit(part).alias("part"), "category_english", "week",
            F.when(F.lit(part == "test"), F.col("revenue")).alias("revenue"), F.coalesce("level", F.lit(0.0)).alias("forecast"),
        ))
    found = stored(parts[0].unionByName(parts[1]), f"{out}/forecasts")
    last = weekly.where(F.col("week") == F.date_sub(now, 7 * WEEKS + 7)).select("category_english", F.col("revenue").alias("last"))
    test = found.where("part = 'test'").join(last, "category_english", "left").fillna(0.0, ["last"])
    test.groupBy("category_english").agg(
        F.avg(F.abs(F.col("revenue") - F.col("forecast"))).alias("error"), F.avg(F.abs(F.col("revenue") - F.col("last"))).alias("repeat_error")
    ).write.parquet(f"{out}/errors")
    return found
