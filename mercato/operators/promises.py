"""Delivery dates to promise for new orders, learned from past deliveries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, ratio, ts_lit
from mercato.functions.ordering import exact_percentiles
from mercato.operators.geo import geo_centroids, order_seller_distance
from mercato.operators.orders import DELIVERED_AT, ESTIMATE, PURCHASE, delivered_orders
from mercato.session import stored
from mercato.sources.tables import Tables

CUTOFF = "2018-05-01 00:00:00"
#: Promised when there is no past delivery to learn from.
DAYS_WITHOUT_HISTORY = 30
FEATURES = ("distance_km", "lat", "lng", "items", "price", "freight", "weight_g", "weekday", "hour")


def training_rows(rows: DataFrame, key: str, path: str) -> DataFrame:
    """``rows`` written in an order that follows from their keys alone, so that a forest's random draws fall on the same rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartition(parts, key).sortWithinPartitions(key), path)


def fit_forest(train: DataFrame, features: tuple[str, ...], label: str, trees: int = 40, depth: int = 8, min_rows: int = 20) -> PipelineModel:
    """A random forest for the mean of ``label``; its predictions never leave the range of the labels."""
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="expected", numTrees=trees, maxDepth=depth, minInstancesPerNode=min_rows, seed=7
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest]).fit(train)


def days_needed() -> Column:
    """Days from the date of purchase to the first midnight that isn't before the delivery."""
    after_midnight = F.col(DELIVERED_AT) > F.to_date(DELIVERED_AT).cast("timestamp_ntz")
    return calendar_days(DELIVERED_AT, PURCHASE) + after_midnight.cast("int")


def order_features(t: Tables) -> DataFrame:
    """What is known of every delivered order when it is placed; -1 for what is missing."""
    place = geo_centroids(t).select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.round("lat", 3).alias("lat"), F.round("lng", 3).alias("lng"))
    homes = t.buyers.select("customer_id", "customer_zip_code_prefix").join(place, "customer_zip_code_prefix", "left")
    lines = t.items.join(t.products.select("product_id", "product_weight_g"), "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.sum("product_weight_g").alias("weight_g")
    )
    rows = (
        delivered_orders(t).join(homes, "customer_id", "left").join(lines, "order_id", "left")
        .join(order_seller_distance(t).select("order_id", F.round("mean_distance_km", 1).alias("distance_km")), "order_id", "left")
        .withColumns({"weekday": F.weekday(PURCHASE), "hour": F.hour(PURCHASE)})
    )
    known = [F.coalesce(F.col(f).cast("double"), F.lit(-1.0)).alias(f) for f in FEATURES]
    return rows.select("order_id", PURCHASE, DELIVERED_AT, ESTIMATE, days_needed().alias("needed"), *known)


def delivery_promises(t: Tables, out: str, cutoff: str = CUTOFF) -> DataFrame:
    """A new promise for every delivered order bought from ``cutoff`` on, beside the one it was given.

    A forest learns the expected days from four fifths of the deliveries complete by the cutoff. On the last fifth, the days
    needed are divided by the expected ones; the promise is the expected days times the quantile of that ratio at the share
    of stored promises kept before the cutoff. So it is kept as often, but is shorter where deliveries are quick. Below
    ``out`` are the ``model``, the ``factor``, and the ``summary`` with shares kept and mean days promised.
    """
    rows, c = stored(order_features(t), f"{out}/orders"), ts_lit(cutoff)
    past = training_rows(rows.where((F.col(PURCHASE) < c) & (F.col(DELIVERED_AT) < c)), "order_id", f"{out}/past_deliveries")
    kept = past.agg(F.avg((F.col(DELIVERED_AT) <= F.col(ESTIMATE)).cast("double"))).first()[0]
    new = rows.where(F.col(PURCHASE) >= c)
    if kept is None:
        days = F.lit(DAYS_WITHOUT_HISTORY)
    else:
        held = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
        learn, check = past.where(~held), past.where(held)
        if learn.isEmpty() or check.isEmpty():
            learn = check = past
        model = fit_forest(learn.withColumn("days", F.greatest("needed", F.lit(1))), FEATURES, "days")
        model.save(f"{out}/model")
        ratios = model.transform(check).select((F.col("needed") / F.col("expected")).alias("ratio"))
        factor = stored(exact_percentiles(ratios, [], "ratio", {"factor": kept}), f"{out}/factor").first()["factor"]
        new, days = model.transform(new), F.floor(F.col("expected") * factor + 1e-9)
    promise = F.date_add(F.to_date(PURCHASE), F.greatest(days, F.lit(1)).cast("int")).cast("timestamp_ntz")
    found = stored(new.withColumn("new_promise", promise).select(
        "order_id", PURCHASE, F.col(ESTIMATE).alias("stored_promise"), "new_promise",
        (F.col(DELIVERED_AT) <= F.col(ESTIMATE)).alias("stored_kept"), (F.col(DELIVERED_AT) <= F.col("new_promise")).alias("new_kept"),
    ), f"{out}/promises")
    found.agg(
        F.count(F.lit(1)).alias("orders"), F.lit(kept).cast("double").alias("kept_before"),
        *[ratio(F.count_if(f"{p}_kept"), F.count(F.lit(1))).alias(f"{p}_kept") for p in ("stored", "new")],
        *[F.avg(calendar_days(f"{p}_promise", PURCHASE)).alias(f"{p}_days") for p in ("stored", "new")],
    ).write.parquet(f"{out}/summary")
    return found.drop(PURCHASE)
