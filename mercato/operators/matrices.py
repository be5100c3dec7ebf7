"""Labelled feature matrices for the churn models, and correlation pruning.

Fitted quantities (payment-type vocabulary, medians, means, pruned columns)
are always fitted on the training rows and then applied unchanged to the
rows being scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import floor_days, money, pearson, ratio, shift_days, ts_lit
from mercato.functions.ordering import exact_percentiles
from mercato.operators.features import (
    PERSON,
    delivery_features,
    measured_orders,
    payment_value_features,
    rfm_lifetime,
    rfm_window,
    velocity_features,
)
from mercato.operators.geo import DEFAULT_DISTANCE_KM, bought_lines, customer_geocode, known_seller_distance
from mercato.operators.labels import OBSERVATION_DAYS, TRAIN_CUTOFF, WINDOW_CUTOFF, churn_labels_any, churn_labels_delivered
from mercato.operators.orders import DELIVERED_AT, ESTIMATE, PURCHASE, with_buyer
from mercato.session import bucketed, output_dir, stored
from mercato.sources.tables import Tables

PRUNE_THRESHOLD = 0.95

# Lifetime features, in the order that decides which of two correlated columns is kept.
LIFETIME_BASE = (
    "recency_days", "frequency", "monetary", "log_recency", "mean_order_value", "orders_30d", "orders_60d",
    "late_ratio", "categories", "mean_review", "mean_installments",
)


@dataclass(frozen=True)
class Matrix:
    """A labelled feature table: key, features (in order), what training fills gaps with, and the label column."""

    frame: DataFrame
    features: tuple[str, ...]
    fills: dict[str, float]
    label: str = "churn"
    key: str = PERSON


def payment_vocabulary(t: Tables, cutoff: str) -> list[str]:
    """Payment types of the rows of orders bought up to ``cutoff`` by a known buyer."""
    o = measured_orders(t).where(F.col(PURCHASE) <= ts_lit(cutoff))
    types = [c for c in o.columns if c.startswith("pay_")]
    used = o.agg(F.count(F.lit(1)), *[F.max(c).alias(c) for c in types]).first()
    return [c[len("pay_"):] for c in types if used[c]]


def by_person(t: Tables) -> Tables:
    """The tables with orders, their measures and their lines written once in buckets of the person.

    For jobs that work out the features of several cohorts: labels and features are then aggregated without a shuffle.
    """
    folder = output_dir(t.spark, "orders-by-person")
    o = bucketed(measured_orders(t), PERSON, f"{folder}/orders")
    return t.with_stored(bought_orders=o, measured_orders=o, bought_lines=bucketed(bought_lines(t), PERSON, f"{folder}/lines"))


def lifetime_features(t: Tables, cutoff: str, payment_types: list[str]) -> DataFrame:
    """Every lifetime feature of all persons with an order up to ``cutoff``; NULL where a person has no such rows.

    Payments and reviews are reduced to order grain, so that one aggregate per person gives all features but the number of
    categories and the distance.
    """
    c = ts_lit(cutoff)
    o = measured_orders(t).where(F.col(PURCHASE) <= c)
    types = [f"pay_{v}" for v in payment_types]
    # A type that no payment has any more still is a feature.
    o = o.withColumns({name: F.when(F.col("_payments") > 0, 0) for name in types if name not in o.columns})
    late = F.coalesce(F.col(DELIVERED_AT) > F.col(ESTIMATE), F.lit(False)).cast("double")
    g = o.groupBy(PERSON).agg(
        floor_days(c, F.max(PURCHASE)).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money(F.sum("_paid")), F.lit(0.0)).alias("monetary"),
        F.count_if(F.col(PURCHASE) >= shift_days(c, -30)).alias("orders_30d"),
        F.count_if(F.col(PURCHASE) >= shift_days(c, -60)).alias("orders_60d"),
        F.avg(late).alias("late_ratio"),
        ratio(F.sum("_scores"), F.sum("_reviews")).alias("mean_review"),
        ratio(F.sum("_installments"), F.sum("_payments")).alias("mean_installments"),
        *[ratio(F.sum(name), F.sum("_payments")).alias(name) for name in types],
    )
    category = F.coalesce(F.col("product_category_name"), F.lit("unknown"))
    bought = bought_lines(t).where(F.col(PURCHASE) <= c).groupBy(PERSON).agg(F.countDistinct(category).alias("categories"))
    out = g.join(bought, PERSON, "left").join(known_seller_distance(t, cutoff), PERSON, "left").withColumns(
        {"log_recency": F.log1p("recency_days"), "mean_order_value": ratio(F.col("monetary"), F.col("frequency"))}
    )
    return out.select(PERSON, *[F.col(f).cast("double").alias(f) for f in (*LIFETIME_BASE, *types, "distance_km")])


LIFETIME_FILLS = {"categories": 1.0, "mean_review": 4.0, "mean_installments": 1.0}


def lifetime_feature_matrix(t: Tables, cutoff: str = TRAIN_CUTOFF, like: Matrix | None = None) -> Matrix:
    """Labelled cohort at ``cutoff`` joined to every lifetime feature, with defaults for gaps.

    Shares default to 0, category diversity and instalments to 1, and the review score to 4. The payment types and the mean
    distance, the default for a missing one (600 km if no person has any), are fitted on this cohort unless a training
    matrix is given whose values then hold here too.
    """
    types = payment_vocabulary(t, cutoff) if like is None else [f[len("pay_"):] for f in like.features if f.startswith("pay_")]
    labels = churn_labels_delivered(t, cutoff).select(PERSON, "last_order", "churn")
    raw = labels.join(lifetime_features(t, cutoff, types), PERSON, "left")
    features = (*LIFETIME_BASE, *[f"pay_{v}" for v in types], "distance_km")
    if like is None:
        # Written first, so that the mean doesn't repeat the joins behind the features.
        raw = stored(raw, output_dir(t.spark, "raw-features"))
        km = raw.agg(F.avg("distance_km")).first()[0]
        fills = dict.fromkeys(features, 0.0) | LIFETIME_FILLS | {"distance_km": DEFAULT_DISTANCE_KM if km is None else km}
    else:
        fills = like.fills
    return Matrix(raw.fillna(fills).select(PERSON, "last_order", *features, F.col("churn").cast("int")), features, fills)


def correlation_report(df: DataFrame, features: tuple[str, ...], threshold: float = PRUNE_THRESHOLD) -> DataFrame:
    """Per feature: position, largest |r| with an earlier feature, and whether it is dropped.

    A feature is dropped when |r| with any earlier feature, dropped or not,
    exceeds ``threshold``. Every row is laid out as one small row per pair, because a single aggregate over all
    pairs has too many columns to be compiled.
    """
    names = df.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    pairs = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(j).alias("earlier"), *[F.col(features[k]).cast("double").alias(c) for k, c in ((i, "x"), (j, "y"))])
        for i in range(len(features)) for j in range(i)
    ]
    if not pairs:
        return names.withColumns({"max_abs_r": F.lit(None).cast("double"), "dropped": F.lit(False)})
    r = df.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").groupBy("position", "earlier").agg(pearson("x", "y").alias("r"))
    best = r.groupBy("position").agg(F.max(F.abs("r")).alias("max_abs_r"))
    out = names.join(best, "position", "left").select("feature", "position", "max_abs_r")
    return out.withColumn("dropped", F.coalesce(F.col("max_abs_r") > threshold, F.lit(False)))


def kept_features(df: DataFrame, features: tuple[str, ...], threshold: float = PRUNE_THRESHOLD) -> tuple[str, ...]:
    """The features that survive :func:`correlation_report` (a list as long as ``features``)."""
    dropped = {r["feature"] for r in correlation_report(df, features, threshold).where("dropped").collect()}
    return tuple(f for f in features if f not in dropped)


RFM_PRUNE_FEATURES = ("recency_days", "frequency", "monetary", "log_recency", "mean_order_value", "orders_30d", "orders_60d")


def correlation_prune(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Correlation pruning report over the RFM and velocity features of persons at ``cutoff``."""
    df = rfm_lifetime(t, cutoff).join(velocity_features(t, cutoff), PERSON, "inner")
    df = df.select(*[F.col(c).cast("double").alias(c) for c in RFM_PRUNE_FEATURES])
    return correlation_report(df, RFM_PRUNE_FEATURES)


WINDOW_MEDIANS = {"recency_days": 0.0, "mean_delivery_days": 12.0, "mean_delay_days": 0.0, "mean_installments": 1.0, "mean_review": 5.0}
WINDOW_ZERO = ("monetary", "mean_order_value", "late_rate", "cancel_rate", "share_credit_card", "share_boleto", "share_voucher", "share_debit_card")
WINDOW_ONE = ("frequency", "categories")
WINDOW_MEAN = ("lat", "lng")
WINDOW_FEATURES = (*WINDOW_MEDIANS, *WINDOW_ZERO, *WINDOW_ONE, *WINDOW_MEAN, "missing_review", "missing_delivery")


def window_features_raw(t: Tables, cutoff: str = WINDOW_CUTOFF, obs_days: int = OBSERVATION_DAYS) -> DataFrame:
    """Window cohort with its label and raw features (NULL where a person has no such rows)."""
    lab = churn_labels_any(t, cutoff).select(PERSON, "churn")
    c = ts_lit(cutoff)
    o = with_buyer(t.orders.where((F.col(PURCHASE) >= shift_days(c, -obs_days)) & (F.col(PURCHASE) <= c)), t).select("order_id", PERSON)
    rv = o.join(t.reviews.select("order_id", "review_score"), "order_id").groupBy(PERSON).agg(F.avg("review_score").alias("mean_review"))
    lines = o.join(t.items.select("order_id", "product_id"), "order_id").join(
        t.products.select("product_id", "product_category_name"), "product_id", "left"
    )
    div = lines.where(F.col("product_category_name").isNotNull()).groupBy(PERSON).agg(
        F.countDistinct("product_category_name").alias("categories")
    )
    j = lab
    for part in (rfm_window(t, cutoff), delivery_features(t, cutoff), payment_value_features(t, cutoff), rv, div, customer_geocode(t, cutoff)):
        j = j.join(part, PERSON, "left")
    j = j.withColumns({
        "missing_review": F.col("mean_review").isNull(), "missing_delivery": F.col("mean_delivery_days").isNull(),
    })
    return j.select(PERSON, *[F.col(f).cast("double").alias(f) for f in WINDOW_FEATURES], F.col("churn").cast("int"))


def window_fills(train: DataFrame) -> dict[str, float]:
    """What stands for a missing feature: exact medians and mean coordinates of the training rows, else fixed values."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in WINDOW_MEDIANS])
    long = train.select(F.explode(cells).alias("x")).select("x.feature", "x.value")
    medians = {r["feature"]: r["median"] for r in exact_percentiles(long, ["feature"], "value", {"median": 0.5}).collect()}
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in WINDOW_MEAN]).first().asDict()
    return WINDOW_MEDIANS | medians | dict.fromkeys(WINDOW_ZERO, 0.0) | dict.fromkeys(WINDOW_ONE, 1.0) | means


def window_feature_matrix(t: Tables, cutoff: str = WINDOW_CUTOFF, fills: dict[str, float] | None = None) -> Matrix:
    """Window cohort at ``cutoff`` with missing flags; gaps take ``fills``, by default those of the cohort at the training cutoff."""
    if fills is None:
        fills = window_fills(window_features_raw(t, TRAIN_CUTOFF))
    return Matrix(window_features_raw(t, cutoff).fillna(fills), WINDOW_FEATURES, fills)
