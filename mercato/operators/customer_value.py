"""What each recent customer will spend next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import floor_days, money, ratio, shift_days, ts_lit
from mercato.functions.ordering import range_rank
from mercato.operators.facts import order_revenue
from mercato.operators.features import PERSON
from mercato.operators.labels import HORIZON_DAYS, TEST_CUTOFF, TRAIN_CUTOFF, churn_labels_delivered
from mercato.operators.orders import DELIVERED, DELIVERED_AT, ESTIMATE, PURCHASE, with_buyer
from mercato.operators.promises import fit_forest, training_rows
from mercato.session import stored
from mercato.sources.tables import Tables

FEATURES = (
    "recency_days", "days_as_customer", "orders", "orders_90d", "paid", "mean_order_value", "largest_order", "lines", "highest_price", "late_share", "mean_review",
)


def value_rows(t: Tables, cutoff: str, days: int = HORIZON_DAYS) -> DataFrame:
    """The customers active before ``cutoff``, what was known of them then, and what they spent in the ``days`` after it.

    Deliveries and reviews count only if they were complete by the cutoff. Missing features are -1.
    """
    c, at = ts_lit(cutoff), F.col(PURCHASE)
    past, later = at <= c, (at > c) & (at <= shift_days(c, days)) & (F.col("order_status") == DELIVERED)
    lines = t.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.max("price").alias("price"))
    scores = t.reviews.where(F.col("review_creation_date") <= c).groupBy("order_id").agg(
        F.sum("review_score").alias("scores"), F.count("review_score").alias("reviews")
    )
    orders = with_buyer(t.orders.where(past | later).select("order_id", "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE), t)
    orders = orders.join(order_revenue(t).select("order_id", F.col("payment_total").cast("decimal(18,2)").alias("total")), "order_id", "left")
    arrived = past & (F.col(DELIVERED_AT) <= c)
    people = orders.join(lines, "order_id", "left").join(scores, "order_id", "left").groupBy(PERSON).agg(
        money(F.sum(F.when(later, F.col("total")))).alias("spend"),
        floor_days(c, F.max(F.when(past, at))).alias("recency_days"),
        floor_days(c, F.min(F.when(past, at))).alias("days_as_customer"),
        F.count_if(past).alias("orders"),
        F.count_if(past & (at >= shift_days(c, -90))).alias("orders_90d"),
        F.sum(F.when(past, F.col("total"))).alias("paid"),
        F.max(F.when(past, F.col("total"))).alias("largest_order"),
        F.sum(F.when(past, F.col("lines"))).alias("lines"),
        F.max(F.when(past, F.col("price"))).alias("highest_price"),
        F.avg(F.when(arrived, (F.col(DELIVERED_AT) > F.col(ESTIMATE)).cast("double"))).alias("late_share"),
        ratio(F.sum(F.when(past, F.col("scores"))), F.sum(F.when(past, F.col("reviews")))).alias("mean_review"),
    )
    rows = churn_labels_delivered(t, cutoff).select(PERSON).join(people, PERSON).withColumn("mean_order_value", ratio(F.col("paid"), F.col("orders")))
    known = [F.coalesce(F.col(f).cast("double"), F.lit(-1.0)).alias(f) for f in FEATURES]
    return rows.select(PERSON, F.coalesce("spend", F.lit(0.0)).alias("spend"), *known)


def customer_value(t: Tables, out: str) -> DataFrame:
    """Actual and expected spend of the later cohort, ranked by the expected one, from a model of the earlier cohort.

    The forest predicts the mean over similar customers, most of whom spend nothing. Without an earlier cohort everyone is expected to
    spend nothing. Below ``out`` are the ``model`` and the ``errors``, beside those of expecting the earlier cohort's mean of everyone.
    """
    train = training_rows(value_rows(t, TRAIN_CUTOFF), PERSON, f"{out}/training_rows")
    test = stored(value_rows(t, TEST_CUTOFF), f"{out}/rows")
    mean = train.agg(F.avg("spend")).first()[0]
    if mean is None:
        scored = test.withColumn("expected", F.lit(0.0))
    else:
        model = fit_forest(train, FEATURES, "spend", depth=5, min_rows=100)
        model.save(f"{out}/model")
        scored = model.transform(test)
    scored = scored.select(PERSON, "spend", F.col("expected").alias("expected_spend"), (-F.col("expected")).alias("_falling"))
    found = stored(range_rank(scored, ["_falling", PERSON], out="value_rank").drop("_falling"), f"{out}/values")
    found.agg(
        F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("mean_spend"), F.avg("expected_spend").alias("mean_expected"),
        F.sqrt(F.avg(F.pow(F.col("spend") - F.col("expected_spend"), F.lit(2)))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("spend") - F.lit(mean or 0.0), F.lit(2)))).alias("rmse_of_mean"),
        ratio(F.sum(F.when(F.col("value_rank") * 10 <= F.lit(found.count()), F.col("spend"))), F.sum("spend")).alias("spend_share_of_top_tenth"),
    ).write.parquet(f"{out}/errors")
    return found
