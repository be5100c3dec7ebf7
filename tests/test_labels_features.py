"""Churn labels, RFM features and splits on the three-person story, worked out by hand."""

from pyspark.sql import functions as F

from mercato.operators import features, labels
from mercato.operators.matrices import lifetime_feature_matrix
from tests.fixtures import story


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_delivered_labels_floor_days_since_last(spark):
    t = story(spark)
    lab = labels.churn_labels_delivered(t, "2018-01-25 00:00:00")
    assert rows(lab, "customer_unique_id", "days_since_last", "churn") == [("p1", 9, 1), ("p2", 4, 1)]


def test_rfm_lifetime_story(spark):
    t = story(spark)
    r = features.rfm_lifetime(t, "2018-01-25 00:00:00")
    assert rows(r, "customer_unique_id", "recency_days", "frequency", "monetary") == [("p1", 9, 2, 150.0), ("p2", 4, 1, 200.0)]


def test_cohort_split_story(spark):
    t = story(spark)
    s = labels.cohort_split(t, "2018-01-18 00:00:00", "2018-02-15 00:00:00", obs_days=30, horizon_days=30)
    train = {r["customer_unique_id"] for r in s.where("split = 'train'").collect()}
    test = {r["customer_unique_id"] for r in s.where("split = 'test'").collect()}
    assert train == {"p1"}
    assert test == {"p2", "p3"}


def test_any_versus_delivered_labels(spark):
    t = story(spark)
    any_ = labels.churn_labels_any(t, "2018-02-15 00:00:00", obs_days=30, horizon_days=30)
    dlv = labels.churn_labels_delivered(t, "2018-02-15 00:00:00", obs_days=30, horizon_days=30)
    assert dict(rows(any_, "customer_unique_id", "churn"))["p3"] == 0
    assert dict(rows(dlv, "customer_unique_id", "churn"))["p3"] == 1


def test_labels_ignore_orders_after_the_horizon(spark):
    t = story(spark)
    a = labels.churn_labels_delivered(t, "2018-01-25 00:00:00")
    later = t.orders.unionByName(
        spark.createDataFrame([("o9", "c1", "delivered", None, None, None, None, None)], t.orders.schema)
        .withColumn("order_purchase_timestamp", F.lit("2019-01-01 00:00:00").cast("timestamp_ntz"))
    )
    t2 = t.__class__(later, t.buyers, t.items, t.payments, t.reviews, t.products, t.sellers, t.zips, t.categories)
    b = labels.churn_labels_delivered(t2, "2018-01-25 00:00:00")
    assert rows(a, "customer_unique_id", "churn") == rows(b, "customer_unique_id", "churn")


def test_next_order_label_censoring(spark):
    t = story(spark)
    lab = {r["order_id"]: (r["days_to_next"], r["churn"]) for r in labels.next_order_label(t).collect()}
    # p1: o1 then o2 fourteen days later; o2 is the last order and the table ends 41.9 days later: censored.
    assert lab["o1"][1] == 0 and abs(lab["o1"][0] - 14.083333333) < 1e-6
    assert "o2" not in lab


def test_training_matrix_is_read_back_and_not_joined_again(spark):
    matrix = lifetime_feature_matrix(story(spark))
    assert "Join" not in matrix.frame._jdf.queryExecution().optimizedPlan().toString()
