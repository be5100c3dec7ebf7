"""Churn labels, cohorts and time-ordered splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_number, floor_days, frac_days, shift_days, ts_lit
from mercato.functions.ordering import prefix_sums, previous_values
from mercato.operators.orders import DELIVERED, PURCHASE, bought_orders, with_buyer
from mercato.sources.tables import Tables

TRAIN_CUTOFF = "2018-02-01 00:00:00"
TEST_CUTOFF = "2018-05-01 00:00:00"
WINDOW_CUTOFF = "2018-05-15 00:00:00"
OBSERVATION_DAYS = 180
HORIZON_DAYS = 90
NEXT_ORDER_DAYS = 90
TRAIN_RATIO = 0.8


def _windows(cutoff: str, obs_days: int, horizon_days: int):
    c = ts_lit(cutoff)
    ts = F.col(PURCHASE)
    in_obs = (ts >= shift_days(c, -obs_days)) & (ts <= c)
    in_horizon = (ts > c) & (ts <= shift_days(c, horizon_days))
    return in_obs, in_horizon


def churn_labels_any(
    t: Tables, cutoff: str = WINDOW_CUTOFF, obs_days: int = OBSERVATION_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Persons with an order in [c − obs, c]; churn 1 unless they order anything in (c, c + horizon].

    The set difference is one conditional aggregate per person instead of an
    anti-join between two person sets.
    """
    in_obs, in_horizon = _windows(cutoff, obs_days, horizon_days)
    o = with_buyer(t.orders.select("customer_id", PURCHASE).where(in_obs | in_horizon), t)
    g = o.groupBy("customer_unique_id").agg(
        F.count_if(in_obs).alias("obs_orders"), F.count_if(in_horizon).alias("_future")
    )
    return g.where(F.col("obs_orders") > 0).select(
        "customer_unique_id", "obs_orders", F.when(F.col("_future") > 0, 0).otherwise(1).alias("churn")
    )


def churn_labels_delivered(
    t: Tables, cutoff: str = TRAIN_CUTOFF, obs_days: int = OBSERVATION_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Persons with an order in [c − obs, c]; churn 1 unless a 'delivered' order falls in (c, c + horizon]."""
    in_obs, in_horizon = _windows(cutoff, obs_days, horizon_days)
    o = bought_orders(t).where(in_obs | in_horizon)
    g = o.groupBy("customer_unique_id").agg(
        F.max(F.when(in_obs, F.col(PURCHASE))).alias("last_order"),
        F.count_if(in_horizon & (F.col("order_status") == DELIVERED)).alias("_kept"),
    )
    return g.where(F.col("last_order").isNotNull()).select(
        "customer_unique_id",
        "last_order",
        floor_days(ts_lit(cutoff), F.col("last_order")).alias("days_since_last"),
        F.when(F.col("_kept") > 0, 0).otherwise(1).alias("churn"),
    )


def cohort_split(
    t: Tables,
    train_cutoff: str = TRAIN_CUTOFF,
    test_cutoff: str = TEST_CUTOFF,
    obs_days: int = OBSERVATION_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Delivered-order churn labels at the train and the test cutoff, stacked with a split column."""
    parts = []
    for split, cutoff in (("train", train_cutoff), ("test", test_cutoff)):
        lab = churn_labels_delivered(t, cutoff, obs_days, horizon_days)
        parts.append(lab.select(F.lit(split).alias("split"), "customer_unique_id", "last_order", "days_since_last", "churn"))
    return parts[0].unionByName(parts[1])


def split_audit(
    t: Tables,
    train_cutoff: str = TRAIN_CUTOFF,
    test_cutoff: str = TEST_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Sizes, churn rates, latest order, rows past cutoff, overlap and label-window overlap per split."""
    s = cohort_split(t, train_cutoff, test_cutoff)
    cut = F.when(F.col("split") == "train", ts_lit(train_cutoff)).otherwise(ts_lit(test_cutoff))
    per = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        F.max("last_order").alias("latest_order"),
        F.count_if(F.col("last_order") > cut).alias("past_cutoff"),
    )
    both = s.groupBy("customer_unique_id").agg(F.countDistinct("split").alias("_n"))
    shared = both.agg(F.count_if(F.col("_n") == 2).alias("overlap_customers"))
    totals = s.agg(ratio_expr(F.count_if(F.col("split") == "test"), F.count(F.lit(1))).alias("test_ratio"))
    label_overlap = F.lit(_label_overlap(train_cutoff, test_cutoff, horizon_days))
    j = per.withColumn("_k", F.lit(1)).join(shared.withColumn("_k", F.lit(1)), "_k").join(
        totals.withColumn("_k", F.lit(1)), "_k"
    )
    return j.select(
        "split",
        F.when(F.col("split") == "train", ts_lit(train_cutoff)).otherwise(ts_lit(test_cutoff)).alias("cutoff"),
        "customers",
        "churn_rate",
        "latest_order",
        "past_cutoff",
        (F.col("past_cutoff") > 0).alias("leakage"),
        "overlap_customers",
        "test_ratio",
        label_overlap.alias("label_overlap"),
    )


def ratio_expr(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _label_overlap(train_cutoff: str, test_cutoff: str, horizon_days: int) -> bool:
    from datetime import datetime, timedelta

    fmt = "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(train_cutoff, fmt) + timedelta(days=horizon_days) > datetime.strptime(test_cutoff, fmt)


def audit_labels(t: Tables, cutoff: str = TRAIN_CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Recompute every delivered-order label by an anti-join and report mismatches and class shares."""
    lab = churn_labels_delivered(t, cutoff, horizon_days=horizon_days)
    c = ts_lit(cutoff)
    later = with_buyer(
        t.orders.where(
            (F.col("order_status") == DELIVERED) & (F.col(PURCHASE) > c) & (F.col(PURCHASE) <= shift_days(c, horizon_days))
        ).select("customer_id"),
        t,
    ).select("customer_unique_id").distinct().withColumn("_kept", F.lit(True))
    j = lab.join(later, "customer_unique_id", "left")
    recomputed = F.when(F.col("_kept"), 0).otherwise(1)
    return j.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn") != recomputed).alias("mismatches"),
        ratio_expr(F.count_if(F.col("churn") == 1), F.count(F.lit(1))).alias("churn_share"),
        ratio_expr(F.count_if(F.col("churn") == 0), F.count(F.lit(1))).alias("retained_share"),
    )


def ordered_orders(t: Tables) -> DataFrame:
    """Orders of any status with a buyer row (person, order, purchase time, status)."""
    return bought_orders(t).select("order_id", "customer_unique_id", "order_status", PURCHASE)


def next_order_label(t: Tables, gap_days: int = NEXT_ORDER_DAYS) -> DataFrame:
    """Per order: days to the person's next order and churn; censored last orders are dropped."""
    return labelled_orders(t, gap_days).drop(PURCHASE)


def labelled_orders(t: Tables, gap_days: int = NEXT_ORDER_DAYS) -> DataFrame:
    """Per order: days to the person's next order and churn (no next order within ``gap_days``).

    The last order of a person is labelled 1 when the table's latest purchase
    lies at least ``gap_days`` later, otherwise it is censored and dropped.
    The next order comes from :func:`previous_values` over the reversed order,
    so a very active person is still split across tasks.
    """
    o = ordered_orders(t)
    nxt = previous_values(
        o,
        ["customer_unique_id"],
        [F.col(PURCHASE).desc_nulls_first(), F.col("order_id").desc()],
        {"next_ts": F.col(PURCHASE)},
        bucket=-day_number(PURCHASE),
        last_key=F.struct(PURCHASE, "order_id"),
        last_is_min=True,
    )
    j = nxt.withColumn("_latest", t.orders.agg(F.max(PURCHASE)).scalar())
    days = frac_days("next_ts", PURCHASE)
    churn = (
        F.when(F.col("next_ts").isNotNull(), F.when(days <= gap_days, 0).otherwise(1))
        .when(F.col("_latest") >= shift_days(PURCHASE, gap_days), 1)
    )
    return j.select("order_id", "customer_unique_id", days.alias("days_to_next"), churn.alias("churn"), PURCHASE).where(
        F.col("churn").isNotNull()
    )


def temporal_ratio_split(t: Tables, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Split labelled orders at the purchase time in sorted position ⌊n·ratio⌋; ties go to test."""
    labelled = labelled_orders(t).select("order_id", PURCHASE)
    return ratio_split(labelled, PURCHASE, ratio)


def ratio_split(df: DataFrame, ts_col: str, ratio: float, out: str = "split") -> DataFrame:
    """Mark rows 'train' before the value at 0-based sorted position ⌊n·ratio⌋ and 'test' from it on."""
    counts = df.groupBy(ts_col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, [], [ts_col], {"_b": F.col("_c")}, bucket=day_number(ts_col))
    n = counts.agg(F.sum("_c").alias("_n"))
    k = F.floor(F.lit(ratio) * F.col("_n"))
    at = (
        ranked.withColumn("_k1", F.lit(1))
        .join(n.withColumn("_k1", F.lit(1)), "_k1")
        .where((F.col("_b") <= k) & (k < F.col("_b") + F.col("_c")))
        .select(F.col(ts_col).alias("_split_at"), F.lit(1).alias("_k1"))
    )
    j = df.withColumn("_k1", F.lit(1)).join(at, "_k1", "left")
    label = F.when(F.col("_split_at").isNull() | (F.col(ts_col) >= F.col("_split_at")), "test").otherwise("train")
    return j.withColumn(out, label).drop("_k1", "_split_at")
