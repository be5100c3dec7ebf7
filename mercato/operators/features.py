"""Churn feature tables at person and order grain.

Every feature is computed as of a cutoff from orders bought before it (and,
for the window features, inside the observation window), aggregated to the
person in one pass per child table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_number, floor_days, frac_days, money, ratio, shift_days, ts_lit
from mercato.functions.ordering import prefix_sums, previous_values, top_k
from mercato.operators.facts import PAYMENT_TYPES, item_measures, order_lines, order_payment_summary, order_review_summary
from mercato.operators.geo import customer_seller_distance, order_seller_distance
from mercato.operators.labels import (
    OBSERVATION_DAYS,
    TRAIN_CUTOFF,
    WINDOW_CUTOFF,
    churn_labels_any,
    labelled_orders,
)
from mercato.operators.orders import (
    CANCELED,
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    bought_orders,
    calendar_columns,
    exact_delivery_columns,
    with_buyer,
)
from mercato.sources.tables import Tables, reusable

PERSON = "customer_unique_id"


def _orders_until(t: Tables, cutoff: str) -> DataFrame:
    return with_buyer(t.orders.where(F.col(PURCHASE) <= ts_lit(cutoff)), t)


def _window_orders(t: Tables, cutoff: str, obs_days: int = OBSERVATION_DAYS) -> DataFrame:
    c = ts_lit(cutoff)
    o = t.orders.where((F.col(PURCHASE) >= shift_days(c, -obs_days)) & (F.col(PURCHASE) <= c))
    return with_buyer(o, t)


def rfm_window(t: Tables, cutoff: str = WINDOW_CUTOFF) -> DataFrame:
    """Fractional recency, window orders, item-price monetary value and mean order value per cohort person."""
    o = _window_orders(t, cutoff).select("order_id", PERSON, PURCHASE)
    prices = t.items.groupBy("order_id").agg(F.sum("price").alias("_p"))
    g = o.join(prices, "order_id", "left").groupBy(PERSON).agg(
        F.max(PURCHASE).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money(F.sum("_p")), F.lit(0.0)).alias("monetary"),
    )
    cohort = churn_labels_any(t, cutoff).select(PERSON)
    return cohort.join(g, PERSON, "inner").select(
        PERSON,
        frac_days(ts_lit(cutoff), F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
        ratio(F.col("monetary"), F.col("frequency")).alias("mean_order_value"),
    )


def rfm_lifetime(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Floored recency, order count and payment total (rows as stored) over all history to ``cutoff``."""
    o = _orders_until(t, cutoff).select("order_id", PERSON, PURCHASE)
    pay = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_v"))
    g = o.join(pay, "order_id", "left").groupBy(PERSON).agg(
        F.max(PURCHASE).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money(F.sum("_v")), F.lit(0.0)).alias("monetary"),
    )
    return g.select(
        PERSON, floor_days(ts_lit(cutoff), F.col("_last")).alias("recency_days"), "frequency", "monetary"
    )


def velocity_features(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Orders in the last 30 and 60 days, log recency and mean order value per person of rfm_lifetime."""
    c = ts_lit(cutoff)
    o = _orders_until(t, cutoff).select(PERSON, PURCHASE)
    counts = o.groupBy(PERSON).agg(
        F.count_if(F.col(PURCHASE) >= shift_days(c, -30)).alias("orders_30d"),
        F.count_if(F.col(PURCHASE) >= shift_days(c, -60)).alias("orders_60d"),
    )
    r = rfm_lifetime(t, cutoff)
    return r.join(counts, PERSON, "inner").select(
        PERSON,
        "orders_30d",
        "orders_60d",
        F.log1p(F.col("recency_days")).alias("log_recency"),
        ratio(F.col("monetary"), F.col("frequency")).alias("mean_order_value"),
    )


def delivery_features(t: Tables, cutoff: str = WINDOW_CUTOFF) -> DataFrame:
    """Per cohort person: mean delivery days, mean exact delay, late rate and cancel rate in the window."""
    o = _window_orders(t, cutoff)
    both = F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATE).isNotNull()
    delay = frac_days(DELIVERED_AT, ESTIMATE)
    g = o.groupBy(PERSON).agg(
        F.avg(frac_days(DELIVERED_AT, PURCHASE)).alias("mean_delivery_days"),
        F.avg(F.when(both, delay)).alias("mean_delay_days"),
        F.avg(F.when(both, (delay > 0).cast("double"))).alias("late_rate"),
        F.avg(F.coalesce(F.col("order_status") == CANCELED, F.lit(False)).cast("double")).alias("cancel_rate"),
    )
    cohort = churn_labels_any(t, cutoff).select(PERSON)
    return cohort.join(g, PERSON, "inner")


def payment_value_features(t: Tables, cutoff: str = WINDOW_CUTOFF) -> DataFrame:
    """Per cohort person: mean per-order value share of each payment type and mean instalments."""
    o = _window_orders(t, cutoff).select("order_id", PERSON)
    p = t.payments
    per_order = p.groupBy("order_id").agg(
        F.sum("payment_value").alias("_total"),
        *[F.sum(F.when(F.col("payment_type") == k, F.col("payment_value")).otherwise(0)).alias(f"_v_{k}") for k in PAYMENT_TYPES],
        F.avg("payment_installments").alias("_inst"),
    )
    shares = [
        F.when(F.col("_total") > 0, F.col(f"_v_{k}").cast("double") / F.col("_total").cast("double"))
        .otherwise(F.lit(0.0))
        .alias(f"_s_{k}")
        for k in PAYMENT_TYPES
    ]
    per_order = per_order.select("order_id", *shares, "_inst")
    g = o.join(per_order, "order_id", "inner").groupBy(PERSON).agg(
        *[F.avg(f"_s_{k}").alias(f"share_{k}") for k in PAYMENT_TYPES],
        F.avg("_inst").alias("mean_installments"),
    )
    cohort = churn_labels_any(t, cutoff).select(PERSON)
    return cohort.join(g, PERSON, "inner")


def payment_type_vocabulary(payments: DataFrame) -> list[str]:
    """The distinct payment types of ``payments`` in name order (a small, bounded list)."""
    return sorted(r[0] for r in payments.select("payment_type").distinct().collect() if r[0] is not None)


def payment_count_features(t: Tables, cutoff: str = TRAIN_CUTOFF, vocabulary: list[str] | None = None) -> DataFrame:
    """Per (person, payment type of the vocabulary): share of the person's payment rows, mean instalments.

    The vocabulary is fitted on the data (or given, to apply a training
    vocabulary to other data); each type becomes a conditional count, and the
    wide row is unpivoted, so no person × type product is ever joined.
    """
    o = _orders_until(t, cutoff).select("order_id", PERSON)
    rows = t.payments.join(o, "order_id", "inner")
    vocab = vocabulary if vocabulary is not None else payment_type_vocabulary(rows)
    if not vocab:
        return rows.select(PERSON, F.lit(None).cast("string").alias("payment_type"),
                           F.lit(None).cast("double").alias("share"),
                           F.lit(None).cast("double").alias("mean_installments")).where(F.lit(False))
    g = rows.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("payment_installments").alias("mean_installments"),
        *[F.count_if(F.col("payment_type") == v).alias(f"_c{i}") for i, v in enumerate(vocab)],
    )
    cells = F.array(*[F.struct(F.lit(v).alias("payment_type"), F.col(f"_c{i}").alias("c")) for i, v in enumerate(vocab)])
    long = g.select(PERSON, "_n", "mean_installments", F.explode(cells).alias("x"))
    return long.select(
        PERSON,
        F.col("x.payment_type").alias("payment_type"),
        F.coalesce(ratio(F.col("x.c"), F.col("_n")), F.lit(0.0)).alias("share"),
        "mean_installments",
    )


def review_diversity_features(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Per person to ``cutoff``: mean score over review rows and distinct native categories bought."""
    o = _orders_until(t, cutoff).select("order_id", PERSON)
    reviews = t.reviews.groupBy("order_id").agg(F.sum("review_score").alias("_rs"), F.count(F.lit(1)).alias("_rn"))
    r = o.join(reviews, "order_id", "inner").groupBy(PERSON).agg((F.sum("_rs") / F.sum("_rn")).alias("mean_review"))
    lines = t.items.select("order_id", "product_id").join(
        t.products.select("product_id", "product_category_name"), "product_id", "left"
    )
    cat = F.coalesce(F.col("product_category_name"), F.lit("unknown"))
    c = o.join(lines, "order_id", "inner").groupBy(PERSON).agg(F.countDistinct(cat).alias("categories"))
    persons = o.select(PERSON).distinct()
    return persons.join(r, PERSON, "left").join(c, PERSON, "left").select(
        PERSON, F.col("mean_review").cast("double"), F.coalesce("categories", F.lit(0)).cast("long").alias("categories")
    )


@reusable
def measured_orders(t: Tables) -> DataFrame:
    """Every order with a buyer, the totals of its payments and reviews, and its payment rows by type (``pay_<type>``)."""
    paid = t.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"),
        F.count(F.lit(1)).alias("_payments"),
        F.sum("payment_installments").alias("_installments"),
        *[F.count_if(F.col("payment_type") == v).alias(f"pay_{v}") for v in payment_type_vocabulary(t.payments)],
    )
    reviewed = t.reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_scores"), F.count(F.lit(1)).alias("_reviews"), F.avg("review_score").alias("mean_score")
    )
    o = bought_orders(t).select(
        "order_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE, PERSON, "customer_zip_code_prefix", "customer_state"
    )
    return o.join(paid, "order_id", "left").join(reviewed, "order_id", "left")


def order_history_features(t: Tables) -> DataFrame:
    """Per order, from the same person's strictly earlier orders: count, spend, mean review, recency gaps.

    Running sums and the previous purchase come from the bucketed prefix
    helpers, so a person with a huge order history is split across tasks.
    """
    base = measured_orders(t).select("order_id", PERSON, PURCHASE, money("_paid").alias("payment_total"), "mean_score")
    day = day_number(PURCHASE)
    sums = prefix_sums(
        base,
        [PERSON],
        [PURCHASE, "order_id"],
        {
            "prev_orders": F.lit(1).cast("long"),
            "_spend": F.coalesce(F.col("payment_total"), F.lit(0.0)),
            "_score": F.coalesce(F.col("mean_score"), F.lit(0.0)),
            "_reviewed": F.col("mean_score").isNotNull().cast("long"),
        },
        bucket=day,
    )
    prev = previous_values(sums, [PERSON], [PURCHASE, "order_id"], {"_prev_ts": F.col(PURCHASE)}, bucket=day)
    first = base.groupBy(PERSON).agg(F.min(PURCHASE).alias("_first"))
    j = prev.join(first, PERSON, "inner")
    return j.select(
        "order_id",
        F.col("prev_orders").cast("long").alias("prev_orders"),
        F.col("_spend").cast("double").alias("prev_spend_total"),
        F.coalesce(ratio(F.col("_spend"), F.col("prev_orders")), F.lit(0.0)).alias("prev_spend_mean"),
        F.coalesce(ratio(F.col("_score"), F.col("_reviewed")), F.lit(4.0)).alias("prev_mean_review"),
        frac_days(PURCHASE, "_first").alias("days_since_first"),
        F.coalesce(frac_days(PURCHASE, "_prev_ts"), F.lit(-1.0)).alias("days_since_prev"),
    )


def category_vocabulary(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` native categories with most lines (NULL excluded; ties by name), ranked 1..k."""
    g = order_lines(t).where(F.col("product_category_name").isNotNull()).groupBy(
        F.col("product_category_name").alias("category")
    ).agg(F.count(F.lit(1)).alias("lines"))
    return top_k(g, k, [F.desc("lines"), F.asc("category")], rank_col="category_rank")


def top_category_flags(t: Tables, k: int = 10, vocabulary: list[str] | None = None) -> DataFrame:
    """Per order with lines and per vocabulary category: 1 if any line has it, else 0.

    The vocabulary (k names) is collected once; each category becomes a
    conditional aggregate and the wide row is unpivoted to k rows.
    """
    vocab = vocabulary if vocabulary is not None else [
        r["category"] for r in category_vocabulary(t, k).orderBy("category_rank").collect()
    ]
    lines = t.items.select("order_id", "product_id").join(
        t.products.select("product_id", "product_category_name"), "product_id", "left"
    )
    cat = F.col("product_category_name")
    g = lines.groupBy("order_id").agg(
        *[F.max(F.when(cat == v, 1).otherwise(0)).alias(f"_f{i}") for i, v in enumerate(vocab)]
    )
    if not vocab:
        return g.select("order_id", F.lit(None).cast("int").alias("category_rank"),
                        F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("flag")).where(F.lit(False))
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("category_rank"), F.lit(v).alias("category"), F.col(f"_f{i}").alias("flag"))
        for i, v in enumerate(vocab)
    ])
    return g.select("order_id", F.explode(cells).alias("x")).select(
        "order_id", "x.category_rank", "x.category", F.col("x.flag").cast("int").alias("flag")
    )


def wide_line_features(t: Tables, vocab: list[str]) -> DataFrame:
    """Per order with lines: the measures of its lines and one 0/1 column ``cat_<rank>`` per vocabulary category."""
    cat = F.col("product_category_name")
    flags = [F.max(F.when(cat == v, 1).otherwise(0)).alias(f"cat_{i + 1}") for i, v in enumerate(vocab)]
    return order_lines(t).groupBy("order_id").agg(*item_measures(), *flags)


ORDER_FEATURES = (
    "purchase_month", "purchase_weekday", "purchase_hour",
    "items", "distinct_products", "price_total", "freight_total", "order_total",
    "max_installments", "payment_total", "n_credit_card", "n_boleto", "n_voucher", "n_debit_card",
    "mean_score", "has_comment", "mean_distance_km",
    "actual_days", "estimated_days", "delay_days", "is_late",
    "prev_orders", "prev_spend_total", "prev_spend_mean", "prev_mean_review", "days_since_first",
)


def order_feature_matrix(t: Tables, k: int = 10) -> DataFrame:
    """Per uncensored order: 26 order features, ``k`` category flags and the next-order churn label.

    Counts and sums default to 0 and instalments to 1; distance, durations,
    score and flags of orders without lines stay NULL.
    """
    lab = labelled_orders(t).select("order_id", PERSON, PURCHASE, "churn")
    pay = order_payment_summary(t)
    rev = order_review_summary(t).select("order_id", "mean_score", F.col("has_comment").cast("int").alias("has_comment"))
    dist = order_seller_distance(t).select("order_id", "mean_distance_km")
    times = exact_delivery_columns(t.orders).select(
        "order_id", *calendar_columns(), "actual_days", "estimated_days", "delay_days",
        F.when(F.col("is_late"), 1).otherwise(0).alias("is_late"),
    )
    hist = order_history_features(t).drop("days_since_prev")
    vocab = [r["category"] for r in category_vocabulary(t, k).orderBy("category_rank").collect()]
    lines = wide_line_features(t, vocab)
    j = lab
    for part in (times, lines, pay, rev, dist, hist):
        j = j.join(part, "order_id", "left")
    zeros = ["items", "distinct_products", "price_total", "freight_total", "order_total", "payment_total",
             "n_credit_card", "n_boleto", "n_voucher", "n_debit_card", "has_comment"]
    j = j.fillna(0, subset=zeros).fillna(1, subset=["max_installments"])
    return j.select("order_id", PERSON, PURCHASE, *ORDER_FEATURES, *[f"cat_{i + 1}" for i in range(len(vocab))], "churn")
