"""End-to-end jobs: each reads the tables, writes every result table below an output folder,
and returns a manifest (one row per written table with its row count) or headline metrics.

Model jobs write their feature and scored tables and read them back before
computing metrics, which cuts the lineage (a lost executor then recomputes
from the written table, not from the raw orders) and keeps one scoring pass.
Insight jobs write the fact tables that several results share first and derive
those results from the written copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import (
    delivery,
    evaluation,
    explain,
    facts,
    features,
    geo,
    headlines,
    labels,
    late_delivery,
    matrices,
    models,
    quality,
    retention,
    revenue,
    scoring,
    stats,
)
from mercato.operators.features import PERSON
from mercato.operators.orders import DELIVERED_AT, ESTIMATE, PURCHASE, bought_orders
from mercato.session import bucketed, output_dir, stored
from mercato.sources.tables import Tables, load_tables


def _write_all(
    spark: SparkSession,
    base: str,
    t: Tables,
    results: dict[str, Callable[[Tables], DataFrame]],
    shared: dict[str, str],
) -> DataFrame:
    """Write each result as Parquet under ``base`` and return (table, rows, path) for all of them.

    The ``shared`` results come first: each is written in buckets of the given key, read back and put in
    place of its derivation, so the results after it scan the written table
    instead of recomputing the same joins and aggregates once per result.
    """
    rows = []
    order = [*shared, *(n for n in results if n not in shared)]
    for name in order:
        path = f"{base}/{name}"
        if name in shared:
            written = bucketed(results[name](t), shared[name], path)
            t = t.with_stored(**{name: written})
        else:
            results[name](t).write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
        rows.append((name, written.count(), path))
    return spark.createDataFrame(rows, "table string, rows long, path string")


def laid_out(t: Tables) -> Tables:
    """The tables as the insight jobs join them, written once: orders with their buyers by person, all others by order.

    Nearly every result joins or groups by one of these keys, so that its rows are not shuffled again.
    """
    folder = output_dir(t.spark, "insight-tables")
    times = (PURCHASE, DELIVERED_AT, ESTIMATE)
    people = bought_orders(t).select("order_id", "order_status", *times, PERSON, "customer_state")
    lines = bucketed(facts.order_lines(t).drop("shipping_limit_date"), "order_id", f"{folder}/order_lines")
    t = t.with_stored(bought_orders=bucketed(people, PERSON, f"{folder}/bought_orders"), order_lines=lines)
    return t.with_frames(items=lines).with_buckets(shop_orders="order_id", order_payments="order_id")


def insight_dimensional_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Baselines, retention, delivery, revenue by dimension, correlations, audits and z-tests."""
    t = load_tables(spark, folder)
    return _write_all(spark, out, laid_out(t), {
        "customer_summary": facts.customer_summary,
        "order_revenue": facts.order_revenue,
        "repeat_rate": retention.repeat_rate,
        "delivery_kpis_calendar": delivery.delivery_kpis_calendar,
        "revenue_kpis_payments": revenue.revenue_kpis_payments,
        "cohort_retention": retention.cohort_retention,
        "cohort_matrix": retention.cohort_matrix,
        "cohort_clv": retention.cohort_clv,
        "order_count_distribution": retention.order_count_distribution,
        "repurchase_intervals": retention.repurchase_intervals,
        "repeat_by_first_experience": retention.repeat_by_first_experience,
        "late_rate_by_dimension": delivery.late_rate_by_dimension,
        "review_by_late_severity": delivery.review_by_late_severity,
        "monthly_revenue_payments": revenue.monthly_revenue_payments,
        "revenue_by_dimension": revenue.revenue_by_dimension,
        "top_categories_gross": revenue.top_categories_gross,
        "partial_corr_matrix": stats.partial_corr_matrix,
        "audit_customers": quality.audit_customers,
        "audit_revenue": quality.audit_revenue,
        "audit_late_flags": quality.audit_late_flags,
        "two_proportion_ztest": stats.two_proportion_ztest,
        "cohort_extremes_test": stats.cohort_extremes_test,
        "revenue_concentration": revenue.revenue_concentration,
        "schema_profile": lambda _: quality.schema_profile(t),
    }, shared={"customer_summary": PERSON, "order_revenue": "order_id"})


def insight_fact_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Quality checks, the three fact tables, retention, delivery, revenue, correlations and tests."""
    t = load_tables(spark, folder)
    manifest = _write_all(spark, out, t, {
        "dq_report": quality.dq_report,
        "purchase_after_delivery": quality.purchase_after_delivery,
        "order_fact": facts.order_fact,
        "item_fact": facts.item_fact,
        "customer_summary": facts.customer_summary,
        "order_review_summary": facts.order_review_summary,
        "geo_centroids": geo.geo_centroids,
        "repeat_rate": retention.repeat_rate,
        "cohort_retention": retention.cohort_retention,
        "repeat_by_first_delivery": retention.repeat_by_first_delivery,
        "clv_by_first_delivery": retention.clv_by_first_delivery,
        "delivery_kpis_exact": delivery.delivery_kpis_exact,
        "late_severity_by_state": delivery.late_severity_by_state,
        "late_rate_monthly": delivery.late_rate_monthly,
        "delay_group_impact": delivery.delay_group_impact,
        "revenue_share_by_state": revenue.revenue_share_by_state,
        "category_revenue_share": revenue.category_revenue_share,
        "payment_mix": revenue.payment_mix,
        "mann_whitney": stats.mann_whitney,
        "cohens_d": stats.cohens_d,
        "partial_corr_numeric": stats.partial_corr_numeric,
        "two_proportion_ztest": stats.two_proportion_ztest,
    }, shared={"order_fact": "order_id", "item_fact": "order_id", "customer_summary": PERSON, "order_review_summary": "order_id"})
    status = spark.read.parquet(f"{out}/dq_report").groupBy("status").count()
    status.write.mode("overwrite").parquet(f"{out}/dq_status_counts")
    return manifest


def insight_direct_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Repeat rate and cohorts of valid orders, delivery by state, reviews by delay, revenue by month, category and state."""
    t = load_tables(spark, folder)
    return _write_all(spark, out, laid_out(t), {
        "dataset_catalog": lambda _: quality.dataset_catalog(t),
        "latest_review": facts.latest_review,
        "valid_repeat_rate": retention.valid_repeat_rate,
        "cohort_retention_valid": retention.cohort_retention_valid,
        "valid_cohort_matrix": lambda t: retention.cohort_matrix(t, orders=retention.dated_valid_orders),
        "delivery_kpis_exact": delivery.delivery_kpis_exact,
        "delivery_by_state": delivery.delivery_by_state,
        "delay_top_categories": delivery.delay_top_categories,
        "review_by_delay_band": delivery.review_by_delay_band,
        "delay_review_corr": stats.delay_review_corr,
        "revenue_kpis_items": revenue.revenue_kpis_items,
        "monthly_sales_items": revenue.monthly_sales_items,
        "item_revenue_ranking": revenue.item_revenue_ranking,
        "payment_mix": revenue.payment_mix,
    }, shared={"latest_review": "order_id"})


METRICS_SCHEMA = "job string, model string, rows long, auc double, threshold double, precision double, recall double, f1 double, accuracy double"


def _threshold_on_validation(model, valid: DataFrame, metric: str = "f1") -> float:
    """Decision threshold chosen on a validation slice of the training rows, never on the test set."""
    scored = models.churn_probability(model, valid).select(F.col("churn").alias("label"), "score")
    row = evaluation.best_threshold(scored, (metric,)).collect()
    return float(row[0]["threshold"]) if row and row[0]["threshold"] is not None else 0.5


def _metrics_row(job: str, name: str, scored: DataFrame, threshold: float) -> tuple:
    s = scored.select(F.col("churn").alias("label"), "score")
    auc = evaluation.roc_curve_auc(s).select("auc").limit(1).collect()
    cm = evaluation.confusion_metrics(s, threshold).collect()[0]
    n = cm["tp"] + cm["fp"] + cm["tn"] + cm["fn"]
    return (job, name, n, auc[0]["auc"] if auc else None, threshold, cm["precision"], cm["recall"], cm["f1"], cm["accuracy"])


def _time_slices(df: DataFrame, order_ts: str = "last_order", share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier ``share`` of the rows by ``order_ts`` and the rest (ties go to the later part)."""
    split = labels.ratio_split(df, order_ts, share, out="_part")
    return split.where(F.col("_part") == "train").drop("_part"), split.where(F.col("_part") == "test").drop("_part")


def churn_rfm_baseline_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Delivered-order labels, lifetime RFM, balanced logistic regression, threshold and test metrics."""
    t = load_tables(spark, folder)
    train, test = models.rfm_cohort(t, labels.TRAIN_CUTOFF), models.rfm_cohort(t, labels.TEST_CUTOFF)
    fit_part, valid = _time_slices(train)
    threshold = _threshold_on_validation(models.fit_logistic(fit_part, models.RFM_FEATURES), valid)
    model = models.fit_logistic(train, models.RFM_FEATURES)
    model.write().overwrite().save(f"{out}/model")
    scored = models.churn_probability(model, test).select("customer_unique_id", "churn", "score")
    scored.write.mode("overwrite").parquet(f"{out}/test_scores")
    scored = spark.read.parquet(f"{out}/test_scores")
    metrics = spark.createDataFrame([_metrics_row("churn_rfm_baseline", "logistic", scored, threshold)], METRICS_SCHEMA)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


FINAL_TREES = 100


def churn_lifetime_job(spark: SparkSession, folder: str, out: str, trees: int = FINAL_TREES) -> DataFrame:
    """Labels, lifetime features, a tuned model, its threshold, test metrics, risk list and explanations.

    The settings of both kinds of model race on the earlier 80% of the training cohort and are judged on the rest, over the
    same features as the final model. The winner is fitted again on the whole cohort. Its explanation is the exact one for
    its kind: coefficients for the logistic model, tree SHAP for the boosted one.
    """
    t = matrices.by_person(load_tables(spark, folder))
    train, test = models.lifetime_cohorts(t)
    kept = matrices.kept_features(train.frame, train.features)
    fit_part, valid = (stored(p, f"{out}/{n}") for n, p in zip(("fit_rows", "validation_rows"), _time_slices(train.frame)))
    results = models.successive_halving(fit_part, valid, kept, models.drawn_candidates())
    models.tuning_table(spark, results).write.mode("overwrite").parquet(f"{out}/tuning")
    chosen = results[0]
    threshold = _threshold_on_validation(models.fit_candidate(chosen, fit_part, kept, chosen.trees), valid)
    model = models.fit_candidate(chosen, train.frame, kept, trees)
    model.write().overwrite().save(f"{out}/model")
    scored = stored(models.churn_probability(model, test.frame).select("customer_unique_id", "churn", "score"), f"{out}/test_scores")
    risk = evaluation.high_risk_list(scored.select("customer_unique_id", "score"), threshold)
    evaluation.export_high_risk_list(risk, f"{out}/high_risk_csv")
    if chosen.model == "boosted":
        models.importance_table(spark, model, kept).write.mode("overwrite").parquet(f"{out}/importance")
        rows, weights, depth = explain.read_trees(spark, model.stages[-1], f"{out}/trees")
        values = explain.shap_values(test.frame, kept, explain.pack_trees(rows, weights, depth)[0])
    else:
        values = explain.linear_values(model, train.frame, test.frame, kept)
    values = stored(values, f"{out}/shap")
    explain.mean_abs_shap(values).write.mode("overwrite").parquet(f"{out}/shap_mean_abs")
    metrics = spark.createDataFrame([_metrics_row("churn_lifetime", chosen.model, scored, threshold)], METRICS_SCHEMA)
    return stored(metrics, f"{out}/metrics")


ORDER_GRAIN_PARAMS = models.BoostParams(trees=100, depth=6, rate=0.05, min_rows=20, subsample=0.8)


def churn_order_grain_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Next-order labels and order features, time-ordered 80/20 split, boosted model, metrics, explanations."""
    t = load_tables(spark, folder)
    # The features join these rows by order or aggregate them by person several times.
    o = bucketed(features.measured_orders(t), PERSON, f"{out}/orders_by_person")
    lines = bucketed(facts.order_lines(t), "order_id", f"{out}/lines_by_order")
    m = features.order_feature_matrix(t.with_stored(bought_orders=o, measured_orders=o, order_lines=lines).with_frames(items=lines))
    m.write.mode("overwrite").parquet(f"{out}/order_features")
    frame = spark.read.parquet(f"{out}/order_features")
    feats = tuple(c for c in frame.columns if c not in ("order_id", "customer_unique_id", "order_purchase_timestamp", "churn"))
    split = labels.ratio_split(frame, "order_purchase_timestamp", labels.TRAIN_RATIO)
    train = split.where(F.col("split") == "train").fillna(-1.0, subset=list(feats))
    test = split.where(F.col("split") == "test").fillna(-1.0, subset=list(feats))
    counts = models.class_counts(train)
    pos_weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
    model = models.fit_boosted(train, feats, ORDER_GRAIN_PARAMS, positive_weight=pos_weight)
    model.write().overwrite().save(f"{out}/model")
    scored = models.churn_probability(model, test).select("order_id", "customer_unique_id", "churn", "score")
    scored.write.mode("overwrite").parquet(f"{out}/test_scores")
    scored = spark.read.parquet(f"{out}/test_scores")
    models.importance_table(spark, model, feats).write.mode("overwrite").parquet(f"{out}/importance")
    rows, weights, depth = explain.read_trees(spark, model.stages[-1], f"{out}/trees")
    trees, _ = explain.pack_trees(rows, weights, depth)
    values = explain.shap_values(test, feats, trees, key="order_id")
    values.write.mode("overwrite").parquet(f"{out}/shap")
    metrics = spark.createDataFrame([_metrics_row("churn_order_grain", "boosted", scored, 0.5)], METRICS_SCHEMA)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def churn_window_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Any-order labels with 180/90-day windows at 2018-05-15, window features, three untuned models compared."""
    t = load_tables(spark, folder)
    cohorts = models.window_cohorts(t)
    cohorts[1].frame.write.mode("overwrite").parquet(f"{out}/window_features")
    board = models.leaderboard_of(*cohorts)
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


LATENESS_PARAMS = models.BoostParams(trees=40, depth=4)


def late_delivery_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Learn from past deliveries which orders arrive late, test on later ones and score the orders still open.

    Missing features take their training mean, so every order gets a score. The model and the test metrics are written.
    """
    rows = stored(late_delivery.lateness_rows(load_tables(spark, folder)), f"{out}/rows")
    train = rows.where("part = 'train'")
    fills = late_delivery.mean_fills(train)
    train = train.select(*late_delivery.ORDER_FEATURES, F.col("is_late").cast("int").alias("late")).fillna(fills)
    counts = models.class_counts(train, "late")
    weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
    model = models.fit_boosted(train, late_delivery.ORDER_FEATURES, LATENESS_PARAMS, positive_weight=weight, label="late")
    model.save(f"{out}/model")
    scored = models.churn_probability(model, rows.where("part != 'train'").fillna(fills)).select("order_id", "part", "is_late", "score")
    scored = stored(scored, f"{out}/scores")
    tested = scored.where("part = 'test'").select(F.col("is_late").cast("int").alias("churn"), "score")
    spark.createDataFrame([_metrics_row("late_delivery", "boosted", tested, 0.5)], METRICS_SCHEMA).write.parquet(f"{out}/metrics")
    return scored


def churn_scoring_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Save a churn model fitted on the training cohort, then load it to rank the customers active in the data's last 180 days."""
    t = matrices.by_person(load_tables(spark, folder))
    scoring.save_churn_scorer(t, f"{out}/scorer")
    return stored(scoring.score_customers(t, f"{out}/scorer"), f"{out}/ranked_customers")


def insight_headlines(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The headline figures of the three insight jobs, written as JSON in a folder per job and read back."""
    figures = headlines.insight_headlines(load_tables(spark, folder))
    path = f"{out}/headlines"
    figures.coalesce(1).write.partitionBy("job").option("ignoreNullFields", False).json(path)
    return spark.read.schema("figure string, value double, job string").json(path).select("job", "figure", "value")
