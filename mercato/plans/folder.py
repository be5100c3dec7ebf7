"""Query functions of (spark, folder).

Each reads the marketplace tables of ``folder`` (``<table>.parquet``) and
returns the lazy result of one operator, so a scheduler or notebook can run
any result by name against any copy of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import (
    affinity,
    causes,
    cleaning,
    comments,
    customer_value,
    delivery,
    drift,
    evaluation,
    explain,
    facts,
    features,
    forecast,
    geo,
    labels,
    matrices,
    models,
    offers,
    orders,
    promises,
    quality,
    retention,
    revenue,
    segments,
    stats,
)
from mercato.plans import jobs
from mercato.session import output_dir, stored
from mercato.sources import files
from mercato.sources.tables import SCHEMAS
from mercato.sources.tables import Tables, load_tables


def tables(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


# Order populations and per-order measures.
def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.delivered_orders_view(tables(spark, folder))


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.valid_orders_view(tables(spark, folder))


def delivery_metrics_exact(spark: SparkSession, folder: str) -> DataFrame:
    return orders.delivery_metrics_exact(tables(spark, folder))


def delivery_metrics_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return orders.delivery_metrics_calendar(tables(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return orders.calendar_features(tables(spark, folder))


# Facts and grain changes.
def category_translate(spark: SparkSession, folder: str) -> DataFrame:
    return facts.category_translate(tables(spark, folder))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, written and read back."""
    return stored(facts.order_fact(tables(spark, folder)), output_dir(spark, "order_fact"))


def item_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, written and read back."""
    return stored(facts.item_fact(tables(spark, folder)), output_dir(spark, "item_fact"))


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.order_revenue(tables(spark, folder))


def order_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.order_review_summary(tables(spark, folder))


def order_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.order_item_summary(tables(spark, folder))


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.order_payment_summary(tables(spark, folder))


def latest_review(spark: SparkSession, folder: str) -> DataFrame:
    return facts.latest_review(tables(spark, folder))


def first_order(spark: SparkSession, folder: str) -> DataFrame:
    return facts.first_order(tables(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.customer_summary(tables(spark, folder))


# Retention and lifetime value.
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(tables(spark, folder))


def cohort_retention_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention_by_state(tables(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_matrix(tables(spark, folder))


def valid_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return retention.valid_repeat_rate(tables(spark, folder))


def cohort_retention_valid(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention_valid(tables(spark, folder))


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repeat_rate(tables(spark, folder))


def cohort_clv(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_clv(tables(spark, folder))


def repeat_by_first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repeat_by_first_delivery(tables(spark, folder))


def repeat_by_first_experience(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repeat_by_first_experience(tables(spark, folder))


def clv_by_first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return retention.clv_by_first_delivery(tables(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repurchase_intervals(tables(spark, folder))


def order_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return retention.order_count_distribution(tables(spark, folder))


# Delivery performance.
def delivery_kpis_exact(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_kpis_exact(tables(spark, folder))


def delivery_kpis_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_kpis_calendar(tables(spark, folder))


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_by_state(tables(spark, folder))


def late_severity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_severity_by_state(tables(spark, folder))


def late_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_monthly(tables(spark, folder))


def review_by_delay_band(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_by_delay_band(tables(spark, folder))


def delay_group_impact(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_group_impact(tables(spark, folder))


def review_by_late_severity(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_by_late_severity(tables(spark, folder))


def late_rate_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_dimension(tables(spark, folder))


def delay_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_top_categories(tables(spark, folder))


def delivery_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_by_distance(tables(spark, folder))


def delivery_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_by_route(tables(spark, folder))


def review_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_by_category(tables(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.seller_scorecard(tables(spark, folder))


# Revenue.
def revenue_kpis_items(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_kpis_items(tables(spark, folder))


def revenue_kpis_payments(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_kpis_payments(tables(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_mix(tables(spark, folder))


def monthly_sales_items(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_sales_items(tables(spark, folder))


def monthly_revenue_payments(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_payments(tables(spark, folder))


def revenue_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_share_by_state(tables(spark, folder))


def revenue_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_dimension(tables(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_concentration(tables(spark, folder))


def item_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.item_revenue_ranking(tables(spark, folder))


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_revenue_share(tables(spark, folder))


def top_categories_gross(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_categories_gross(tables(spark, folder))


# Geography.
def geo_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_centroids(tables(spark, folder))


def customer_geocode(spark: SparkSession, folder: str) -> DataFrame:
    return geo.customer_geocode(tables(spark, folder))


def order_seller_distance(spark: SparkSession, folder: str) -> DataFrame:
    return geo.order_seller_distance(tables(spark, folder))


def customer_seller_distance(spark: SparkSession, folder: str) -> DataFrame:
    return geo.customer_seller_distance(tables(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return geo.customer_profile(tables(spark, folder))


# Churn labels and splits.
def churn_labels_any(spark: SparkSession, folder: str) -> DataFrame:
    return labels.churn_labels_any(tables(spark, folder))


def churn_labels_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return labels.churn_labels_delivered(tables(spark, folder))


def cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    return labels.cohort_split(tables(spark, folder)).drop("last_order")


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    return labels.split_audit(tables(spark, folder))


def audit_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.audit_labels(tables(spark, folder))


def next_order_label(spark: SparkSession, folder: str) -> DataFrame:
    return labels.next_order_label(tables(spark, folder))


def temporal_ratio_split(spark: SparkSession, folder: str) -> DataFrame:
    return labels.temporal_ratio_split(tables(spark, folder))


# Churn features.
def rfm_window(spark: SparkSession, folder: str) -> DataFrame:
    return features.rfm_window(tables(spark, folder))


def rfm_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return features.rfm_lifetime(tables(spark, folder))


def velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.velocity_features(tables(spark, folder))


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.delivery_features(tables(spark, folder))


def payment_value_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.payment_value_features(tables(spark, folder))


def payment_count_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.payment_count_features(tables(spark, folder))


def review_diversity_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.review_diversity_features(tables(spark, folder))


def order_history_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.order_history_features(tables(spark, folder))


def top_category_flags(spark: SparkSession, folder: str) -> DataFrame:
    return features.top_category_flags(tables(spark, folder))


def order_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features.order_feature_matrix(tables(spark, folder))


# Data quality and audits.
def dq_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The checks' figures; the offending orders themselves are written as a table of their own."""
    t = tables(spark, folder)
    stored(quality.purchase_after_delivery(t), output_dir(spark, "purchase_after_delivery"))
    return quality.dq_timestamps(t)


def dq_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_amounts(tables(spark, folder))


def dq_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_customer_keys(tables(spark, folder))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """The check report, written with its counts by status below the shared output folder."""
    report = quality.dq_report(tables(spark, folder))
    path = output_dir(spark, "dq_report")
    quality.write_dq_report(report, path)
    return spark.read.parquet(f"{path}/checks")


def audit_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_customers(tables(spark, folder))


def audit_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_revenue(tables(spark, folder))


def audit_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_late_flags(tables(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_profile(tables(spark, folder))


def dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_catalog(tables(spark, folder))


# Statistical tests.
def two_proportion_ztest(spark: SparkSession, folder: str) -> DataFrame:
    return stats.two_proportion_ztest(tables(spark, folder))


def cohort_extremes_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.cohort_extremes_test(tables(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mann_whitney(tables(spark, folder))


def cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return stats.cohens_d(tables(spark, folder))


def delay_review_corr(spark: SparkSession, folder: str) -> DataFrame:
    return stats.delay_review_corr(tables(spark, folder))


def partial_corr_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return stats.partial_corr_numeric(tables(spark, folder))


def partial_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.partial_corr_matrix(tables(spark, folder))


# Evaluation of the recency baseline score of the test cohort.
def roc_curve_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve_auc(evaluation.recency_scores(tables(spark, folder)))


def pr_curve_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.pr_curve_auc(evaluation.recency_scores(tables(spark, folder)))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_threshold(evaluation.recency_scores(tables(spark, folder)))


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_metrics(evaluation.recency_scores(tables(spark, folder)))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.class_report(evaluation.recency_scores(tables(spark, folder)))


def high_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked risk list, also exported as CSV below the shared output folder."""
    risk = evaluation.high_risk_list(evaluation.recency_scores(tables(spark, folder)))
    path = output_dir(spark, "high_risk_list")
    risk.write.mode("overwrite").parquet(f"{path}/table")
    evaluation.export_high_risk_list(spark.read.parquet(f"{path}/table"), f"{path}/csv")
    return spark.read.parquet(f"{path}/table")


# Feature matrices.
def correlation_prune(spark: SparkSession, folder: str) -> DataFrame:
    return matrices.correlation_prune(tables(spark, folder))


def window_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return matrices.window_feature_matrix(tables(spark, folder)).frame


def lifetime_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return matrices.lifetime_feature_matrix(tables(spark, folder)).frame


# Churn models.
def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return models.class_weights(tables(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return models.standard_scale(tables(spark, folder))


def logistic_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Test-cohort churn probabilities; the fitted pipeline (scaler included) is saved."""
    model, _, test = models.logistic_fit(tables(spark, folder))
    path = output_dir(spark, "logistic_churn")
    model.write().overwrite().save(f"{path}/model")
    scored = models.churn_probability(model, test)
    return scored.select("customer_unique_id", "score", (scored["score"] >= 0.5).cast("int").alias("prediction"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segments(tables(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segment_summary(tables(spark, folder))


def churn_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of one logistic model's scores and AUC over the monthly cohorts after its training cutoff."""
    return drift.churn_score_drift(tables(spark, folder))


def boosted_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Test-cohort churn probabilities of the boosted model; the fitted pipeline is saved."""
    fit = models.boosted_fit(tables(spark, folder))
    path = output_dir(spark, "boosted_churn")
    fit.model.write().overwrite().save(f"{path}/model")
    scored = models.churn_probability(fit.model, fit.test.frame)
    return scored.select("customer_unique_id", "score", (scored["score"] >= 0.5).cast("int").alias("prediction"))


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_store(tables(spark, folder), f"{output_dir(spark, 'model_store')}/model")


def expanding_cv(spark: SparkSession, folder: str) -> DataFrame:
    return models.expanding_cv(tables(spark, folder))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_leaderboard(tables(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return models.feature_importance(tables(spark, folder))


def shap_linear(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_linear(tables(spark, folder))


def shap_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Tree SHAP values of every test person; the mean absolute value per feature is written."""
    path = output_dir(spark, "shap_tree")
    res = explain.shap_tree(tables(spark, folder), f"{path}/model")
    res.values.write.mode("overwrite").parquet(f"{path}/values")
    values = spark.read.parquet(f"{path}/values")
    explain.mean_abs_shap(values).write.mode("overwrite").parquet(f"{path}/mean_abs")
    return values


# Sinks.
def table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table written as Parquet and as CSV (by extension) and read back from both."""
    base = output_dir(spark, "table_sink")
    orders_df = tables(spark, folder).orders
    parts = []
    for fmt in ("parquet", "csv"):
        path = files.write_table(orders_df, f"{base}/shop_orders.{fmt}")
        back = files.read_written_table(spark, path, SCHEMAS["shop_orders"])
        parts.append(back.select(F.lit(fmt).alias("format"), *SCHEMAS["shop_orders"].fieldNames()))
    return parts[0].unionByName(parts[1])


def metrics_json(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar delivery KPIs saved as a nested JSON bundle and loaded back with a declared schema."""
    kpis = delivery.delivery_kpis_calendar(tables(spark, folder))
    bundle = kpis.select(F.struct(*kpis.columns).alias("delivery"))
    path = files.save_metrics_json(bundle, f"{output_dir(spark, 'metrics_json')}/bundle.json")
    back = files.load_metrics_json(spark, path, bundle.schema)
    return back.select("delivery.*")


# End-to-end jobs, writing below a fresh output folder.
def churn_lifetime_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.churn_lifetime_job(spark, folder, output_dir(spark, "churn_lifetime_job"))


def churn_rfm_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.churn_rfm_baseline_job(spark, folder, output_dir(spark, "churn_rfm_baseline_job"))


def churn_order_grain_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.churn_order_grain_job(spark, folder, output_dir(spark, "churn_order_grain_job"))


def churn_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.churn_window_job(spark, folder, output_dir(spark, "churn_window_job"))


def insight_dimensional_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.insight_dimensional_job(spark, folder, output_dir(spark, "insight_dimensional_job"))


def insight_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.insight_fact_job(spark, folder, output_dir(spark, "insight_fact_job"))


def insight_direct_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.insight_direct_job(spark, folder, output_dir(spark, "insight_direct_job"))


def late_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.late_delivery_job(spark, folder, output_dir(spark, "late_delivery_job"))


def churn_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.churn_scoring_job(spark, folder, output_dir(spark, "churn_scoring_job"))


def insight_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.insight_headlines(spark, folder, output_dir(spark, "insight_headlines"))


def clean_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tables(tables(spark, folder), output_dir(spark, "clean_tables"))


# Customers' choices and complaints.
def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repurchase_curve(tables(spark, folder))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.category_affinity(tables(spark, folder))


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return comments.complaint_words(tables(spark, folder))


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    return geo.address_history(tables(spark, folder))


# What late deliveries come from and lead to.
def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    return causes.delay_causes(tables(spark, folder))


def late_first_effect(spark: SparkSession, folder: str) -> DataFrame:
    return causes.late_first_effect(tables(spark, folder))


# What comes next: sales, deliveries and customers.
def revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(tables(spark, folder), output_dir(spark, "revenue_forecast"))


def delivery_promise_job(spark: SparkSession, folder: str) -> DataFrame:
    return promises.delivery_promises(tables(spark, folder), output_dir(spark, "delivery_promises"))


def customer_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value.customer_value(tables(spark, folder), output_dir(spark, "customer_value"))


def second_offer_job(spark: SparkSession, folder: str) -> DataFrame:
    return offers.second_offers(tables(spark, folder), output_dir(spark, "second_offers"))
