"""Evaluation of (label, score) tables: curves, areas, thresholds and confusion metrics.

Every metric takes any DataFrame with an integer ``label`` (1 = churn) and a
double ``score``. Curves are built from counts per distinct score and running
sums over scores in descending order (see :mod:`mercato.functions.ordering`),
so no step sorts the scored rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ratio
from mercato.functions.ordering import prefix_sums, range_rank
from mercato.operators.features import rfm_lifetime
from mercato.operators.labels import TEST_CUTOFF, churn_labels_delivered
from mercato.sources.tables import Tables

RISK_THRESHOLD = 0.8
RECENCY_SCALE = 30.0


def recency_scores(t: Tables, cutoff: str = TEST_CUTOFF, scale: float = RECENCY_SCALE) -> DataFrame:
    """A model-free churn score for the cohort at ``cutoff``: r / (r + scale), r the floored recency.

    Useful as a baseline and as a deterministic input for the evaluation
    operators. Columns: customer_unique_id, label, score.
    """
    lab = churn_labels_delivered(t, cutoff).select("customer_unique_id", F.col("churn").alias("label"))
    r = rfm_lifetime(t, cutoff).select("customer_unique_id", F.col("recency_days").cast("double").alias("r"))
    return lab.join(r, "customer_unique_id", "inner").select(
        "customer_unique_id", "label", (F.col("r") / (F.col("r") + scale)).alias("score")
    )


def score_counts(scored: DataFrame) -> DataFrame:
    """Per distinct score: positives and negatives at it, and at scores at or above it (tp, fp)."""
    per = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    desc = per.withColumn("_neg_score", -F.col("score"))
    cum = prefix_sums(
        desc, [], ["_neg_score"], {"tp_before": F.col("pos"), "fp_before": F.col("neg")}, bucket=F.floor(F.col("_neg_score") * 1000)
    ).drop("_neg_score")
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = cum.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k", "inner").drop("_k")
    return j.withColumn("tp", F.col("tp_before") + F.col("pos")).withColumn("fp", F.col("fp_before") + F.col("neg"))


def roc_curve_auc(scored: DataFrame) -> DataFrame:
    """fpr and tpr of the rule score ≥ t per distinct score, with the trapezoid AUC on every row.

    Each point's trapezoid back to the previous (higher) threshold needs only
    its own running counts, so the area is one aggregate.
    """
    c = score_counts(scored)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    one_class = (F.col("P") == 0) | (F.col("N") == 0)
    fpr = F.when(~one_class, F.col("fp") / N)
    tpr = F.when(~one_class, F.col("tp") / P)
    trap = (F.col("fp") - F.col("fp_before")) / N * (F.col("tp") + F.col("tp_before")) / (2.0 * P)
    pts = c.select("score", fpr.alias("fpr"), tpr.alias("tpr"), F.when(~one_class, trap).alias("_trap"))
    auc = pts.agg(F.sum("_trap").alias("auc")).withColumn("_k", F.lit(1))
    return pts.withColumn("_k", F.lit(1)).join(auc, "_k", "inner").select(
        F.col("score").alias("threshold"), "fpr", "tpr", "auc"
    )


def pr_curve_auc(scored: DataFrame) -> DataFrame:
    """Precision and recall per distinct score, trapezoid area from (0, 1) and the base rate."""
    c = score_counts(scored)
    P = F.col("P").cast("double")
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.when(F.col("P") > 0, F.col("tp") / P)
    prev_prec = F.when(F.col("tp_before") + F.col("fp_before") > 0, F.col("tp_before") / (F.col("tp_before") + F.col("fp_before"))).otherwise(F.lit(1.0))
    prev_rec = F.col("tp_before") / P
    trap = F.when(F.col("P") > 0, (rec - prev_rec) * (prec + prev_prec) / 2.0)
    pts = c.select("score", prec.alias("precision"), rec.alias("recall"), trap.alias("_trap"), "P", "N")
    area = pts.agg(
        F.sum("_trap").alias("pr_auc"),
        ratio(F.max("P"), F.max("P") + F.max("N")).alias("base_rate"),
        F.max("P").alias("_P"),
    ).withColumn("_k", F.lit(1))
    return pts.withColumn("_k", F.lit(1)).join(area, "_k", "inner").select(
        F.col("score").alias("threshold"), "precision", "recall",
        F.when(F.col("_P") > 0, F.col("pr_auc")).alias("pr_auc"), "base_rate",
    )


def best_threshold(scored: DataFrame, metrics: tuple[str, ...] = ("youden", "f1")) -> DataFrame:
    """Threshold maximising Youden's J (ties: highest) and F1 (ties: lowest); others give 0.5."""
    c = score_counts(scored)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    j = F.try_divide(F.col("tp"), P) - F.try_divide(F.col("fp"), N)
    prec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), P)
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    pts = c.select("score", j.alias("j"), f1.alias("f1"))
    best = pts.agg(
        F.max_by(F.struct(F.col("score"), F.col("j")), F.struct(F.col("j"), F.col("score"))).alias("y"),
        F.max_by(F.struct(F.col("score"), F.col("f1")), F.struct(F.col("f1"), -F.col("score"))).alias("f"),
    )
    rows = []
    for m in metrics:
        if m == "youden":
            rows.append(F.struct(F.lit(m).alias("metric"), F.col("y.score").alias("threshold"), F.col("y.j").alias("value")))
        elif m == "f1":
            rows.append(F.struct(F.lit(m).alias("metric"), F.col("f.score").alias("threshold"), F.col("f.f1").alias("value")))
        else:
            rows.append(F.struct(F.lit(m).alias("metric"), F.lit(0.5).alias("threshold"), F.lit(None).cast("double").alias("value")))
    return best.select(F.explode(F.array(*rows)).alias("x")).select("x.metric", "x.threshold", "x.value")


def _zero_if_null(e: F.Column) -> F.Column:
    return F.coalesce(e, F.lit(0.0))


def confusion_metrics(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Confusion counts and shares at score ≥ threshold; precision, recall, F1, accuracy (0 if undefined)."""
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    c = scored.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"),
        F.count(F.lit(1)).alias("_n"),
    )
    z = _zero_if_null
    precision = z(ratio(F.col("tp"), F.col("tp") + F.col("fp")))
    recall = z(ratio(F.col("tp"), F.col("tp") + F.col("fn")))
    f1 = z(F.try_divide(2 * precision * recall, precision + recall))
    return c.select(
        "tp", "fp", "tn", "fn",
        *[z(ratio(F.col(k), F.col("_n"))).alias(f"{k}_share") for k in ("tp", "fp", "tn", "fn")],
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
        z(ratio(F.col("tp") + F.col("tn"), F.col("_n"))).alias("accuracy"),
    )


def class_report(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    c = confusion_metrics(scored, threshold).select("tp", "fp", "tn", "fn")
    z = _zero_if_null

    def stats(tp: str, fp: str, fn: str, support: F.Column, name: str) -> F.Column:
        p = z(ratio(F.col(tp), F.col(tp) + F.col(fp)))
        r = z(ratio(F.col(tp), F.col(tp) + F.col(fn)))
        f = z(F.try_divide(2 * p * r, p + r))
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), support.alias("support"))

    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    per = c.select(stats("tn", "fn", "fp", s0, "0").alias("c0"), stats("tp", "fp", "fn", s1, "1").alias("c1"))
    n = F.col("c0.support") + F.col("c1.support")

    def avg(field: str, weighted: bool) -> F.Column:
        if weighted:
            return z(F.try_divide(F.col(f"c0.{field}") * F.col("c0.support") + F.col(f"c1.{field}") * F.col("c1.support"), n.cast("double")))
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2.0

    macro = F.struct(F.lit("macro avg").alias("class"), *[avg(f, False).alias(f) for f in ("precision", "recall", "f1")], n.alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("class"), *[avg(f, True).alias(f) for f in ("precision", "recall", "f1")], n.alias("support"))
    return per.select(F.explode(F.array("c0", "c1", macro, weighted)).alias("x")).select(
        "x.class", "x.precision", "x.recall", "x.f1", F.col("x.support").cast("long").alias("support")
    )


def high_risk_list(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Persons with score ≥ threshold, ranked from 1 by score (ties by id), score rounded half-even to 4 places."""
    risky = scored.where(F.col("score") >= threshold).withColumn("_neg", -F.col("score"))
    ranked = range_rank(risky, ["_neg", "customer_unique_id"], out="risk_rank")
    return ranked.select("risk_rank", "customer_unique_id", F.bround("score", 4).alias("score"))


def export_high_risk_list(risk: DataFrame, path: str) -> str:
    """Write the ranked list as headed CSV files under ``path``; returns the path."""
    risk.write.mode("overwrite").option("header", True).csv(path)
    return path
