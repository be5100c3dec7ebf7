"""Churn-score drift: one fitted model scored at successive monthly cutoffs.

A churn model is fitted once and then applied month after month. Its scores
drift as the population changes, and its ranking power decays. This module
scores the same balanced logistic RFM model on the delivered-order churn
cohort of every monthly cutoff whose 90-day label window the data covers, and
reports per cutoff the cohort size, the observed churn rate, the score
distribution, the exact AUC against the observed labels, and the population
stability index (PSI) of the scores against the training cohort's.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ts_lit
from mercato.functions.ordering import prefix_sums
from mercato.operators.labels import HORIZON_DAYS, TRAIN_CUTOFF
from mercato.operators.models import RFM_FEATURES, churn_probability, fit_logistic, rfm_cohort
from mercato.operators.orders import PURCHASE
from mercato.session import output_dir, stored
from mercato.sources.tables import Tables

DRIFT_BINS = 10
# Share given to an empty score bin so that the PSI logarithm stays finite.
PSI_FLOOR = 1e-4
FLAG_THRESHOLD = 0.5
TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def monthly_cutoffs(first: str, last_purchase: datetime | None, horizon_days: int = HORIZON_DAYS) -> list[str]:
    """``first`` and every later month start on its day whose label window ends by ``last_purchase``."""
    start = datetime.strptime(first, TS_FORMAT)
    if last_purchase is None:
        return [first]
    out, k = [first], 1
    while True:
        months = start.month - 1 + k
        c = start.replace(year=start.year + months // 12, month=months % 12 + 1)
        if c + timedelta(days=horizon_days) > last_purchase:
            return out
        out.append(c.strftime(TS_FORMAT))
        k += 1


def score_drift(scored: DataFrame, reference: str, bins: int = DRIFT_BINS, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Per ``cutoff`` of ``scored`` (columns cutoff, months_after, score, churn): drift statistics.

    The AUC is the Mann–Whitney form with mid-ranks for tied scores, from
    per-(cutoff, score) counts and their running totals, so no cohort is
    sorted row by row. PSI compares the shares of ``bins`` equal-width score
    bins with those of the ``reference`` cutoff. NULL or NaN scores count in
    ``customers`` and ``unscored`` only.
    """
    ok = F.col("score").isNotNull() & ~F.isnan("score")
    s = scored.select("cutoff", "months_after", F.col("score").cast("double").alias("score"), "churn", ok.alias("_ok"))
    base = s.groupBy("cutoff", "months_after").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(~F.col("_ok")).alias("unscored"),
        F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        F.avg(F.when(F.col("_ok"), F.col("score"))).alias("mean_score"),
        F.avg(F.when(F.col("_ok"), (F.col("score") >= threshold).cast("double"))).alias("flagged_share"),
    )
    valid = s.where("_ok")

    per_score = valid.groupBy("cutoff", "score").agg(
        F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") != 1).alias("neg")
    ).withColumn("tv", F.col("pos") + F.col("neg"))
    ranked = prefix_sums(per_score, ["cutoff"], ["score"], {"_before": F.col("tv")}, bucket=F.floor(F.col("score") * 1000))
    mid = F.col("_before") + (F.col("tv") + 1) / 2.0
    ranks = ranked.groupBy("cutoff").agg(
        F.sum("pos").cast("double").alias("_P"), F.sum("neg").cast("double").alias("_N"),
        F.sum(F.col("pos") * mid).alias("_R"),
    )
    auc = ranks.select(
        "cutoff",
        F.when((F.col("_P") > 0) & (F.col("_N") > 0),
               (F.col("_R") - F.col("_P") * (F.col("_P") + 1) / 2.0) / (F.col("_P") * F.col("_N"))).alias("auc"),
    )

    b = F.least(F.floor(F.greatest(F.col("score"), F.lit(0.0)) * bins), F.lit(bins - 1)).cast("int")
    counts = valid.groupBy("cutoff", b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy("cutoff").agg(F.sum("_c").alias("_n"))
    grid = sizes.select("cutoff", "_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = grid.join(counts, ["cutoff", "bin"], "left").select(
        "cutoff", "bin", F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col("_n"), F.lit(PSI_FLOOR)).alias("p")
    )
    ref = shares.where(F.col("cutoff") == ts_lit(reference)).select("bin", F.col("p").alias("q"))
    psi = shares.join(ref, "bin", "inner").groupBy("cutoff").agg(
        F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi")
    )

    out = base.join(auc, "cutoff", "left").join(psi, "cutoff", "left")
    return out.select(
        "cutoff", F.col("months_after").cast("int").alias("months_after"), "customers", "unscored",
        "churn_rate", "mean_score", "flagged_share", "auc", "psi",
    )


def churn_score_drift(t: Tables, first: str = TRAIN_CUTOFF, bins: int = DRIFT_BINS) -> DataFrame:
    """Fit the logistic RFM model at ``first``, score every later monthly cohort, report drift."""
    last = t.orders.agg(F.max(PURCHASE).alias("m")).first()["m"]
    cutoffs = monthly_cutoffs(first, last)
    model = fit_logistic(rfm_cohort(t, first), RFM_FEATURES)
    cohorts = None
    for k, c in enumerate(cutoffs):
        part = rfm_cohort(t, c).select(
            ts_lit(c).alias("cutoff"), F.lit(k).alias("months_after"), *RFM_FEATURES, "churn"
        )
        cohorts = part if cohorts is None else cohorts.unionByName(part)
    # The statistics read the scores several times; written once, the cohorts are not joined again for each.
    scored = stored(churn_probability(model, cohorts).select("cutoff", "months_after", "score", "churn"), output_dir(t.spark, "drift-scores"))
    return score_drift(scored, first, bins)
