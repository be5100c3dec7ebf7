"""RFM segments: quintile scores of recency, frequency and monetary value, and what each segment does next.

Each customer's lifetime RFM measures as of a cutoff are scored 1–5 by the
share of customers who are strictly worse on that measure (more days since the
last order; fewer orders; less paid), so tied customers always share a score.
Segment names follow from the recency score and the mean of the frequency
and monetary scores; the summary reports each segment's size and measures and
the delivered-order churn rate of its members over the following 90 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ordering import prefix_sums
from mercato.operators.features import PERSON, rfm_lifetime
from mercato.operators.labels import TRAIN_CUTOFF, churn_labels_delivered
from mercato.sources.tables import Tables

SCORE_LEVELS = 5
# Measure and whether a larger value is better.
RFM_DIRECTIONS = (("recency_days", False), ("frequency", True), ("monetary", True))
# Segment names, checked in this order: (name, least recency score, least frequency + monetary score sum).
SEGMENT_RULES = (
    ("champions", 4, 8),
    ("loyal", 3, 6),
    ("promising", 4, 0),
    ("at_risk", 0, 6),
)
DEFAULT_SEGMENT = "hibernating"
SEGMENTS = tuple(name for name, _, _ in SEGMENT_RULES) + (DEFAULT_SEGMENT,)


def level_scores(long: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Per (measure, _o): score 1 + ⌊levels · (rows of the measure with a smaller _o) / rows of the measure⌋.

    ``_o`` orients each measure so that smaller is worse. Values are counted
    first, so a value held by a third of all customers is one row; the
    running count over values runs in the bucketed helper.
    """
    v = long.groupBy("measure", "_o").agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(v, ["measure"], ["_o"], {"_worse": F.col("_c")}, bucket=F.floor("_o"))
    totals = v.groupBy("measure").agg(F.sum("_c").alias("_n"))
    score = F.least(F.lit(levels), F.floor(F.lit(levels) * F.col("_worse") / F.col("_n")) + 1).cast("int")
    return ranked.join(totals, "measure", "inner").select("measure", "_o", score.alias("score"))


def _segment(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    fm = f + m
    out = None
    for name, least_r, least_fm in SEGMENT_RULES:
        cond = (r >= least_r) & (fm >= least_fm)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_segments(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Per customer with an order by ``cutoff``: lifetime RFM, the three scores and the segment.

    The RFM table is computed once: its three measures are stacked into
    (customer, measure, value) rows, scored per distinct value, and pivoted
    back with one aggregate per customer.
    """
    rfm = rfm_lifetime(t, cutoff)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(m).cast("double").alias("_raw"),
            (F.col(m) if larger else -F.col(m)).cast("double").alias("_o"),
        )
        for m, larger in RFM_DIRECTIONS
    ]))
    long = rfm.select(PERSON, stacked.alias("x")).select(PERSON, "x.measure", "x._raw", "x._o")
    j = long.join(level_scores(long), ["measure", "_o"], "inner")

    def pick(m: str, c: str) -> F.Column:
        return F.max(F.when(F.col("measure") == m, F.col(c)))

    wide = j.groupBy(PERSON).agg(
        pick("recency_days", "_raw").cast("int").alias("recency_days"),
        pick("frequency", "_raw").cast("long").alias("frequency"),
        pick("monetary", "_raw").alias("monetary"),
        *[pick(m, "score").alias(f"{m[0]}_score") for m, _ in RFM_DIRECTIONS],
    )
    return wide.select(
        PERSON, "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        _segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


def rfm_segment_summary(t: Tables, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Per segment: customers, share, mean measures, and churn of its members in the delivered-order cohort."""
    seg = rfm_segments(t, cutoff)
    labels = churn_labels_delivered(t, cutoff).select(PERSON, "churn")
    j = seg.join(labels, PERSON, "left")
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
        F.count("churn").alias("cohort_customers"),
        F.avg("churn").alias("churn_rate"),
    )
    total = g.agg(F.sum("customers")).scalar()
    names = t.spark.createDataFrame(list(enumerate(SEGMENTS)), "segment_order int, segment string")
    out = names.join(g, "segment", "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    return out.select(
        "segment_order", "segment", customers.alias("customers"),
        F.when(total > 0, customers / total).alias("share"),
        "mean_recency_days", "mean_frequency", "mean_monetary",
        F.coalesce(F.col("cohort_customers"), F.lit(0)).cast("long").alias("cohort_customers"),
        F.col("churn_rate").cast("double").alias("churn_rate"),
    )
