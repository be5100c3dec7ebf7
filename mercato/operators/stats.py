"""Hypothesis tests and correlations on delivery, reviews and retention.

Spark computes every count, moment and rank; only the final tail
probabilities (and, for the partial-correlation matrix, a small
pseudo-inverse of an aggregated Gram matrix) are scalar work.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, money, pearson, ratio
from mercato.functions.ordering import prefix_sums
from mercato.functions.stats import normal_two_sided_p, normal_upper_twice, t_two_sided, t_two_sided_p
from mercato.operators.delivery import reviewed_order_groups
from mercato.operators.facts import latest_review, order_lines, payment_totals
from mercato.operators.orders import DELIVERED_AT, ESTIMATE, PURCHASE, delivered_orders, exact_delivery_columns, purchases
from mercato.operators.retention import cohort_retention, repeat_by_first_delivery
from mercato.sources.tables import Tables

ALPHA = 0.05
LATE_GROUPS = ("late_light", "late_heavy")


def _ztest_columns(c1: Column, n1: Column, c2: Column, n2: Column) -> dict[str, Column]:
    """Pooled two-proportion z statistic and two-sided p-value (z 0, p 1 if undefined)."""
    p1, p2 = ratio(c1, n1), ratio(c2, n2)
    pooled = ratio(c1 + c2, n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n1.cast("double")) + F.try_divide(F.lit(1.0), n2.cast("double"))))
    z = F.coalesce(F.try_divide(p1 - p2, F.when(se != 0, se)), F.lit(0.0))
    return {"p1": p1, "p2": p2, "pooled": pooled, "z": z}


def two_proportion_ztest(t: Tables) -> DataFrame:
    """Pooled two-sided z-test of repeat rate: on-time against late first delivered order."""
    g = repeat_by_first_delivery(t)
    one = g.agg(
        F.coalesce(F.max(F.when(~F.col("first_late"), F.col("customers"))), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.max(F.when(~F.col("first_late"), F.col("repeaters"))), F.lit(0)).cast("long").alias("c1"),
        F.coalesce(F.max(F.when(F.col("first_late"), F.col("customers"))), F.lit(0)).cast("long").alias("n2"),
        F.coalesce(F.max(F.when(F.col("first_late"), F.col("repeaters"))), F.lit(0)).cast("long").alias("c2"),
    )
    z = _ztest_columns(F.col("c1"), F.col("n1"), F.col("c2"), F.col("n2"))
    out = one.select("n1", "c1", "n2", "c2", z["z"].alias("z"), z["p1"].alias("_p1"), z["p2"].alias("_p2"))
    p = F.when(F.col("z") == 0, F.lit(1.0)).otherwise(normal_two_sided_p(F.col("z")))
    return out.select(
        "n1", "c1", "n2", "c2", "z", p.alias("p_value"), (p < ALPHA).alias("significant"),
        (100.0 * F.try_divide(F.col("_p1") - F.col("_p2"), F.when(F.col("_p2") != 0, F.col("_p2")))).alias("relative_diff_pct"),
        (100.0 * (F.col("_p1") - F.col("_p2"))).alias("gap_points"),
    )


def cohort_extremes_test(t: Tables, min_size: int = 30) -> DataFrame:
    """z-test of the best against the worst month-1 retention among cohorts of at least ``min_size``."""
    cand = cohort_retention(t).where((F.col("age") > 0) & (F.col("cohort_size") >= min_size))
    cand = cand.withColumn("_is1", F.col("age") == 1)
    counts = cand.agg(F.count(F.lit(1)).alias("_all"), F.count_if("_is1").alias("_age1"))
    j = cand.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k", "inner")
    use = j.where((F.col("_age1") < 2) | F.col("_is1"))
    payload = F.struct("cohort_month", "active", "cohort_size", "retention_rate")
    picked = use.agg(
        F.min_by(payload, F.struct(-F.col("retention_rate"), F.col("cohort_month"), F.col("age"))).alias("b"),
        F.min_by(payload, F.struct(F.col("retention_rate"), F.col("cohort_month"), F.col("age"))).alias("w"),
    )
    full = counts.withColumn("_k", F.lit(1)).join(picked.withColumn("_k", F.lit(1)), "_k", "left")
    c1, n1 = F.col("b.active"), F.col("b.cohort_size")
    c2, n2 = F.col("w.active"), F.col("w.cohort_size")
    z = _ztest_columns(c1, n1, c2, n2)
    q = z["pooled"]
    denom = F.when((q <= 0) | (q >= 1), F.lit(0.1)).otherwise(F.sqrt(q * (1 - q)))
    delta = F.col("b.retention_rate") - F.col("w.retention_rate")
    enough = F.col("_all") >= 2
    stats = full.select(
        enough.alias("_ok"),
        F.col("b.cohort_month").alias("_best"),
        F.col("w.cohort_month").alias("_worst"),
        delta.alias("_delta"),
        z["z"].alias("_z"),
        (delta / denom).alias("_effect"),
    )
    p = F.when(F.col("_z") == 0, F.lit(1.0)).otherwise(normal_two_sided_p(F.col("_z")))
    ok = F.col("_ok")
    return stats.select(
        F.when(ok, F.col("_best")).otherwise(F.lit("N/A")).alias("best_cohort"),
        F.when(ok, F.col("_worst")).otherwise(F.lit("N/A")).alias("worst_cohort"),
        F.when(ok, F.col("_delta")).otherwise(F.lit(0.0)).alias("delta_retention"),
        F.when(ok, p).otherwise(F.lit(1.0)).alias("p_value"),
        F.when(ok, F.col("_effect")).otherwise(F.lit(0.0)).alias("effect_size"),
        F.when(ok, p < ALPHA).otherwise(F.lit(False)).alias("is_significant"),
    )


def _score_samples(t: Tables) -> DataFrame:
    """(delay_group, score) per reviewed delivered order: the per-order mean review score."""
    return reviewed_order_groups(t).select("delay_group", F.col("mean_score").alias("score"))


def mann_whitney(t: Tables) -> DataFrame:
    """Two-sided Mann–Whitney U of on-time scores against each late group (normal approximation).

    Scores are counted per distinct value first; mid-ranks come from running
    counts over the pooled distinct values, so no sample is ever sorted as rows.
    """
    s = _score_samples(t)
    counts = s.groupBy("delay_group", "score").agg(F.count(F.lit(1)).alias("c"))
    groups = t.spark.createDataFrame([(g,) for g in LATE_GROUPS], "late_group string")
    on_time = counts.where(F.col("delay_group") == "on_time").select("score", F.col("c").alias("n1v"), F.lit(0).cast("long").alias("n2v"))
    on_time = on_time.withColumn("_k", F.lit(1)).join(groups.withColumn("_k", F.lit(1)), "_k").drop("_k")
    late = counts.where(F.col("delay_group") != "on_time").select(
        F.col("delay_group").alias("late_group"), "score", F.lit(0).cast("long").alias("n1v"), F.col("c").alias("n2v")
    )
    pooled = on_time.unionByName(late).groupBy("late_group", "score").agg(
        F.sum("n1v").alias("n1v"), F.sum("n2v").alias("n2v")
    ).withColumn("tv", F.col("n1v") + F.col("n2v"))
    ranked = prefix_sums(pooled, ["late_group"], ["score"], {"_before": F.col("tv")}, bucket=F.floor("score"))
    mid = F.col("_before") + (F.col("tv") + 1) / 2.0
    agg = ranked.groupBy("late_group").agg(
        F.sum("n1v").alias("n1"),
        F.sum("n2v").alias("n2"),
        F.sum(F.col("n1v") * mid).alias("r1"),
        F.sum(F.pow(F.col("tv"), 3) - F.col("tv")).alias("ties"),
    )
    j = groups.join(agg, "late_group", "left").fillna(0, subset=["n1", "n2", "r1", "ties"])
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(F.col("ties").cast("double"), n * (n - 1)))
    sigma = F.sqrt(var)
    valid = (F.col("n1") > 0) & (F.col("n2") > 0) & (var > 0)
    z = F.when(valid, (F.abs(u - n1 * n2 / 2.0) - 0.5) / sigma)
    out = j.select(
        "late_group", F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"),
        u.cast("double").alias("u"), z.alias("z"),
    )
    p = F.when(F.col("z").isNull(), F.lit(1.0)).otherwise(F.least(F.lit(1.0), normal_upper_twice(F.col("z"))))
    return out.withColumn("p_value", p)


def cohens_d(t: Tables) -> DataFrame:
    """Standardised mean score difference of on-time orders against each late group (pooled sd)."""
    s = _score_samples(t)
    m = s.groupBy("delay_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.var_samp("score").alias("var")
    )
    groups = t.spark.createDataFrame([(g,) for g in LATE_GROUPS], "late_group string")
    on = m.where(F.col("delay_group") == "on_time").select(
        F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("v1"), F.lit(1).alias("_k")
    )
    late = m.select(F.col("delay_group").alias("late_group"), F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("var").alias("v2"))
    j = groups.join(late, "late_group", "left").withColumn("_k", F.lit(1)).join(on, "_k", "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0))
    n2 = F.coalesce(F.col("n2"), F.lit(0))
    s_pooled = F.sqrt(F.try_divide((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2"), (n1 + n2 - 2).cast("double")))
    d = F.when((n1 < 2) | (n2 < 2) | s_pooled.isNull() | (s_pooled == 0), F.lit(0.0)).otherwise(
        (F.col("m1") - F.col("m2")) / s_pooled
    )
    return j.select("late_group", n1.cast("long").alias("n1"), n2.cast("long").alias("n2"), d.alias("d"))


def delay_review_corr(t: Tables) -> DataFrame:
    """Pearson r of signed exact delay and latest review score over delivered, reviewed orders."""
    e = exact_delivery_columns(delivered_orders(t)).select("order_id", "delay_days")
    j = e.join(latest_review(t).select("order_id", "review_score"), "order_id", "inner")
    agg = j.agg(
        F.count(F.lit(1)).alias("n"),
        pearson("delay_days", "review_score").alias("r"),
    )
    return agg.select("n", "r")


def _residual_corr(df: DataFrame, x: str, y: str, covs: tuple[str, str]) -> DataFrame:
    """Pearson r of the OLS residuals of x and y on an intercept and two covariates, with n.

    Covariances are one aggregate; the two-covariate least-squares solution
    is closed-form column arithmetic, and the residual correlation is a
    second aggregate. Collinear or constant covariates fall back to the
    covariates that vary.
    """
    s, m = covs
    mom = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.var_pop(s).alias("vss"), F.var_pop(m).alias("vmm"), F.covar_pop(s, m).alias("vsm"),
        F.covar_pop(s, x).alias("vsx"), F.covar_pop(m, x).alias("vmx"),
        F.covar_pop(s, y).alias("vsy"), F.covar_pop(m, y).alias("vmy"),
    )
    det = F.col("vss") * F.col("vmm") - F.col("vsm") * F.col("vsm")
    full = F.abs(det) > 1e-12 * (F.col("vss") * F.col("vmm") + 1e-300)

    def beta(vs: str, vm: str) -> tuple[Column, Column]:
        bs_full = (F.col("vmm") * F.col(vs) - F.col("vsm") * F.col(vm)) / det
        bm_full = (F.col("vss") * F.col(vm) - F.col("vsm") * F.col(vs)) / det
        bs = F.when(full, bs_full).when(F.col("vss") > 0, F.col(vs) / F.col("vss")).otherwise(F.lit(0.0))
        bm = F.when(full, bm_full).when((F.col("vss") <= 0) & (F.col("vmm") > 0), F.col(vm) / F.col("vmm")).otherwise(F.lit(0.0))
        return bs, bm

    bxs, bxm = beta("vsx", "vmx")
    bys, bym = beta("vsy", "vmy")
    coef = mom.select("_n", bxs.alias("bxs"), bxm.alias("bxm"), bys.alias("bys"), bym.alias("bym")).withColumn("_k", F.lit(1))
    j = df.withColumn("_k", F.lit(1)).join(coef, "_k", "inner")
    rx = F.col(x) - F.col("bxs") * F.col(s) - F.col("bxm") * F.col(m)
    ry = F.col(y) - F.col("bys") * F.col(s) - F.col("bym") * F.col(m)
    return j.agg(F.count(F.lit(1)).alias("n"), pearson(rx, ry).alias("r"))


def partial_corr_numeric(t: Tables, min_rows: int = 10) -> DataFrame:
    """Partial r of days late and per-order mean score given state code and purchase month."""
    g = reviewed_order_groups(t).where(F.col("customer_state").isNotNull())
    states = g.select("customer_state").distinct()
    # One row per distinct state: the numbering window sees a bounded set.
    from pyspark.sql import Window

    codes = states.withColumn("_state_code", (F.row_number().over(Window.orderBy("customer_state")) - 1).cast("double"))
    rows = g.join(codes, "customer_state", "inner").select(
        F.col("days_late").cast("double").alias("x"),
        F.col("mean_score").cast("double").alias("y"),
        "_state_code",
        F.month(PURCHASE).cast("double").alias("_month"),
    )
    rc = _residual_corr(rows, "x", "y", ("_state_code", "_month"))
    small = (F.col("n") < min_rows) | F.col("r").isNull() | F.isnan("r")
    r = F.when(small, F.lit(0.0)).otherwise(F.col("r"))
    tstat = r * F.sqrt(F.try_divide((F.col("n") - 2).cast("double"), 1 - r * r))
    p = F.when(small, F.lit(1.0)).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_two_sided_p(tstat, (F.col("n") - 2).cast("double")))
    return rc.select("n", r.alias("r"), p.alias("p_value"))


MATRIX_VARIABLES = ("late_days", "review_score", "payment", "is_repeat")
MATRIX_FACTORS = ("month", "state", "category")


def partial_corr_rows(t: Tables) -> DataFrame:
    """Review-grain rows of calendar delay, score, payment and repeat flag with their control factors.

    Controls are the purchase month, buyer state and the category of the
    order's first line (smallest item number, then product id).
    """
    d = purchases(t).select("order_id", "customer_unique_id", "customer_state", PURCHASE, DELIVERED_AT, ESTIMATE)
    first_line = F.min(F.struct("order_item_id", "product_id", "product_category_name"))
    cats = order_lines(t).groupBy("order_id").agg(first_line["product_category_name"].alias("product_category_name"))
    repeat = d.groupBy("customer_unique_id").agg((F.count(F.lit(1)) >= 2).alias("_rep"))
    rows = (
        d.join(repeat, "customer_unique_id", "inner")
        .join(payment_totals(t, clamp=True), "order_id", "left")
        .join(cats, "order_id", "inner")
        .join(t.reviews.select("order_id", "review_score"), "order_id", "inner")
    )
    return rows.select(
        calendar_days(DELIVERED_AT, ESTIMATE).cast("double").alias("late_days"),
        F.col("review_score").cast("double").alias("review_score"),
        F.coalesce(money("payment_total"), F.lit(0.0)).alias("payment"),
        F.col("_rep").cast("double").alias("is_repeat"),
        F.month(PURCHASE).cast("string").alias("month"),
        F.col("customer_state").alias("state"),
        F.col("product_category_name").alias("category"),
    ).dropna()


def partial_corr_matrix(t: Tables, min_rows: int = 10) -> DataFrame:
    """4×4 partial correlations and p-values of delay, score, payment and repeat, given one-hot controls.

    The Gram matrix of [controls, variables] is assembled from grouped
    aggregates (its size depends only on the number of control levels); the
    residual covariance is its Schur complement, computed with a
    pseudo-inverse on the driver.
    """
    rows = partial_corr_rows(t).cache()
    n = rows.count()
    levels: list[tuple[str, str]] = []
    for f in MATRIX_FACTORS:
        levels += [(f, r[0]) for r in rows.select(f).distinct().orderBy(f).collect()]
    index = {lv: i for i, lv in enumerate(levels)}
    k, v = len(levels), len(MATRIX_VARIABLES)
    dd = np.zeros((k, k))
    dv = np.zeros((k, v))
    for i, fa in enumerate(MATRIX_FACTORS):
        for fb in MATRIX_FACTORS[i:]:
            for r in rows.groupBy(fa, fb).count().collect() if fa != fb else rows.groupBy(fa).count().collect():
                a = index[(fa, r[0])]
                b = index[(fb, r[1])] if fa != fb else a
                dd[a, b] = dd[b, a] = r["count"]
        sums = rows.groupBy(fa).agg(*[F.sum(c).alias(c) for c in MATRIX_VARIABLES]).collect()
        for r in sums:
            dv[index[(fa, r[0])], :] = [r[c] for c in MATRIX_VARIABLES]
    vv_row = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a in MATRIX_VARIABLES for b in MATRIX_VARIABLES]).collect()[0]
    vv = np.array([[vv_row[f"{a}__{b}"] or 0.0 for b in MATRIX_VARIABLES] for a in MATRIX_VARIABLES])
    rows.unpersist()
    resid = vv - dv.T @ np.linalg.pinv(dd) @ dv if k else vv
    out = []
    for i, a in enumerate(MATRIX_VARIABLES):
        for j, b in enumerate(MATRIX_VARIABLES):
            if i == j:
                r, p = 1.0, 0.0
            elif n <= min_rows or resid[i, i] <= 0 or resid[j, j] <= 0:
                r, p = 0.0, 1.0
            else:
                r = float(resid[i, j] / math.sqrt(resid[i, i] * resid[j, j]))
                r = max(-1.0, min(1.0, r))
                p = 0.0 if abs(r) >= 1 else t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
            out.append((a, b, int(n), r, p))
    return t.spark.createDataFrame(out, "var_x string, var_y string, n long, r double, p_value double")
