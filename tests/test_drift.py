"""Score drift statistics against a brute-force computation; cutoff stepping; AUC agreement with the ROC query."""

import math
import random
from datetime import datetime

from mercato.operators import drift
from mercato.operators.drift import PSI_FLOOR, churn_score_drift, monthly_cutoffs, score_drift
from mercato.operators.evaluation import roc_curve_auc
from mercato.operators.labels import TEST_CUTOFF, TRAIN_CUTOFF, churn_labels_delivered
from mercato.operators.models import logistic_churn
from mercato.sources.tables import load_tables

CUTOFFS = ["2018-01-01 00:00:00", "2018-02-01 00:00:00", "2018-03-01 00:00:00"]


def _rows(seed=11):
    rng = random.Random(seed)
    rows = []
    for k, c in enumerate(CUTOFFS[:2]):
        for _ in range(150):
            # Scores on a coarse grid so that many ties occur, shifted upwards in the later month.
            s = min(1.0, round(rng.random() * 0.8 + 0.1 * k, 1))
            rows.append((c, k, s, int(rng.random() < s)))
    # Odd rows: unscored customers, scores exactly on bin edges, and a cutoff with one class only.
    rows += [(CUTOFFS[0], 0, None, 1), (CUTOFFS[1], 1, float("nan"), 0), (CUTOFFS[0], 0, 0.0, 0), (CUTOFFS[1], 1, 1.0, 1)]
    rows += [(CUTOFFS[2], 2, 0.3, 1), (CUTOFFS[2], 2, 0.95, 1)]
    return rows


def _brute(rows, reference, bins=10, threshold=0.5):
    out = {}
    ref_shares = None
    by_cut = {}
    for c, k, s, y in rows:
        by_cut.setdefault((c, k), []).append((s, y))

    def shares(vals):
        counts = [0] * bins
        for s in vals:
            counts[min(bins - 1, int(math.floor(max(s, 0.0) * bins)))] += 1
        return [max(n / len(vals), PSI_FLOOR) for n in counts]

    ok = {key: [(s, y) for s, y in v if s is not None and not math.isnan(s)] for key, v in by_cut.items()}
    for (c, k), v in ok.items():
        if c == reference:
            ref_shares = shares([s for s, _ in v])
    for (c, k), rows_c in by_cut.items():
        v = ok[(c, k)]
        pos = [s for s, y in v if y == 1]
        neg = [s for s, y in v if y != 1]
        auc = None
        if pos and neg:
            wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            auc = wins / (len(pos) * len(neg))
        p = shares([s for s, _ in v])
        out[c] = {
            "months_after": k,
            "customers": len(rows_c),
            "unscored": len(rows_c) - len(v),
            "churn_rate": sum(y for _, y in rows_c) / len(rows_c),
            "mean_score": sum(s for s, _ in v) / len(v),
            "flagged_share": sum(1 for s, _ in v if s >= threshold) / len(v),
            "auc": auc,
            "psi": sum((a - b) * math.log(a / b) for a, b in zip(p, ref_shares)),
        }
    return out


def test_score_drift_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "cutoff string, months_after int, score double, churn int").selectExpr(
        "cast(cutoff as timestamp_ntz) as cutoff", "months_after", "score", "churn"
    )
    got = {r["cutoff"].strftime("%Y-%m-%d %H:%M:%S"): r.asDict() for r in score_drift(df, CUTOFFS[0]).collect()}
    want = _brute(rows, CUTOFFS[0])
    assert set(got) == set(want)
    for c, w in want.items():
        g = got[c]
        for k, v in w.items():
            if v is None:
                assert g[k] is None, (c, k)
            elif isinstance(v, float):
                assert math.isclose(g[k], v, rel_tol=1e-9, abs_tol=1e-12), (c, k, g[k], v)
            else:
                assert g[k] == v, (c, k)
    assert got[CUTOFFS[2]]["auc"] is None
    assert got[CUTOFFS[0]]["psi"] == 0.0


def test_monthly_cutoffs_step_by_calendar_month_while_labels_fit():
    last = datetime(2019, 4, 15)
    got = monthly_cutoffs("2018-11-01 00:00:00", last, horizon_days=90)
    assert got == ["2018-11-01 00:00:00", "2018-12-01 00:00:00", "2019-01-01 00:00:00"]
    assert monthly_cutoffs("2018-11-01 00:00:00", None) == ["2018-11-01 00:00:00"]
    assert monthly_cutoffs("2018-11-01 00:00:00", datetime(2018, 12, 1)) == ["2018-11-01 00:00:00"]


def test_auc_at_test_cutoff_matches_roc_query(spark, sf001):
    t = load_tables(spark, sf001)
    by_cutoff = {r["cutoff"].strftime("%Y-%m-%d %H:%M:%S"): r for r in churn_score_drift(t).collect()}
    assert by_cutoff[TRAIN_CUTOFF]["psi"] == 0.0
    labels = churn_labels_delivered(t, TEST_CUTOFF).select("customer_unique_id", "churn")
    labelled = logistic_churn(t).join(labels, "customer_unique_id")
    roc_auc = roc_curve_auc(labelled.selectExpr("score", "churn as label")).first()["auc"]
    assert math.isclose(by_cutoff[TEST_CUTOFF]["auc"], roc_auc, rel_tol=1e-9)
    assert by_cutoff[TEST_CUTOFF]["customers"] == labelled.count()


def test_statistics_read_written_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(drift, "score_drift", lambda scored, *_: scored)
    scored = churn_score_drift(load_tables(spark, sf001))
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
