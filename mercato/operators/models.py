"""Churn models on MLlib: weights, scaling, logistic and boosted classifiers, validation and tuning.

Training tables are one row per person, so they are far smaller than the
order tables; the fits are MLlib's distributed estimators and every scoring
step is a ``transform`` over the whole cohort. Only fitted parameters (a few
numbers per feature or tree) ever reach the driver.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.ordering import range_rank
from mercato.operators.evaluation import confusion_metrics, roc_curve_auc
from mercato.operators.features import PERSON, rfm_lifetime
from mercato.operators.labels import TEST_CUTOFF, TRAIN_CUTOFF, WINDOW_CUTOFF, churn_labels_delivered
from mercato.operators.matrices import (
    WINDOW_FEATURES,
    Matrix,
    kept_features,
    lifetime_feature_matrix,
    window_features_raw,
    window_fills,
)
from mercato.session import output_dir, stored
from mercato.sources.tables import Tables

RFM_FEATURES = ("recency_days", "frequency", "monetary")
POSITIVE_WEIGHT = 1.25
CV_FOLDS = 3
SEED = 42


# ---------------------------------------------------------------- weights


def class_counts(df: DataFrame, label: str = "churn") -> dict[int, int]:
    """Rows per label value (at most two numbers reach the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def class_weights(t: Tables) -> DataFrame:
    """Balanced weights n / (2·count) of the training cohort's labels and the negatives/positives ratio."""
    train = churn_labels_delivered(t, TRAIN_CUTOFF)
    g = train.groupBy(F.col("churn").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    tot = g.agg(
        F.sum("count").alias("_n"),
        F.sum(F.when(F.col("label") == 1, F.col("count"))).alias("_pos"),
        F.sum(F.when(F.col("label") == 0, F.col("count"))).alias("_neg"),
    ).withColumn("_k", F.lit(1))
    j = g.withColumn("_k", F.lit(1)).join(tot, "_k", "inner")
    return j.select(
        F.col("label").cast("int"),
        "count",
        (F.col("_n") / (2.0 * F.col("count"))).alias("balanced_weight"),
        F.try_divide(F.coalesce(F.col("_neg"), F.lit(0)).cast("double"), F.col("_pos").cast("double")).alias("pos_weight_ratio"),
    )


def class_weight(counts: dict[int, int], label: str = "churn") -> Column:
    """The balanced weight n / (2·count) of a row's class."""
    n = sum(counts.values())
    weight = F.lit(1.0)
    for k, c in counts.items():
        weight = F.when(F.col(label) == k, n / (2.0 * c)).otherwise(weight)
    return weight


# ---------------------------------------------------------------- training rows

ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 500_000


def fit_tasks(rows: int, parallelism: int) -> int:
    """How many tasks a pass over the training rows gets: one per core, fewer for few rows, more once a task would hold too many."""
    return max(1, min(-(-rows // ROWS_PER_TASK), max(parallelism, -(-rows // MOST_ROWS_PER_TASK))))


def spread_rows(df: DataFrame) -> DataFrame:
    """The rows in equal parts, persisted.

    A fit passes over its rows hundreds of times, once per solver step or tree level, so every needless part costs hundreds
    of tasks.
    """
    source = df.persist()
    tasks = fit_tasks(source.count(), df.sparkSession.sparkContext.defaultParallelism)
    spread = source.repartition(tasks).persist()
    spread.count()
    source.unpersist()
    return spread


# ---------------------------------------------------------------- scaling and logistic regression


def scaling_stages(features: tuple[str, ...], n_rows: int, out: str = "features") -> list:
    """Assemble, centre and divide by the population deviation (a constant column becomes 0).

    MLlib's scaler divides by the sample deviation; the element-wise factor
    √(n/(n−1)) turns that into the population deviation of the n training rows.
    """
    factor = math.sqrt(n_rows / (n_rows - 1)) if n_rows > 1 else 1.0
    return [
        VectorAssembler(inputCols=list(features), outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="_sample_scaled", withMean=True, withStd=True),
        ElementwiseProduct(scalingVec=Vectors.dense([factor] * len(features)), inputCol="_sample_scaled", outputCol=out),
    ]


def rfm_cohort(t: Tables, cutoff: str) -> DataFrame:
    """Delivered-order churn cohort at ``cutoff`` with lifetime RFM features as doubles."""
    lab = churn_labels_delivered(t, cutoff).select(PERSON, "last_order", "churn")
    rfm = rfm_lifetime(t, cutoff)
    return lab.join(rfm, PERSON, "inner").select(
        PERSON, "last_order", *[F.col(c).cast("double").alias(c) for c in RFM_FEATURES], F.col("churn").cast("int")
    )


def fit_logistic(train: DataFrame, features: tuple[str, ...], c: float = 1.0, max_iter: int = 500, label: str = "churn") -> PipelineModel:
    """Balanced L2 logistic regression on population-scaled features.

    Minimises Σ wᵢ·logloss + ‖β‖² / (2C) with an unpenalised intercept: MLlib
    averages the weighted loss, so its ``regParam`` is 1 / (C·Σw).
    """
    train = spread_rows(train.select(*features, label))
    counts = class_counts(train, label)
    n = sum(counts.values())
    # The balanced weights of all rows add up to n.
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / (c * n),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-10,
    )
    weighted = train.withColumns({"weight": class_weight(counts, label), "label": F.col(label).cast("double")})
    model = Pipeline(stages=[*scaling_stages(features, n), lr]).fit(weighted)
    train.unpersist()
    return model


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` = probability of class 1 from a fitted pipeline."""
    return model.transform(df).withColumn("score", vector_to_array("probability")[1])


def standard_scale(t: Tables) -> DataFrame:
    """RFM features of both cohorts scaled with the training cohort's mean and population deviation."""
    train, test = rfm_cohort(t, TRAIN_CUTOFF), rfm_cohort(t, TEST_CUTOFF)
    n = train.count()
    model = Pipeline(stages=scaling_stages(RFM_FEATURES, n)).fit(train)
    parts = []
    for split, df in (("train", train), ("test", test)):
        arr = model.transform(df).select(PERSON, vector_to_array("features").alias("_v"))
        cells = F.arrays_zip(F.array(*[F.lit(f) for f in RFM_FEATURES]).alias("feature"), F.col("_v").alias("scaled"))
        parts.append(arr.select(F.lit(split).alias("split"), PERSON, F.explode(cells).alias("x")))
    both = parts[0].unionByName(parts[1])
    return both.select("split", PERSON, F.col("x.feature").alias("feature"), F.col("x.scaled").alias("scaled"))


def logistic_fit(t: Tables) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The balanced logistic model on the training cohort, with the train and test cohorts."""
    train, test = rfm_cohort(t, TRAIN_CUTOFF), rfm_cohort(t, TEST_CUTOFF)
    return fit_logistic(train, RFM_FEATURES), train, test


def logistic_churn(t: Tables) -> DataFrame:
    """Churn probability of each test-cohort person from the balanced logistic RFM model."""
    model, _, test = logistic_fit(t)
    scored = churn_probability(model, test)
    return scored.select(PERSON, "score", (F.col("score") >= 0.5).cast("int").alias("prediction"))


def model_store(t: Tables, path: str) -> DataFrame:
    """Fit, save (scaler, model and feature names together), reload, and score the test cohort both ways."""
    model, _, test = logistic_fit(t)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = churn_probability(model, test).select(PERSON, F.col("score").alias("score_before"))
    after = churn_probability(loaded, test).select(PERSON, F.col("score").alias("score_after"))
    return before.join(after, PERSON, "inner")


# ---------------------------------------------------------------- boosted trees


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings (MLlib grows trees by depth)."""

    trees: int = 100
    depth: int = 6
    rate: float = 0.1
    min_rows: int = 1
    subsample: float = 1.0
    seed: int = SEED


def fit_boosted(train: DataFrame, features: tuple[str, ...], params: BoostParams = BoostParams(),
                positive_weight: float = POSITIVE_WEIGHT, label: str = "churn") -> PipelineModel:
    """Boosted trees with a fixed positive-class weight."""
    weight = F.when(F.col(label) == 1, float(positive_weight)).otherwise(1.0)
    weighted = spread_rows(train.select(*features, F.col(label).cast("double").alias("label"), weight.alias("weight")))
    # With a checkpoint folder on the context, the boosting state is checkpointed every ten trees, so a
    # lost executor replays at most ten trees of lineage.
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=params.trees, maxDepth=params.depth,
        stepSize=params.rate, minInstancesPerNode=params.min_rows, subsamplingRate=params.subsample, seed=params.seed,
        checkpointInterval=10,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, gbt]).fit(weighted)
    weighted.unpersist()
    return model


@dataclass
class BoostedFit:
    model: PipelineModel
    features: tuple[str, ...]
    train: Matrix
    test: Matrix


def lifetime_cohorts(t: Tables) -> tuple[Matrix, Matrix]:
    """The written lifetime matrices of the train and test cohorts, both with the fills of the training one."""
    train = lifetime_feature_matrix(t, TRAIN_CUTOFF)
    test = lifetime_feature_matrix(t, TEST_CUTOFF, like=train)
    return tuple(replace(m, frame=stored(m.frame, output_dir(t.spark, "cohort-features"))) for m in (train, test))


def boosted_fit(t: Tables, params: BoostParams = BoostParams()) -> BoostedFit:
    """Boosted churn model on the lifetime matrix: vocabulary, fills and pruning fitted on the training cohort."""
    train, test = lifetime_cohorts(t)
    kept = kept_features(train.frame, train.features)
    return BoostedFit(fit_boosted(train.frame, kept, params), kept, train, test)


def boosted_churn(t: Tables) -> DataFrame:
    """Churn probability of each test-cohort person from the boosted lifetime model."""
    fit = boosted_fit(t)
    scored = churn_probability(fit.model, fit.test.frame)
    return scored.select(PERSON, "score", (F.col("score") >= 0.5).cast("int").alias("prediction"))


def importance_table(spark: SparkSession, model: PipelineModel, features: tuple[str, ...], top: int = 15) -> DataFrame:
    """Importances normalised to sum to 1, ranked (ties by name), first ``top``."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp))
    rows = sorted(((f, (float(v) / total) if total > 0 else 0.0) for f, v in zip(features, imp)), key=lambda r: (-r[1], r[0]))
    data = [(i + 1, f, v) for i, (f, v) in enumerate(rows[:top])]
    return spark.createDataFrame(data, "rank int, feature string, importance double")


def feature_importance(t: Tables) -> DataFrame:
    """Top 15 normalised importances of the boosted churn model."""
    fit = boosted_fit(t)
    return importance_table(t.spark, fit.model, fit.features)


# ---------------------------------------------------------------- time-ordered cross-validation


@dataclass
class Folds:
    """Positions of the time-ordered rows and the expanding folds over them."""

    rows: DataFrame
    n: int
    bounds: list[tuple[int, int, int]] = field(default_factory=list)


def expanding_folds(df: DataFrame, order_ts: str = "last_order", key: str = PERSON, k: int = CV_FOLDS,
                    gap_share: float = 0.025, min_gap: int = 10) -> Folds:
    """0-based positions by (order_ts, key), and (train_end, valid_start, valid_end) per fold.

    With b = ⌊n/(k+1)⌋ and gap g = max(min_gap, ⌊gap_share·n⌋), fold i
    validates [n − (k+1−i)·b, n − (k−i)·b) and trains on positions before
    n − (k+1−i)·b − g.
    """
    ranked = range_rank(df, [order_ts, key], out="_pos").withColumn("_pos", F.col("_pos") - 1).persist()
    n = ranked.count()
    b = n // (k + 1)
    g = max(min_gap, int(math.floor(gap_share * n)))
    bounds = []
    for i in range(1, k + 1):
        vs, ve = n - (k + 1 - i) * b, n - (k - i) * b
        bounds.append((vs - g, vs, ve))
    return Folds(ranked, n, bounds)


def _evaluate(scored: DataFrame) -> tuple[float | None, float, float]:
    s = scored.select(F.col("churn").alias("label"), "score")
    auc = roc_curve_auc(s).select("auc").limit(1).collect()
    cm = confusion_metrics(s, 0.5).select("f1", "recall").collect()[0]
    return (auc[0]["auc"] if auc else None), cm["f1"], cm["recall"]


def _fit_model(name: str, train: DataFrame, features: tuple[str, ...], params: dict | None) -> PipelineModel:
    if name == "logistic":
        return fit_logistic(train, features, c=(params or {}).get("C", 1.0))
    bp = BoostParams(**params) if params else BoostParams()
    return fit_boosted(train, features, bp)


def cross_validate(folds: Folds, features: tuple[str, ...], models: dict[str, dict | None], parallelism: int = 6) -> list[tuple]:
    """(model, fold, train_rows, valid_rows, auc, f1, recall) for every fold with two classes.

    The fits run side by side: each alone is a chain of small jobs that leaves most of the cluster idle.
    """
    plan = []
    for i, (train_end, vs, ve) in enumerate(folds.bounds, start=1):
        train = folds.rows.where(F.col("_pos") < train_end)
        valid = folds.rows.where((F.col("_pos") >= vs) & (F.col("_pos") < ve))
        v_counts = class_counts(valid)
        t_counts = class_counts(train)
        if len(v_counts) < 2 or len(t_counts) < 2:
            continue
        sizes = sum(t_counts.values()), sum(v_counts.values())
        plan += [(name, params, i, train, valid, sizes) for name, params in models.items()]

    def run(item: tuple) -> tuple:
        name, params, i, train, valid, sizes = item
        model = _fit_model(name, train, features, params)
        return (name, i, *sizes, *_evaluate(churn_probability(model, valid)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, plan))


CV_SCHEMA = "model string, fold int, train_rows long, valid_rows long, auc double, f1 double, recall double"


def expanding_cv(t: Tables) -> DataFrame:
    """Expanding-window validation of the logistic and boosted models on the training cohort's RFM rows."""
    rows = rfm_cohort(t, TRAIN_CUTOFF)
    folds = expanding_folds(rows)
    res = cross_validate(folds, RFM_FEATURES, {"logistic": None, "boosted": None})
    folds.rows.unpersist()
    return t.spark.createDataFrame(res, CV_SCHEMA)


def draw_params(model: str, rng: random.Random) -> dict:
    """One random parameter draw (the ranges of the tuning search)."""
    if model == "logistic":
        return {"C": 0.01 + rng.random() * 10.0}
    return {
        "trees": rng.randint(50, 299),
        "rate": 0.01 + rng.random() * 0.15,
        "depth": rng.randint(3, 9),
        "min_rows": rng.randint(10, 49),
        "subsample": 0.6 + rng.random() * 0.4,
        "seed": SEED,
    }


def random_search(t: Tables, draws: int = 20, models: tuple[str, ...] = ("logistic", "boosted"), parallelism: int = 8) -> DataFrame:
    """Seeded random search on the expanding folds; the best draw per model by mean AUC is refitted.

    Draws are fitted concurrently (Spark runs the jobs of several fits at
    once). One row per (model, draw): parameters as JSON, mean AUC, and
    whether it is the refitted best.
    """
    rows = rfm_cohort(t, TRAIN_CUTOFF)
    folds = expanding_folds(rows)
    rng = random.Random(SEED)
    plan = [(m, d, draw_params(m, rng)) for m in models for d in range(1, draws + 1)]

    def run(item):
        m, d, params = item
        res = cross_validate(folds, RFM_FEATURES, {m: params})
        aucs = [r[4] for r in res if r[4] is not None]
        return m, d, params, (sum(aucs) / len(aucs)) if aucs else None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, plan))
    best = {}
    for m, d, p, auc in results:
        if auc is not None and (m not in best or auc > best[m][1]):
            best[m] = (d, auc, p)
    train_all = folds.rows
    for m, (d, auc, p) in best.items():
        _fit_model(m, train_all, RFM_FEATURES, p)
    folds.rows.unpersist()
    data = [(m, d, json.dumps(p, sort_keys=True), auc, m in best and best[m][0] == d) for m, d, p, auc in results]
    return t.spark.createDataFrame(data, "model string, draw int, params string, mean_auc double, is_best boolean")


# ---------------------------------------------------------------- tuning by successive halving


@dataclass(frozen=True)
class Candidate:
    """One model with its settings; ``auc`` is its last one on the validation rows, ``trees`` what it was fitted with."""

    name: str
    model: str
    params: dict
    trees: int = 0
    auc: float | None = None


def drawn_candidates(boosted: int = 9, logistic: int = 3, seed: int = SEED) -> list[Candidate]:
    rng = random.Random(seed)
    plan = [("boosted", boosted), ("logistic", logistic)]
    return [Candidate(f"{m}_{i:02d}", m, draw_params(m, rng)) for m, n in plan for i in range(1, n + 1)]


def fit_candidate(c: Candidate, train: DataFrame, features: tuple[str, ...], trees: int) -> PipelineModel:
    """Fit with so many trees; the logistic model gets five steps of its solver for each of them."""
    if c.model == "logistic":
        return fit_logistic(train, features, c=c.params["C"], max_iter=5 * trees)
    return fit_boosted(train, features, BoostParams(**{**c.params, "trees": trees}))


def successive_halving(
    train: DataFrame, valid: DataFrame, features: tuple[str, ...], candidates: list[Candidate], trees: int = 4, keep: int = 3, parallelism: int = 8
) -> list[Candidate]:
    """Race the candidates and return every result, the last round's best one first.

    All start with a few trees. Each round keeps the best third by validation AUC (ties by name) and gives it ``keep`` times
    the trees, until one is left. The fits of a round run side by side, which fills the cluster although each alone is a
    chain of small jobs. A candidate without an AUC (validation rows of one class) ranks last.
    """

    def run(c: Candidate) -> Candidate:
        scored = churn_probability(fit_candidate(c, train, features, trees), valid)
        return replace(c, trees=trees, auc=_evaluate(scored)[0])

    results: list[Candidate] = []
    while candidates:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            ranked = sorted(pool.map(run, candidates), key=lambda c: (-(c.auc if c.auc is not None else -1.0), c.name))
        results = ranked + results
        candidates = ranked[: -(-len(ranked) // keep)] if len(ranked) > 1 else []
        trees *= keep
    return results


TUNING_SCHEMA = "trees int, candidate string, model string, params string, auc double"


def tuning_table(spark: SparkSession, results: list[Candidate]) -> DataFrame:
    """One row per round and candidate, settings as JSON."""
    rows = [(c.trees, c.name, c.model, json.dumps(c.params, sort_keys=True), c.auc) for c in results]
    return spark.createDataFrame(rows, TUNING_SCHEMA)


# ---------------------------------------------------------------- leaderboard of untuned models

LEADERBOARD_THRESHOLD = 0.93
LEADERBOARD_MODELS = {
    "logistic": None,
    "boosted_leaf": BoostParams(trees=100, depth=5, rate=0.1),
    "boosted_depth": BoostParams(trees=100, depth=6, rate=0.1),
}


def window_cohorts(t: Tables) -> tuple[Matrix, Matrix]:
    """The window cohorts at the training and the later cutoff; missing values of both take the training cohort's fills.

    The raw features are written first, so that the fills don't repeat the joins behind them.
    """
    raw = [stored(window_features_raw(t, cutoff), output_dir(t.spark, "window-features")) for cutoff in (TRAIN_CUTOFF, WINDOW_CUTOFF)]
    fills = window_fills(raw[0])
    return tuple(Matrix(r.fillna(fills), WINDOW_FEATURES, fills) for r in raw)


def model_leaderboard(t: Tables, threshold: float = LEADERBOARD_THRESHOLD) -> DataFrame:
    """AUC, per-class recall and macro F1 at ``threshold`` of three untuned models.

    They learn from the window cohort at the training cutoff and are judged on the one at the later cutoff, whose missing
    values take the training cohort's fills.
    """
    return leaderboard_of(*window_cohorts(t), threshold)


def leaderboard_of(train: Matrix, test: Matrix, threshold: float = LEADERBOARD_THRESHOLD) -> DataFrame:
    """The leaderboard of :func:`model_leaderboard` for given cohorts. The models are fitted side by side."""

    def judge(item: tuple[str, BoostParams | None]) -> tuple:
        name, params = item
        if params is None:
            model = fit_logistic(train.frame, train.features, max_iter=1000)
        else:
            model = fit_boosted(train.frame, train.features, params, positive_weight=1.0)
        # Written, because the curve and the counts would otherwise score the cohort once each.
        scored = churn_probability(model, test.frame).select(F.col("churn").alias("label"), "score")
        scored = stored(scored, output_dir(scored.sparkSession, "leaderboard-scores"))
        auc = roc_curve_auc(scored).select("auc").limit(1).collect()
        pred = F.col("score") >= threshold
        c = scored.agg(
            F.count_if(pred & (F.col("label") == 1)).alias("tp"), F.count_if(pred & (F.col("label") != 1)).alias("fp"),
            F.count_if(~pred & (F.col("label") != 1)).alias("tn"), F.count_if(~pred & (F.col("label") == 1)).alias("fn"),
        ).collect()[0]
        r1 = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else 0.0
        r0 = c["tn"] / (c["tn"] + c["fp"]) if c["tn"] + c["fp"] else 0.0
        p1 = c["tp"] / (c["tp"] + c["fp"]) if c["tp"] + c["fp"] else 0.0
        p0 = c["tn"] / (c["tn"] + c["fn"]) if c["tn"] + c["fn"] else 0.0
        f1 = 2 * p1 * r1 / (p1 + r1) if p1 + r1 else 0.0
        f0 = 2 * p0 * r0 / (p0 + r0) if p0 + r0 else 0.0
        return name, auc[0]["auc"] if auc else None, r0, r1, (f0 + f1) / 2

    with ThreadPoolExecutor(max_workers=len(LEADERBOARD_MODELS)) as pool:
        rows = list(pool.map(judge, LEADERBOARD_MODELS.items()))
    best = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))[0][0]
    data = [(*r, r[0] == best) for r in rows]
    return train.frame.sparkSession.createDataFrame(data, "model string, auc double, recall_0 double, recall_1 double, macro_f1 double, is_best boolean")
