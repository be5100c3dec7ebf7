"""Score today's customers with a churn model fitted on past ones.

Everything that training fixed is saved beside the model: the features and their order, the values for missing ones, and
the threshold. Scoring only loads it, so a customer's score doesn't depend on who else is scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import shift_days, ts_lit
from mercato.functions.ordering import range_rank
from mercato.operators.evaluation import best_threshold
from mercato.operators.features import PERSON
from mercato.operators.labels import OBSERVATION_DAYS, TRAIN_CUTOFF
from mercato.operators.matrices import kept_features, lifetime_feature_matrix, lifetime_features
from mercato.operators.models import churn_probability, fit_logistic
from mercato.operators.orders import PURCHASE, bought_orders
from mercato.session import stored
from mercato.sources.tables import Tables

SETTINGS_SCHEMA = "features array<string>, payment_types array<string>, fills map<string, double>, threshold double"


def save_churn_scorer(t: Tables, path: str, cutoff: str = TRAIN_CUTOFF) -> None:
    """Fit the balanced logistic model on the cohort at ``cutoff`` and save it with its settings below ``path``.

    The threshold is the highest training score that maximises Youden's J (0.5 if the cohort has one class).
    """
    matrix = lifetime_feature_matrix(t, cutoff)
    rows = stored(matrix.frame, f"{path}/training_rows")
    features = kept_features(rows, matrix.features)
    model = fit_logistic(rows, features, max_iter=100)
    model.save(f"{path}/model")
    scored = churn_probability(model, rows).select(F.col("churn").alias("label"), "score")
    best = best_threshold(scored, ("youden",)).where("value is not null").collect()
    types = [f[len("pay_"):] for f in matrix.features if f.startswith("pay_")]
    settings = [(list(features), types, matrix.fills, best[0]["threshold"] if best else 0.5)]
    t.spark.createDataFrame(settings, SETTINGS_SCHEMA).coalesce(1).write.json(f"{path}/settings")


def score_customers(t: Tables, path: str, days: int = OBSERVATION_DAYS) -> DataFrame:
    """Everyone with an order in the last ``days`` days of the data, ranked by the saved model's churn score."""
    settings = t.spark.read.schema(SETTINGS_SCHEMA).json(f"{path}/settings").first()
    latest = t.orders.agg(F.max(PURCHASE).cast("string")).first()[0]
    if latest is None:
        return t.spark.createDataFrame([], f"{PERSON} string, last_order timestamp_ntz, score double, at_risk boolean, risk_rank long")
    active = bought_orders(t).where(F.col(PURCHASE) >= shift_days(ts_lit(latest), -days))
    people = active.groupBy(PERSON).agg(F.max(PURCHASE).alias("last_order"))
    rows = people.join(lifetime_features(t, latest, settings["payment_types"]), PERSON, "left").fillna(settings["fills"])
    scored = churn_probability(PipelineModel.load(f"{path}/model"), rows).withColumn("_falling", -F.col("score"))
    ranked = range_rank(scored.select(PERSON, "last_order", "score", "_falling"), ["_falling", PERSON], out="risk_rank")
    return ranked.select(PERSON, "last_order", "score", (F.col("score") >= settings["threshold"]).alias("at_risk"), "risk_rank")
