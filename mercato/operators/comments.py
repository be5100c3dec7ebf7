"""Words that unhappy buyers use more than the others."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.tables import Tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOW_SCORE = 2
#: A letter and the letters and marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, for which Spark has no function of its own."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def complaint_words(t: Tables, low: int = LOW_SCORE) -> DataFrame:
    """Per word: comments of low and of other scores that hold it, and the odds ratio between them (half a comment added to each count).

    Repeated review rows count once, and so does a word repeated in a comment. Case and the way accents are composed don't matter.
    """
    rows = t.reviews.where(F.col("review_comment_message").isNotNull()).dropDuplicates(["review_id", "order_id"])
    comments = rows.select((F.col("review_score") <= low).alias("low"), composed(F.lower("review_comment_message")).alias("comment"))
    words = comments.select("low", F.explode(F.array_distinct(F.regexp_extract_all("comment", F.lit(WORD), 0))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("low").alias("low_comments"), F.count_if(~F.col("low")).alias("other_comments"))
    totals = rows.agg(F.struct(F.count_if(F.col("review_score") <= low).alias("low"), F.count(F.lit(1)).alias("all"))).scalar()

    def odds(holding: str, total: F.Column) -> F.Column:
        return (F.col(holding) + 0.5) / (total - F.col(holding) + 0.5)

    return counts.withColumn("_n", totals).select(
        "word", "low_comments", "other_comments",
        (odds("low_comments", F.col("_n.low")) / odds("other_comments", F.col("_n.all") - F.col("_n.low"))).alias("odds_ratio"),
    )
