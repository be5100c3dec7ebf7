"""Documents to packed training sequences, stage by stage.

Every stage takes the session, the documents so far and the folder of the tables. Its result is written as Parquet
and read again as the next stage's documents, so a lost executor never repeats an earlier stage. All stages but the last return
the columns they were given. Rows with equal or null doc_ids are documents of their own, told apart by their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontaminate, language, packing, queries, simhash, suffix_dedup
from mercato.llm.work import written


def _identity():
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those whose text is null or has no letter."""
    net = language.train(docs.where(~queries.held_out()))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs.select(F.struct("*").alias("doc_id"), "text"), net)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc_id.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; repeated rows count as copies."""
    keys = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    groups = simhash.near_duplicates(keys, shingle_words=4, distance=4)
    first = groups.groupBy("group").agg(F.min("component_id").alias("first"))
    stay = first.select(F.col("first.doc_id").alias("_id"), F.col("first.hash").alias("_hash"))
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    kept = rows.join(stay, (F.col("_text_hash") == F.col("_hash")) & rows["doc_id"].eqNullSafe(F.col("_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove strings of 200 bytes or more that occur more than once; characters cut in half go as well."""
    others = [c for c in docs.columns if c != "text"]
    found = suffix_dedup.remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")), length=200)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    rows = found.select("others.*", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")).alias("text"))
    if "n_chars" in others:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontaminate.contaminated(docs.select(_identity().alias("doc_id"), "text"), items)
    leaked = written(leaks.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked-documents")
    rows = docs.withColumn("_identity", _identity())
    return rows.join(leaked, F.col("_identity") == F.col("_leaked"), "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1, capacity=4096)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated text", without_repeated_text),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
