"""The corpus operators applied to the tables of a folder with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    decontaminate,
    exact_dedup,
    filter_audit,
    language,
    packing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
    warc,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, one row per document."""
    docs = _table(spark, folder, "documents")
    manifest = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(manifest, docs.schema["doc_id"].dataType.simpleString())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back, one row per record."""
    pages = _table(spark, folder, "pages")
    return warc.read_warc(warc.write_warc(pages), pages.schema["page_id"].dataType.simpleString())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; the group is named by its smallest doc_id."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, distances to the language references and verdict of every document."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", "character_distance", "word_distance",
    )


def held_out() -> Column:
    """A quarter of the documents, chosen by doc_id, from which no language model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents")
    found = language.predict(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it matches."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated strings of 200 bytes leaves of every document."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts that keep equal texts together."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of every group of identical texts: the one with the largest doc_id."""
    found = exact_dedup.mark_copies(_table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along up to 32 whitened components, on a grid of 1/64 so that its distance to the mean is exact."""
    grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = whitening.usable(_table(spark, folder, "embeddings")).select("vec_id", grid.alias("x"))
    model = whitening.fit(vectors, components=32, column="x")
    if model is None or not len(model.variances):
        return spark.createDataFrame([], WHITENED_SCHEMA)
    sums = vectors.agg(*[F.sum(F.col("x")[i]) for i in range(len(model.mean))]).first()
    offsets = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: model.rows * x - s)
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda total, d: total + d * d)
    found = whitening.whiten(vectors.withColumn("deviation", deviation), model, column="x")
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return found.select("row.*", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of five text filters at every step of all their orders, per source."""
    counts = filter_audit.count_failures(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))
    return filter_audit.audit_orders(counts)
