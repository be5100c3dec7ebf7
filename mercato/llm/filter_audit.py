"""Audit how text filters interact: what each one removes in every order in which they may run.

A stream reads the files of a corpus in micro-batches, each file once. Four filters judge a text alone. The fifth drops
texts that a smaller doc_id has too, and only the whole corpus can tell which copy that is. So the stream keeps the smallest id of every text as
state: when a smaller one arrives, the earlier document's entry in the counters of its part is taken back and entered again as a copy.
The counters, one per part, label and combination of failed filters, then answer for all orders of the filters at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mercato.llm.work import partitions, written
from mercato.session import output_dir

#: Few words, repetitive words, many capitals, symbols, and copies of a text; a failed filter is a bit of the mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
TEXTS_PER_STATE = 20_000
LAST_ID = (1 << 63) - 1

COUNTER = ["part", "quality", "toxic", "mask"]
COUNTER_SCHEMA = "part string, quality boolean, toxic boolean, mask int, change long"


def failed_filters(text: str, raw: bytes) -> int:
    """The mask of the filters A to D that a text fails; ``raw`` is its UTF-8. Words are separated by ASCII white space."""
    words = raw.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 2 * len(text)) << 2
        | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        raw = [t.encode() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("part"),
                pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in raw], pa.binary()),
                pa.array(list(map(failed_filters, texts, raw)), pa.int32()),
            ],
            ["doc_id", "part", "digest", "mask"],
        )


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Equal texts of a batch as one row per part and label, so that a text with countless copies stays small."""
    for rows in frames:
        yield rows.groupby(["bucket", "digest", *COUNTER], as_index=False, dropna=False).agg(doc_id=("doc_id", "min"), documents=("doc_id", "size"))


def _changes(rows: pd.DataFrame, mask: int, change) -> pd.DataFrame:
    """The counter entries of some rows, once with and once without the copy filter failed."""
    return rows[COUNTER].assign(mask=rows["mask"] | mask, change=change)


def _keep_smallest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update the smallest id of each text of a bucket and yield what changes in the counters."""
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    for rows in frames:
        arrived = rows[["digest", "doc_id", *COUNTER]].assign(known=False)
        both = arrived if known is None else pd.concat([known.assign(known=True), arrived])
        # On equal ids the known row goes first, so a document that is sent twice changes nothing else.
        both = both.sort_values(["digest", "doc_id", "known", *COUNTER], ascending=[True, True, False, *[True] * len(COUNTER)])
        repeated = both.duplicated("digest")
        smaller, overtaken = both[~repeated & ~both["known"]], both[repeated & both["known"]]
        changes = [
            _changes(rows, COPY, rows["documents"]),
            _changes(smaller, COPY, -1),
            _changes(smaller, 0, 1),
            _changes(overtaken, 0, -1),
            _changes(overtaken, COPY, 1),
        ]
        yield pd.concat(changes).groupby(COUNTER, as_index=False).sum()
        known = both[~repeated].drop(columns="known")
    table = pa.Table.from_pandas(known, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4, folder: str | None = None, buckets: int | None = None) -> DataFrame:
    """``part``, ``quality``, ``toxic``, ``mask`` and ``documents`` over all Parquet files at ``path``, read as a stream.

    ``part`` is the source, empty if null. A document without a label has neither quality nor toxicity; of several labels, the
    true ones count. A null text counts as empty and a null doc_id as larger than any other; rows that share the smallest doc_id of a text
    count as one original and copies. Other columns are ignored. Texts are kept in ``buckets`` of about 20,000. A run that stopped goes on
    where it was when ``folder`` and ``buckets`` are the same, and later runs read new files only.
    """
    docs = spark.read.parquet(path)
    folder = folder or output_dir(spark, "filter-audit")
    buckets = buckets or max(2 * partitions(spark), -(-docs.count() // TEXTS_PER_STATE))
    marks = written(
        labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic")),
        "document-labels",
    )
    head, _, name = path.rstrip("/").rpartition("/")
    # The file stream takes a single file only as a pattern; the braces match this one name.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", -(-len(docs.inputFiles()) // batches) or 1).parquet(f"{head}/{{{name}}}")
    judged = stream.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _judged, "doc_id long, part string, digest binary, mask int"
    )
    labelled = judged.join(marks, F.col("doc_id") == F.col("_labelled"), "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"),
        "digest",
        "part",
        F.coalesce("_good", F.lit(False)).alias("quality"),
        F.coalesce("_toxic", F.lit(False)).alias("toxic"),
        "mask",
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"),
    )
    combined = labelled.mapInPandas(_combined, "bucket long, digest binary, part string, quality boolean, toxic boolean, mask int, doc_id long, documents long")
    changes = combined.groupBy("bucket").applyInPandasWithState(
        _keep_smallest, COUNTER_SCHEMA, "texts binary", "append", GroupStateTimeout.NoTimeout
    )
    query = (
        changes.writeStream.format("parquet").option("path", f"{folder}/changes").option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    counters = spark.read.schema(COUNTER_SCHEMA).parquet(f"{folder}/changes")
    return counters.groupBy(*COUNTER).agg(F.sum("change").alias("documents"))


def _steps(spark: SparkSession) -> DataFrame:
    """Every filter at every step of every order, with the mask of the filters before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, start=1):
            own = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, own, before))
            before |= own
    return spark.createDataFrame(rows, "filter_order string, step int, own int, before int")


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, per part, from the counters of :func:`count_failures`.

    A filter's effect depends only on which filters ran before it, so each part is summed once for these 80 cases.
    """
    cases = [(1 << i, before) for i in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> i & 1]
    case = F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in cases]))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0

    def total(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    effects = counts.select("*", case.alias("case")).select("*", "case.*").groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & F.col("quality")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
    )
    effects = written(effects, "filter-effects")
    steps = _steps(counts.sparkSession)
    uses = steps.groupBy("own", "before").agg(F.count(F.lit(1)).alias("orders"))
    shares = effects.join(uses, ["own", "before"]).groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return effects.join(steps, ["own", "before"]).join(shares, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
