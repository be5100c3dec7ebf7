"""Remove every long byte string that occurs more than once in a corpus, with suffix arrays over shards.

A string of ``length`` bytes is represented by the smallest hash among its short grams, so that equal strings meet in the same
shard wherever they stand. Neighbouring strings with the same smallest gram form one segment. Segments whose gram has one place in the corpus
hold nothing repeated and are dropped; of equal segments two copies are enough. The rest is sorted in suffix arrays, and neighbours with a
common prefix of ``length`` bytes are repeated strings.

A phrase shorter than ``length`` that many documents share gives one gram a different segment in each of them. The segments of such a
crowded gram are not sorted together but compared string by string: equal strings have equal digests, which spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from mercato.llm.suffixes import repeated_starts
from mercato.llm.work import partitions, written

#: Gram length as a power of two, and the most strings in one segment.
GRAM_DOUBLINGS, MOST_STRINGS = 5, 1024
#: Strings of crowded grams that a task compares at a time.
STRINGS_PER_BATCH = 200_000
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256).astype(np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of each 32-byte gram, from the hashes of its halves."""
    grams, factor = _BYTE_VALUES[np.frombuffer(text, np.uint8)], _FACTOR
    for k in range(GRAM_DOUBLINGS):
        grams = grams[: -(1 << k)] * np.uint64(factor) + grams[1 << k :]
        factor = factor * factor % (1 << 64)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return grams ^ (grams >> np.uint64(32))


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest value of each ``width`` neighbours."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[:n], values[width - reach :][:n])


def smallest_places(text: bytes, length: int) -> np.ndarray:
    """Hashes of all grams that are the smallest in some string of ``length`` bytes, once per place."""
    if len(text) < length:
        return np.empty(0, np.int64)
    grams, width = gram_hashes(text), length - (1 << GRAM_DOUBLINGS) + 1
    least = np.pad(sliding(np.minimum, grams, width), width - 1)
    return grams[sliding(np.maximum, least, width) == grams].view(np.int64)


def cut_segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and gram of each segment."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 3
    grams = sliding(np.minimum, gram_hashes(text), length - (1 << GRAM_DOUBLINGS) + 1)
    starts = np.append(0, np.flatnonzero(grams[1:] != grams[:-1]) + 1)
    sizes = np.diff(np.append(starts, len(grams)))
    if sizes.max() > MOST_STRINGS:
        parts = -(-sizes // MOST_STRINGS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * MOST_STRINGS
        sizes = np.diff(np.append(starts, len(grams)))
    return starts, sizes, grams[starts].view(np.int64)


def owner() -> list[Column]:
    """Two hashes that stand for a document; rows that are equal in doc_id and text share them and fare alike."""
    return [F.xxhash64("doc_id", "text").alias("owner"), F.hash("text", "doc_id").alias("check")]


def _long_texts(docs: DataFrame, length: int) -> DataFrame:
    return docs.where(F.octet_length("text") >= length).select(*owner(), F.col("text").cast("binary").alias("text"))


def shared_grams(docs: DataFrame, length: int, most_places: int) -> DataFrame:
    """Grams that are the smallest of some string at two or more places, in one document or several.

    Those with more than ``most_places`` are marked as ``crowded``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [smallest_places(t.as_py(), length) for t in batch.column("text")]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["gram"])

    places = _long_texts(docs, length).select("text").mapInArrow(scan, "gram long")
    return places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram", (F.col("n") > most_places).alias("crowded"))


def _segments(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["owner", "check", "start", "strings", "gram", "content"]
        for batch in batches:
            rows, found = [], [[], [], [], []]
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                starts, sizes, grams = cut_segments(text, length)
                rows.append(np.full(len(starts), row))
                ends = (starts + sizes + length - 1).tolist()
                content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends)]
                for held, part in zip(found, (starts, sizes, grams, np.array(content, np.uint64).view(np.int64))):
                    held.append(part)
            if rows:
                at = pa.array(np.concatenate(rows), pa.int64())
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
                values = [pa.array(np.concatenate(x)).cast(k) for x, k in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("owner").take(at), batch.column("check").take(at), *values], names)

    return _long_texts(docs, length).mapInArrow(cut, "owner long, check int, start int, strings int, gram long, content long")


def _search(rows: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Runs of repeated strings in each distinct segment, from suffix arrays over about ``shard_bytes``.

    All segments of a gram are sorted together, but for crowded grams. Of theirs, a task compares those it has. A string found once there
    gives a row with its ``digest``, and one found more often a single row without a place, however common it is.
    """
    names = ["gram", "content", "first", "last", "copies", "digest"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())

    def table(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def add_runs(columns: list[list], gram: int, content: int, starts: np.ndarray) -> None:
        if len(starts):
            cuts = np.flatnonzero(np.diff(starts) > 1)
            for a, b in zip(starts[np.append(0, cuts + 1)].tolist(), starts[np.append(cuts, -1)].tolist()):
                for column, value in zip(columns, (gram, content, a, b, None, None)):
                    column.append(value)

    def compared(segments: list[tuple[int, int, int, list[bytes]]]) -> pa.RecordBatch:
        times, columns = Counter(), [[], [], [], [], [], []]
        for _, _, copies, digests in segments:
            for _ in range(copies):
                times.update(digests)
        for gram, content, _, digests in segments:
            again = np.fromiter((times[d] > 1 for d in digests), bool, len(digests))
            add_runs(columns, gram, content, np.flatnonzero(again))
            once = np.flatnonzero(~again).tolist()
            n = len(once)
            for column, values in zip(columns, ([gram] * n, [content] * n, once, once, [1] * n, [digests[i] for i in once])):
                column.extend(values)
        common = [d for d, n in times.items() if n > 1]
        for column, values in zip(columns, (*[[None] * len(common)] * 4, [2] * len(common), common)):
            column.extend(values)
        return table(columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, contents, texts, size = [], [], [], 0
        segments, strings = [], 0

        def found() -> pa.RecordBatch:
            columns = [[], [], [], [], [], []]
            for gram, content, starts in zip(grams, contents, repeated_starts(texts, length)):
                add_runs(columns, gram, content, starts)
            return table(columns)

        for batch in batches:
            for gram, content, copies, crowded, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if crowded:
                    digests = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(len(text) - length + 1)]
                    segments.append((gram, content, copies, digests))
                    strings += len(digests)
                    if strings >= STRINGS_PER_BATCH:
                        yield compared(segments)
                        segments, strings = [], 0
                    continue
                if size >= shard_bytes and gram != grams[-1]:
                    yield found()
                    grams, contents, texts, size = [], [], [], 0
                for _ in range(copies):
                    grams.append(gram)
                    contents.append(content)
                    texts.append(text)
                    size += len(text)
        if texts:
            yield found()
        if segments:
            yield compared(segments)

    spread = F.when(F.col("crowded"), F.col("content"))
    grouped = rows.repartition(partitions(rows.sparkSession), "gram", spread).sortWithinPartitions("gram", "content")
    return grouped.mapInArrow(search, "gram long, content long, first int, last int, copies int, digest binary")


def _repeated_strings(strings: DataFrame) -> DataFrame:
    """Runs of neighbouring strings whose digest occurs more than once; rows without a place only count."""
    repeated = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    nth = F.dense_rank().over(Window.partitionBy("gram", "content").orderBy("first"))
    runs = strings.where("gram is not null").join(repeated, "digest").select("gram", "content", "first", "last", (F.col("first") - nth).alias("run"))
    return runs.groupBy("gram", "content", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def repeated_spans(docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 20) -> DataFrame:
    """owner, check and the byte ``spans`` (first, end) of each document that lie in repeated strings.

    Spans of one document may overlap and come in any order. Documents without any are absent.
    """
    shared = written(shared_grams(docs, length, shard_bytes // (2 * length)), "shared-grams")
    places = written(_segments(docs, length).join(shared, "gram"), "shared-segments")
    distinct = places.groupBy("gram", "content").agg(
        F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("copies"),
        F.first("crowded").alias("crowded"),
        F.min(F.struct("owner", "check", "start", "strings")).alias("place"),
    )
    by_owner = distinct.groupBy("place.owner", "place.check").agg(
        F.collect_list(F.struct("gram", "content", "copies", "crowded", "place.start", "place.strings")).alias("wanted")
    )
    cut = F.substring("text", F.col("w.start") + 1, F.col("w.strings") + length - 1)
    rows = (
        _long_texts(docs, length).join(by_owner, ["owner", "check"])
        .select("text", F.explode("wanted").alias("w"))
        .select("w.gram", "w.content", "w.copies", "w.crowded", cut.alias("text"))
    )
    found = written(_search(rows, length, shard_bytes), "repeated-runs")
    runs = found.where("digest is null").select("gram", "content", "first", "last").distinct()
    runs = runs.union(_repeated_strings(found.where("digest is not null")))
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length).alias("end"))
    return places.join(runs, ["gram", "content"]).groupBy("owner", "check").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """All columns of ``docs`` with the remaining bytes as ``kept`` and n_bytes, n_removed and n_spans.

    Each byte in a string of ``length`` bytes that also starts elsewhere, in the same or another document, is
    removed from all places; strings are judged on the input. A null text counts as empty. Rows that repeat a doc_id
    and text are documents of their own, so a long text there is removed from both.
    """
    spans = repeated_spans(docs, length).select(F.col("owner").alias("_owner"), F.col("check").alias("_check"), F.col("spans").alias("_spans"))
    rows = docs.withColumns(dict(zip(("_a", "_b"), owner())))
    rows = rows.join(spans, (F.col("_a") == F.col("_owner")) & (F.col("_b") == F.col("_check")), "left")
    rows = rows.select(*docs.columns, "_spans")
    kept = docs.schema.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], []]
            for text, spans in zip(batch.column("text"), batch.column("_spans").to_pylist()):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                parts, at, runs = [], 0, 0
                last = -1
                for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
                    runs += first > last
                    parts.append(raw[at:first])
                    at = last = max(at, end)
                rest = b"".join(parts) + raw[at:]
                for column, value in zip(found, (rest, len(raw), len(raw) - len(rest), runs)):
                    column.append(value)
            columns = [pa.array(found[0], pa.binary()), *(pa.array(c, pa.int64()) for c in found[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), *columns],
                [*(f.name for f in kept), "kept", "n_bytes", "n_removed", "n_spans"],
            )

    added = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return rows.mapInArrow(cut, StructType([*kept, *added]))
