"""Write a tokenized corpus as compact binary files and read it back.

A file holds whole documents in ascending doc_id order. Its ids are ranked by frequency, so
that the 256 most frequent take one byte. A value takes 1 to 4 bytes; control bytes, kept apart from
the data bytes, hold four 2-bit lengths each, and a 256-row table turns them into lengths when
decoding. Each file has its own rank table and can be read alone.

Layout: eight 64-bit sizes (distinct ids, tokens, bytes of the document table, control bytes, data
bytes, three reserved), then the distinct ids by falling frequency (32-bit), the document
table (an Arrow stream of doc_id and n_tokens), the control bytes and the data bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tokens import batched, shared_encoder
from mercato.llm.work import SharedFile, open_shared, partitions, written
from mercato.session import output_dir

MANIFEST_SCHEMA = "folder string, file string, documents long, tokens long"
#: Lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Distinct ids by falling frequency (ties by id), control bytes and data bytes."""
    place, distinct = pd.factorize(ids)
    order = np.lexsort((distinct, -np.bincount(place, minlength=len(distinct))))
    rank_of = np.empty(len(distinct), "<u4")
    rank_of[order] = np.arange(len(distinct))
    ranks = rank_of[place]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    used = np.arange(4) <= extra[:, None]
    data = ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()
    padded = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    padded.reshape(-1)[: len(ids)] = extra
    control = (padded << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes()
    return distinct[order].astype("<u4"), control, data


def decode_ids(distinct: np.ndarray, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = np.zeros(n, np.uint32)
    for k in range(int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, raw[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return distinct[ranks]


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int = 0, tokens_per_file: int = 4_000_000
) -> DataFrame:
    """Tokenize whole texts, write them in ascending doc_id order and return the manifest.

    A null text counts as empty; each document ends with ``end_id``. Null doc_ids come first, and
    rows with equal doc_ids follow each other in any order. A file closes once it holds
    ``tokens_per_file`` tokens, and documents are never split. Files that are not in the manifest belong to
    failed attempts. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = output_dir(spark, "token-files")
    doc_type = docs.schema["doc_id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer, cached_chars=10_000_000), TaskContext.get().partitionId()
        owners: list[pa.Array] = []
        held: list[np.ndarray] = []
        files: list[tuple[str, str, int, int]] = []
        tokens = 0

        def close() -> None:
            nonlocal tokens
            name = f"part-{part:06d}-{len(files):05d}.tokens"
            distinct, control, data = encode_ids(np.concatenate(held))
            table = pa.table({"doc_id": pa.chunked_array(owners), "n_tokens": [len(x) for x in held]})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            index = sink.getvalue().to_pybytes()
            sizes = [len(distinct), tokens, len(index), len(control), len(data), 0, 0, 0]
            out = SharedFile(folder, name)
            for block in (np.array(sizes, "<u8").tobytes(), distinct.tobytes(), index, control, data):
                out.write(block)
            out.commit()
            files.append((folder, name, len(held), tokens))
            owners.clear()
            held.clear()
            tokens = 0

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in batched(texts):
                for i, ids in enumerate(encoder.encode(texts[low:high]), low):
                    held.append(np.append(ids, np.uint32(end_id)))
                    owners.append(batch.column("doc_id").slice(i, 1))
                    tokens += len(held[-1])
                    if tokens >= tokens_per_file:
                        close()
        if held:
            close()
        columns = list(zip(*files)) or [[]] * 4
        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["folder", "file", "documents", "tokens"]
        )

    ordered = docs.select(F.col("doc_id").cast(doc_type), "text").repartitionByRange(
        partitions(spark), "doc_id"
    )
    return written(
        ordered.sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST_SCHEMA), "token-manifest"
    )


def read_token_files(manifest: DataFrame, doc_type: str = "long", keep_ids: bool = False) -> DataFrame:
    """One row per document: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``keep_ids`` adds the ids as little-endian unsigned 32-bit bytes.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    fields = "start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_shared(row["folder"], row["file"]) as source:
                    kinds, n, index, control, data, *_ = np.frombuffer(source.read(64), "<u8").tolist()
                    distinct = np.frombuffer(source.read(4 * kinds), "<u4")
                    table = pa.ipc.open_stream(source.read(index)).read_all().combine_chunks()
                    ids = decode_ids(distinct, source.read(control), source.read(data), n)
                counts = table["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                each = [ids[e - c : e].astype("<u4").tobytes() for c, e in zip(counts, ends)]
                columns = [
                    table["doc_id"].combine_chunks(),
                    pa.array(row["base"] + ends - counts, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([zlib.crc32(x) for x in each], pa.int64()),
                    *([pa.array(each, pa.binary())] if keep_ids else []),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    spread = placed.repartition(partitions(manifest.sparkSession))
    return spread.mapInArrow(read, f"doc_id {doc_type}, {fields}")
