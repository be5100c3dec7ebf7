"""Pack tokenized documents into training sequences of a fixed capacity.

The plan is made over the histogram of piece lengths, not over documents: it has at most
``capacity`` lengths whatever the corpus size. Best-fit decreasing puts all pieces of a
length at once into the open sequences with the least sufficient room. Each document piece then
takes the planned slot that matches its rank within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tokens import batched, shared_encoder
from mercato.llm.work import partitions, with_rank, written

RUN_SCHEMA = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, used long"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts; rows are runs of equal slots (see RUN_SCHEMA).

    Ranks ``first_rank`` to ``first_rank + pieces - 1`` of a length go, ``per_sequence`` at a
    time, to the sequences from ``first_sequence`` on, behind the ``used`` tokens there.
    """
    runs: list[tuple[int, ...]] = []
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    sequences = 0

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, first = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            for first_here, many, per in ((first, full, each), (first + full, 1, left - full * each)):
                if many and per and first_here < first + n:
                    runs.append((length, rank, many * per, per, first_here, capacity - room))
                    reopen(room - per * length, first_here, many)
                    rank += many * per
                    left -= many * per
                    first, n = first_here + many, n - many
            reopen(room, first, n)
    return runs


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` into pieces.

    A null text counts as empty, so every row has at least the end id. Rows with a null or a
    repeated doc_id are documents of their own. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in batched(texts):
                owner, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, one in enumerate(encoder.encode(texts[low:high]), low):
                    one = np.append(one, np.uint32(end_id)).astype("<u4")
                    for k, s in enumerate(range(0, len(one), capacity)):
                        part = one[s : s + capacity].tobytes()
                        owner.append(i)
                        piece.append(k)
                        start.append(s)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        ids.append(part)
                columns = [
                    batch.column("doc_id").take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                    *([pa.array(ids, pa.binary())] if keep_ids else []),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {fields}")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its token ``offset`` there, gapless from 0.

    ``pieces`` is a written table with doc_id, piece and ``length`` from 1 to ``capacity``. The length
    histogram and the plan are bounded by the capacity, which also bounds the broadcast.
    An empty table gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), RUN_SCHEMA).withColumnRenamed(
        "length", "_length"
    )
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * partitions(spark)))
    ranked = with_rank(pieces, ["length"], spread, [F.col("doc_id"), F.col("piece")], "_rank")
    behind = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length")) & (behind >= 0) & (behind < F.col("pieces")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(behind / F.col("per_sequence")))
        .withColumn("offset", F.col("used") + behind % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, keep_ids: bool = False
) -> DataFrame:
    """Tokenize documents and pack them; see ``token_pieces`` and ``pack``."""
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity, keep_ids), "token-pieces")
    return pack(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its token ids as 32-bit bytes.

    Needs pieces packed with ``keep_ids``. A sequence holds at most ``capacity`` tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
        F.sum("length").alias("tokens"),
    )
