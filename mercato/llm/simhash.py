"""Near-duplicate groups by SimHash fingerprints within a small bit distance.

A fingerprint of 64 bits is cut into so few segments that two fingerprints within the distance differ
by at most one bit in one of them. Each segment is indexed once per bit with that bit deleted; fingerprints that
share such a signature are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.work import partitions, written

SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of one signature are cut into blocks of about this many, and two blocks are compared at a time.
BLOCK = 8192


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    A-Z count as lower case and only ASCII white space ends a word. A text with fewer words is one shingle;
    one without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, SHINGLES_AT_ONCE):
        here = range(start, min(shingles, start + SHINGLES_AT_ONCE))
        hashes = b"".join(xxhash.xxh64_digest(b" ".join(words[i : i + shingle_words]), 42) for i in here)
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and ``fingerprint`` of every row; other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of the fewest segments of which one differs by at most one bit."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _link(key: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link linked values of equal keys (sorted) to the first of their group, never as all pairs."""
    root, rows, shift = np.arange(len(key)), np.arange(len(key)), 1
    while True:
        rows = rows[: np.searchsorted(rows, len(key) - shift)]
        rows = rows[key[rows] == key[rows + shift]]
        if not len(rows):
            break
        differing = (value[rows] ^ value[rows + shift]).view(np.uint64)
        a = rows[np.bitwise_count(differing) <= distance]
        b = a + shift
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
        shift += 1
    linked = np.flatnonzero(root != np.arange(len(key)))
    return value[linked], value[root[linked]]


def _in_blocks(signatures: DataFrame, block: int) -> DataFrame:
    """Give every pair of blocks of a crowded key a key of its own, so that any two of its fingerprints still meet in some task."""
    rows = signatures.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block)
    crowded = written(rows.select("key", F.ceil(F.col("rows") / block).cast("long").alias("blocks")), "crowded-signatures")
    blocks, mine = F.col("blocks"), F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != mine)
    pairs = F.transform(others, lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)))
    keys = F.when(blocks.isNull(), F.array("key")).otherwise(pairs)
    return signatures.join(crowded, "key", "left").select(F.explode(keys).alias("key"), "fingerprint")


def near_links(distinct: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` is a written table of distinct fingerprints. Links stand for connection: those of one
    signature form a tree, not all pairs. A signature that many fingerprints share is compared by many tasks, two blocks each.
    """
    print_ = F.col("fingerprint")
    keys = [
        F.xxhash64(F.lit(bit), print_.bitwiseAND(F.lit(_signed(((1 << width) - 1 << first) & ~(1 << bit)))))
        for first, width in segments(distance)
        for bit in range(first, first + width)
    ]
    signatures = _in_blocks(distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint"), block)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)

        def out(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _link(key, value, distance)], ["a", "b"])

        for batch in batches:
            held = tuple(np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(held))
            if len(held[0]):
                whole = np.searchsorted(held[0], held[0][-1])
                yield out(held[0][:whole], held[1][:whole])
                held = held[0][whole:], held[1][whole:]
        yield out(*held)

    grouped = signatures.repartition(partitions(distinct.sparkSession), "key").sortWithinPartitions("key", "fingerprint")
    return grouped.mapInArrow(link, "a long, b long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, ``fingerprint``, ``group`` (a fingerprint) and ``component_id`` of every document.

    Documents belong together if a chain of fingerprints within ``distance`` bits connects them, and
    ``component_id`` is the smallest doc_id there. Null and empty texts have the fingerprint zero and are linked like
    any other. Rows with a null doc_id are grouped too, but name no component unless all ids there are null.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(firsts.select("fingerprint"), distance))
    labels = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    labels = written(labels, "fingerprint-groups")
    smallest = labels.groupBy("group").agg(F.min("first").alias("component_id"))
    named = written(labels.join(smallest, "group").select("fingerprint", "group", "component_id"), "named-groups")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "group", "component_id")
