"""Mark exact copies of documents while moving only those that may have one.

A first pass hashes every text into the cells of a Bloom filter and keeps the cells hit twice or more. In the second pass a text
whose cells are not all kept has no copy, and its row goes straight to the result. Only the other rows are shuffled and compared by
their SHA-256. The filter has a fixed largest size: above it, more rows are compared, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import written

#: Cells of one bitmap, as Spark's bitmap functions lay them out (4 KB).
BITMAP_CELLS = 32_768
CELLS_PER_TEXT = 3
#: At most so many texts are large enough to be joined by broadcast.
LARGE_GROUPS = 4_096


def _cells(bitmaps: int) -> list[Column]:
    """The bitmap of a text and its cells there, all from the 64 bits of ``_hash``."""
    again = F.xxhash64("_hash")
    places = [F.shiftrightunsigned(again, 15 * i).bitwiseAND(BITMAP_CELLS - 1) for i in range(CELLS_PER_TEXT)]
    return [F.pmod("_hash", F.lit(bitmaps)).alias("_bitmap"), F.array(*places).alias("_cells")]


def _is_set(cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(cell / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (cell % 8).cast("int")) == 1


def repeated_cells(hashes: DataFrame, bitmaps: int) -> DataFrame:
    """``_bitmap`` and ``_bits``: the cells that at least two of the rows' ``_hash`` values hit."""
    hits = hashes.select(*_cells(bitmaps)).select("_bitmap", F.explode("_cells").alias("_cell"))
    twice = hits.groupBy("_bitmap", "_cell").count().where("count > 1")
    return twice.groupBy("_bitmap").agg(F.bitmap_construct_agg("_cell").alias("_bits"))


def mark_copies(
    docs: DataFrame, carry: list[str] | None = None, cells_per_row: int = 16, filter_bytes: int = 64 << 20
) -> DataFrame:
    """One row per document: ``document``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the row with the largest doc_id is kept; a null doc_id counts as smaller than any other, and of rows that share the largest
    one, a single row is kept. A null text counts as empty. ``document`` is a struct of the columns to ``carry`` (all by default), so no
    name of theirs can clash. A filter of 16 cells a row passes about one in 200 single texts; beyond ``filter_bytes`` it passes more.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("document"), F.col("doc_id").alias("_id"), text.alias("_text"), F.xxhash64(text).alias("_hash")
    )
    bitmaps = max(1, min(docs.count() * cells_per_row // BITMAP_CELLS, filter_bytes * 8 // BITMAP_CELLS))
    repeated = written(repeated_cells(rows.select("_hash"), bitmaps), "repeated-cells")
    checked = rows.select("*", *_cells(bitmaps)).join(F.broadcast(repeated), "_bitmap", "left")
    maybe = F.coalesce(F.forall("_cells", _is_set), F.lit(False))
    digest = F.sha2("_text", 256).alias("text_sha256")
    single = checked.where(~maybe).select(
        "document", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest
    )
    # The stored row number tells rows with equal ids apart; it is read back, never computed again.
    moved = written(
        checked.where(maybe).select("document", "_id", digest, F.monotonically_increasing_id().alias("_row")), "possible-copies"
    )
    return single.unionByName(_compared(moved))


def _compared(rows: DataFrame) -> DataFrame:
    """The verdicts on rows that may have copies. Groups with many rows are joined by broadcast, so that no task gets them whole."""
    groups = written(
        rows.groupBy("text_sha256").agg(F.max(F.struct("_id", "_row")).alias("_best"), F.count(F.lit(1)).alias("group_size")), "copy-groups"
    )
    large = F.col("group_size") > rows.count() // LARGE_GROUPS + 1
    spread = F.broadcast(groups.where(large))
    joined = rows.join(spread, "text_sha256").unionByName(
        rows.join(spread, "text_sha256", "left_anti").join(groups.where(~large), "text_sha256")
    )
    return joined.select(
        "document", F.col("_best._id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best._row")).alias("kept"), "text_sha256"
    )
