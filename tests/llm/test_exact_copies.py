import hashlib
import random
from collections import defaultdict

from mercato.llm import exact_dedup


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(
        (str(i), str(keep[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows
    )


def _found(marked):
    return sorted((str(r["document"]["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in marked)


def test_copies_against_brute_force(spark):
    """Made-up texts: many single ones, a text with a third of all rows, nulls, and texts that differ in a blank."""
    rng = random.Random(11)
    rows = [(i, "hot" if i % 3 == 0 else f"text {rng.randrange(900)}" + " " * (i % 2)) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (2002, "é"), (2003, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for filter_bytes in (64 << 20, 1):  # The second filter has a single bitmap, so nearly all rows are compared.
        marked = exact_dedup.mark_copies(docs, filter_bytes=filter_bytes).collect()
        assert _found(marked) == _expected(rows)
        kept = [r["document"] for r in marked if r["kept"]]
        assert len({d["text"] or "" for d in kept}) == len(kept) == len({t or "" for _, t in rows})


def test_odd_documents(spark, odd_docs):
    marked = exact_dedup.mark_copies(odd_docs).collect()
    assert marked[0]["document"].__fields__ == odd_docs.columns
    assert _found(marked) == _expected([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    # One of the two rows with the same id and text stays.
    assert sorted(r["kept"] for r in marked if r["document"]["doc_id"] == 7) == [False, True]
    assert exact_dedup.mark_copies(odd_docs.limit(0)).count() == 0


def test_filter_keeps_only_cells_hit_twice(spark):
    hashes = spark.range(4000).selectExpr("xxhash64(id) as _hash")
    bits = exact_dedup.repeated_cells(hashes, bitmaps=64).selectExpr("sum(bitmap_count(_bits)) n").first()["n"]
    assert bits < 100
    assert exact_dedup.repeated_cells(hashes.union(hashes), 64).selectExpr("sum(bitmap_count(_bits)) n").first()["n"] > 11_900


def test_main_path_has_no_python(spark, odd_docs):
    plan = exact_dedup.mark_copies(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
