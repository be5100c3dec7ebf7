import random
import re
from itertools import permutations

import pytest

from mercato.llm import filter_audit


def _masks(rows):
    """The filters that each document fails, straight from their definitions."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        yield doc_id, source or "", {f for f, fails in failed.items() if fails}


def _rows(seed):
    """Made-up documents: long and short, plain and shouting, with copies whose smallest id comes late."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["the", "Ünd", "A#", "B", "sea side"]) + (str(i) if rng.random() < n % 3 else "") for i in range(rng.choice([5, 230]))) for n in range(25)]
    rows = [(i, rng.choice([*texts, texts[0], texts[0], None, ""]), rng.choice(["x", "y", None])) for i in range(160)]
    return sorted(rows, key=lambda r: -r[0])


def _audit(rows, labels):
    out = {}
    masks = list(_masks(rows))
    for part in {p for _, p, _ in masks}:
        shapley = dict.fromkeys("ABCDE", 0)
        steps = {}
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in masks if p == part]
            gone = []
            for step, name in enumerate(order, start=1):
                removed = [(i, f) for i, f in left if name in f]
                redundant = sum(name in f for _, f in gone)
                left, gone = [x for x in left if name not in x[1]], gone + removed
                shapley[name] += len(removed)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in removed) for k in (0, 1)]
                unique = sum(f == {name} for _, p, f in masks if p == part)
                steps["".join(order), step] = name, (len(left), len(removed), redundant, unique, *lost)
        out |= {(part, *key): (*counts, shapley[name]) for key, (name, counts) in steps.items()}
    return out


@pytest.mark.parametrize("files", [1, 5])
def test_audit_against_brute_force_in_any_number_of_batches(spark, tmp_path, files):
    rows, path = _rows(3), str(tmp_path / "docs.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' as part", "1 as mask")
    docs.coalesce(1).write.option("maxRecordsPerFile", -(-len(rows) // files)).parquet(path)
    labels = {i: (i % 2, i % 3 == 0 and 1) for i in range(0, 160, 2)}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark, path, table, batches=5)
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_orders(counts).collect()}
    assert found == _audit(rows, labels)


def test_new_files_are_added_to_an_earlier_audit(spark, tmp_path):
    rows, path, folder = _rows(4), str(tmp_path / "docs.parquet"), str(tmp_path / "audit")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string"
    for part in (rows[:90], rows[90:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(path)
        counts = filter_audit.count_failures(spark, path, labels, folder=folder, buckets=7)
    found = {(r["part"], r["mask"]): r["documents"] for r in counts.where("documents != 0").collect()}
    want = {}
    for _, part, failed in _masks(rows):
        key = part, sum(1 << "ABCDE".index(f) for f in failed)
        want[key] = want.get(key, 0) + 1
    assert found == want


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(spark, path, labels)).count() == 0
