"""The corpus queries return what their settings promise, on whole tables."""

import hashlib
import zlib

import numpy as np
import pytest

from mercato.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def test_held_out_documents(spark, sf001, docs):
    rows = queries.document_languages(spark, sf001).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs}
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_fingerprints_are_hexadecimal(spark, sf001, docs):
    rows = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, sf001).collect()}
    assert rows.keys() == docs.keys()
    assert all(len(r["fingerprint"]) == 16 and int(r["fingerprint"], 16) >= 0 for r in rows.values())
    assert all(r["component_id"] <= i and rows[r["component_id"]]["component_id"] == r["component_id"] for i, r in rows.items())


def test_untouched_texts_keep_their_digest(spark, sf001, docs):
    for r in queries.repeated_text_removed(spark, sf001).collect():
        raw = (docs[r["doc_id"]] or "").encode()
        assert r["n_bytes"] == len(raw) and (r["n_removed"] > 0) == (r["n_spans"] > 0)
        assert (r["kept_sha256"] == hashlib.sha256(raw).hexdigest()) == (r["n_removed"] == 0)


def test_shards_are_even_and_gapless(spark, sf001, docs):
    rows = queries.document_shards(spark, sf001).collect()
    assert {r["law"] for r in rows} == {"rows"} and len(rows) == len(docs)
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_kept_copies(spark, sf001, docs):
    last = {}
    for i, text in docs.items():
        last[text or ""] = max(i, last.get(text or "", i))
    rows = queries.exact_copies(spark, sf001).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in rows} == {(i, last[t or ""], i == last[t or ""]) for i, t in docs.items()}


def test_whitened_embeddings_on_their_grid(spark, sf001):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    x = np.floor(64 * np.array([vectors[i] for i in sorted(vectors)])).astype(int) + 1_000_000
    spread = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    rows = queries.whitened_embeddings(spark, sf001).where("component = 32").orderBy("vec_id").collect()
    assert [r["deviation"] for r in rows] == spread.tolist()
    assert np.mean([r["whitened"] ** 2 for r in rows]) == pytest.approx(1) and rows[0]["identity_error"] < 1e-4
