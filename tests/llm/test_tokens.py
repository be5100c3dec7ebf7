import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm import packing, token_files
from mercato.llm.tokens import TextEncoder


def plain_ids(path, text, end):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return plain.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(tokenizer, name):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "it's", "'s", "é", "é", "漢字", "12", "...", "<|endoftext|>", " ", "Word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)] + [None]
    found = TextEncoder(tokenizer(name), cached_chars=50).encode(texts)
    assert [x.tolist() + [0] for x in found] == [plain_ids(tokenizer(name), t, 0) for t in texts]


def test_plan_fills_sequences_without_gaps_and_as_well_as_document_by_document():
    rng = random.Random(5)
    counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, 101), 60)} | {100: 7}
    held = {}
    for length, first_rank, pieces, per, first, used in packing.plan_slots(counts, 100):
        for k in range(pieces):
            held.setdefault(first + k // per, []).append((used + k % per * length, length))
    placed = [n for slots in held.values() for _, n in slots]
    assert {n: placed.count(n) for n in counts} == counts
    for slots in held.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 100
    rooms = []
    for length in sorted(placed, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = 100
        else:
            rooms.remove(room)
        rooms.append(room - length)
    assert len(held) <= len(rooms)


def test_packed_documents_hold_every_token_once(spark, odd_docs, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(odd_docs, path, end_id=1, capacity=512, keep_ids=True).cache()
    rows = packed.orderBy("doc_id", "piece").collect()
    whole = sorted(str(plain_ids(path, r["text"], 1)) for r in odd_docs.collect() if r["doc_id"] != 7)
    by_doc = {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        by_doc.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    twice = by_doc.pop(7)
    assert sorted(map(str, by_doc.values())) == whole and twice[: len(twice) // 2] == twice[len(twice) // 2 :]
    made = packing.sequences(packed).collect()
    assert sum(len(r["ids"]) for r in made) == 4 * sum(r["length"] for r in rows)
    assert max(r["tokens"] for r in made) <= 512
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def test_id_coding_round_trip():
    rng = np.random.default_rng(2)
    for n in (1, 3, 4, 5000):
        ids = (rng.pareto(0.3, n) % 200_000).astype(np.uint32)
        distinct, control, data = token_files.encode_ids(ids)
        assert (token_files.decode_ids(distinct, control, data, n) == ids).all()


def test_token_files_round_trip(spark, odd_docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    manifest = token_files.write_token_files(odd_docs, path, end_id=0, tokens_per_file=50)
    rows = token_files.read_token_files(manifest, keep_ids=True).orderBy("start").collect()
    docs = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    start = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = plain_ids(path, doc["text"], 0)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc["doc_id"], start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["ids_crc32"] == zlib.crc32(row["ids"])
        start += len(ids)
    assert manifest.count() > 3
    assert token_files.read_token_files(token_files.write_token_files(odd_docs.limit(0), path)).count() == 0
