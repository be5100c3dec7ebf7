import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import simhash, suffix_dedup, suffixes
from mercato.llm.components import connected_components


def test_components_of_random_graphs_and_a_long_chain(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 160)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in label.items() if n != c}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_fingerprint_against_its_definition():
    for text in ("", " \n", "One", "a b c", "The CAT\tsat é É on on on on on the mat the cat sat é"):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 4) % (1 << 64) == want


@pytest.mark.parametrize("block", [simhash.BLOCK, 3])
def test_links_connect_exactly_the_fingerprints_within_the_distance(spark, block):
    rng = random.Random(6)
    values = {0, -1}
    while len(values) < 300:
        value = rng.choice(list(values)) if rng.random() < 0.7 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            value ^= 1 << bit
        values.add((value + (1 << 63)) % (1 << 64) - (1 << 63))
    values = sorted(values)
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(distinct, 4, block)).collect()}
    raw = np.array(values).view(np.uint64)
    near, label = np.bitwise_count(raw[:, None] ^ raw) <= 4, np.arange(len(values))
    for _ in values:
        label = np.array([label[row].min() for row in near])
    assert [found.get(v, v) for v in values] == [values[i] for i in label]


def test_a_crowded_signature_is_spread_over_keys(spark):
    rows = spark.createDataFrame([(7, i) for i in range(90)] + [(8, i) for i in range(5)], "key long, fingerprint long")
    found = simhash._in_blocks(rows, 10).groupBy("key").agg(F.collect_set("fingerprint").alias("f"), F.count("*").alias("n")).collect()
    assert {r["key"]: r["n"] for r in found}[8] == 5 and len(found) > 30 and max(r["n"] for r in found) < 45
    together = {(a, b) for r in found if r["key"] != 8 for a in r["f"] for b in r["f"]}
    assert len(together) == 90 * 90


def test_groups_of_odd_documents(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    ids = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == odd_docs.count()
    assert ids[1] == ids[2] == ids[3] == 1 and ids[4] == ids[5] == ids[6] == 4 and ids[7] == 7 and ids[None] is None
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_suffix_arrays_and_repeats_of_random_texts():
    rng = random.Random(1)
    for _ in range(200):
        letters = b"abcde"[: rng.choice([1, 2, 3, 5])]
        texts = [bytes(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        whole = suffixes.joined(texts)
        assert suffixes.suffix_array(whole).tolist() == sorted(range(len(whole)), key=lambda i: tuple(whole[i:]))
        n = rng.randint(1, 6)
        seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
        want = [[i for i in range(len(t) - n + 1) if seen[t[i : i + n]] > 1] for t in texts]
        assert [x.tolist() for x in suffixes.repeated_starts(texts, n)] == want


def test_repeated_text_is_removed_everywhere(spark, odd_docs):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(4)]
    texts = [prose(rng.randint(0, 80)) + rng.choice(shared)[: rng.randint(150, 400)] + prose(rng.randint(0, 80)) for _ in range(60)]
    texts += [None, "", "ab" * 400, "x" * 3000, shared[0], shared[0], prose(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    raw = [(r["text"] or "").encode() for r in docs.collect()]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    want = []
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-1])[: len(text)]).sum())
        want.append((bytes(np.frombuffer(text, np.uint8)[~gone[:-1]]), len(text), int(gone.sum()), runs))
    found = suffix_dedup.remove_repeats(docs, 200).select("kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted((bytes(r[0]), *r[1:]) for r in found) == sorted(want)
    assert suffix_dedup.remove_repeats(docs.limit(0), 200).count() == 0


def test_short_header_of_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    """Made-up texts: all share a header under 200 bytes, and some go on alike."""
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    header, tails = prose(150), [prose(300) for _ in range(500)]
    texts = [prose(rng.randint(0, 90)) + header + tail for tail in tails + [t[: rng.randint(40, 120)] + prose(200) for t in tails[:60]]]
    texts += [texts[0], header + tails[1] + header + tails[1]]
    limit, sort = 1 << 14, suffixes.repeated_starts

    def bounded(texts, length):
        assert sum(map(len, texts)) <= 2 * limit
        return sort(texts, length)

    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {n: {i + k for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for k in range(200)} for n, t in enumerate(texts)}
    ids = docs.select("doc_id", *suffix_dedup.owner())
    found = suffix_dedup.repeated_spans(docs, 200, shard_bytes=limit).join(ids, ["owner", "check"]).collect()
    got = {r["doc_id"]: {i for s in r["spans"] for i in range(s["first"], s["end"])} for r in found}
    assert got == {n: places for n, places in want.items() if places} and len(got) > 60
