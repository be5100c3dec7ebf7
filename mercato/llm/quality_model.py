"""A quality classifier without labels: heuristics vote, their votes are weighed, and a linear model learns the result.

Overlapping heuristic labellers vote on two questions, whether a text reads like prose and whether it is civil.
Expectation-maximisation over the counts of vote patterns estimates how often each labeller is right, and with that the
probability of either answer. A linear model over hashed words and text measures learns these probabilities and scores
every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.quality_rules import PER_MILLION, SENTENCE_MARKS, SYMBOLS, describe
from mercato.llm.work import written

#: Insults, in overlapping lists: aimed at persons, at what they do, and at either.
INSULTS = {
    "person": "idiot moron loser clown scum stupid bastard imbecile creep dumbass",
    "deed": "trash pathetic disgusting worthless stupid garbage shameful scum loser",
    "strong": "idiot moron scum trash disgusting bastard filth worthless pathetic clown",
}
_INSULTS = [frozenset(x.encode() for x in words.split()) for words in INSULTS.values()]
_EDGES = (SENTENCE_MARKS + SYMBOLS).encode()
_WORD = re.compile(rb"[^\s|]+")
BUCKETS = 1 << 18
CONCEPTS = ("readable", "civil")


def votes(text: str | None) -> tuple[list[int], list[int], np.ndarray]:
    """Votes on both questions (1 good, 0 bad, -1 none) and the text's hashed features."""
    text = text or ""
    found = describe(text)
    share = lambda n: n / max(1, found["n_words"])
    characters = np.array(found["characters"]) / PER_MILLION
    letters, upper, symbols = characters[0] + characters[1] + characters[6], characters[1], characters[5]
    common, repeated, lines = 1 - found["common"][-1] / PER_MILLION, share(found["n_repeat_words"]), text.count("\n") + 1
    long = found["n_words"] >= 30
    readable = [
        int(symbols <= 0.02) if found["n_words"] else 0,
        int(letters >= 0.7) if found["n_words"] else 0,
        int(upper <= 0.2 * letters) if found["n_words"] else 0,
        int(repeated <= 0.2),
        int(found["n_dup_lines"] <= 0.3 * lines),
        int(common >= 0.1) if long else -1,
        int(3 <= share(found["word_chars"]) <= 12) if long else -1,
        int(share(found["n_symbols"]) <= 0.1),
    ]
    words = {w.strip(_EDGES) for w in _WORD.findall(text.lower().encode("utf-8", "surrogatepass"))}
    civil = [int(not words & insults) for insults in _INSULTS]
    measures = {"symbols": symbols, "letters": letters, "upper": upper, "repeated": repeated, "common": common}
    levels = [f"\0{name} {min(20, int(value * 20 + 0.999))}".encode() for name, value in measures.items()]
    levels += [f"\0words {found['n_words'].bit_length()}".encode(), f"\0share {min(9, int(share(found['n_symbols']) * 20))}".encode()]
    hashed = {zlib.crc32(w) % BUCKETS for w in (*words, *levels)}
    return readable, civil, np.array(sorted(hashed), np.int32)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimated accuracies (labellers × {bad, good}) and the probability of good for each vote pattern.

    The start is the mean vote, so that labellers are right more often than not. One extra vote of each
    kind keeps estimates off 0 and 1.
    """
    cast = patterns >= 0
    good = np.where(cast, patterns, 0).sum(1) / np.maximum(1, cast.sum(1))
    good = np.clip(good, 0.05, 0.95) if len(good) else good
    for _ in range(rounds):
        sides = np.stack([1 - good, good]) * counts
        right = np.stack([((patterns == side) * sides[side, :, None]).sum(0) for side in (0, 1)], 1)
        total = np.stack([(cast * sides[side, :, None]).sum(0) for side in (0, 1)], 1)
        accuracy = (right + 1) / (total + 2)
        prior = (sides.sum(1) + 1) / (sides.sum() + 2)
        odds = np.full(len(patterns), np.log(prior[1] / prior[0]))
        odds += np.where(patterns == 1, np.log(accuracy[:, 1] / (1 - accuracy[:, 0])), 0).sum(1)
        odds += np.where(patterns == 0, np.log((1 - accuracy[:, 1]) / accuracy[:, 0]), 0).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return accuracy, good


def fit_linear(features: list[np.ndarray], targets: np.ndarray, rounds: int = 200, rate: float = 0.3) -> np.ndarray:
    """Logistic weights per bucket for soft targets (Adagrad on the whole sample, light L2), bias last.

    Only buckets whose texts differ from the others by four standard errors get a weight; rare words would
    otherwise explain single texts.
    """
    sizes = np.array([len(f) for f in features])
    columns, owners = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    uses, mean = np.bincount(columns, minlength=BUCKETS), targets.mean()
    surplus = np.bincount(columns, targets[owners], BUCKETS) - uses * mean
    telling = np.abs(surplus) >= 4 * np.sqrt(np.maximum(uses * mean * (1 - mean), 1e-9))
    columns, owners = columns[telling[columns]], owners[telling[columns]]
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        scores = np.bincount(owners, weights[columns], len(features)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets
        slope = np.append(np.bincount(columns, error[owners], BUCKETS), error.sum()) / len(features)
        slope += 1e-4 * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def score_quality(docs: DataFrame, sample: int = 6000, min_score: float = 0.5) -> DataFrame:
    """doc_id, ``readable`` and ``civil`` probabilities, their smaller one as ``score``, and ``kept``.

    All documents vote; the linear model is fitted on the ``sample`` of different word lists with the smallest hashes. Null and empty texts
    count as texts without words, which the labellers call bad. Repeated rows score alike. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(votes(t.as_py()) for t in batch.column("text")))) or [[], [], []]
            kinds = (pa.list_(pa.int32()),) * 3
            columns = [pa.array(c, k) for c, k in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *CONCEPTS, "features"])

    fields = f"doc_id {kind}, readable array<int>, civil array<int>, features array<int>"
    rows = written(docs.select("doc_id", "text").mapInArrow(vote, fields), "quality-votes")
    hashes = rows.select(F.xxhash64("features").alias("hash")).distinct().orderBy("hash").limit(sample)
    largest = hashes.agg(F.max("hash")).first()[0]
    drawn = rows.where(F.xxhash64("features") <= F.lit(largest)).groupBy("features").agg(F.min(F.struct(*CONCEPTS)).alias("votes"))
    chosen = drawn.select("features", "votes.*").orderBy(F.xxhash64("features"), "features").limit(sample).collect()
    if not chosen:
        return rows.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in (*CONCEPTS, "score")), F.lit(None).cast("boolean").alias("kept"))
    models = []
    for concept in CONCEPTS:
        counted = rows.groupBy(concept).count().orderBy(concept).collect()
        patterns, counts = np.array([r[0] for r in counted]), np.array([r[1] for r in counted], float)
        good = dict(zip(map(tuple, patterns.tolist()), fit_labellers(patterns, counts)[1]))
        targets = np.array([good[tuple(r[concept])] for r in chosen])
        models.append(fit_linear([np.array(r["features"]) for r in chosen], targets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            owners = np.repeat(np.arange(batch.num_rows), features.value_lengths().to_numpy())
            columns = features.flatten().to_numpy()
            both = [
                1 / (1 + np.exp(-np.clip(np.bincount(owners, m[columns], batch.num_rows) + m[-1], -30, 30)))
                for m in models
            ]
            least = np.minimum(*both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (*both, least, least >= min_score))],
                ["doc_id", *CONCEPTS, "score", "kept"],
            )

    return rows.select("doc_id", "features").mapInArrow(
        score, f"doc_id {kind}, readable double, civil double, score double, kept boolean"
    )
