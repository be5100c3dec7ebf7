import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercato.llm import decontaminate, language, quality_model, quality_rules, sharding
from tests.conftest import data_root


def test_gradients_match_finite_differences():
    net = language.ByteConvNet(["a", "b"], widths=(2, 3), filters=3, size=2, window=12)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    rows, labels = np.random.default_rng(1).integers(0, 256, (5, 12)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    loss = lambda: -np.log(net.probabilities(rows)[np.arange(5), labels]).mean()
    for name, slope in net.gradients(rows, labels).items():
        weights = net.weights[name]
        for at in zip(*(x[:6] for x in np.nonzero(slope))):
            old, ends = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = old + step
                ends.append(loss())
            weights[at] = old
            assert (ends[0] - ends[1]) / 2e-5 == pytest.approx(slope[at], rel=1e-3, abs=1e-7)


def test_windows_cover_the_whole_text():
    net = language.ByteConvNet(["a"], window=16)
    for n in (0, 1, 15, 16, 17, 100):
        text = bytes(range(1, n + 1))
        rows = net.windows(text)
        assert {bytes(r[i : i + 4]) for r in rows for i in range(13)} >= {text[i : i + 4] for i in range(n - 3)}


def test_held_out_languages(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    net = language.train(docs.where("doc_id % 4 <> 2"), steps=300)
    held = docs.where("doc_id % 4 = 2")
    found = language.predict(held, net).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.97
    odd = {r["doc_id"]: r for r in language.predict(odd_docs, net).collect()}
    assert [odd[i]["lang_pred"] for i in (4, 5, 6, 10)] == ["und"] * 4 and odd[4]["score"] == 0
    assert odd[9]["lang_pred"] == "en"
    assert language.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.predict(odd_docs, None).collect()} == {"und"}


def test_text_statistics_against_their_definition(odd_docs):
    texts = [r["text"] for r in odd_docs.collect()] + ["a b c d e a b c d e a b\nx\nx\n \n|#", "a a a a a a", "a b c d a b c d a b c d"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        found = quality_rules.describe(text)
        assert found["n_words"] == len(words) and found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_dup_lines"] == len(lines) - len(set(lines)) and found["n_repeat_words"] == len(repeated)


def test_distance_of_known_distributions():
    rows = np.array([[1.0, 1, 0], [0, 0, 3], [2, 2, 0]])
    assert quality_rules.distances(rows, np.array([5.0, 5, 0])) == pytest.approx([0, 1, 0])


def test_quality_verdicts_follow_labels(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for found in (quality_rules.judge(docs), quality_model.score_quality(docs)):
        rows = found.join(labels, "doc_id").where("toxic = 0").collect()
        kept = defaultdict(list)
        for r in rows:
            kept[r["quality"]].append(r["kept"])
        assert np.mean(kept[1]) > 0.9 and np.mean(kept[0]) < 0.5
    for operator in (quality_rules.judge, quality_model.score_quality):
        odd = operator(odd_docs).collect()
        assert len(odd) == odd_docs.count() and all(r["kept"] in (True, False) for r in odd)
        assert operator(odd_docs.limit(0)).count() == 0


def test_short_texts_are_judged_too(spark):
    docs, labels = (spark.read.parquet(f"{data_root()}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge(docs).where("not base_failed and n_words < 100").join(labels, "doc_id").collect()
    kept = {q: [r["kept"] for r in rows if r["quality"] == q] for q in (0, 1)}
    assert np.mean(kept[1]) > 0.95 and np.mean(kept[0]) < 0.3


def test_labeller_accuracies_are_recovered():
    rng = np.random.default_rng(3)
    truth, right = rng.random(40_000) < 0.7, np.array([[0.9, 0.8], [0.7, 0.95], [0.8, 0.6], [0.85, 0.9]])
    cast = np.where(rng.random((40_000, 4)) < right[:, truth.astype(int)].T, truth[:, None], ~truth[:, None]).astype(int)
    cast[rng.random(cast.shape) < 0.2] = -1
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    assert quality_model.fit_labellers(patterns, counts.astype(float))[0] == pytest.approx(right, abs=0.03)


def test_benchmark_items_are_found_in_any_spelling(spark, odd_docs):
    question, answer = "What did the old captain find below the third deck of the ship?", "He found nine barrels of salted butter."
    filler = " ".join(f"word{i} of the sea" for i in range(300))
    texts = {
        1: f"{filler} {question} {answer} {filler}",
        2: f"{filler} {question.upper()} -- {answer.replace(' ', '  ')}",
        3: f"{question} {filler}",
        4: f"{filler} {answer}",
        5: filler,
        6: None,
        7: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame(
        [(10, f"{question} {answer}"), (11, None), (12, ""), (13, "Another thing entirely, about the trees. It is green.")], "item_id long, text string"
    )
    for block in (20_000, 1):
        rows = decontaminate.contaminated(docs, items, items_per_index=block).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(1, 10), (2, 10)]
    assert decontaminate.contaminated(odd_docs, items).count() == 0
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_retrieval_returns_all_items_above_the_threshold():
    rng = np.random.default_rng(5)
    texts = [(" ".join(f"w{x}" for x in rng.zipf(1.3, 12) % 60), "") for _ in range(80)]
    index = decontaminate.ItemIndex(texts, blocks=9)
    for _ in range(40):
        terms = sorted(rng.choice(len(index.terms), 15, replace=False).tolist())
        scores = Counter()
        for (term, _), postings in index.postings.items():
            for item, share in postings:
                scores[item] += share * (term in terms)
        found = dict(x for b in range(index.tops.shape[1]) for x in index.retrieve(terms, b, 0.4))
        assert found == pytest.approx({i: s for i, s in scores.items() if s >= 0.4})


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs):
    texts = [f"text {i // 3}" if i < 90 else "hot" if i < 400 else f"alone {i}" for i in range(1003)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, 8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and max(sizes.values()) - min(sizes.values()) == 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(8) for k in range(sizes[s])]
    places = defaultdict(set)
    for r in rows:
        places[texts[r["doc_id"]]].add(r["shard"])
    assert np.mean([len(places[f"text {i}"]) == 1 for i in range(30)]) > 0.7
    odd = sharding.assign_shards(odd_docs, 8).collect()
    assert len(odd) == odd_docs.count() and max(Counter(r["shard"] for r in odd).values()) == 2
    assert sharding.assign_shards(odd_docs.limit(0), 8).count() == 0


def test_groups_stay_whole_beside_a_text_with_a_third_of_all_rows(spark):
    texts = ["hot"] * 2000 + [f"text {i // 3}" for i in range(3000)] + [f"large {i // 250}" for i in range(500)] + [f"alone {i}" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = defaultdict(set)
    for r in sharding.assign_shards(docs, 8).collect():
        places[texts[r["doc_id"]]].add(r["shard"])
    assert [text for text, shards in places.items() if text != "hot" and len(shards) > 1] == []
    assert len(places["hot"]) < 8


def test_copies_do_not_crowd_out_other_texts_from_the_samples(spark, monkeypatch):
    texts = [f"the word{i} of the sea{i} is on land{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts * 20 + texts[:1] * 4000)), "doc_id long, text string")
    seen, fit = [], quality_model.fit_linear
    monkeypatch.setattr(quality_model, "fit_linear", lambda features, targets: seen.append(features) or fit(features, targets))
    assert quality_model.score_quality(docs, sample=30).count() == docs.count()
    assert [len({tuple(f) for f in features}) for features in seen] == [30, 30]
    monkeypatch.setattr(language.ByteConvNet, "fit", lambda net, rows, labels, steps: rows)
    rows = language.train(docs.selectExpr("text", "'en' as lang"), texts_per_language=20)
    assert 10 <= len(rows) == len({r.tobytes() for r in rows}) <= 30
