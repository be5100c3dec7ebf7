"""Find documents that hold benchmark items, with BM25 retrieval and an overlap check.

The test items form an inverted index. Every passage of every document is a query against it: block-max WAND returns all
items whose score is above a threshold and skips blocks of postings that cannot reach it. A hit counts if the
passage also holds the item's question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: A question ends with a sentence; what follows the last such end is the answer.
LAST_SENTENCE = re.compile(r"(?s)(.*[.!?\n])\s*(\S.*)")
FIELDS = "item_id {item}, score double, question_overlap double, answer_overlap double, first_word long"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item in one text: its last sentence is the answer, if there are several."""
    found = LAST_SENTENCE.fullmatch((text or "").strip())
    return (found[1], found[2]) if found else (text or "", "")


class ItemIndex:
    """Inverted index of test items; an item's own text scores 1 against it, so one threshold fits all.

    Items are numbered by their total weight and cut into blocks that all terms share, so that the largest share of a
    term in a block is close to its share in each item there.
    """

    def __init__(self, texts: list[tuple[str, str]], k1: float = 1.2, b: float = 0.75, blocks: int = 64):
        parts = [(words_of(q), words_of(a)) for q, a in texts]
        items = [Counter(q + a) for q, a in parts]
        sizes = np.array([sum(c.values()) for c in items], float)
        self.longest = int(sizes.max(initial=1))
        found: dict[str, list[tuple[int, int]]] = {}
        for i, counts in enumerate(items):
            for word, n in counts.items():
                found.setdefault(word, []).append((i, n))
        self.terms = {word: k for k, word in enumerate(found)}
        totals, weighted = np.zeros(len(items)), []
        for entries in found.values():
            at, n = np.array(entries).T
            idf = np.log(1 + (len(items) - len(at) + 0.5) / (len(at) + 0.5))
            weight = idf * n * (k1 + 1) / (n + k1 * (1 - b + b * sizes[at] / sizes.mean()))
            totals[at] += weight
            weighted.append((at, weight))
        self.order = np.argsort(totals, kind="stable")
        self.parts = [parts[i] for i in self.order]
        number = np.argsort(self.order)
        block = -(-len(items) // blocks) or 1
        self.tops = np.zeros((len(found), -(-len(items) // block)), np.float32)
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for term, (at, weight) in enumerate(weighted):
            for item, share in sorted(zip(number[at].tolist(), (weight / totals[at]).tolist())):
                self.postings.setdefault((term, item // block), []).append((item, share))
                self.tops[term, item // block] = max(self.tops[term, item // block], share)
        self.most = self.tops.max(1, initial=0)

    def retrieve(self, terms: list[int], block: int, threshold: float) -> list[tuple[int, float]]:
        """All items of a block whose shares of the distinct ``terms`` reach the threshold.

        Posting lists advance together. The least item at which the lists' largest shares in the block could add up to the
        threshold is the next to be scored; the lists before it skip ahead.
        """
        lists = [(self.postings[t, block], float(self.tops[t, block])) for t in terms if (t, block) in self.postings]
        places, hits = [0] * len(lists), []
        while True:
            current = sorted((x[places[k]][0], k) for k, (x, _) in enumerate(lists) if places[k] < len(x))
            bound, pivot = 0.0, None
            for item, k in current:
                bound += lists[k][1]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return hits
            score = 0.0
            for item, k in current:
                if item > pivot:
                    break
                postings = lists[k][0]
                while places[k] < len(postings) and postings[places[k]][0] < pivot:
                    places[k] += 1
                if places[k] < len(postings) and postings[places[k]][0] == pivot:
                    score += postings[places[k]][1]
                    places[k] += 1
            if score >= threshold:
                hits.append((pivot, score))


def overlap(part: list[str], passage: set[tuple[str, ...]], size: int) -> float:
    """Share of the part's shingles that the passage holds; no words are held by any passage."""
    shingles = {tuple(part[i : i + size]) for i in range(max(1, len(part) - size + 1))} if part else set()
    return len(shingles & passage) / len(shingles) if shingles else 1.0


def search_text(index: ItemIndex, text: str, threshold: float, min_overlap: float, size: int = 5):
    """Item number, score, both overlaps and first word of the best verified passage per item.

    Passages are twice as long as the longest item and start at every such half, so that any occurrence of an
    item lies within one.
    """
    words = words_of(text)
    codes = np.fromiter((index.terms.get(w, -1) for w in words), np.int64, len(words))
    known = np.flatnonzero(codes >= 0)
    half, found = index.longest, {}
    if not len(known):
        return found
    at = np.concatenate([known // half, np.maximum(known // half - 1, 0)])
    pairs = np.unique(at * len(index.terms) + np.tile(codes[known], 2))
    passages, terms = np.divmod(pairs, len(index.terms))
    bounds = np.bincount(passages, index.most[terms])
    for p in np.flatnonzero(bounds >= threshold).tolist():
        low, high = np.searchsorted(passages, [p, p + 1])
        here = terms[low:high]
        for block in np.flatnonzero(index.tops[here].sum(0) >= threshold).tolist():
            for item, score in index.retrieve(here.tolist(), block, threshold):
                question, answer = index.parts[item]
                passage = words[p * half : (p + 2) * half]
                sizes = {min(size, len(part)) for part in (question, answer) if part}
                held = {tuple(passage[i : i + n]) for n in sizes for i in range(len(passage) - n + 1)}
                both = overlap(question, held, size), overlap(answer, held, size)
                if min(both) >= min_overlap and score > found.get(item, (0,))[0]:
                    found[item] = (score, *both, p * half)
    return found


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.7,
    min_overlap: float = 0.8,
    items_per_index: int = 20_000,
) -> DataFrame:
    """One row per document and benchmark item that it holds, for every row of ``docs``.

    ``items`` has item_id and either ``question`` and ``answer`` or one ``text``, whose last sentence then is the answer.
    Case, punctuation and spacing don't matter. ``threshold`` is a share of the item's own BM25 score, and
    ``min_overlap`` the least share of five-word shingles of question and of answer. Items are searched in blocks of about
    ``items_per_index``, which bounds what each task holds. Items without words match nothing; neither do null and empty
    texts. Repeated rows are reported alike.
    """
    whole = "question" not in items.columns
    items = items.select("item_id", *(["text"] if whole else ["question", "answer"]))
    blocks = max(1, -(-items.count() // items_per_index))
    doc_type, item_type = (d.schema[c].dataType for d, c in ((docs, "doc_id"), (items, "item_id")))
    schema = pa.schema([("row", pa.int64()), ("item", pa.int64()), *((n, pa.float64()) for n in ("a", "b", "c")), ("first", pa.int64())])

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).collect()
        texts = [split_item(r["text"]) if whole else (r["question"] or "", r["answer"] or "") for r in rows]
        usable = [i for i, (q, a) in enumerate(texts) if words_of(q) or words_of(a)]
        index = ItemIndex([texts[i] for i in usable])
        ids = [rows[usable[i]]["item_id"] for i in index.order]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (row, item, *found)
                    for row, text in enumerate(batch.column("text"))
                    for item, found in search_text(index, text.as_py() or "", threshold, min_overlap).items()
                ]
                columns = [pa.array(c, f.type) for c, f in zip(list(zip(*hits)) or [[]] * 6, schema)]
                named = pa.array([ids[i] for i in columns[1].to_pylist()], kinds[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(columns[0]), named, *columns[2:]],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"],
                )

        kinds = [pa.string() if item_type.simpleString() == "string" else pa.int64()]
        fields = FIELDS.format(item="string" if item_type.simpleString() == "string" else "long")
        return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_type.simpleString()}, {fields}")

    return reduce(DataFrame.union, [search(b) for b in range(blocks)])
