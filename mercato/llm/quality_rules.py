"""Quality rules: word statistics, and how far a text's histograms lie from those of its language.

Two histograms describe a text: bytes by character class, and its common words against all others. The reference
of a language is the mean histogram of all documents in it. A text is dropped if the Jensen-Shannon distance to
its reference is too large for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import written

#: Frequent function words, by language.
COMMON_WORDS = {
    "de": "der die das und ist in den von zu mit sich auf für nicht ein eine als auch es an dem im so wie",
    "en": "the of and to in a is that it for was on are with as be at by this from or have an not",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más es o",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas ne ce il avec elle",
}
SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:!?'\"()-"
WHITE_SPACE = " \t\n\v\f\r"
CHARACTER_CLASSES = ["lower", "upper", "digit", "space", "mark", "symbol", "beyond ASCII", "other"]

_BYTE_CLASS = np.full(256, 7)
for _class, _bytes in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), map(ord, WHITE_SPACE), map(ord, SENTENCE_MARKS), map(ord, SYMBOLS), range(128, 256)]
):
    _BYTE_CLASS[list(_bytes)] = _class
_COMMON = {w: [] for text in COMMON_WORDS.values() for w in text.split()}
for _language, _text in enumerate(COMMON_WORDS.values()):
    for _place, _word in enumerate(_text.split()):
        _COMMON[_word].append((_language, _place))
_COMMON = {w.encode(): places for w, places in _COMMON.items()}
_EDGES = (SENTENCE_MARKS + SYMBOLS).encode()
_WORDS = max(len(t.split()) for t in COMMON_WORDS.values())
PER_MILLION = 1_000_000


def repeated_words(codes: np.ndarray, size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    if len(codes) <= size or len(np.unique(codes)) == len(codes):
        return 0
    windows = codes
    for _ in range(size - 1):
        ahead = codes[len(codes) - len(windows) + 1 :]
        windows = np.unique(windows[:-1] * (int(codes.max()) + 1) + ahead, return_inverse=True)[1]
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def describe(text: str | None) -> dict[str, object]:
    """Counts and histograms (per million) of one text; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    common = np.zeros((len(COMMON_WORDS), _WORDS + 1), np.int64)
    times = np.bincount(codes, minlength=len(number)) if len(number) else codes
    for word, n in zip(number, times.tolist()):
        for language, place in _COMMON.get(word.strip(_EDGES).lower(), ()):
            common[language, place] += n
    common[:, -1] = len(words) - common.sum(1)
    language = int(common[:, -1].argmin())
    classes = np.bincount(_BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=len(CHARACTER_CLASSES))
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(codes),
        "language": list(COMMON_WORDS)[language] if common[language, :-1].any() else None,
        "characters": (classes * PER_MILLION // max(1, len(raw))).tolist(),
        "common": (common[language] * PER_MILLION // max(1, len(words))).tolist(),
    }


_KINDS = {"language": pa.string(), "characters": pa.list_(pa.int64()), "common": pa.list_(pa.int64())}
_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *_KINDS]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``describe`` for every row, with its doc_id; other columns are ignored."""
    schema = pa.schema([(n, _KINDS.get(n, pa.int64())) for n in _FIELDS])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_pylist([describe(t.as_py()) for t in batch.column("text")], schema)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows.columns], ["doc_id", *_FIELDS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{n} long" for n in _FIELDS[:5])
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, {counts}, language string, characters array<long>, common array<long>"
    )


def distances(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row's histogram to the reference."""
    p = histograms / np.maximum(1, histograms.sum(1, keepdims=True))
    q = reference / max(1, reference.sum())
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.nan_to_num(p * np.log2(p / middle)) + np.nan_to_num(q * np.log2(q / middle))
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def judge(
    docs: DataFrame,
    max_character_distance: float = 0.15,
    max_word_distance: float = 0.27,
    min_words: int = 10,
    words_for_full_limits: int = 100,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Statistics, distances and verdict of every document.

    ``base_failed`` marks texts that are short or repeat themselves; they take no part in the references.
    Histograms of short texts vary by chance, in proportion to one over the square root of their length, so the allowed distances widen
    like that below ``words_for_full_limits`` words. Null and empty texts fail. Repeated rows are judged alike. Texts without any common word share a reference of their own, so that
    a language missing from ``COMMON_WORDS`` is measured by itself.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    rows = written(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    sums = [
        F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c)
        for c, n in (("characters", len(CHARACTER_CLASSES)), ("common", _WORDS + 1))
    ]
    references = {
        r["language"]: (np.array(r["characters"], float), np.array(r["common"], float))
        for r in rows.where("not base_failed").groupBy("language").agg(*sums).collect()
    }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("language").to_pylist(), object)
            found = np.ones((2, batch.num_rows))
            for language, reference in references.items():
                here = np.flatnonzero(languages == language)
                for k, name in enumerate(("characters", "common")):
                    column = batch.column(name).take(pa.array(here)).flatten().to_numpy()
                    found[k, here] = distances(column.reshape(len(here), -1), reference[k]) if len(here) else 1
            names = [n for n in batch.schema.names if n not in ("characters", "common")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(found[0]), pa.array(found[1])],
                [*names, "character_distance", "word_distance"],
            )

    widened = F.sqrt(F.lit(words_for_full_limits) / F.least(F.greatest("n_words", F.lit(1)), F.lit(words_for_full_limits)))
    close = (F.col("character_distance") <= max_character_distance * widened) & (
        F.col("word_distance") <= max_word_distance * widened
    )
    fields = [f"{n} {t}" for n, t in rows.dtypes if n not in ("characters", "common")]
    return rows.mapInArrow(
        compare, ", ".join([*fields, "character_distance double", "word_distance double"])
    ).withColumn("kept", ~F.col("base_failed") & close)
