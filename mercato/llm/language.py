"""Language identification with a small convolutional network over bytes, trained in numpy.

Bytes are embedded, filters of several widths slide over windows of fixed length, each filter keeps its largest
response, and a softmax turns these into languages. A text is judged by the mean over all its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_COMMON_LETTER = re.compile("[A-Za-z]")


class ByteConvNet:
    """Byte embedding, multi-width filters with max pooling, and a softmax layer."""

    def __init__(self, languages: list[str], widths=(2, 3, 4), filters=16, size=8, window=256, seed=7):
        rng = np.random.default_rng(seed)
        self.languages, self.widths, self.window, self.size = languages, widths, window, size
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"bytes": draw(256, size, scale=0.5)}
        for w in widths:
            self.weights[f"filters{w}"] = draw(w * size, filters, scale=(w * size) ** -0.5)
        n = filters * len(widths)
        self.weights |= {"out": draw(n, len(languages), scale=n**-0.5), "bias": np.zeros(len(languages), np.float32)}

    def windows(self, text: bytes) -> np.ndarray:
        """The whole text in rows of ``window`` bytes that overlap by the widest filter; zeros at the end."""
        step = self.window - max(self.widths) + 1
        n = max(1, -(-(len(text) - max(self.widths) + 1) // step))
        padded = np.zeros((n - 1) * step + self.window, np.uint8)
        padded[: len(text)] = np.frombuffer(text, np.uint8)
        return np.lib.stride_tricks.sliding_window_view(padded, self.window)[::step]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], dict[int, np.ndarray]]:
        """Largest response of each filter, and per width the patches and places it came from."""
        embedded = self.weights["bytes"][rows].reshape(len(rows), -1)
        tops, patches, places = [], {}, {}
        for w in self.widths:
            patches[w] = np.lib.stride_tricks.sliding_window_view(embedded, w * self.size, 1)[:, :: self.size]
            responses = patches[w] @ self.weights[f"filters{w}"]
            places[w] = responses.argmax(1) if len(rows) <= 256 else None
            tops.append(responses.max(1))
        return np.maximum(np.concatenate(tops, 1), 0), patches, places

    def probabilities(self, rows: np.ndarray, block: int = 512) -> np.ndarray:
        parts = [self._softmax(self.pooled(rows[i : i + block])[0]) for i in range(0, len(rows), block)]
        return np.concatenate(parts)

    def _softmax(self, tops: np.ndarray) -> np.ndarray:
        scores = tops @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over a batch of at most 256 windows."""
        tops, patches, places = self.pooled(rows)
        error = self._softmax(tops)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        found = {"out": tops.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (tops > 0)
        for k, w in enumerate(self.widths):
            filters = self.weights[f"filters{w}"]
            own = back[:, k * filters.shape[1] : (k + 1) * filters.shape[1]]
            used = patches[w][np.arange(len(rows))[:, None], places[w]]
            found[f"filters{w}"] = np.einsum("bf,bfk->kf", own, used)
            inputs = (own[..., None] * filters.T).reshape(*own.shape, w, self.size)
            read = rows[np.arange(len(rows))[:, None, None], places[w][..., None] + np.arange(w)]
            np.add.at(found["bytes"], read, inputs)
        return found

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.01, seed: int = 7):
        """Adam over random batches of 64 windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(rows), 64)
            for k, g in self.gradients(rows[at], labels[at]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                mean, spread = first[k] / (1 - 0.9**step), second[k] / (1 - 0.999**step)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * mean / (np.sqrt(spread) + 1e-8)
        return self


def train(labelled: DataFrame, texts_per_language: int = 1500, window: int = 256, steps: int = 600) -> ByteConvNet | None:
    """Fit on one window from each of about ``texts_per_language`` different texts of every language.

    ``labelled`` has ``text`` and ``lang``; rows where either is null, or the text is empty, are left out. Texts are chosen by
    their hash, and so is the place of the window. Without any labelled text there is no model.
    """
    usable = labelled.where("length(text) > 0 and lang is not null").select("text", "lang")
    different = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return None
    chance = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    draw, range_ = F.xxhash64("text", F.lit("draw")), F.length("text") - window
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), range_))
    chosen = (
        usable.where(F.pmod(draw, F.lit(1 << 30)) < chance[F.col("lang")] * (1 << 30))
        .select("lang", F.substring("text", start, F.lit(window)).alias("piece"), draw.alias("draw"))
        .distinct()
        .orderBy("piece", "lang")
        .limit(2 * texts_per_language * len(counts))
        .collect()
    )
    net = ByteConvNet(list(counts), window=window)
    rows = np.stack([net.windows(r["piece"].encode()[:window])[0] for r in chosen])
    return net.fit(rows, np.array([net.languages.index(r["lang"]) for r in chosen]), steps)


def predict(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (mean probability) of every row, from the whole text alone.

    A text that is null or has no letter is undetermined with score 0, and so is everything without a model.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def has_letter(text: str) -> bool:
        return bool(_COMMON_LETTER.search(text)) or any(map(str.isalpha, text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            texts = [(i, t) for i, t in enumerate(batch.column("text").to_pylist()) if net and t and has_letter(t)]
            while texts:
                owners, rows, held = [], [], 0
                while texts and held < 1 << 20:
                    i, text = texts.pop()
                    rows.append(net.windows(text.encode("utf-8", "surrogatepass")))
                    owners += [i] * len(rows[-1])
                    held += len(text)
                ids, first = np.unique(owners, return_inverse=True)
                sums = np.zeros((len(ids), len(net.languages)))
                np.add.at(sums, first, net.probabilities(np.concatenate(rows)))
                means = sums / sums.sum(1, keepdims=True)
                scores[ids] = means.max(1)
                for i, best in zip(ids, means.argmax(1)):
                    found[i] = net.languages[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")
