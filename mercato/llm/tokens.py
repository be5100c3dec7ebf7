"""Token ids of whole texts, with an exact cache of blank-separated pieces."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A blank with white space beside it is no safe place to cut.
_WIDE_GAP = re.compile(r" (?:(?=\s)|(?<=\s ))")
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: A word and the punctuation after it, but an apostrophe, which always starts anew. No letter here turns into two when normalized.
_WORD_AND_REST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~].*)", re.DOTALL)
JOINED_WORDS = 2_000


class TextEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    A lone blank always starts a new word for the tokenizers used here, so a text's ids are
    those of its pieces in a row. A new piece is cut once more, into a word and what follows it, so that a word with
    and without a comma is encoded only once while it stays in the cache. Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, cached_chars: int = 7_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cached_chars = cached_chars
        self._forget()

    def _forget(self) -> None:
        #: Ids of pieces at the start of a text or after an inner cut, and of pieces after a blank.
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.chars = 0

    def _store(self, cache: dict[str, bytes], pieces: list[str], ids: Iterable[bytes]) -> None:
        cache.update(zip(pieces, ids))
        self.chars += sum(map(len, pieces))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters alone, each after a blank and all in one text, which a tokenizer then normalizes only once."""
        for start in range(0, len(words), JOINED_WORDS):
            found = self.tokenizer.encode(" " + " ".join(words[start : start + JOINED_WORDS]), add_special_tokens=False)
            ids, low = array("I", found.ids).tobytes(), 0
            for high in (np.flatnonzero(np.diff(found.word_ids, append=-1)) + 1).tolist():
                yield ids[4 * low : 4 * high]
                low = high

    def _learn_whole(self, cache: dict[str, bytes], pieces: set[str], lead: str) -> None:
        new = {p for p in pieces if p not in cache}
        words = [p for p in new if p.isalpha()] if lead and self.tokenizer.normalizer else []
        self._store(cache, words, self._encode_words(words))
        others = list(new.difference(words))
        encoded = self.tokenizer.encode_batch_fast([lead + p for p in others], add_special_tokens=False)
        self._store(cache, others, [array("I", one.ids).tobytes() for one in encoded])

    def _learn(self, cache: dict[str, bytes], pieces: set[str], lead: str) -> None:
        new = {p for p in pieces if p not in cache}
        cut = [(p, *m.groups()) for p in new if not p.isalpha() and (m := _WORD_AND_REST.fullmatch(p))]
        self._learn_whole(self.first, {rest for _, _, rest in cut}, "")
        self._learn_whole(cache, new.difference([p for p, _, _ in cut]).union([word for _, word, _ in cut]), lead)
        self._store(cache, [p for p, _, _ in cut], [cache[word] + self.first[rest] for _, word, rest in cut])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if self.chars > self.cached_chars:
            self._forget()
        pieces = [
            (_SINGLE_BLANK.split(t) if _WIDE_GAP.search(t) else t.split(" ")) if t else [""]
            for t in texts
        ]
        heads = [p.pop(0) for p in pieces]
        self._learn(self.first, set(heads), "")
        self._learn(self.later, set().union(*pieces), " ")
        first, later = self.first, self.later
        return [
            np.frombuffer(first[h] + b"".join(map(later.__getitem__, p)), "<u4")
            for h, p in zip(heads, pieces)
        ]


@lru_cache(maxsize=1)
def shared_encoder(path: str, cached_chars: int = 7_000_000) -> TextEncoder:
    """The encoder of this Python process, whose cache thus serves all tasks that run in it."""
    return TextEncoder(path, cached_chars)


def batched(texts: list[str | None], limit: int = 2_000_000):
    """Start and end of neighbouring texts of about ``limit`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
