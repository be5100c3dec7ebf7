"""Suffix arrays by induced sorting, and common prefixes in text order, as numpy passes over whole buckets."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

END, SEPARATOR, FIRST_BYTE = 0, 1, 2


def joined(texts: list[bytes]) -> np.ndarray:
    """All texts in one array: bytes from 2 on, a 1 after each text and a 0 at the end."""
    sizes = np.array([len(t) for t in texts], np.int64)
    whole = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int16)
    ends = np.cumsum(sizes + 1) - 1
    is_byte = np.ones(len(whole), bool)
    is_byte[ends], is_byte[-1] = False, False
    whole[is_byte] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + FIRST_BYTE
    whole[ends] = SEPARATOR
    return whole


def rising_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last counts as such."""
    step = np.sign(np.diff(text.astype(np.int32)))
    known = np.append(np.where(step != 0, np.arange(len(step)), len(step)), len(step))
    nearest = np.minimum.accumulate(known[::-1])[::-1]
    return np.append(step, 1)[nearest] > 0


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: dict[int, np.ndarray], buckets: Iterable[int]) -> dict[int, np.ndarray]:
    """Suffixes of the wanted kind per first character, in the order in which a scan meets them.

    A suffix enters its bucket when the scan passes the suffix that follows it in the text. Each bucket is scanned in one step, but for
    runs of its own character, which take a step per repetition.
    """
    arrivals: dict[int, list[np.ndarray]] = {}
    found = {}

    def scan(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[wanted[before]]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(before[order], cuts):
                arrivals.setdefault(int(text[part[0]]), []).append(part)

    for bucket in buckets:
        waves = []
        while bucket in arrivals:
            waves.append(np.concatenate(arrivals.pop(bucket)))
            scan(waves[-1])
        found[bucket] = np.concatenate(waves) if waves else np.empty(0, np.int64)
        if bucket in seeds:
            scan(seeds[bucket])
    return found


def _sort_from(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Induce the order of all suffixes from that of the leftmost smaller ones."""
    first = text[leftmost]
    order = np.argsort(first, kind="stable")
    parts = np.split(leftmost[order], np.flatnonzero(np.diff(first[order])) + 1)
    present = np.flatnonzero(np.bincount(text)).tolist()
    falls = _induce(text, ~rising, {int(text[p[0]]): p for p in parts}, present)
    rises = _induce(text, rising, {b: falls[b][::-1] for b in present}, present[::-1])
    rises[END] = np.array([len(text) - 1])
    return np.concatenate([x for b in present for x in (falls[b], rises[b][::-1])])


def _same_piece(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the pieces of the given sizes at ``a`` and ``b`` are equal."""
    same, active, k = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(active):
        equal = text[a[active] + k] == text[b[active] + k]
        same[active[~equal]] = False
        k += 1
        active = active[equal & (sizes[active] > k)]
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; ``text`` ends with its only 0.

    Leftmost smaller substrings are sorted by inducing and named by rank. Names that repeat are told apart by renaming
    them together with the names that follow, over ever doubled spans; their order then induces all others.
    """
    rising = rising_suffixes(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = _sort_from(text, rising, leftmost)
    order = order[is_leftmost[order]]
    sizes = np.zeros(len(text), np.int64)
    sizes[leftmost] = np.append(np.diff(leftmost), 0) + 1
    alike = sizes[order[1:]] == sizes[order[:-1]]
    alike[alike] = _same_piece(text, order[1:][alike], order[:-1][alike], sizes[order[1:][alike]])
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.append(0, np.cumsum(~alike))
    names, span = rank[leftmost], 1
    while len(names) and names.max() + 1 < len(names):
        following = np.zeros_like(names)
        following[: len(names) - span] = names[span:] + 1
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        span *= 2
    return _sort_from(text, rising, leftmost[np.argsort(names)])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position, the suffix before it in sorted order and the length of their common prefix within one text.

    Only where the characters before both suffixes differ is the prefix compared; elsewhere it is one shorter than at the
    position before.
    """
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    at = np.arange(len(text))
    left = text[at - 1]
    fresh = (left != text[before - 1]) | (left < FIRST_BYTE) | (at == 0) | (before == 0)
    own = np.flatnonzero(fresh)
    lengths, active, k = np.zeros(len(text), np.int64), own, 0
    while len(active):
        a, b = text[active + k], text[before[active] + k]
        active = active[(a == b) & (a >= FIRST_BYTE) & (before[active] != active)]
        k += 1
        lengths[active] = k
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return before, np.maximum(lengths[last] - (at - last), 0)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, where a string of ``length`` bytes starts that also starts anywhere else in the texts."""
    whole = joined(texts)
    before, common = permuted_common_prefixes(whole, suffix_array(whole))
    hits = np.flatnonzero(common >= length)
    marked = np.zeros(len(whole), bool)
    marked[hits] = marked[before[hits]] = True
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [np.flatnonzero(marked[a:b]) for a, b in zip(starts, starts[1:])]
