"""Words of UTF-8 texts as 64-bit hashes, computed column-wise with NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes depend only on a word's bytes, so
they agree between tasks, sessions and machines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_SLICE = 1 << 18  # bytes hashed at a time
_LONG_WORD = 1 << 16  # longer words are hashed one by one

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A"): ord("Z") + 1] = _BYTE[ord("a"): ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(_SLICE + _LONG_WORD, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_SLICE + _LONG_WORD, pow(_BASE, -1, 1 << 64), np.uint64))
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


class Words(NamedTuple):
    """Hashes of all words in order; text i owns words ``bounds[i]:bounds[i + 1]``.

    ``begin`` and ``end`` are byte positions in ``data``, the texts' joined bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def joined_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Hash every word of every text; with ``fold_case``, A-Z count as a-z."""
    data, at = joined_bytes(texts)
    inside = _IN_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    firsts = at[:-1][at[:-1] < len(data)]
    before[firsts] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[firsts[firsts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    table = _BYTE_FOLDED if fold_case else _BYTE
    hashes = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + _SLICE, side="right")))
        base, stop = begin[i], end[j - 1]
        if stop - base < len(_POWER):
            total = np.zeros(stop - base + 1, np.uint64)
            np.cumsum(table[data[base:stop]] * _POWER[: stop - base], out=total[1:])
            hashes[i:j] = (total[end[i:j] - base] - total[begin[i:j] - base]) * _INVERSE[begin[i:j] - base]
        i = j
    for i in np.flatnonzero(end - begin > _LONG_WORD):
        word = data[begin[i]: end[i]].tobytes()
        hashes[i] = xxhash.xxh3_64_intdigest(word.lower() if fold_case else word)
    return Words(mix(hashes), np.searchsorted(begin, at), begin, end, data)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_windows(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and where each run starts."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.full(n, seed * 2 + 1, np.uint64)
    for k in range(length):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h += words.hashes[k: n + k]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    at = np.flatnonzero(np.arange(n) + length <= last)
    return mix(h[at]), at
