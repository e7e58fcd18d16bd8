"""Encode texts with a public tokenizer file, each distinct piece of text once.

Byte-level and word-end BPE never merge across the gap before a word, so a text's
ids are those of its pieces, cut before spaces.  A task keeps the ids of pieces
it has met; most pieces of a text are common words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

_KEPT = 400_000  # pieces a task remembers before it starts anew, at most some 140 MB
_BATCH_BYTES = 2 << 20
_MARKS = frozenset(".,;:!?")
_JOINED = 256  # words encoded in one call
_ONE_BREAK = re.compile(r"[^\n]*[^\s]\n[^\s][^\n]*")
_SPACE_IN_GAP = re.compile(r"\s \s")
_BEFORE_GAP = re.compile(r"(?<=\S)(?= )")


class Numbered(dict):
    """Numbers pieces in the order they are first asked for."""

    def __init__(self):
        self.new = []

    def __missing__(self, piece):
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Token ids of whole texts; strings of special tokens count as ordinary text."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = Numbered(), np.zeros(0, np.uint32)
        self.begin = self.length = np.zeros(0, np.int64)  # where the ids of each known piece lie

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        if len(self.known) > _KEPT:
            self.forget()
        numbers: list[int] = []
        counts = []
        for text in texts:
            if _SPACE_IN_GAP.search(text):  # a gap of several spaces may be one token
                first, *pieces = _BEFORE_GAP.split(text)
                pieces = [p[1:] for p in pieces]
            else:
                first, *pieces = text.split(" ")
            numbers.append(self.known[(first,)])
            numbers.extend(map(self.known.__getitem__, pieces))
            counts.append(len(pieces) + 1)
        self._learn()
        number = np.array(numbers, np.int64)
        ends = np.cumsum(self.length[number])
        return self._ids_of(number), np.diff(ends[np.cumsum(counts) - 1], prepend=0) if counts else np.zeros(0, np.int64)

    def _ids_of(self, number: np.ndarray) -> np.ndarray:
        """The ids of known pieces, end to end."""
        length = self.length[number]
        ends = np.cumsum(length)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[number] - ends + length, length)]

    def _learn(self) -> None:
        """Encode the new pieces; words, marks after words and single line breaks are encoded apart."""
        new, known, first = self.known.new, self.known, len(self.length)
        if not new:
            return
        words, others, marked, broken = [], [], [], []
        for i, p in enumerate(new):  # grows while parts of pieces are added
            if type(p) is tuple:
                others.append(i)
            elif p.isalpha():
                words.append(i)
            elif p[-1:] in _MARKS and p[-2:-1].isalpha() and "\n" not in p:
                marked.append((i, known[p[:-1]], known[(p[-1],)]))
            elif _ONE_BREAK.fullmatch(p):
                before, after = p.split("\n")
                broken.append((i, known[before], known[("\n",)], known[(after,)]))
            else:
                others.append(i)
        known.new = []
        self.begin, self.length = (np.concatenate([x, np.zeros(len(new), np.int64)]) for x in (self.begin, self.length))
        self._keep(first + np.array(words, np.int64), *self._encode_words([" " + new[i] for i in words]))
        self._keep(first + np.array(others, np.int64), *self._encode_each([p[0] if type(p := new[i]) is tuple else " " + p for i in others]))
        for joined in (marked, broken):  # what stands before a break may end in a mark
            if joined:
                parts = np.array(joined, np.int64)
                self._keep(first + parts[:, 0], self._ids_of(parts[:, 1:].ravel()), self.length[parts[:, 1:]].sum(axis=1))

    def _keep(self, number: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        self.begin[number], self.length[number] = len(self.ids) + np.cumsum(length) - length, length
        self.ids = np.concatenate([self.ids, ids])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of letters many at a time, and count the ids of each."""
        groups = [words[a: a + _JOINED] for a in range(0, len(words), _JOINED)]
        ids, length = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for group, e in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            found, counts = np.array(e.ids, np.uint32), np.bincount(np.array(e.word_ids, np.int64))
            if len(counts) != len(group):  # the tokenizer does not take one of them for a single word
                found, counts = self._encode_each(group)
            ids.append(found)
            length.append(counts)
        return np.concatenate(ids), np.concatenate(length)


encoder = lru_cache(maxsize=1)(Encoder)


def encode_rows(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small batches of rows with the ids of column ``text`` and their count by row, ``end_id`` after each text.

    Null text counts as empty.
    """
    own = encoder(tokenizer_file)
    try:
        for batch in batches:
            size = np.cumsum(np.array([len(t or "") for t in batch["text"].to_pylist()], np.int64))
            for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // _BATCH_BYTES)) + 1):
                if not len(cut):
                    continue
                rows = batch.slice(cut[0], len(cut))
                ids, counts = own.encode([t or "" for t in rows["text"].to_pylist()])
                yield rows, np.insert(ids, np.cumsum(counts), end_id), counts + 1
    finally:
        own.forget()  # the worker process goes on to other tasks
        pa.default_memory_pool().release_unused()


def ids_column(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each row's ids as little-endian unsigned 32-bit integers in one binary value."""
    offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4").tobytes())])
