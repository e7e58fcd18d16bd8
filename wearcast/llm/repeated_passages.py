"""Cut passages that an earlier document already holds.

A window is a run of ``length`` consecutive words of one document.  A word goes
if some window over it also occurs in a document with a smaller id, so each
passage stays in the first document that has it.  Windows are judged on the
input, not on what earlier cuts leave.

Almost all windows of a corpus occur once.  Merged sketches that never count too
low (``blocks.shared_cells``) pass only windows that seem to recur; those are then
grouped exactly on 96 bits of hash.  Windows that recur within one block alone are
settled there.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .blocks import by_range, codes, deal_blocks, find, pack, shared_cells, shared_codes, steps, unpack
from .words import Words, hash_windows, hash_words

WINDOW = 13
_HELD = "range int, block int, h1 binary, h2 binary, first binary, last binary"
_ARROW = pa.schema([("range", pa.int32()), ("block", pa.int32()), *((c, pa.binary()) for c in ("h1", "h2", "first", "last"))])
_NO_ID = np.iinfo(np.int64).max


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with its kept text, and ``n_words`` and ``n_removed``.

    Returns ``doc_id, text, n_words, n_removed, rest``; ``rest`` is a struct of the
    other columns.  The kept words are joined by single spaces.  Null text counts as
    empty; texts shorter than a window stay whole; rows with the same id count as one
    document; a null id ranks after all others.
    """
    blocked, n = deal_blocks(docs, id_col, text_col)
    ranges = max(1, n // 3)

    def windows(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = hash_words(table["text"])
        h1, at = hash_windows(words, length)
        ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        return words, h1, at, ids[words.owner()[at]] if len(at) else at

    def second(words: Words, at: np.ndarray) -> np.ndarray:
        h2, all_at = hash_windows(words, length, seed=1)
        return h2[np.searchsorted(all_at, at)].astype(np.uint32)

    def held(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's windows that other blocks may hold too, with the first and last document."""
        if not docs.num_rows or not answers.num_rows:
            return _ARROW.empty_table()
        words, h1, at, ids = windows(docs)
        seen = find(shared_codes(answers)[0], codes(h1, ranges)) >= 0
        h1, h2, ids = h1[seen], second(words, at[seen]), ids[seen]
        order, cuts = _grouped(h1, h2, ids)
        first, last = ids[order][cuts], ids[order][np.append(cuts, len(order))[1:] - 1]
        h1, h2 = h1[order][cuts], h2[order][cuts]
        block = docs["block"][0].as_py()
        return _rows([(r, block, h1[s], h2[s], first[s], last[s]) for r, s in by_range(codes(h1, ranges))])

    def earliest(table: pa.Table) -> pa.Table:
        """Answer each block with the windows that an earlier document elsewhere or there holds."""
        parts = [_read(row) for row in table.to_pylist()]
        h1, h2, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, cuts = _grouped(h1, h2, first)
        least = np.empty_like(first)
        least[order] = np.repeat(first[order][cuts], np.diff(np.append(cuts, len(order))))
        rows, a = [], 0
        for r, block, part in zip(table["range"].to_pylist(), table["block"].to_pylist(), parts, strict=True):
            s = np.arange(a, a := a + len(part[0]))
            s = s[least[s] < last[s]]
            if len(s):
                rows.append((r, block, h1[s], h2[s], least[s], least[s]))
        return _rows(rows)

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, h1, at, ids = windows(docs)
        least = ids.copy()
        ordered = np.sort(h1)
        twice = np.flatnonzero(find(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), h1) >= 0)
        if len(twice):
            order, cuts = _grouped(h1[twice], second(words, at[twice]), ids[twice])
            least[twice[order]] = np.repeat(ids[twice[order]][cuts], np.diff(np.append(cuts, len(order))))
        if answers.num_rows:
            known = [_read(row) for row in answers.sort_by("range").to_pylist()]
            k1, k2, first, _ = (np.concatenate(x) for x in zip(*known, strict=True))
            hit = np.flatnonzero(find(k1, h1) >= 0)
            # Windows that share the first hash lie side by side, so step on until the second agrees.
            place, h2 = np.searchsorted(k1, h1[hit]), second(words, at[hit])
            while len(hit):
                same = k2[place] == h2
                least[hit[same]] = np.minimum(least[hit[same]], first[place[same]])
                on = ~same & (place + 1 < len(k1))
                on[on] = k1[place[on] + 1] == k1[place[on]]
                hit, place, h2 = hit[on], place[on] + 1, h2[on]
        gone = at[least < ids]
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, gone, 1)
        np.add.at(edge, gone + length, -1)
        keep = np.cumsum(edge[:-1]) == 0
        texts = [b" ".join(compress((t or "").encode().split(), keep[a:b].tolist())).decode()
                 for t, a, b in zip(docs["text"].to_pylist(), words.bounds, words.bounds[1:], strict=False)]
        kept = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
        n_words = np.diff(words.bounds)
        return pa.table({"doc_id": docs["doc_id"], "text": pa.array(texts, pa.string()), "n_words": n_words,
                         "n_removed": n_words - np.diff(kept), "rest": docs["rest"]})

    answers = shared_cells(blocked, ranges, lambda table: windows(table)[1])
    found = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(held, _HELD)
    first = found.groupBy("range").applyInArrow(earliest, _HELD)
    result = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), blocked.schema["rest"]])
    return blocked.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(cut, result)


def _grouped(h1: np.ndarray, h2: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by window, then id, and where each window starts in it."""
    order = np.lexsort((ids, h2, h1))
    a, b = h1[order], h2[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order, np.flatnonzero(new)


def _rows(rows: list[tuple]) -> pa.Table:
    packed = [(r, block, pack(steps(h1)), pack(h2), pack(first), pack(last)) for r, block, h1, h2, first, last in rows]
    return pa.table(list(zip(*packed, strict=True)), schema=_ARROW) if packed else _ARROW.empty_table()


def _read(row: dict) -> tuple[np.ndarray, ...]:
    return (np.cumsum(unpack(row["h1"], np.uint64), dtype=np.uint64), unpack(row["h2"], np.uint32),
            unpack(row["first"], np.int64), unpack(row["last"], np.int64))


def passage_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
