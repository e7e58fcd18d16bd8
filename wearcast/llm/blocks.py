"""Find what recurs across a corpus without shuffling every item of it.

Documents are dealt by hash into blocks of a few megabytes.  Each block sends,
for every range of hash values, one packed array of the distinct cells its items
fall in: one to three bytes an item instead of a shuffled row.  The task that
owns a range merges these partial sketches and answers each block with those of
its cells that other blocks hold too.  A block sends a cell once however often
it occurs there, so no item can make one task large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
_CELL_BITS = 28
PACKED = "range int, block int, cells binary, spread binary"
_ARROW = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("cells", pa.binary()), ("spread", pa.binary())])


def deal_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``rest`` and ``block`` of every row, and the number of blocks.

    ``rest`` is a struct of the other columns.  The number of blocks follows from the
    total length of all texts, so blocks stay small.
    """
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    n = max(1, math.ceil(size / BLOCK_BYTES))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    rest = F.struct(*others or [F.lit(True).alias("none")]).alias("rest")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), rest)
    return own.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")), n


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes; ascending ones should come as differences."""
    width = values.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def steps(ascending: np.ndarray) -> np.ndarray:
    """Differences of an ascending array, the first value kept; ``cumsum`` undoes it."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def codes(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Each hash's range and cell as one number, ascending by range."""
    high, low = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    return ((high * np.uint64(ranges)) >> np.uint64(32) << np.uint64(_CELL_BITS)) | (low >> np.uint64(32 - _CELL_BITS))


def by_range(sorted_codes: np.ndarray, shift: int = _CELL_BITS) -> Iterable[tuple[int, slice]]:
    """The ranges present in ascending codes, each with its slice."""
    owner = (sorted_codes >> np.uint64(shift)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(cuts, np.append(cuts, len(owner))[1:], strict=True):
        yield int(owner[a]), slice(a, b)


def shared_cells(blocked: DataFrame, ranges: int, hashes: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """For each block and range, the block's cells that also occur in other blocks.

    ``hashes`` gives the items of a block.  ``spread`` holds how many blocks have
    each cell.  Two items may fall in one cell, so counts are never too low.
    """

    def sketch(table: pa.Table) -> pa.Table:
        found = np.unique(codes(hashes(table), ranges))
        block = table["block"][0].as_py()
        rows = [(r, block, pack(steps(found[s].astype(np.uint32) & np.uint32((1 << _CELL_BITS) - 1))), b"")
                for r, s in by_range(found)]
        return _table(rows)

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(x, np.uint32), dtype=np.uint32) for x in table["cells"].to_pylist()]
        cells, spread = np.unique(np.concatenate(parts), return_counts=True)
        cells, spread = cells[spread > 1], spread[spread > 1].astype(np.uint32)
        rows = []
        for r, block, own in zip(table["range"].to_pylist(), table["block"].to_pylist(), parts, strict=True):
            at = find(cells, own)
            at = at[at >= 0]
            if len(at):
                rows.append((r, block, pack(steps(cells[at])), pack(spread[at])))
        return _table(rows)

    sketches = blocked.groupBy("block").applyInArrow(sketch, PACKED)
    return sketches.groupBy("range").applyInArrow(merge, PACKED)


def shared_codes(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's shared cells as ascending codes, with the number of blocks that hold each."""
    parts = sorted(zip(*(answers[c].to_pylist() for c in ("range", "cells", "spread")), strict=True))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    cells = [np.cumsum(unpack(c, np.uint32), dtype=np.uint64) | np.uint64(r << _CELL_BITS) for r, c, _ in parts]
    return np.concatenate(cells), np.concatenate([unpack(s, np.uint32) for *_, s in parts])


def find(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in an ascending array, or -1."""
    if not len(ascending):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ascending, wanted), len(ascending) - 1)
    return np.where(ascending[at] == wanted, at, -1)


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table(list(zip(*rows, strict=True)) or [[]] * 4, schema=_ARROW)
