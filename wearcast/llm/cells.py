"""Compare query vectors with those rows of a table that lie in chosen cells.

Each row lies in one or more numbered cells, and each query names the cells it wants to
see.  Cells are packed into parts of about equal size, a large cell over several, and a
query is sent once to each part it needs.  A part that many queries want is compared
with them in blocks.  No task holds more than one part and one block of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import find

PART_ROWS = 8192
QUERY_ROWS = 8192
_LENGTH_BIT = 32  # a cell's number starts with the length of its vectors
_PAIRS = 1 << 22  # compared at a time


def real_vectors(table: DataFrame, id_col: str, vector_col: str, **others: Column) -> DataFrame:
    """``id``, ``v`` and other columns of rows whose id is known and whose components are all finite numbers."""
    kind = "array<float>" if dict(table.dtypes)[vector_col] == "array<float>" else "array<double>"
    own = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v"), *(c.alias(n) for n, c in others.items()))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return own.where(F.col("id").isNotNull() & (F.size("v") > 0) & finite)


def first_ids(rows: DataFrame, count: int, *same: str) -> DataFrame:
    """One row for all that agree in ``same``, with the smallest ``count`` of their ids in order."""
    keys = ["hash", *same]
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("id"))
    few = rows.withColumn("hash", F.xxhash64(*same)).withColumn("rank", rank).where(F.col("rank") <= count)
    return few.groupBy(*keys).agg(F.sort_array(F.collect_set("id")).alias("ids")).drop("hash")


def by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length that occurs, the places of its vectors, and these as a matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        yield n, at, vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), n)


def cell_numbers(length: int, cells: np.ndarray) -> np.ndarray:
    return (length << _LENGTH_BIT) + cells.astype(np.int64)


def plan_parts(counts: dict[int, int]) -> np.ndarray:
    """Rows ``cell, first part, number of parts``, ascending by cell."""
    plan, last, room, length = [], -1, 0, None
    for cell, n in sorted(counts.items()):
        if n > room or cell >> _LENGTH_BIT != length:
            parts = -(-n // PART_ROWS)
            plan.append((cell, last + 1, parts))
            last, room = last + parts, max(0, PART_ROWS - n)
        else:
            plan.append((cell, last, 1))
            room -= n
        length = cell >> _LENGTH_BIT
    return np.array(plan, np.int64).reshape(-1, 3)


def in_parts(rows: DataFrame, plan: np.ndarray) -> DataFrame:
    """``rows`` with the ``part`` that each belongs to by its ``cell`` and first id."""
    # The plan has one short row for each cell, and callers bound the number of cells.
    table = rows.sparkSession.createDataFrame(plan.tolist(), "cell long, first long, parts long")
    return rows.join(F.broadcast(table), "cell").withColumn("part", F.col("first") + F.pmod(F.xxhash64(F.get("ids", F.lit(0))), "parts")).drop("first", "parts")


def send_queries(queries: DataFrame, plan: np.ndarray, wanted: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``queries`` once for each part they need, with ``part`` and the ``cells`` they want there.

    ``wanted`` gives pairs of a row of the batch and a cell.
    """
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, len(whole), 500):
                batch = whole.slice(a, 500)
                row, cell = wanted(batch)
                at = find(plan[:, 0], cell)
                row, cell, at = (x[at >= 0] for x in (row, cell, at))
                parts = plan[at, 2]
                begin = np.cumsum(parts) - parts
                part = np.repeat(plan[at, 1], parts) + np.arange(parts.sum()) - np.repeat(begin, parts)
                row, cell = np.repeat(row, parts), np.repeat(cell, parts)
                order = np.lexsort((cell, part, row))
                row, cell, part = row[order], cell[order], part[order]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
                cells = pa.ListArray.from_arrays(pa.array(np.append(new, len(row)), pa.int32()), pa.array(cell, pa.int64()))
                sent = batch.take(pa.array(row[new]))
                yield pa.record_batch([*sent.columns, pa.array(part[new], pa.int64()), cells], names=[*batch.schema.names, "part", "cells"])

    names = ", ".join(f"{n} {t}" for n, t in queries.dtypes)
    return queries.mapInArrow(send, f"{names}, part long, cells array<long>")


def compare_parts(rows: DataFrame, sent: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The results of ``compare(rows, queries)`` over each part and each block of queries sent there."""
    blocks = sent.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("blocks"))
    own = rows.join(blocks, "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    asked = sent.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")

    def ordered(a: pa.Table, b: pa.Table) -> pa.Table:
        # Rows of one cell lie together, those with smaller ids first.
        first = np.array([i[0] for i in a["ids"].to_pylist()], np.int64)
        return compare(a.take(np.lexsort((first, a["cell"].to_numpy()))), b)

    return own.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(ordered, schema)


def meetings(rows: pa.Table, queries: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """The rows of each cell with queries that want it, a bounded number of pairs at a time."""
    cells = queries["cells"].combine_chunks()
    owner, cell = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()
    order = np.argsort(cell, kind="stable")
    owner, cell = owner[order], cell[order]
    names, begin, count = np.unique(rows["cell"].to_numpy(), return_index=True, return_counts=True)
    for name, a, n in zip(names.tolist(), begin.tolist(), count.tolist(), strict=True):
        asking = owner[np.searchsorted(cell, name): np.searchsorted(cell, name, side="right")]
        for k in range(0, len(asking), max(1, _PAIRS // n)):
            yield slice(a, a + n), asking[k: k + max(1, _PAIRS // n)]


def highest(scores: np.ndarray, count: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of the ``count`` highest scores of each query, with all that tie with the last of them."""
    n = scores.shape[1]
    if n > count:
        least = np.partition(scores, n - count, axis=1)[:, n - count]
        found = (scores >= least[:, None] - slack) & (scores > -np.inf)
    else:
        found = scores > -np.inf
    return np.nonzero(found)


def first_of_each(query: np.ndarray, score: np.ndarray, row_id: np.ndarray, count: int) -> np.ndarray:
    """The places of each query's first ``count`` entries by score, then by smaller id."""
    order = np.lexsort((row_id, -score, query))
    query = query[order]
    begin = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(begin, np.diff(np.append(begin, len(query))))
    return order[rank < count]
