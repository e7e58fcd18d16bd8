"""Find the nearest vectors to a set of queries by cross-polytope hashing.

A few tables each turn all vectors by their own pseudo-random rotation (sign changes and
fast Hadamard transforms) and assign them to the nearest signed axis.  A query visits the
rows of its nearest axes in every table, and what it finds is ranked by exact inner
products.  How many axes a query visits follows from the data: a bounded sample of queries
is answered by brute force, and the number is the least that finds enough of those answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .cells import (by_length, cell_numbers, compare_parts, first_ids, first_of_each, highest, in_parts, meetings, plan_parts, real_vectors,
                    send_queries)

TABLES = 4
RECALL = 0.95  # of the sampled queries' nearest vectors
SAMPLE = 200  # queries answered by brute force
_TIE = 1e-9


def rotate(x: np.ndarray, axes: int, table: int) -> np.ndarray:
    """The vectors scaled to length 1 and turned by the table's rotation, filled up with zeros to ``axes``."""
    y = np.zeros((len(x), axes), np.float64)
    y[:, : x.shape[1]] = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    signs = np.random.default_rng([table, x.shape[1]]).choice([-1.0, 1.0], (3, axes))
    for sign in signs:
        y *= sign
        step = 1
        while step < axes:
            pair = y.reshape(len(y), -1, 2, step)
            y = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(y), axes)
            step *= 2
        y /= math.sqrt(axes)
    return y


def signed(turned: np.ndarray) -> np.ndarray:
    """How near a turned vector is to each axis, then to each axis's opposite."""
    return np.concatenate([turned, -turned], axis=1)


def axes_for(length: int, total: int) -> int:
    """A power of two that holds the vectors and grows as the square root of their number."""
    return 1 << math.ceil(math.log2(max(length, math.isqrt(total), 2)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = RECALL, tables: int = TABLES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the largest inner product found for each query.

    Ties go to the smaller id.  A query never finds its own id.  Rows with a null id and
    vectors that are null, empty, zero or hold null or non-finite components take no part, and
    vectors of different lengths never meet.  Repeated rows count once; if an id has several
    vectors, it is found by the best of them and asks with the smallest.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "nearest")
    nonzero = F.exists("v", lambda x: x != 0)
    keep = count + 1  # one may be the query itself
    first_ids(real_vectors(vectors, id_col, vector_col).where(nonzero), keep, "v").write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    total = distinct.count()
    asking = real_vectors(queries, id_col, vector_col).where(nonzero).groupBy("id").agg(F.min("v").alias("v"))
    kind = dict(distinct.dtypes)["v"]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, len(whole), 1000):
                batch = whole.slice(a, 1000)
                for length, at, x in by_length(batch["v"]):
                    axes = axes_for(length, total)
                    rows = batch.take(pa.array(at))
                    cells = [cell_numbers(length, 2 * axes * t + signed(rotate(x, axes, t)).argmax(axis=1)) for t in range(tables)]
                    yield pa.record_batch([*rows.columns, pa.FixedSizeListArray.from_arrays(np.stack(cells, 1).ravel(), tables).cast(pa.list_(pa.int64()))],
                                          names=["v", "ids", "own"])

    distinct.select("v", "ids").mapInArrow(assign, f"v {kind}, ids array<long>, own array<long>").write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    sample = asking.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    visited = axes_to_visit(assigned, sample, count, total, recall, tables)

    def wanted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length, at, x in by_length(batch["v"]):
            axes = axes_for(length, total)
            few = min(visited, 2 * axes)
            for t in range(tables):
                near = np.argpartition(-signed(rotate(x, axes, t)), few - 1, axis=1)[:, :few]
                rows.append(np.repeat(at, few))
                cells.append(cell_numbers(length, 2 * axes * t + near.ravel()))
        return np.concatenate(rows), np.concatenate(cells)

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            (_, _, x), = by_length(rows["v"].combine_chunks())
            (_, _, q), = by_length(queries["v"].combine_chunks())
            x, q = x.astype(np.float64), q.astype(np.float64)
            for cell, some in meetings(rows, queries):
                score = q[some] @ x[cell].T
                who, what = highest(score, keep, _TIE * np.abs(score).max())
                who, what = some[who], what + cell.start
                found.append((who, what, (q[who] * x[what]).sum(axis=1)))
        who, what, score = (np.concatenate(c) for c in zip((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), *found, strict=True))
        first = np.array([i[0] for i in rows["ids"].to_pylist()], np.int64)
        best = first_of_each(who, score, first[what], keep)
        begin = np.flatnonzero(np.diff(who[best], prepend=-1))
        entries = pa.StructArray.from_arrays([pa.array(-score[best]), rows["ids"].combine_chunks().take(pa.array(what[best]))], ["lost", "ids"])
        return pa.table({"query_id": queries["id"].take(pa.array(who[best][begin])),
                         "best": pa.ListArray.from_arrays(pa.array(np.append(begin, len(best)), pa.int32()), entries)})

    placed = assigned.select("v", "ids", F.explode("own").alias("cell"))
    counts = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}  # at most 2 * tables * axes for each length
    plan = plan_parts(counts)
    send_queries(asking, plan, wanted).write.parquet(f"{path}/sent")
    pairs = compare_parts(in_parts(placed, plan), spark.read.parquet(f"{path}/sent"), compare, "query_id long, best array<struct<lost: double, ids: array<long>>>")
    # A part answers a query with one short list.  The lists are merged before they are taken apart; a vector found in several tables counts once.
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("best")))), 1, keep)
    found = pairs.groupBy("query_id").agg(merged.alias("best")).select("query_id", F.explode("best").alias("found"))
    one = found.select("query_id", (-F.col("found.lost")).alias("score"), F.explode("found.ids").alias("vec_id"))
    once = one.where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def axes_to_visit(assigned: DataFrame, sample: pa.Table, count: int, total: int, recall: float, tables: int) -> int:
    """The least number of axes per table at which the sampled queries find this share of their nearest vectors."""
    if not sample.num_rows:
        return 1
    asked = {n: (at, q.astype(np.float64)) for n, at, q in by_length(sample["v"].combine_chunks())}
    ids = sample["id"].to_numpy()

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, first, own = (np.zeros(0, t) for t in (np.int64, np.float64, np.int64, np.int64))
        own = own.reshape(0, tables)
        for batch in batches:
            names = np.array([i[0] for i in batch["ids"].to_pylist()], np.int64)
            cells = batch["own"].flatten().to_numpy().reshape(-1, tables)
            for length, at, x in by_length(batch["v"]):
                if length in asked:
                    place, q = asked[length]
                    scores = np.where(ids[place][:, None] == names[at], -np.inf, q @ x.astype(np.float64).T)
                    who, what = highest(scores, count)
                    query, score = np.concatenate([query, place[who]]), np.concatenate([score, scores[who, what]])
                    first, own = np.concatenate([first, names[at[what]]]), np.concatenate([own, cells[at[what]]])
                    some = first_of_each(query, score, first, count)
                    query, score, first, own = query[some], score[some], first[some], own[some]
        yield pa.record_batch({"query": query, "score": score, "id": first, "own": pa.array(own.tolist(), pa.list_(pa.int64()))})

    near = assigned.mapInArrow(best, "query long, score double, id long, own array<long>").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count).toArrow()
    if not near.num_rows:
        return 1
    query, own = near["query"].to_numpy(), near["own"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
    needed = np.full(len(query), np.iinfo(np.int64).max)
    for length, (place, q) in asked.items():
        axes = axes_for(length, total)
        here = np.isin(query, place)
        row = np.searchsorted(place, query[here])
        for t in range(tables):
            nearness = signed(rotate(q, axes, t))
            axis = (own[here, t] - cell_numbers(length, np.int64(2 * axes * t))).astype(np.int64)
            needed[here] = np.minimum(needed[here], (nearness[row] > nearness[row, axis][:, None]).sum(axis=1) + 1)
    return int(np.sort(needed)[math.ceil(recall * len(needed)) - 1])


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
