"""Find groups of nearly equal embedding vectors.

A vector is described by the few pivots (reference vectors) nearest to it, in order of
number.  Each pivot has a list of the vectors near it.  Two vectors meet in the list of
the first pivot they share, and are verified by their cosine if they share enough
pivots.  Equal vectors count as one.  Long lists are split into blocks that are compared
two by two, and a comparison returns sums by vector, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .cells import by_length, cell_numbers
from .components import connected_components

COSINE = 0.95
NEAREST = 8
SHARED = 2
PIVOT_SAMPLE = 20_000  # vectors from which pivots are chosen
_BLOCK = 1500


def choose_pivots(sample: np.ndarray, count: int, apart: float = 0.6) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, none with a cosine over ``apart`` to another.

    Pivots inside one dense group would put its members in different orders.
    """
    chosen = np.zeros((0, sample.shape[1]))
    for part in np.array_split(sample, max(1, len(sample) // 256)):
        part = part[(part @ chosen.T).max(axis=1, initial=-1) <= apart]
        near = np.tril(part @ part.T > apart, -1)
        keep = np.zeros(len(part), bool)
        for i in range(len(part)):
            keep[i] = not np.any(near[i] & keep)
        chosen = np.concatenate([chosen, part[keep]])[:count]
        if len(chosen) == count:
            break
    return chosen


def group_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                       nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    ``n_links`` counts the other vectors found with at least ``cosine``; ``component_id``
    is the smallest id that links lead to; ``kept`` marks the vector with that id.
    Vectors that are null, zero, or hold null or non-finite components link with nothing, and
    vectors of different lengths never link.  A null id has null ``component_id`` and is not kept.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "near-vectors")
    own = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = own.where(F.col("vec_id").isNotNull() & finite)
    usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id"), "id").select("v").limit(PIVOT_SAMPLE).toArrow()["v"].combine_chunks()
    # Lists grow as the square root of the number of vectors, like the number of pivots.
    count = min(max(64, 2 * math.isqrt(total)), PIVOT_SAMPLE)
    pivots = {n: choose_pivots(_scaled(x), count).astype(np.float32) for n, _, x in by_length(sample)}

    def pivots_of(length: int) -> np.ndarray:
        # Vectors of a length that the sample lacks are rare; all of them meet at one pivot.
        return pivots[length] if length in pivots else np.eye(1, length, dtype=np.float32)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 2000):
                for length, at, x in by_length(batch["v"].slice(a, 2000)):
                    part, own = batch.take(pa.array(at + a)), pivots_of(length)
                    k = min(nearest, len(own))
                    near = np.argpartition(-(_scaled(x).astype(np.float32) @ own.T), k - 1, axis=1)[:, :k]
                    near = cell_numbers(length, np.sort(near, axis=1))
                    yield pa.record_batch({"id": part["id"], "copies": part["copies"], "v": part["v"],
                                           "pivots": pa.FixedSizeListArray.from_arrays(near.ravel(), k).cast(pa.list_(pa.int64()))})

    distinct.select("id", "copies", "v").mapInArrow(describe, "id long, copies long, v array<double>, pivots array<long>").write.parquet(f"{path}/described")
    described = spark.read.parquet(f"{path}/described")
    # Vectors that share enough pivots share one of these.
    lists = described.withColumn("pivot", F.explode(F.slice("pivots", 1, F.size("pivots") - F.least(F.size("pivots"), F.lit(shared)) + 1)))
    lengths = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = lists.join(F.broadcast(lengths), "pivot").withColumn("mine", mine).withColumn("other", other).select(
        "pivot", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "id", "copies", "v", "pivots")

    def verify(table: pa.Table) -> pa.Table:
        pivot, low, high = (table[c][0].as_py() for c in ("pivot", "low", "high"))
        ids, copies, mine = (table[c].to_numpy() for c in ("id", "copies", "mine"))
        unit = _units(table["v"].combine_chunks())
        names, place = np.unique(table["pivots"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        near = np.zeros((len(ids), len(names)), np.float32)
        k = len(place) // len(ids)
        near[np.repeat(np.arange(len(ids)), k), place] = 1
        before = near[:, names < pivot]
        link = (unit @ unit.T >= cosine) & (near @ near.T >= min(shared, k)) & (before @ before.T == 0)
        np.fill_diagonal(link, False)
        if low != high:
            link &= mine[:, None] != mine[None, :]
        some = link.any(axis=1)
        ids, link, links = ids[some], link[np.ix_(some, some)], (link @ copies)[some]
        label = ids.copy()
        while len(ids):
            least_near = np.minimum(label, np.where(link, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if np.array_equal(least_near, label):
                break
            label = least_near
        return pa.table({"id": ids, "links": links.astype(np.int64), "label": label})

    blocks.groupBy("pivot", "low", "high").applyInArrow(verify, "id long, links long, label long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    known = own.withColumn("v", F.when(F.col("vec_id").isNotNull(), F.col("v"))).join(classes, "v", "left")
    component = F.coalesce("component", "vec_id")
    return known.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def _units(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column scaled to length 1."""
    return _scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _scaled(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near copies each embedding has, its group, and whether it is the one to keep."""
    return group_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
