"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of integers, so results are exact.  Every row stores its angle to
the nearest of a few reference directions.  With an anchor's angle to the same direction, the
triangle inequality bounds the angle between the two, and with their lengths the score.
Rows with similar angles form a window; an anchor is scored only against windows whose
bounds, widened for rounding, reach into the scores it looks for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .cells import by_length, cell_numbers, compare_parts, first_ids, first_of_each, highest, in_parts, meetings, plan_parts, real_vectors, send_queries
from .near_vectors import choose_pivots

SCALE = 256
REFERENCES = 32
WINDOWS = 64  # by angle, of each reference direction
SAMPLE = 2048  # rows from which references are chosen and first score bounds taken
_ANGLE = 1e-6  # bounds are widened by this
_EXACT = 1 << 53


def integers(vector: Column, scale: int = SCALE) -> Column:
    """Each component as ``floor(scale * x)``, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return np.rint(a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def lengths_of(x: np.ndarray) -> np.ndarray:
    return np.linalg.norm(x.astype(np.float64), axis=1)


def angles(x: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of rows to unit directions; a right angle for zero vectors."""
    return np.arccos(np.clip(x @ references.T / np.maximum(lengths_of(x), 1e-300)[:, None], -1, 1))


def score_bounds(anchors: np.ndarray, references: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score each anchor can have with a row of each window.

    ``stats`` has a row for each window: its reference, least and largest angle, least and largest length.
    """
    own = angles(anchors, references)[:, stats[:, 0].astype(int)]
    near = np.maximum(np.maximum(own - stats[:, 2], stats[:, 1] - own) - _ANGLE, 0)
    least, most = own + stats[:, 1], own + stats[:, 2]
    # The sum of both angles, folded back at half a turn, is largest at an end or at the fold.
    far = np.where((least <= np.pi) & (most >= np.pi), np.pi, np.maximum(np.minimum(most, 2 * np.pi - most), np.minimum(least, 2 * np.pi - least)))
    far = np.minimum(far + _ANGLE, np.pi)
    size = lengths_of(anchors)[:, None]
    high, low = np.cos(near), np.cos(far)
    high = size * np.where(high >= 0, stats[:, 4], stats[:, 3]) * high
    low = size * np.where(low >= 0, stats[:, 3], stats[:, 4]) * low
    slack = 1 + 1e-9 * size * stats[:, 4]
    return low - slack, high + slack


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its first ``positives`` other rows of the same label, by score, then
    by smaller id.  Its negatives for a positive are the first ``negatives`` rows of other labels
    whose score is ``low`` to ``high`` per cent of the positive's.  Rows with a null id, label or
    vector, without components, or with null or non-finite ones take no part; vectors of
    different lengths never meet.  Zero vectors score 0.  Repeated rows count once.  An anchor
    id with several rows asks with the smallest.
    """
    spark = rows.sparkSession
    path = work_dir(spark, "hard-negatives")

    def whole(table: DataFrame) -> DataFrame:
        known = real_vectors(table, id_col, vector_col, label=F.col(label_col)).where("label is not null")
        return known.select("id", "label", integers(F.col("v"), scale).alias("v"))

    # An anchor may find itself among its positives, so one more is kept.
    first_ids(whole(rows), max(positives, negatives) + 1, "label", "v").write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    asking = whole(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")
    label_type = dict(distinct.dtypes)["label"]
    sample = distinct.orderBy(F.xxhash64(F.get("ids", F.lit(0)), "v")).limit(SAMPLE).toArrow()
    known = {n: (x, choose_pivots(_directions(x), REFERENCES, 0.9), np.array(sample["label"].to_pylist(), object)[at],
                 np.array([i[0] for i in sample["ids"].to_pylist()], np.int64)[at])
             for n, at, x in by_length(sample["v"].combine_chunks())} if sample.num_rows else {}

    def references(length: int) -> np.ndarray:
        # Vectors of a length that the sample lacks are rare; one direction is enough for them.
        return known[length][1] if length in known else np.eye(1, length)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, x in by_length(batch["v"]):
                angle = angles(x, references(length))
                near = angle.argmin(axis=1)
                angle = angle[np.arange(len(x)), near]
                window = np.minimum((angle / np.pi * WINDOWS).astype(np.int64), WINDOWS - 1)
                part = batch.take(pa.array(at))
                yield pa.record_batch([*part.columns, pa.array(cell_numbers(length, near * WINDOWS + window)), pa.array(angle), pa.array(lengths_of(x))],
                                      names=[*batch.schema.names, "cell", "angle", "size"])

    distinct.select("label", "v", "ids").mapInArrow(assign, f"label {label_type}, v array<long>, ids array<long>, cell long, angle double, size double").write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    # At most REFERENCES * WINDOWS windows for each length.
    seen = assigned.groupBy("cell").agg(F.count(F.lit(1)), F.min("angle"), F.max("angle"), F.min("size"), F.max("size")).orderBy("cell").collect()
    plan = plan_parts({r.cell: r[1] for r in seen})
    cells = np.array([r.cell for r in seen], np.int64)
    stats = np.array([((r.cell & 0xFFFFFFFF) // WINDOWS, *r[2:]) for r in seen]).reshape(-1, 5)
    placed = in_parts(assigned.drop("angle", "size"), plan)

    def overlapping(wanted_range):
        """Windows that may hold a score between the least and the largest one that an anchor looks for."""
        def wanted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for length, at, x in by_length(batch["v"]):
                here = np.flatnonzero(cells >> 32 == length)
                least, most = score_bounds(x, references(length), stats[here])
                part = batch.take(pa.array(at))
                hit = np.zeros(least.shape, bool)
                for floor, ceiling in wanted_range(part, x, known.get(length)):
                    hit |= (most >= floor[:, None]) & (least <= ceiling[:, None])
                row, window = np.nonzero(hit)
                found.append((at[row], cells[here[window]]))
            return tuple(np.concatenate(c) for c in zip(*found, strict=True))
        return wanted

    def score_range(part: pa.RecordBatch, x: np.ndarray, seen: tuple | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """From the score of enough sampled rows of the anchor's label: its positives score at least that."""
        floor = np.full(len(x), -np.inf)
        if seen:
            own, ids = np.array(part["label"].to_pylist(), object), part["id"].to_numpy()
            scores = np.where((own[:, None] == seen[2]) & (ids[:, None] != seen[3]), products(x, seen[0]).astype(np.float64), -np.inf)
            if scores.shape[1] >= positives:
                floor = np.partition(scores, -positives, axis=1)[:, -positives]
        yield floor, np.full(len(x), np.inf)

    def negative_ranges(part: pa.RecordBatch, x: np.ndarray, seen: tuple | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores = [[p["score"] for p in ps] for ps in part["positives"].to_pylist()]
        for k in range(positives):
            one = np.array([s[k] if k < len(s) else np.nan for s in scores])
            yield low * one / 100, high * one / 100

    def same_label(rows: pa.Table, queries: pa.Table) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
        """Anchors, rows, their scores and whether their labels agree, cell by cell."""
        if rows.num_rows and queries.num_rows:
            (_, _, x), = by_length(rows["v"].combine_chunks())
            (_, _, q), = by_length(queries["v"].combine_chunks())
            names = {n: i for i, n in enumerate(rows["label"].unique().to_pylist())}
            label = np.array([names[n] for n in rows["label"].to_pylist()])
            own = np.array([names.get(n, -1) for n in queries["label"].to_pylist()])
            for cell, some in meetings(rows, queries):
                yield some, cell, products(q[some], x[cell]), own[some][:, None] == label[cell]

    def gather(rows: pa.Table, found: list, count: int) -> tuple[np.ndarray, ...]:
        """The first ``count`` finds of each asking number."""
        who, what, score = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*found, strict=True) if found else ([], [], [])))
        first = np.array([i[0] for i in rows["ids"].to_pylist()], np.int64)
        best = first_of_each(who, score, first[what], count)
        return who[best], what[best], score[best]

    def nearest_positives(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        for some, cell, score, same in same_label(rows, queries):
            who, what = highest(np.where(same, score.astype(np.float64), -np.inf), positives + 1)
            found.append((some[who], what + cell.start, score[who, what]))
        who, what, score = gather(rows, found, positives + 1)
        return pa.table({"anchor_id": queries["id"].take(pa.array(who)), "score": score, "ids": rows["ids"].take(pa.array(what))})

    def near_negatives(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        wanted = np.array([[*(p["score"] for p in ps), *[-1] * (positives - len(ps))] for ps in queries["positives"].to_pylist()], np.int64).reshape(-1, positives)
        for some, cell, score, same in same_label(rows, queries):
            for k in range(positives):
                limit = wanted[some, k][:, None]
                fits = ~same & (low * limit <= 100 * score) & (100 * score <= high * limit)
                who, what = highest(np.where(fits, score.astype(np.float64), -np.inf), negatives)
                found.append((some[who] * positives + k, what + cell.start, score[who, what]))
        who, what, score = gather(rows, found, negatives)
        return pa.table({"anchor_id": queries["id"].take(pa.array(who // positives)), "k": who % positives, "score": score, "ids": rows["ids"].take(pa.array(what))})

    send_queries(asking, plan, overlapping(score_range)).write.parquet(f"{path}/asked")
    own = compare_parts(placed, spark.read.parquet(f"{path}/asked"), nearest_positives, "anchor_id long, score long, ids array<long>")
    one = own.select("anchor_id", "score", F.explode("ids").alias("id")).where("id <> anchor_id")
    best = _ranked(one, positives, "anchor_id").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asking.join(best, asking.id == best.anchor_id).select("id", "label", "v", "positives").write.parquet(f"{path}/positives")
    paired = spark.read.parquet(f"{path}/positives")
    send_queries(paired, plan, overlapping(negative_ranges)).write.parquet(f"{path}/paired")
    other = compare_parts(placed, spark.read.parquet(f"{path}/paired"), near_negatives, "anchor_id long, k long, score long, ids array<long>")
    found = _ranked(other.select("anchor_id", "k", "score", F.explode("ids").alias("id")), negatives, "anchor_id", "k")
    chosen = paired.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("k", "positive"))
    return found.withColumnRenamed("id", "negative_id").join(chosen, ["anchor_id", "k"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", "negative_id", F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))


def _directions(x: np.ndarray) -> np.ndarray:
    """The non-zero rows at length 1, or one axis if there is none."""
    size = lengths_of(x)
    return x[size > 0] / size[size > 0, None] if np.any(size > 0) else np.eye(1, x.shape[1])


def _ranked(found: DataFrame, count: int, *asking: str) -> DataFrame:
    """The first ``count`` ids by score for each of ``asking``, each id once by its best score."""
    once = found.repartition("anchor_id").groupBy(*asking, "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(Window.partitionBy(*asking).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count)
