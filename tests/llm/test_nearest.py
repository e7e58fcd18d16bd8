import math

import numpy as np

from wearcast.llm import cells
from wearcast.llm.nearest import nearest_vectors, rotate

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def brute_force(rows, asking, count):
    """Of every query the ids and scores of the largest inner products, ties by id."""
    out = {}
    for i, q in asking:
        score = {}
        for j, x in rows:
            if j != i and len(x) == len(q):
                s = float(np.sum(np.float32(q).astype(float) * np.float32(x).astype(float)))
                score[j] = max(score.get(j, -math.inf), s)
        out[i] = sorted(((-s, j) for j, s in score.items()))[:count]
    return out


def test_rotation_keeps_inner_products():
    x = np.random.default_rng(1).normal(size=(20, 12))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert np.allclose(rotate(x, 32, 3) @ rotate(x, 32, 3).T, unit @ unit.T)


def test_recall_against_brute_force_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(cells, "PART_ROWS", 150)
    monkeypatch.setattr(cells, "QUERY_ROWS", 40)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 24))
    x[300:500] = x[300] + rng.normal(size=(200, 24)) * 0.01
    x[600:900] = x[600]  # one vector makes a fifth of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:30]], SCHEMA)
    got = nearest_vectors(table, table.where("vec_id % 10 = 0"), count=12).collect()
    truth = brute_force(rows, rows[::10], 12)
    hits = 0
    for i, want in truth.items():
        found = sorted((r for r in got if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 13))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        exact = {j: -s for s, j in brute_force(rows, [rows[i]], len(rows))[i]} if i % 100 == 0 else {}
        assert all(math.isclose(r.score, exact[r.vec_id], abs_tol=1e-12) for r in found if exact)
        hits += len({r.vec_id for r in found} & {j for _, j in want})
    assert hits >= 0.9 * 12 * len(truth)
    assert [r.vec_id for r in got if r.query_id == 700 and r.rank <= 5] == [600, 601, 602, 603, 604]


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.0, -1.0]), (3, [1.0, 0.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]),
            (7, [math.nan, 1.0]), (8, [None, 1.0]), (9, [math.inf, 1.0]), (None, [1.0, 0.0]), (2, [0.0, -1.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(table, table, recall=1.0).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (1, 1, 0, 0.5), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0
