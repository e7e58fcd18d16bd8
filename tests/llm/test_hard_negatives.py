import math

import numpy as np

from wearcast.llm import cells
from wearcast.llm.hard_negatives import angles, mine_hard_negatives, products, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, asking, positives=5, negatives=10, low=30, high=90):
    whole = {i: ([math.floor(256 * c) for c in v], label) for i, v, label in rows}
    out = []
    for a in asking:
        q, own = whole[a]
        score = {i: sum(x * y for x, y in zip(q, v)) for i, (v, _) in whole.items() if len(v) == len(q)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][1] == own][:positives]:
            near = [i for i in order if whole[i][1] != own and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:negatives], 1)]
    return sorted(out)


def test_equals_brute_force_on_clusters_copies_and_scattered_vectors(spark, monkeypatch):
    monkeypatch.setattr(cells, "PART_ROWS", 100)
    monkeypatch.setattr(cells, "QUERY_ROWS", 20)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 8)) * rng.choice([0.1, 1, 3], (900, 1))
    x[100:300] = x[100] + rng.normal(size=(200, 8)) * 0.02
    x[300:500] = x[300]
    x[500:520] = 0
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, rng.integers(0, 4, 900), strict=True))]
    asking = list(range(0, 900, 9))
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:40]], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 9 = 0")).collect())
    assert got == brute_force(rows, asking)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 9.0], 2), (3, [0.5], 1), (4, [0.5], 2), (5, [0.4], 2), (6, [1.0], 1)]
    bad = [(10, None, 1), (11, [], 1), (12, [math.nan, 1.0], 1), (13, [None, 1.0], 1), (14, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, None) for r in rows + bad], SCHEMA)
    assert sorted(tuple(r) for r in mine_hard_negatives(table, table).collect()) == brute_force(rows, [r[0] for r in rows])
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(7)
    x, anchors = rng.integers(-300, 300, (400, 6)), rng.integers(-300, 300, (50, 6))
    x[:5], anchors[0] = 0, 0
    refs = np.eye(3, 6)
    angle, size = angles(x, refs), np.linalg.norm(x, axis=1)
    scores = products(anchors, x)
    for r in range(3):
        for part in np.array_split(np.argsort(angle[:, r]), 20):
            low, high = score_bounds(anchors, refs, np.array([[r, angle[part, r].min(), angle[part, r].max(), size[part].min(), size[part].max()]]))
            assert np.all(scores[:, part] >= low) and np.all(scores[:, part] <= high)
    big = np.array([[1 << 30, 3]])
    assert products(big, big)[0, 0] == (1 << 60) + 9
