import math

import numpy as np

from wearcast.llm.near_vectors import group_near_vectors


def brute_force(ids, x, cosine=0.95):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = unit @ unit.T >= cosine
    np.fill_diagonal(link, False)
    label = np.array(ids)
    while True:
        least = np.minimum(label, np.where(link, label[None, :], 1 << 60).min(axis=1))
        if np.array_equal(least, label):
            return {i: (int(n), int(c)) for i, n, c in zip(ids, link.sum(axis=1), label, strict=True)}, link.sum()
        label = least


def test_recall_and_precision_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr("wearcast.llm.near_vectors._BLOCK", 100)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(700, 32))
    x = np.concatenate([centres] + [centres[i] + rng.normal(size=(n, 32)) * 0.12 for i, n in ((3, 400), (8, 60), *((i, 2) for i in range(20, 200)))])
    x = np.concatenate([x, x[:50], x[3:4].repeat(300, 0), x[5:6] * 2])
    ids = rng.permutation(len(x) * 3)[: len(x)].tolist()
    truth, all_links = brute_force(ids, x)
    rows = [(i, v.tolist()) for i, v in zip(ids, x, strict=True)]
    bad = [None, [0.0] * 32, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [], [1.0]]
    rows += [(10_000 + i, v) for i, v in enumerate(bad)] + [(None, x[0].tolist())]
    got = {r.vec_id: r for r in group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[i].n_links for i in ids) >= 0.95 * all_links
    assert all(got[i].n_links <= truth[i][0] for i in ids)
    assert np.mean([got[i].component_id == truth[i][1] for i in ids]) > 0.98
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got.values())
    assert all((got[10_000 + i].n_links, got[10_000 + i].component_id) == (0, 10_000 + i) for i in range(len(bad)))
    assert (got[None].n_links, got[None].component_id) == (0, None)


def test_empty_table(spark):
    assert group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [1.0, 2.0]), (4, [1.0, 2.01]), (5, [2.0, 4.0, 6.0]), (6, [-1.0, 2.0, 0.0]), (7, [3.0])]
    got = group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 2, 1, False), (6, 0, 6, True), (7, 0, 7, True)]
