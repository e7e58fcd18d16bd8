"""Ranges of the pooled MCC, against all possible resamples of a few series."""

import itertools
import random

import numpy as np
import pytest

from tests.test_outcomes import score_rows
from wearcast.operators.bootstrap import block_draws, resampled_sums
from wearcast.plans import confidence, outcomes, scores


def mcc(rows):
    """Straight from the definition, over (truth, prediction) pairs."""
    near = sum(t < 13 for t, _ in rows)
    weight = {True: len(rows) / (2 * near) if near else 0, False: len(rows) / (2 * (len(rows) - near)) if near < len(rows) else 0}
    cells = np.zeros((15, 15))
    for t, p in rows:
        cells[t + 1, p + 1] += weight[t < 13]
    s, t, p = cells.sum(), cells.sum(1), cells.sum(0)
    room = (s * s - p @ p) * (s * s - t @ t)
    return (np.trace(cells) * s - p @ t) / np.sqrt(room) if room > 1e-6 else 0.0


def test_ranges_keep_to_all_possible_resamples(spark):
    rnd = random.Random(3)
    rows = [(s, i, rnd.choice([13, 13, 1, 2]), rnd.choice([0.9, 0.9, 0.0]), rnd.choice([1, 2])) for s in "abcde" for i in range(12)]
    table = score_rows(spark, rows)
    got = confidence.mcc_ranges(table).collect()[0]
    series = {s: [(label, c if g > 0.1 else 13) for name, _, label, g, c in rows if name == s] for s in "abcde"}
    every = np.array([mcc(sum((series[s] for s in drawn), [])) for drawn in itertools.product("abcde", repeat=5)])
    assert (got.n_rows, got.n_series) == (60, 5)
    assert got.combined_mcc == pytest.approx(mcc(sum(series.values(), [])))
    assert (every < got.low - 1e-9).mean() <= 0.06 and (every <= got.low + 1e-9).mean() >= 0.005
    assert (every > got.high + 1e-9).mean() <= 0.06 and (every >= got.high - 1e-9).mean() >= 0.005
    assert confidence.mcc_ranges(table.repartition(7)).collect()[0] == got


def test_one_series_and_failed_configurations(spark):
    table = score_rows(spark, [("a", 1, 1, 0.9, 1), ("a", 2, 2, 0.0, 2), ("a", 20, 13, 0.0, 4)])
    failed = score_rows(spark, [("b", 1, 1, 0.9, None), ("b", 1, 13, 0.9, 2)], cohort=1)
    got = confidence.mcc_ranges(table.union(failed)).collect()
    assert len(got) == 1 and (got[0].n_rows, got[0].n_series) == (3, 1)
    assert got[0].low == got[0].high == got[0].combined_mcc == pytest.approx(mcc([(1, 1), (2, 13), (13, 13)]))
    assert confidence.mcc_ranges(failed).count() == 0


def test_blocks_together_draw_every_member_as_often_as_one_block(spark):
    draws = sum(block_draws(9, 1003, b, 400, 1, size=100) for b in range(11))
    assert set(draws) == {1003}
    assert abs(block_draws(9, 1003, 10, 4000, 1, size=100).mean() - 3) < 0.2
    members = spark.createDataFrame([("g", i, 1, i) for i in range(53)], "g string, m int, one long, v long")
    got = resampled_sums(members, ["g"], "m", ["one", "v"], 500, 1, size=10).orderBy("resample").collect()
    assert {r.one for r in got} == {53} and got[0].v == sum(range(53)) and len(got) == 501
    assert np.std([r.v for r in got]) == pytest.approx(np.sqrt(53) * np.std(range(53)), rel=0.15)


def test_mcc_equals_the_pooled_results(spark, small):
    pooled = {(r.run_name, r.sample_rate, r.window_minutes): r.combined_mcc for r in scores.pooled_results(spark, small).collect()}
    lost = outcomes.chained(scores.common.model_scores(spark, small)).where("prediction is null").select("run_name", "sample_rate", "window_minutes").distinct()
    partly = {tuple(r) for r in lost.collect()}  # there the pooled weights also count rows without a prediction
    got = confidence.mcc_confidence(spark, small).collect()
    assert all(r.low <= r.high for r in got)
    whole = [r for r in got if tuple(r)[:3] not in partly]
    assert whole and all(r.combined_mcc == pytest.approx(pooled[tuple(r)[:3]]) for r in whole)
