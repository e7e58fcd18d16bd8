"""Thresholds and class-weighted metrics on hand-derived cases."""

import pytest
from pyspark.sql import functions as F

from wearcast.operators import metrics as M


def cells_of(spark, matrix, labels):
    rows = [("g", "s", labels[i], labels[j], n) for i, row in enumerate(matrix) for j, n in enumerate(row) if n]
    return spark.createDataFrame(rows, "g string, stage string, truth int, prediction int, n long")


@pytest.mark.parametrize("scores,truth,expected", [
    ([0.05, 0.25, 0.55, 0.95], [0, 0, 1, 1], 0.26),
    ([0, 0, 1, 1], [0, 0, 0, 1], 0.1),
    ([0.3, 0.8], [0, 1], 0.30000000000000004),
])
def test_threshold(spark, scores, truth, expected):
    df = spark.createDataFrame([("g", float(s), 1 if t else 13) for s, t in zip(scores, truth)],
                               "g string, gate_score double, label int")
    got = M.calibrate(df, by=["g"]).collect()[0]["threshold"]
    assert got == pytest.approx(expected, abs=1e-12)
    if expected == 0.30000000000000004:
        assert got == 0.30000000000000004


B = [[7, 1], [1, 1]]
C = [[1, 1, 0], [0, 1, 1], [1, 0, 5]]


@pytest.mark.parametrize("matrix,labels,weights,average,expected", [
    (B, [0, 1], None, "class1", (0.8, 0.5, 0.5, 0.5, 0.375)),
    (B, [0, 1], None, "support", (0.8, 0.8, 0.8, 0.8, 0.375)),
    (B, [0, 1], "balanced", "class1", (0.6875, 0.8, 0.5, 0.615385, 0.404520)),
    (C, [-1, 1, 13], None, "support", (0.7, 0.7, 0.7, 0.7, 0.464286)),
    (C, [-1, 1, 13], "group", "support", (0.666667, 0.659615, 0.666667, 0.661364, 0.459014)),
])
def test_metrics(spark, matrix, labels, weights, average, expected):
    c = cells_of(spark, matrix, labels)
    w = M.truth_weights(c, ["g"], weights) if weights else None
    r = M.metrics(c, ["g"], w, average).collect()[0]
    got = (r["accuracy"], r["precision"], r["recall"], r["f1"], r["mcc"])
    assert got == pytest.approx(expected, abs=1e-6)


def test_weights_sum_to_n(spark):
    c = cells_of(spark, C, [-1, 1, 13])
    for kind in ("balanced", "group"):
        w = M.truth_weights(c, ["g"], kind).collect()
        assert sum(r["weight"] * r["n_c"] for r in w) == pytest.approx(10)


def test_cascade_keeps_false_positive_class(spark):
    df = spark.createDataFrame([(0.2, 3), (0.5, -1), (0.9, 7)], "gate_score double, refiner_class int") \
        .withColumn("threshold", F.lit(0.5))
    assert [r["prediction"] for r in M.cascade(df).collect()] == [13, -1, 7]


def test_mcc_bounds(spark):
    c = cells_of(spark, [[0, 5], [5, 0]], [0, 1])
    r = M.metrics(c, ["g"], None, "class1").collect()[0]
    assert -1.0 <= r["mcc"] <= 1.0 and r["mcc"] == pytest.approx(-1.0)


def test_equal_distance_takes_the_lower_threshold(spark):
    """12 true positives; 13 rows reach candidate 31 and 11 reach candidate 33."""
    from wearcast.operators.metrics import THRESHOLDS, calibrate

    scores = [THRESHOLDS[40]] * 11 + [THRESHOLDS[31]] * 2 + [0.0] * 94
    rows = [("run", "1Hz", 15, 0, 0 if i < 12 else 13, s) for i, s in enumerate(scores)]
    got = calibrate(spark.createDataFrame(
        rows, "run_name string, sample_rate string, window_minutes int, cohort int, label int, gate_score double")).first()
    assert got.threshold == min(t for t in THRESHOLDS if sum(s >= t for s in scores) == 13)
