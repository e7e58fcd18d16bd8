"""How early and how exactly events are predicted, and for which animals, on small made-up scores."""

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from wearcast.plans import outcomes

T0 = dt.datetime(2025, 3, 10, 12)
SCORES = "score_id long, run_name string, sample_rate string, window_minutes int, cohort int, split string, series_id string, ts timestamp, label int, gate_score double, refiner_class int"


def score_rows(spark, rows, cohort=0):
    """Test rows (series, hours before T0, label, gate score, second class), with a validation part that sets the threshold to 0.1."""
    made = [(i, "run", "1Hz", 15, cohort, "validation", "v", T0, 1, 0.95, 1) for i in range(3)]
    made += [(10 + i, "run", "1Hz", 15, cohort, "test", s, T0 - dt.timedelta(hours=h), label, g, c) for i, (s, h, label, g, c) in enumerate(rows)]
    return spark.createDataFrame(made, SCORES)


def test_lead_times_by_hand(spark):
    scores = score_rows(spark, [("a", 13, 13, 0.9, 5), ("a", 12, 12, 0.0, 12), ("a", 7.5, 8, 0.9, 3), ("a", 2, 2, 0.9, 2), ("a", -1, -1, 0.9, -1),
                                ("b", 3, 3, 0.05, 3), ("c", 3, 13, 0.9, 3), ("d", 3, 13, 0.9, 3)])
    events = spark.createDataFrame([("a", T0), ("b", T0), ("c", None), ("e", T0)], "series_id string, first_event timestamp")
    got = outcomes.lead_times(outcomes.chained(scores), events).orderBy("series_id").collect()
    assert [(r.series_id, r.n_scored, r.n_fired, r.first_warning, r.lead_hours) for r in got] == [
        ("a", 3, 2, T0 - dt.timedelta(hours=7.5), 7.5), ("b", 1, 0, None, None)]


def test_rows_without_a_threshold_give_no_warning(spark):
    scores = score_rows(spark, [("a", 1, 1, 0.9, 1)]).where("split = 'test'")
    events = spark.createDataFrame([("a", T0)], "series_id string, first_event timestamp")
    row = outcomes.lead_times(outcomes.chained(scores), events).first()
    assert (row.n_scored, row.n_fired, row.lead_hours) == (1, 0, None)


@pytest.mark.parametrize("size", ["small", "odd"])
def test_hour_errors_equal_the_statement(spark, request, size):
    root = request.getfixturevalue(size)
    got = outcomes.prediction_hour_errors(spark, root)
    assert_same(got, duck(root), outcomes.HOUR_ERRORS_SQL)
    assert got.where("mean_abs_error < abs(mean_error) - 1e-9 or within_one_hour not between 0 and 1 or (n_missed = n_rows) <> (mean_error is null)").count() == 0


def test_quality_by_flag_by_hand(spark):
    scores = score_rows(spark, [("a", 1, 1, 0.9, 1), ("a", 2, 2, 0.0, 2), ("a", 20, 13, 0.9, 4), ("b", 20, 13, 0.0, 4), ("x", 1, 1, 0.9, 1)])
    failed = score_rows(spark, [("a", 1, 1, 0.0, 1), ("a", 1, 1, 0.9, None)], cohort=1)
    flags = spark.createDataFrame([("a", "Double", "None", None), ("b", "Single", "None", ""), ("c", "Single", "", "Flipped")],
                                  "series_id string, event_kind string, assistance string, problems string")
    got = {(r.flag, r.value): tuple(r)[5:] for r in outcomes.quality_by_flag(scores.union(failed), flags).collect()}
    both = (2, 4, 0.5, 0.5, 0.5)
    assert got == {("event_kind", "Double"): (1, 3, 1 / 3, 0.5, 1.0), ("event_kind", "Single"): (1, 1, 1.0, None, 0.0), ("assistance", "None"): both, ("problems", ""): both}
