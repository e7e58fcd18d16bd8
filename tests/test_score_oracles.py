"""Score jobs over logged predictions against DuckDB statements."""

import pytest

from tests.helpers import assert_same, duck
from wearcast.plans import scores

CASES = [
    (scores.calibrate_thresholds, scores.THRESHOLDS_SQL),
    (scores.cascade_predictions, scores.CASCADE_SQL),
    (scores.confusion_matrices, scores.CONFUSION_CELLS_SQL),
    (scores.cohort_results, scores.COHORT_RESULTS_SQL),
    (scores.pooled_results, scores.POOLED_RESULTS_SQL),
    (scores.threshold_sensitivity, scores.THRESHOLD_SWEEP_SQL),
    (scores.configuration_status, scores.CONFIGURATION_STATUS_SQL),
    (scores.score_class_weights, scores.SCORE_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_scale(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
