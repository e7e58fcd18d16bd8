"""Ingest jobs against DuckDB statements, on a scale folder and on odd rows."""

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from wearcast.operators.readings import inventory
from wearcast.plans import ingest

CASES = [
    (ingest.merge_device_sources, ingest.MERGED_READINGS_SQL),
    (ingest.dedupe_readings, ingest.FIRST_COPIES_SQL),
    (ingest.validate_readings, ingest.VALIDATION_COUNTS_SQL),
    (ingest.device_inventory, ingest.DEVICE_INVENTORY_SQL),
    (ingest.missing_device_days, ingest.MISSING_DEVICE_DAYS_SQL),
    (ingest.parse_file_paths, ingest.DECODED_PATHS_SQL),
    (ingest.device_quality_report, ingest.QUALITY_REPORT_SQL),
    (ingest.reading_gaps, ingest.READING_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_inventory_keeps_one_record_an_instant(spark):
    """Path forms are kept beside an instant's count, not as further rows."""
    at, day = dt.datetime(2025, 4, 1), "20250401/AABBCCDDEEFF/all_data.csv"
    rows = [("a", at, day), ("a", at, "POS_01_AABBCCDDEEFF.csv"), ("a", at + dt.timedelta(seconds=1), "x.csv"), ("a", at, "y.csv"), ("b", at, None)]
    found = inventory(spark.createDataFrame(rows, "device_id string, ts timestamp, file_path string"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 4, 2, at, at + dt.timedelta(seconds=1), 3), ("b", 1, 1, at, at, 1)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
