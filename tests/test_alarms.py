"""Alarms as unbroken runs of rows, and how fast devices log."""

import datetime as dt
import itertools
import random

import pytest

from tests.helpers import assert_same, duck
from wearcast.plans import alarms, rates, scores

T0 = dt.datetime(2025, 3, 4)


def test_runs_go_on_from_day_to_day(spark):
    rnd = random.Random(4)
    rows = [(s, i, T0 + dt.timedelta(hours=7 * (i // 2)), rnd.choice([True, True, True, False, None]) if i % 50 > 25 else i % 50 > 5)
            for s in ("a", "b", None) for i in range(200)]
    rows = [(s, i + 1000 * k, ts, on) for k, (s, i, ts, on) in enumerate(rows)]
    table = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "s string, id long, ts timestamp, fires boolean")
    want = {}
    for _, part in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), r[2], r[1])), key=lambda r: r[0]):
        run = None
        for _, i, _, on in part:
            run = (run or i) if on else None
            if on:
                want[i] = run
    assert {r.id: r.run for r in alarms.runs(table, "fires", ["s"], "ts", "id").collect()} == want


@pytest.mark.parametrize("size", ["medium", "odd"])
def test_alarms_equal_the_statement_and_cover_all_firing_rows(spark, request, size):
    root = request.getfixturevalue(size)
    got = alarms.event_alarms(spark, root)
    assert_same(got, duck(root), alarms.EVENT_ALARMS_SQL)
    assert got.agg({"n_rows": "sum"}).first()[0] == scores.cascade_predictions(spark, root).where("gate_fires").count()


def test_rate_audit_by_hand(spark):
    at = lambda h, m=0: T0 + dt.timedelta(hours=h, minutes=m)
    deployments = spark.createDataFrame([("s1", "aa", at(0, 30), at(4)), ("s2", "bb", at(1), at(1, 30))], "series_id string, device_id string, window_start timestamp, window_end timestamp")
    fast = [("s1", at(0, 30) + dt.timedelta(seconds=0.5 * i)) for i in range(3600)]
    slow = [("s1", at(1) + dt.timedelta(seconds=i)) for i in range(1800)]
    labelled = spark.createDataFrame(fast + slow + slow[:50], "series_id string, ts timestamp")
    # The setting of exactly three o'clock does not count for the hour that ends then.
    settings = spark.createDataFrame([("AA ", at(-5), 500), ("AA", at(2, 10), None), ("AA", at(2, 20), 0), ("AA", at(3), 2000), ("AA", at(3), 1000)],
                                     "device_id string, set_at timestamp, interval_ms long")
    got = [(r.series_id, r.hour_start.hour, r.covered_s, r.n_instants, r.readings_per_minute, r.interval_ms, r.expected_per_minute, r.finding)
           for r in rates.audit_rates(labelled, deployments, settings).orderBy("series_id", "hour_start").collect()]
    assert got == [("s1", 0, 1800, 3600, 120, 500, 120, "ok"), ("s1", 1, 3600, 1800, 30, 500, 120, "drop_out"), ("s1", 2, 3600, 0, 0, 500, 120, "drop_out"),
                   ("s1", 3, 3600, 0, 0, 1000, 60, "slow_setting"), ("s2", 1, 1800, 0, 0, None, None, "no_setting")]
