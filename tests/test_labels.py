"""Hours-to-event labels at the boundaries of every class."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearcast.functions.labels import last_event, time_to_event_label

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# (event offsets in seconds, declared kind, reading offset in seconds, expected class)
CASES = [
    ([0], "Single", -43200.001, 13), ([0], "Single", -43200, 12),
    ([0], "Single", -3600.001, 2), ([0], "Single", -3600, 1),
    ([0], "Single", -298.801, 1), ([0], "Single", -298.8, 13), ([0], "Single", -0.001, 13),
    ([0], "Single", 0, 0), ([0], "Single", 300, 0), ([0], "Single", 300.001, -1),
    ([0], "Single", 3600, -1), ([0], "Single", 3600.001, 13),
    ([0, 1200], "Double", -120, 1),
    ([0, 1200], "Double", 1500, 0), ([0, 1200], "Double", 1500.001, -1), ([0, 1200], "Double", 3600.001, 13),
    ([0, 6900], "Double", -120, 2), ([0, 6900], "Double", 7200, 0), ([0, 6900], "Double", 7200.001, 13),
    ([0, 60], "Double", -60, 13),
    ([0, 1200], "Triple", 600, -1),
    ([], "Single", 0, 13), ([], "", 0, 13),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, at(r), [at(e) for e in ev], kind) for i, (ev, kind, r, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, ts timestamp, event_times array<timestamp>, event_kind string")
    out = df.select("i", time_to_event_label("ts", "event_times", last_event("event_times", "event_kind")).alias("label"))
    return {r["i"]: r["label"] for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_label(labelled, i):
    assert labelled[i] == CASES[i][3], CASES[i]


def test_last_event_falls_back_to_first(spark):
    df = spark.createDataFrame([([at(0), at(60)], "Triple"), ([at(0), at(60)], "Double"), ([at(0), at(60)], "weird")],
                               "e array<timestamp>, k string")
    got = [r[0] for r in df.select(last_event("e", "k")).collect()]
    assert got == [at(0), at(60), at(0)]
