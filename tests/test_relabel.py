"""Stored series after a registry edit, and labels measured by hand."""

import datetime as dt
import os

from wearcast.operators import labelling
from wearcast.plans.relabel import relabel_stored_series
from wearcast.sources import sinks

T0 = dt.datetime(2025, 3, 4)
AT = [T0 + dt.timedelta(hours=h) for h in range(48)]
DEPLOYMENT = ("series_id string, subject_id string, device_id string, window_start timestamp, window_end timestamp, first_event timestamp, "
              "last_event timestamp, event_times array<timestamp>")


def deployment(name, device, *events):
    return (name, name, device, AT[0], AT[40], events[0] if events else None, events[-1] if events else None, list(events))


def files(path):
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_series_with_changed_labels_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "series")
    readings = spark.createDataFrame([(d, t, 1.0, 2.0, 3.0, 4.0) for d in ("a", "b", "c") for t in AT + AT[9:10]],
                                     "device_id string, ts timestamp, acc_x double, acc_y double, acc_z double, temperature double")
    before = spark.createDataFrame([deployment("A", "a", AT[10]), deployment("B", "b", AT[10]), deployment("C", "c")], DEPLOYMENT)
    after = spark.createDataFrame([deployment("A", "a", AT[10], AT[12]), deployment("B", "b", AT[10]), deployment("C", "c")], DEPLOYMENT)
    sinks.write_partitioned(labelling.label_readings(readings, before), path, "series_id", "ts")
    old = files(path)
    got = relabel_stored_series(spark, path, after).collect()
    # Hours 11 (the hour after) and 12 (background) now lie between the first and the last birth.
    assert [tuple(r) for r in got] == [("A", 42, 2, AT[11], AT[12])]
    new = files(path)
    assert {f: t for f, t in old.items() if "series_id=A" not in f} == {f: t for f, t in new.items() if "series_id=A" not in f}
    right = labelling.label_readings(readings, after)
    assert spark.read.parquet(path).select(*right.columns).exceptAll(right).count() == 0
    assert relabel_stored_series(spark, path, after).count() == 0
    assert files(path) == new


def test_hours_to_event_and_unmatched_by_hand(spark):
    labelled = spark.createDataFrame([("A", AT[9], 1), ("C", AT[9], 13)], "series_id string, ts timestamp, label int")
    deployments = spark.createDataFrame([deployment("A", "a", AT[10], AT[12]), deployment("C", "c"), deployment("E", "e")], DEPLOYMENT)
    got = {r.series_id: (r.hours_from_first, r.hours_from_last) for r in labelling.hours_to_event(labelled, deployments).collect()}
    assert got == {"A": (-1.0, -3.0), "C": (None, None)}
    subjects = spark.createDataFrame([("A", "a"), ("B", ""), ("C", "c"), ("E", "e")], "subject_id string, device_id string")
    readings = spark.createDataFrame([("a", AT[5]), ("c", AT[45]), ("x", AT[5])], "device_id string, ts timestamp")
    found = {tuple(r) for r in labelling.unmatched(subjects, readings, deployments).collect()}
    assert found == {("blank_device", "B", ""), ("no_readings", "E", "e"), ("empty_window", "C", "c"), ("unregistered_device", None, "x")}
