"""Registry cleaning, issues and deployment windows on invented sheet rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearcast.operators import labelling, registry

COLS = ["sheet", "row_no", "subject_id", "device_id", "pen", "placement", "removal", "event_time_1",
        "event_time_2", "event_time_3", "event_kind", "first_event", "camera", "elapsed", "video_name",
        "processing", "assistance", "comments", "problems", "extra_1", "extra_2"]


def row(sheet, n, subject, device, placement, removal, e1="", e2="", e3="", kind="Single", comments=""):
    return (sheet, n, subject, device, "01", placement, removal, e1, e2, e3, kind, "", "", "", "", "", "None",
            comments, "none", None, None)


@pytest.fixture(scope="module")
def sheet(spark):
    # Made-up sheet rows for the test, covering the cleaning rules.
    data = [
        row("a.csv", 2, "007", "AABBCCDDEEFF", "3/2/25 2:00 PM", "9/2/25 9:00 AM", "05/02/2025 12:00:00"),
        row("a.csv", 3, "0007", "AABBCCDDEEFF ", "10/2/25 2:00 PM", "12/2/25 9:00 AM"),
        row("a.csv", 4, "007A", "112233445566", "10/2/2025 14:00", "12/2/2025 9:00", "11/2/2025 1:00", "####",
            "11/2/25 3:00:00", kind="Triple", comments='a "b", c'),
        row("a.csv", 5, " 0009", "112233445566", "1/3/2025 10:00", "5/3/2025 10:00", "3/3/2025 1:00", "3/3/2025 1:00",
            kind="Double"),
        row("a.csv", 6, "0009", "112233445566", "2/3/2025 10:00", "TBC"),
        row("a.csv", 7, "0010", "", "2/3/2025 10:00", "4/3/2025 10:00"),
        row("b.csv", 2, "0011", "112233445566", "1/4/2025 10:00", "3/4/2025 10:00"),
        row("b.csv", 3, "0011", "112233445566", "2/4/2025 10:00", "4/4/2025 10:00"),
        row("b.csv", 3, "0011", "112233445566", "2/4/2025 10:00", "4/4/2025 10:00"),
    ]
    return spark.createDataFrame(data, ",".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in COLS))


def test_clean_registry(sheet):
    clean = {r["subject_id"]: r for r in registry.clean_registry(sheet).collect()}
    assert set(clean) == {"007", "0007", "007A", "0009", "0010", "0011"}
    s = clean["007"]
    assert (s["start_ts"], s["end_ts"]) == (dt.datetime(2025, 2, 3, 14, 10), dt.datetime(2025, 2, 9, 8, 50))
    assert s["device_id"] == "aabbccddeeff"
    assert clean["0007"]["device_id"] == "aabbccddeeff"
    assert clean["007A"]["event_times"] == [dt.datetime(2025, 2, 11, 1, 0), dt.datetime(2025, 2, 11, 3, 0)]
    assert clean["007A"]["comments"] == 'a "b", c'
    assert clean["0009"]["row_no"] == 5 and len(clean["0009"]["event_times"]) == 2
    assert clean["0011"]["sheet"] == "b.csv" and clean["0011"]["row_no"] == 3
    assert clean["0010"]["device_id"] == ""


def test_issues(sheet):
    got = {(r["sheet"], r["row_no"], r["reason"], r["field"]) for r in registry.registry_issues(sheet).collect()}
    assert got == {
        ("a.csv", 4, "bad_event", "event_time_2"),
        ("a.csv", 6, "bad_removal", "removal"),
        ("a.csv", 7, "blank_device", "device_id"),
        ("b.csv", 2, "replaced", ""),
    }


def test_labelling_window_and_blank_device(spark, sheet):
    subjects = registry.clean_registry(sheet)
    dep = {r["subject_id"]: r for r in registry.resolve_deployments(subjects).collect()}
    assert "0010" not in dep
    assert dep["007"]["window_start"] == dt.datetime(2025, 2, 3, 14, 20)
    assert dep["007"]["window_end"] == dt.datetime(2025, 2, 9, 8, 20)
    assert dep["007"]["series_id"] == "007_AABBCCDDEEFF"


def test_attribution_matches_brute_force(spark, sheet):
    subjects = registry.clean_registry(sheet)
    dep = registry.resolve_deployments(subjects)
    t0 = dt.datetime(2025, 2, 3)
    readings = spark.createDataFrame(
        [(d, t0 + dt.timedelta(minutes=37 * i), 1.0, 2.0, 3.0, 38.0)
         for i in range(2200) for d in ("aabbccddeeff", "112233445566", "ffffffffffff")],
        "device_id string, ts timestamp, acc_x double, acc_y double, acc_z double, temperature double")
    fast = labelling.label_readings(readings, dep)
    brute = readings.join(dep, "device_id").filter(F.col("ts").between(F.col("window_start"), F.col("window_end")))
    assert fast.count() == brute.count() > 0
    assert fast.select("series_id", "ts").subtract(brute.select("series_id", "ts")).count() == 0


def test_overlapping_pairs(spark):
    t = dt.datetime(2025, 3, 1)
    dep = spark.createDataFrame(
        [("d1", "a", t, t + dt.timedelta(days=3)), ("d1", "b", t + dt.timedelta(days=2), t + dt.timedelta(days=5)),
         ("d1", "c", t + dt.timedelta(days=6), t + dt.timedelta(days=7)), ("d2", "d", t, t + dt.timedelta(days=9))],
        "device_id string, subject_id string, window_start timestamp, window_end timestamp")
    got = [(r["subject_a"], r["subject_b"], r["overlap_start"]) for r in registry.overlapping_pairs(dep).collect()]
    assert got == [("a", "b", t + dt.timedelta(days=2))]


def test_registry_docs_defaults(spark):
    # Made-up registry document for the test; event fields are absent on purpose.
    body = '{"Subject_0042": {"device": " ABCDEFABCDEF", "placement": "2025-03-01T10:00:00",' \
           ' "removal": "2025-03-05T10:00:00"}}'
    docs = spark.createDataFrame([("x.json", body, dt.datetime(2025, 6, 1))], "doc_name string, body string, edited_at timestamp")
    r = registry.parse_registry_docs(docs).collect()[0]
    assert (r["subject_id"], r["device_id"], r["event_times"], r["event_kind"], r["comments"]) == \
        ("0042", "abcdefabcdef", [], "Single", "")
