"""Whole jobs over a folder of small made-up tables, with rows worked out by hand."""

import datetime as dt
import math

import pytest

from tests.test_registry import COLS, row
from wearcast.plans import labelling, registry, scores

DAY = dt.datetime(2025, 3, 11)
A, B = "0041_AABBCCDDEEFF", "0050_112233445566"


def at(hour, minute=0, second=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    worn = "10/3/2025 0:00", "12/3/2025 0:00"  # labelled from 0:20 on the 10th to 23:20 on the 11th
    noon, later = "11/3/2025 12:00", "11/3/2025 13:00"
    sheets = [
        row("a.csv", 2, "0041", "112233445566", "1/3/2025 0:00", "2/3/2025 0:00"),  # replaced by the next sheet
        row("a.csv", 3, "0050", "112233445566", *worn, noon),
        row("b.csv", 2, " 0041", "AABBCCDDEEFF", *worn, noon, later, kind="Double"),
        row("b.csv", 3, "0060", "", *worn, noon, kind=""),
        row("b.csv", 4, "0061", "", *worn, noon, later, kind="Triple"),
        row("b.csv", 5, "0062", "", *worn, noon, noon),
        row("b.csv", 6, "0063", "", *worn, noon, noon, kind="Double"),
        row("c.csv", 2, "0050", "AABBCCDDEEFF", "10/3/2025 0:00", "TBC"),  # unreadable, so the earlier row stays
    ]
    times = [at(-24, 19, 59), at(-24, 20), at(-24, 20), at(0), at(9, 30), at(12, 30), at(13, 5), at(13, 6), at(23, 20, 1)]
    readings = [(d, t, 1.0, 2.0, 3.0, 38.0, f"20250311/{d.upper()}/all_data.csv", at(48)) for d, ts in
                (("aabbccddeeff", times), ("112233445566", [at(12, 30)]), ("ffffffffffff", [at(12, 30)])) for t in ts]
    made = {"registry_rows": (sheets, ",".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in COLS)),
            "registry_docs": ([], "doc_name string, body string, edited_at timestamp"),
            "readings": (readings, "device_id string, ts timestamp, acc_x double, acc_y double, acc_z double, temperature double, file_path string, received_at timestamp")}
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_label_counts(spark, tables):
    got = {(r.series_id, r.label): (r.n_rows, r.first_ts, r.last_ts) for r in labelling.series_label_counts(spark, tables).collect()}
    assert got == {(A, 13): (3, at(-24, 20), at(13, 6)), (A, 12): (1, at(0), at(0)), (A, 3): (1, at(9, 30), at(9, 30)),
                   (A, 0): (2, at(12, 30), at(13, 5)), (B, -1): (1, at(12, 30), at(12, 30))}


def test_coverage(spark, tables):
    got = {tuple(r) for r in labelling.series_coverage(spark, tables).collect()}
    assert got == {(A, 7, 6, at(-24, 20), at(13, 6), 85_200.0, 2, 2), (B, 1, 1, at(12, 30), at(12, 30), 0.0, 1, 1)}


def test_event_kinds(spark, tables):
    got = {r.subject_id: tuple(r)[2:] for r in registry.event_kind_consistency(spark, tables).collect()}
    assert got == {"0041": (2, 2, 2, "ok"), "0050": (1, 1, 1, "ok"), "0060": (None, 1, 1, "unknown_kind"), "0061": (3, 2, 2, "too_few"),
                   "0062": (1, 2, 1, "too_many"), "0063": (2, 2, 1, "repeated_time")}


def test_unmatched(spark, tables):
    got = {tuple(r) for r in registry.unmatched_deployments(spark, tables).collect()}
    assert got == {("blank_device", f"006{i}", "") for i in range(4)} | {("unregistered_device", None, "ffffffffffff")}


def test_score_deciles_keep_to_their_rank(spark, small):
    rows = {}
    for r in scores.common.model_scores(spark, small).where("split = 'test'").collect():
        rows.setdefault((r.run_name, r.sample_rate, r.window_minutes, r.cohort, int(r.label < 13)), []).append(r.gate_score)
    got = {tuple(r)[:5]: r for r in scores.approx_score_quantiles(spark, small).collect()}
    assert got.keys() == rows.keys()
    for key, found in rows.items():
        n = len(found)
        assert got[key].n_rows == n and len(got[key].deciles) == 9
        for i, value in enumerate(got[key].deciles, 1):
            assert sum(v < value for v in found) <= math.ceil(0.1 * i * n + 0.01 * n) and sum(v <= value for v in found) >= math.floor(0.1 * i * n - 0.01 * n)
