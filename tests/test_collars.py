"""Slipped and flipped collars, on small made-up series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wearcast.plans import collars

T0 = dt.datetime(2025, 3, 10)


def test_drift_by_hand(spark):
    at = lambda day, hour: T0 + dt.timedelta(days=day, hours=hour)
    rows = [("a", at(0, 1), 0.0, 5.0, None), ("a", at(0, 23), 2.0, 5.0, None), ("a", at(1, 0), 10.0, 5.0, 1.0), ("a", at(3, 0), 8.0, 5.0, 3.0), ("a", at(3, 1), None, 5.0, 2.0),
            ("b", at(2, 0), 1.0, -4.0, 7.0), ("b", at(2, 1), 3.0, 4.0, None)]
    table = spark.createDataFrame(rows, "series_id string, bucket_start timestamp, acc_x double, acc_y double, acc_z double")
    day = lambda d: (T0 + dt.timedelta(days=d)).date()
    want = {("a", "acc_x"): (day(0), day(3), 0.1, 0.8, 0.7), ("a", "acc_y"): (day(0), day(3), 0.0, 0.0, 0.0), ("a", "acc_z"): (day(0), day(3), None, 0.75, None),
            ("b", "acc_x"): (day(2), day(2), 0.5, 0.5, 0.0), ("b", "acc_y"): (day(2), day(2), 0.5, 0.5, 0.0), ("b", "acc_z"): (day(2), day(2), 0.0, 0.0, 0.0)}
    got = {(r.series_id, r.channel): tuple(r)[2:] for r in collars.channel_drift(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == w[:2] and all(a == (b if b is None else pytest.approx(b)) for a, b in zip(got[k][2:], w[2:])) for k, w in want.items())
    turned = {(r.series_id, r.channel): r.drift for r in collars.channel_drift(table.withColumn("acc_x", -F.col("acc_x"))).collect()}
    assert turned["a", "acc_x"] == pytest.approx(-0.7)


def test_orientation_finds_flipped_collars_with_or_without_a_note(spark):
    rows = [(s, x, y, 100.0) for s, x, y in [("a", 1.0, 0.0), ("a", 3.0, 0.0), ("b", 2.0, 1.0), ("c", 2.0, -1.0)]]
    rows += [("up", -2.0, 0.0, -90.0), ("noted", -2.0, 0.0, -90.0), ("wrong", 2.0, 0.0, 80.0), ("zero", 0.0, 0.0, 0.0), ("e", 2.0, 0.0, 100.0),
             ("a", math.nan, 0.0, 1.0), ("a", math.inf, 0.0, 1.0), ("a", None, 0.0, 1.0), ("gone", None, 0.0, 1.0)]
    flags = spark.createDataFrame([("noted", " FLIPPED"), ("wrong", "Flipped"), ("a", "none"), ("b", None)], "series_id string, problems string")
    table = spark.createDataFrame(rows, "series_id string, acc_x double, acc_y double, acc_z double")
    got = {r.series_id: r for r in collars.orientation(table, flags).collect()}
    assert {s: r.finding for s, r in got.items()} == {"a": "ok", "b": "ok", "c": "ok", "e": "ok", "up": "missing_flag", "noted": "ok", "wrong": "doubtful_flag", "zero": "unknown"}
    assert (got["a"].n_rows, got["a"].mean_x, got["zero"].cosine) == (2, 2.0, None) and -1 <= got["up"].cosine < -0.99
    assert collars.orientation(table.limit(0), flags).count() == 0
