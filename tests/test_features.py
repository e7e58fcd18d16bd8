"""Resampling, scaling and lag offsets."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearcast.operators.features import bucket_values, lag_offsets, minmax_scale, resample

EPOCH = dt.datetime(1970, 1, 1)


def test_resample_median_mode_and_scale(spark):
    rows = [(0, 1.0, 13), (100, 2.0, 2), (200, 10.0, 13), (499, 4.0, 2), (500, 7.0, 1),
            (1600, 5.0, 1), (1700, None, 1)]
    df = spark.createDataFrame(
        [("s", EPOCH + dt.timedelta(milliseconds=ms), v, lab) for ms, v, lab in rows],
        "series_id string, ts timestamp, acc_x double, label int")
    rs = resample(df, 500_000, ("acc_x",))
    scaled = minmax_scale(rs, ("acc_x",)).orderBy("bucket_start").collect()
    got = [((r["bucket_start"] - EPOCH).total_seconds() * 1000, r["acc_x"], r["label"], r["n_readings"]) for r in scaled]
    assert [g[:4] for g in got] == [(0, 0.0, 2, 4), (500, 1.0, 1, 1), (1500, 0.5, 1, 2)]
    medians = {(r["bucket_start"] - EPOCH).total_seconds(): r["acc_x"] for r in rs.collect()}
    assert medians == {0.0: 3.0, 0.5: 7.0, 1.5: 5.0}


def test_constant_channel_scales_to_zero_and_null_stays_null(spark):
    df = spark.createDataFrame([("s", 1, 5.0), ("s", 2, 5.0), ("s", 3, None)], "series_id string, t int, x double")
    got = sorted(minmax_scale(df, ("x",)).collect(), key=lambda r: r["t"])
    assert [r["x"] for r in got] == [0.0, 0.0, None]


@pytest.mark.parametrize("hz,window_s,offsets,n_features", [
    (0.5, 900, (1, 29, 421), 68), (0.5, 10800, (1, 338, 5056), 68), (1, 900, (1, 57, 841), 68),
    (2, 900, (1, 226, 1576), 36), (2, 10800, (1, 2701, 18901), 36), (1, 64, (1, 7, 61), 48), (1, 65, (1, 5, 61), 68),
])
def test_lag_offsets(hz, window_s, offsets, n_features):
    offs, _ = lag_offsets(window_s / 60, hz)
    assert (offs[0], offs[1], offs[-1]) == offsets
    assert 4 + 4 * len(offs) == n_features


def test_lags_stay_inside_a_series(spark):
    from wearcast.operators.features import add_lags

    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 10.0), ("b", 2, 20.0)],
                               "series_id string, t int, x double")
    got = {(r["series_id"], r["t"]): r["prev_1_x"] for r in add_lags(df, ("x",), [1], "channel", "t").collect()}
    assert got == {("a", 1): None, ("a", 2): 1.0, ("b", 1): None, ("b", 2): 10.0}


def test_complete_rows_by_config_equals_brute_force(spark):
    """Completeness per rate and window against a direct pandas count over medians."""
    import random

    import pandas as pd

    from wearcast.config import RATE_BUCKET_US, RATE_HZ
    from wearcast.operators.features import complete_rows_by_config

    channels = ("acc_x", "acc_y", "acc_z", "temperature")
    rnd = random.Random(7)
    rows = []
    # Made-up readings: two series over about five minutes, uneven spacing, a long
    # gap, and channels missing now and then (one series often lacks temperature).
    for series, null_rate in (("a", 0.02), ("b", 0.3)):
        t = 0.0
        while t < 300:
            t += rnd.choice((0.1, 0.3, 0.7, 1.9)) if not 120 < t < 125 else 40.0
            vals = [None if rnd.random() < (null_rate if c == "temperature" else 0.02) else rnd.random()
                    for c in channels]
            rows.append((series, EPOCH + dt.timedelta(days=20000, seconds=t), *vals))
    rows.append(("c", EPOCH + dt.timedelta(days=20000), None, 1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, acc_x double, acc_y double, acc_z double, "
                                     "temperature double")
    rates, windows = ("0.5Hz", "1Hz", "2Hz"), (1, 2)
    got = {(r["sample_rate"], r["window_minutes"], r["series_id"]): (r["n_buckets"], r["n_complete"], r["max_offset"])
           for r in complete_rows_by_config(df, rates, windows, channels).collect()}

    pdf = pd.DataFrame(rows, columns=["series_id", "ts", *channels])
    us = (pdf["ts"] - EPOCH).dt.total_seconds().mul(1e6).round().astype("int64")
    want = {}
    for rate in rates:
        pdf["b"] = us - us % RATE_BUCKET_US[rate]
        med = pdf.groupby(["series_id", "b"])[list(channels)].median()
        ok = med.notna().all(axis=1)
        for series, flags in ok.groupby(level=0):
            flags = flags.sort_index().to_list()
            for win in windows:
                offs, _ = lag_offsets(win, RATE_HZ[rate])
                n = sum(1 for i, f in enumerate(flags) if f and all(i - k >= 0 and flags[i - k] for k in offs))
                want[(rate, win, series)] = (len(flags), n, max(offs))
    assert got == want
    assert any(v[1] > 0 for v in want.values())


def test_features_in_blocks_equal_plain_windows(spark, monkeypatch):
    """A series over three days and several blocks, with gaps, nulls and a constant channel."""
    import random

    from wearcast.config import FeatureSpec
    from wearcast.operators import features as fops

    rnd = random.Random(3)
    rows = []  # made-up readings
    for series, hours in (("a", 60), ("b", 1), ("c", 0.01)):
        t = 0.0
        while t < hours * 3600:
            t += rnd.choice((20, 45, 90, 7000 if rnd.random() < 0.02 else 20))
            values = [None if rnd.random() < 0.01 else rnd.random() for _ in range(3)]
            rows.append((series, EPOCH + dt.timedelta(days=20000, seconds=t), *values, 5.0, rnd.choice((1, 13))))
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, acc_x double, acc_y double, temperature double, acc_z double, label int")
    spec = FeatureSpec(rate="0.5Hz", window_minutes=15)
    block = fops.lags_by_block
    monkeypatch.setattr(fops, "lags_by_block", lambda *a: block(*a, block_rows=500))
    got = fops.build_features(df, spec)
    plain = fops.resample(df, spec.bucket_us, spec.channels).withColumnRenamed("bucket_start", "ts")
    want = fops.lagged_features(minmax_scale(plain, spec.scaled), spec)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() > 1000 and got.where("acc_z <> 0").count() == 0


def test_class_distribution_and_positive_rows(spark, monkeypatch):
    from wearcast.plans import features as plans

    rows = [("s", i, 13 if i % 4 else i % 3 - 1) for i in range(40)]
    table = spark.createDataFrame(rows, "series_id string, ts long, label int").selectExpr(
        "series_id", "timestamp_seconds(ts) as ts", "label", "cast(label < 13 as int) as binary_label")
    monkeypatch.setattr(plans, "features", lambda *a: table)
    got = {r.label: (r.binary_label, r.n_rows, r.share, r.n_binary) for r in plans.class_distribution(spark, "").collect()}
    assert got == {13: (0, 30, 0.75, 30), -1: (1, 4, 0.1, 10), 0: (1, 3, 0.075, 10), 1: (1, 3, 0.075, 10)}
    positive = plans.positive_training_rows(spark, "").collect()
    assert sorted(r.label for r in positive) == [-1] * 4 + [0] * 3 + [1] * 3
    parts = [r.split for r in positive]
    assert (parts.count("test"), parts.count("validation"), parts.count("train")) == (2, 2, 6)


def test_bucket_that_spans_batches_keeps_its_medians():
    """Readings reach a task in batches that may end inside a bucket."""
    rng = np.random.default_rng(3)
    sizes = [3, 130_000, 1, 60_000, 2]
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    x, label = rng.normal(size=len(bucket)), rng.integers(0, 3, len(bucket))
    table = pa.table({"series_id": pa.array(["a"] * len(bucket)), "bucket_start": bucket, "x": pa.array(x, mask=rng.random(len(x)) < 0.1), "label": label})
    batches = bucket_values(["x"], True)(iter(table.to_batches(max_chunksize=9_000)))
    got = pa.Table.from_batches(batches).to_pylist()
    assert [r["n_readings"] for r in got] == sizes and [r["bucket_start"] for r in got] == list(range(5))
    for i, r in enumerate(got):
        own = table.filter(pa.array(bucket == i)).column("x").drop_null().to_numpy()
        assert r["x"] == (np.median(own) if len(own) else None)
        assert r["label"] == np.bincount(label[bucket == i]).argmax()


def test_look_back_over_weeks_holds_no_window_of_a_series(spark):
    """One reading an hour for 20 days: look-backs of 421 buckets reach over many days."""
    from wearcast.operators.features import complete_rows_by_config

    rows = [("a", EPOCH + dt.timedelta(days=20000, hours=i), None if i == 100 else 1.0) for i in range(480)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, acc_x double")
    found = complete_rows_by_config(df, ("0.5Hz",), (15,), ("acc_x",))
    offsets, _ = lag_offsets(15, 0.5, 1)
    complete = [i for i in range(max(offsets), 480) if all(i - k != 100 for k in (0, *offsets))]
    assert [tuple(r) for r in found.collect()] == [("0.5Hz", 15, "a", 480, len(complete), max(offsets))]
    assert 0 < len(complete) < 480 - max(offsets)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
