"""Splits, samples and cohorts."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wearcast.operators import sampling
from wearcast.plans import features


def rows(spark, n=100, pos=20):
    import datetime as dt

    t0 = dt.datetime(2025, 3, 1)
    data = [("s%d" % (i % 7), t0 + dt.timedelta(seconds=i), 1 if i < pos else 0) for i in range(n)]
    return spark.createDataFrame(data, "series_id string, ts timestamp, binary_label int")


def counts(df):
    out = {}
    for r in df.groupBy("split", "binary_label").count().collect():
        out[(r["split"], r["binary_label"])] = r["count"]
    return out


def test_stratified_split_sizes(spark):
    c = counts(sampling.stratified_split(rows(spark)))
    assert c[("test", 1)] + c[("test", 0)] == 20
    assert c[("validation", 1)] + c[("validation", 0)] == 20
    assert (c[("train", 1)], c[("test", 1)], c[("validation", 1)]) == (12, 4, 4)


def test_split_ignores_partitioning_and_order(spark):
    df = rows(spark, 997, 131)
    a = {(r["series_id"], r["ts"]): r["split"] for r in sampling.stratified_split(df.repartition(7)).collect()}
    b = {(r["series_id"], r["ts"]): r["split"] for r in sampling.stratified_split(df.orderBy(F.desc("ts")).coalesce(1)).collect()}
    assert a == b and len(a) == 997


def test_split_shares_within_one_row(spark):
    n, pos = 997, 131
    c = counts(sampling.stratified_split(rows(spark, n, pos)))
    sizes = {p: c.get((p, 0), 0) + c.get((p, 1), 0) for p in ("train", "validation", "test")}
    assert sizes["test"] == math.ceil(0.2 * n)
    assert sizes["validation"] == math.ceil(0.25 * (n - sizes["test"]))
    for p, size in sizes.items():
        for label, total in ((1, pos), (0, n - pos)):
            assert abs(c.get((p, label), 0) - size * total / n) < 1


def test_holdout(spark):
    c = counts(sampling.stratified_holdout(rows(spark, 101, 30)))
    assert c.get(("holdout", 0), 0) + c.get(("holdout", 1), 0) == math.ceil(0.25 * 101)


def test_series_split_keeps_series_whole(spark):
    df = sampling.series_split(rows(spark, 200, 40)).collect()
    assert len(df) == 7
    assert sum(1 for r in df if r["split"] == "test") == math.ceil(0.2 * 7)


def test_cohorts(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 3, 1)
    sizes = {"a": 6, "b": 4, "c": 1, "d": 12, "e": 3}
    data = [(s, t0 + dt.timedelta(seconds=i)) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(data, "series_id string, ts timestamp")
    got = {r["series_id"]: r["cohort"] for r in sampling.assign_cohorts(df, 10).collect()}
    assert got == {"a": 0, "b": 0, "c": 0, "d": 1, "e": 2}


def test_sample_series_whole_and_bounded(spark):
    df = rows(spark, 200, 40)
    s = sampling.sample_series(df, 5, 42)
    chosen = {r[0] for r in s.select("series_id").distinct().collect()}
    assert len(chosen) == 5
    assert s.count() == df.filter(F.col("series_id").isin(list(chosen))).count()
    assert chosen == {r[0] for r in sampling.sample_series(df.repartition(3), 5, 42).select("series_id").distinct().collect()}


def test_cohorts_equal_a_fold_in_series_order(spark):
    rng = random.Random(3)
    sizes = {f"s{i:03}": rng.choice([1, 2, 5, 30]) for i in range(120)}
    want, cohort, total = {}, 0, 0
    for name, n in sorted(sizes.items()):
        want[name] = (n, cohort)
        total += n
        if total > 12:
            cohort, total = cohort + 1, 0
    df = spark.createDataFrame([(s,) for s, n in sizes.items() for _ in range(n)], "series_id string")
    assert {r.series_id: (r.n_rows, r.cohort) for r in sampling.assign_cohorts(df, 12).collect()} == want


def test_no_series_no_cohorts(spark):
    assert sampling.assign_cohorts(spark.createDataFrame([], "series_id string")).count() == 0


def test_sample_computes_only_the_rows_of_its_series(spark):
    """Series are chosen first, so rows of others are left out before windows over a series are taken."""
    numbered = rows(spark).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
    sample = sampling.sample_series(numbered, 2)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Window") < plan.index("Filter")
    assert sample.select("series_id").distinct().count() == 2
    assert sample.where("n not in (14, 15)").count() == 0 and sample.count() == sum(r.n for r in sample.select("series_id", "n").distinct().collect())


@pytest.mark.parametrize("query", [features.stratified_split, features.training_class_weights, features.positive_training_rows])
def test_splits_store_no_feature_columns(spark, monkeypatch, query):
    wide, stored, split = rows(spark).withColumns({"label": F.lit(13) - F.col("binary_label"), "acc_x": F.lit(0.5)}), [], sampling.stratified_split
    monkeypatch.setattr(features, "features", lambda *a: wide)
    monkeypatch.setattr(sampling, "stratified_split", lambda df, seed: stored.append(df.columns) or split(df, seed))
    assert query(spark, "").count() > 0
    assert stored == [["series_id", "ts", "label", "binary_label"]]
