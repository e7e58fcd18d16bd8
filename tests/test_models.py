"""Model checks on a planted signal: quality floor, reload, determinism."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.config import FeatureSpec
from wearcast.operators import sampling
from wearcast.plans import models


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose class is readable from two of six features, plus noise."""
    rng = np.random.default_rng(7)
    n = 1500
    label = rng.choice([-1, 0, 1, 2, 3, 13, 13, 13, 13], size=n)
    x = rng.normal(size=(n, 6))
    x[:, 0] += np.where(label < 13, 3.0, 0.0)
    x[:, 1] += label * 2.5
    rows = [(f"s{i % 9}", i, *map(float, x[i]), int(label[i]), int(label[i] < 13)) for i in range(n)]
    cols = "series_id string, ts long, " + ", ".join(f"f{j} double" for j in range(6)) + ", label int, binary_label int"
    df = spark.createDataFrame(rows, cols).withColumn("ts", F.timestamp_seconds("ts"))
    return sampling.stratified_split(df).persist()


FEATS = [f"f{j}" for j in range(6)]


def walk(tree, node=0):
    """A tree as nested tuples, whatever its nodes' numbers."""
    if tree["feature"][node] < 0:
        return tuple(tree["value"][node])
    return int(tree["feature"][node]), float(tree["cut"][node]), walk(tree, tree["left"][node]), walk(tree, tree["right"][node])


def test_cohort_without_positive_rows_keeps_its_row(spark, planted):
    """Series s0 to s3 form a cohort of background rows only; the others have both classes."""
    quiet = F.col("series_id") < "s4"
    feats = planted.drop("split").withColumn("label", F.when(quiet, 13).otherwise(F.col("label"))).withColumn(
        "binary_label", (F.col("label") < 13).cast("int"))
    limit = feats.where(quiet).count() - 1
    small = {"decision_tree": {"max_depth": 5}, "random_forest": {"num_trees": 5, "max_depth": 5}}
    trained, scores = models._cohort_fits(spark, feats, FeatureSpec(), "run", limit, ("random_forest",), None, small)
    rows = models.cohort_results_from_scores(scores, trained).orderBy("cohort").collect()
    assert [(r.cohort, r.binary_model) for r in rows] == [(0, ""), (1, "DecisionTree")]
    assert rows[0].binary_mcc is None and rows[0].combined_f1 is None and rows[1].binary_mcc > 0.5


SMALL = {"decision_tree": {"max_depth": 5}, "random_forest": {"num_trees": 5, "max_depth": 5}, "extra_trees": {"num_trees": 5, "max_depth": 6}}


def test_split_comparison_keeps_its_laws(spark, planted):
    feats = planted.drop("split")
    got = {(r.split_kind, r.select_on): r for r in models.compare_splits(feats, params=SMALL).collect()}
    assert sorted(got) == [("row", "test"), ("row", "validation"), ("series", "test"), ("series", "validation")]
    for kind in ("row", "series"):
        a, b = got[kind, "test"], got[kind, "validation"]
        assert a.n_train + a.n_validation + a.n_test == feats.count()
        assert (a.binary_mcc, a.binary_threshold) == (b.binary_mcc, b.binary_threshold) and a.binary_mcc > 0.5
        assert a.multiclass_mcc >= b.multiclass_mcc and a.combined_f1 > 0
    assert got["series", "test"].n_seen_series == 0 < got["row", "test"].n_seen_series


def test_split_comparison_without_positive_rows(spark, planted):
    quiet = planted.drop("split").where("binary_label = 0").limit(60)
    rows = models.compare_splits(quiet, params=SMALL).collect()
    assert len(rows) == 4 and all(r.multiclass_model == "" and r.binary_mcc is None and r.combined_mcc is None for r in rows)


def test_stopped_sweep_goes_on_where_it_ended(spark, monkeypatch, tmp_path):
    rng = np.random.default_rng(9)
    rows = []  # made-up readings every two seconds: the last third of each series is near the event
    for s in range(4):
        for i in range(1500):
            near = i > 1000
            rows.append((f"s{s}", i * 2, *(rng.normal(size=3) + 4 * near).tolist(), 20.0, 1 + i % 2 if near else 13))
    table = spark.createDataFrame(rows, "series_id string, ts long, acc_x double, acc_y double, acc_z double, temperature double, label int").withColumn(
        "ts", F.timestamp_seconds("ts"))
    monkeypatch.setattr(models.common, "labelled", lambda *a: table)
    tuned = []

    def tune(feats, trials):
        tuned.append(len(feats.columns))
        if len(tuned) == 2:
            raise InterruptedError
        return [(family, 0, params, 1.0) for family, params in SMALL.items()]

    monkeypatch.setattr(models, "search_params", tune)
    sweep = lambda: models.run_sweep(spark, "", str(tmp_path), rates=("0.5Hz",), windows=(15, 16), candidates=("random_forest",))
    with pytest.raises(InterruptedError):
        sweep()
    got = sweep().orderBy("window_minutes", "scope").collect()
    assert len(tuned) == 3  # the first configuration was not trained again
    assert [(r.window_minutes, r.scope, r.binary_model) for r in got] == [(w, s, "DecisionTree") for w in (15, 16) for s in ("cohort", "pooled")]
    assert all(r.binary_mcc > 0.5 and r.combined_mcc > 0.3 for r in got)
    assert sweep().count() == 4 and len(tuned) == 3


def test_footprint_without_a_trained_cohort(spark, planted, monkeypatch, tmp_path):
    monkeypatch.setattr(models, "features", lambda *a: planted.drop("split").where("binary_label = 0"))
    out = str(tmp_path / "fitted")
    assert models.fit_two_stage(spark, "", out).where("binary_model = ''").count() == 1
    assert models.model_footprint(spark, "", out).count() == 0


def test_training_rows_lie_in_few_partitions(spark, planted, monkeypatch):
    """Each level of a tree starts a task on every partition, so a small table must not keep all shuffle partitions."""
    feats, seen, train = planted.drop("split"), [], models.train_two_stage
    monkeypatch.setattr(models, "features", lambda *a: feats)
    monkeypatch.setattr(models, "train_two_stage", lambda split, *a, **k: seen.append((split.rdd.getNumPartitions(), split.count())) or train(split, *a, **k))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        assert models.split_features(spark, "").rdd.getNumPartitions() < 20
        trained, scores = models._cohort_fits(spark, feats, FeatureSpec(), "run", feats.count() // 3, ("random_forest",), None, SMALL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(trained) > 1 and all(n < 20 for n, _ in seen) and sum(rows for _, rows in seen) == feats.count()
    assert scores.select("cohort").distinct().count() == len(trained)


def test_split_kinds_are_trained_side_by_side(planted, monkeypatch):
    """Each kind waits until the other has begun, too."""
    both, compare = threading.Barrier(2, timeout=60), models._compare_selection
    monkeypatch.setattr(models, "_compare_selection", lambda *a: both.wait() and None or compare(*a))
    assert models.compare_splits(planted.drop("split"), ("random_forest",), SMALL).count() == 4


def test_tuning_rows_lie_in_few_partitions(spark, planted, monkeypatch):
    """All trials read the same sample again, so each would pay for every small partition."""
    seen, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(models, "_holdout_mcc", lambda family, params, data, feats: seen.append(data.rdd.getNumPartitions()))
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        assert len(models.search_params(planted.drop("split"), trials=1)) == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(seen) == 3 and max(seen) < 20
