"""What the score jobs write: results by configuration, one document a run."""

import os

from pyspark.sql import functions as F

from wearcast.plans import scores


def test_rescoring_one_rate_keeps_the_other_rows(spark, data_root, tmp_path):
    root, part, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "part"), str(tmp_path / "out")
    logged = spark.read.parquet(f"{root}/model_scores.parquet")
    logged.where("sample_rate = '1Hz'").write.parquet(f"{part}/model_scores.parquet")
    scores.cohort_results(spark, root, out)
    n = spark.read.parquet(out).count()
    scores.cohort_results(spark, part, out)
    assert spark.read.parquet(out).count() == n > 0


def test_each_run_has_one_document(spark, data_root, tmp_path):
    out = str(tmp_path / "documents")
    rows = scores.pooled_metric_documents(spark, os.path.join(data_root, "sf0.001"), out)
    documents = spark.read.json(out)
    assert documents.count() == documents.select("run_name").distinct().count() > 0
    assert documents.agg(F.sum(F.size("results"))).first()[0] == rows.count()
