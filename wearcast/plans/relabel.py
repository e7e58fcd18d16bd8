"""Keep stored labelled series right after the registry has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.labels import DEFAULT_LABEL_SPEC, LabelSpec, time_to_event_label
from wearcast.plans.labelling import read_labelled_series
from wearcast.session import ensure_checkpoint_dir
from wearcast.sources import sinks


def relabel_stored_series(spark: SparkSession, path: str, deployments: DataFrame, spec: LabelSpec = DEFAULT_LABEL_SPEC) -> DataFrame:
    """Rewrite the series stored under ``path`` whose labels the events in ``deployments`` change, and report them.

    Returns ``series_id, n_rows, n_changed, first_changed, last_changed`` of each rewritten series.
    Other series' files stay as they are, and a second run finds nothing.  Series without a
    deployment are left alone.  Labelling windows are taken as unchanged: rows are neither added nor removed.
    """
    ensure_checkpoint_dir(spark)
    events = deployments.select("series_id", "event_times", "last_event")
    stored = read_labelled_series(spark, path)
    right = stored.join(events, "series_id").withColumn("_label", time_to_event_label("ts", "event_times", "last_event", spec))
    wrong = ~F.col("label").eqNullSafe(F.col("_label"))
    changed = right.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(wrong).alias("n_changed"),
        F.min(F.when(wrong, F.col("ts"))).alias("first_changed"), F.max(F.when(wrong, F.col("ts"))).alias("last_changed")).where("n_changed > 0").checkpoint()
    # The new rows are stored apart first, as they are read from the folders that they replace.
    rebuilt = right.join(changed.select("series_id"), "series_id", "left_semi").withColumn("label", F.col("_label")).select(*stored.columns).checkpoint()
    if not changed.isEmpty():
        sinks.write_partitioned(rebuilt, path, "series_id", "ts")
    return changed
