"""Jobs building and splitting the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.config import SWEEP_RATES, SWEEP_WINDOWS, FeatureSpec
from wearcast.operators import features as fops, sampling
from wearcast.plans import common
from wearcast.sources import sinks


def resample_series(spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Each labelled series downsampled to epoch-aligned buckets."""
    return fops.resample(common.labelled(spark, root), spec.bucket_us, spec.channels).select(
        "series_id", "bucket_start", *spec.channels, "label", "n_readings")


def features(spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    return fops.build_features(common.labelled(spark, root), spec)


def row_labels(spark: SparkSession, root: str) -> DataFrame:
    """Keys and labels of the feature rows.  A split depends on nothing else, and it stores the rows that it is given."""
    return features(spark, root).select("series_id", "ts", "label", "binary_label")


def build_features(spark: SparkSession, root: str, out: str | None = None,
                   spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Resampled, per-series scaled channels with strided row lags and the binary label.

    With ``out`` the table is written partitioned by series.
    """
    df = features(spark, root, spec)
    if out:
        sinks.write_partitioned(df, out, "series_id", "ts")
    return df


def label_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hours-to-event class: complete one-minute rows and mean scaled signal."""
    return fops.label_signal(common.labelled(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the feature table, per class and per binary group."""
    counts = features(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window

    binary = (F.col("label") < 13).cast("int")
    return counts.select(
        "label", binary.alias("binary_label"), "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"),
        F.sum("n_rows").over(Window.partitionBy(binary)).alias("n_binary"),
    )


def feature_rows_by_config(spark: SparkSession, root: str, rates=SWEEP_RATES, windows=SWEEP_WINDOWS) -> DataFrame:
    """Complete feature rows per series for every rate and look-back window."""
    lab = common.labelled(spark, root).select("series_id", "ts", "acc_x", "acc_y", "acc_z", "temperature")
    return fops.complete_rows_by_config(lab, rates, windows)


def stratified_split(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """60/20/20 split of the feature rows, stratified on the binary label.

    With ``out`` the feature table is written with the split as a column.
    """
    full = sampling.stratified_split(features(spark, root) if out else row_labels(spark, root), seed)
    if out:
        sinks.write_partitioned(full, out, "series_id", "ts")
    return full.select("series_id", "ts", "binary_label", "split")


def series_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Whole series to train, validation and test."""
    return sampling.series_split(features(spark, root), seed).select("series_id", "n_rows", "split")


def sample_series(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """All feature rows of a few series drawn at random, as the tuning sample."""
    return sampling.sample_series(row_labels(spark, root), n, seed)


def stratified_holdout(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """75/25 fit/holdout split of the tuning sample, stratified on the binary label."""
    sample = sampling.sample_series(row_labels(spark, root), 5, seed)
    return sampling.stratified_holdout(sample, seed).select("series_id", "ts", "binary_label", "split")


def assign_cohorts(spark: SparkSession, root: str, limit: int = 500_000) -> DataFrame:
    """Whole series grouped into training cohorts of bounded size, in series order."""
    return sampling.assign_cohorts(features(spark, root), limit)


def training_class_weights(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Balanced class weights of the training rows for both stages and the groups."""
    return sampling.training_class_weights(sampling.stratified_split(row_labels(spark, root), seed))


def positive_training_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Truly positive rows of every split part: the second stage's rows."""
    split = sampling.stratified_split(row_labels(spark, root), seed)
    return split.filter(F.col("binary_label") == 1).select("series_id", "ts", "label", "split")
