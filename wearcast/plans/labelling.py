"""Jobs over labelled series: attribution, labels and series summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.operators import labelling, readings as rops
from wearcast.operators.features import bucket_start
from wearcast.plans import common
from wearcast.session import work_dir
from wearcast.sources import sinks


def label_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every merged reading attributed to the subject wearing the device, labelled.

    With ``out``, the series are written to ``out/series`` partitioned by
    series (a rerun overwrites each written series, never appends) and the
    findings of ``unmatched_deployments`` to ``out/unmatched``.
    """
    df = common.labelled(spark, root)
    if out:
        sinks.write_partitioned(df, f"{out}/series", "series_id", "ts")
        subjects = common.subjects(spark, root)
        from wearcast.operators.registry import resolve_deployments

        sinks.write_table(
            labelling.unmatched(subjects, common.readings(spark, root), resolve_deployments(subjects)),
            f"{out}/unmatched",
        )
    return df


def series_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings per series and class, with their time extent."""
    return common.labelled(spark, root).groupBy("series_id", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def hours_to_event(spark: SparkSession, root: str) -> DataFrame:
    """Signed hours from each labelled reading to the first and last event."""
    return labelling.hours_to_event(common.labelled(spark, root), common.deployments(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled series: span, readings, largest gap, events inside the window."""
    lab = common.labelled(spark, root)
    dep = common.deployments(spark, root)
    basic = lab.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ts").alias("n_instants"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    pairs = rops.consecutive_instants(lab, "series_id", "ts")
    gap = pairs.groupBy("series_id").agg(
        F.coalesce(F.max((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)), F.lit(0.0)).alias("max_gap_s"))
    inside = F.size(F.filter("event_times", lambda e: e.between(F.col("window_start"), F.col("window_end"))))
    ev = dep.select("series_id", "n_events", inside.cast("int").alias("events_inside"))
    return basic.join(gap, "series_id").join(ev, "series_id", "left").select(
        "series_id", "n_rows", "n_instants", "first_ts", "last_ts", "max_gap_s", "n_events", "events_inside")


def approx_bucket_medians(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Hourly approximate medians per labelled series (rank error 1 / accuracy)."""
    lab = common.labelled(spark, root)
    chans = ("acc_x", "acc_y", "acc_z", "temperature")
    return lab.groupBy("series_id", bucket_start("ts", 3_600_000_000).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in chans])


def approx_active_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: readings, approximate distinct devices and labelled series."""
    raw = common.readings(spark, root)
    lab = common.labelled(spark, root)
    per_day = raw.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("device_id", rsd).alias("n_devices"))
    series = lab.groupBy(F.to_date("ts").alias("day")).agg(F.approx_count_distinct("series_id", rsd).alias("n_series"))
    return per_day.join(series, "day", "left").select(
        "day", "n_rows", "n_devices", F.coalesce("n_series", F.lit(0)).cast("long").alias("n_series"))


LABELLED_SCHEMA = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("acc_x", T.DoubleType()),
    T.StructField("acc_y", T.DoubleType()),
    T.StructField("acc_z", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("series_id", T.StringType()),
])


def read_labelled_series(spark: SparkSession, path: str) -> DataFrame:
    """Labelled series stored one folder per series; the key comes from the path."""
    df = spark.read.schema(LABELLED_SCHEMA).parquet(path)
    return df.select("series_id", *[c for c in df.columns if c != "series_id"])


def labelled_series_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the labelled series partitioned by series and read them back."""
    path = out or work_dir(spark, "labelled-series")
    sinks.write_partitioned(common.labelled(spark, root), path, "series_id", "ts")
    return read_labelled_series(spark, path)
