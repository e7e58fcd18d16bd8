"""Attributing readings to deployments and labelling them.

A reading belongs to a subject when it comes from the subject's device
inside the subject's labelling window.  This is an equi join on the device
plus a range condition.  Joining on the device alone would send every
reading of a busy device to one task and compare it with every deployment
of that device; instead both sides carry an epoch-aligned hour bucket and
the join key is (device, bucket).  Each deployment is expanded to the hours
its window touches (a bounded fan-out), and each reading falls in exactly
one bucket, so no pair is produced twice.  Adaptive execution broadcasts the
expanded deployment side when its measured size is small and splits skewed
buckets otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.labels import DEFAULT_LABEL_SPEC, LabelSpec, time_to_event_label
from wearcast.operators.registry import bucket_explode
from wearcast.sources.tables import CHANNELS

HOUR_US = 3_600_000_000

LABELLED_COLUMNS = ("series_id", "subject_id", "device_id", "ts", *CHANNELS, "label")


def attribute(readings: DataFrame, deployments: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Pairs of a reading and a deployment on its device whose window holds it."""
    dep = bucket_explode(deployments, "window_start", "window_end", bucket_us)
    rd = readings.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_us)).cast("long"))
    return (
        rd.join(dep, ["device_id", "_bucket"])
        .filter(F.col("ts").between(F.col("window_start"), F.col("window_end")))
        .drop("_bucket")
    )


def label_readings(merged: DataFrame, deployments: DataFrame, spec: LabelSpec = DEFAULT_LABEL_SPEC,
                   bucket_us: int = HOUR_US) -> DataFrame:
    """Labelled series rows: every (reading, deployment) match with its class."""
    dep = deployments.select("device_id", "series_id", "subject_id", "window_start", "window_end",
                             "event_times", "last_event")
    pairs = attribute(merged.select("device_id", "ts", *CHANNELS), dep, bucket_us)
    return pairs.select(
        "series_id", "subject_id", "device_id", "ts", *CHANNELS,
        time_to_event_label("ts", "event_times", "last_event", spec).alias("label"),
    )


def hours_to_event(labelled: DataFrame, deployments: DataFrame) -> DataFrame:
    """Signed hours to the first and last event, a regression target.

    The deployment table has one row per series, so the join is a plain
    equi join that adaptive execution broadcasts when it is small.
    """
    dep = deployments.select("series_id", "first_event", "last_event")

    def hours(e: str):
        return (F.unix_micros("ts") - F.unix_micros(e)) / F.lit(3.6e9)

    return labelled.select("series_id", "ts", "label").join(dep, "series_id", "left").select(
        "series_id", "ts", "label",
        hours("first_event").alias("hours_from_first"),
        hours("last_event").alias("hours_from_last"),
    )


def unmatched(subjects: DataFrame, readings: DataFrame, deployments: DataFrame,
              bucket_us: int = HOUR_US) -> DataFrame:
    """Subjects that cannot be labelled and devices no subject wore."""
    devices = readings.select("device_id").distinct()
    blank = subjects.filter(F.col("device_id") == "").select(
        F.lit("blank_device").alias("reason"), "subject_id", "device_id")
    worn = subjects.filter(F.col("device_id") != "")
    no_readings = worn.join(devices, "device_id", "left_anti").select(
        F.lit("no_readings").alias("reason"), "subject_id", "device_id")
    with_readings = deployments.join(devices, "device_id", "left_semi")
    matched = attribute(readings.select("device_id", "ts"),
                        with_readings.select("device_id", "subject_id", "window_start", "window_end"),
                        bucket_us).select("subject_id").distinct()
    empty = with_readings.join(matched, "subject_id", "left_anti").select(
        F.lit("empty_window").alias("reason"), "subject_id", "device_id")
    unregistered = devices.join(subjects.select("device_id").distinct(), "device_id", "left_anti").select(
        F.lit("unregistered_device").alias("reason"), F.lit(None).cast("string").alias("subject_id"), "device_id")
    return blank.unionByName(no_readings).unionByName(empty).unionByName(unregistered)
