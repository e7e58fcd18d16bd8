"""Incremental jobs: daily upload batches merged into the stored series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.incremental import mark_progress, merge_readings_batch, progress_marks
from wearcast.plans import common
from wearcast.session import work_dir


def upload_days(readings: DataFrame) -> list:
    """The calendar days of ``received_at`` that hold uploads (one value per day)."""
    return [r[0] for r in readings.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]


def upsert_device_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge each upload day, in day order, into a stored device series.

    A day already merged is skipped on restart; merging a day twice changes
    nothing because only keys absent from the store are inserted.
    """
    raw = common.readings(spark, root)
    store = store or work_dir(spark, "device-series")
    done = progress_marks(spark, store)
    for day in upload_days(raw):
        name = day.isoformat()
        if name in done:
            continue
        # A plain range lets the scan skip the files' parts of other days.
        start, end = F.lit(day).cast("timestamp"), F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        merge_readings_batch(spark, store, raw.filter((F.col("received_at") >= start) & (F.col("received_at") < end)))
        mark_progress(spark, store, name)
    return spark.read.parquet(store).select("device_id", "ts", "acc_x", "acc_y", "acc_z", "temperature", "received_at")
