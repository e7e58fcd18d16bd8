"""Operators over raw device readings: merge, dedupe, checks and audits.

All operators take a readings DataFrame whose ``device_id`` is already
normalised (trimmed, lower case; see ``sources.tables.readings``) and return
DataFrames.  Aggregations are keyed so that partial (map-side) aggregation
applies, which keeps a device holding a large share of all rows from
landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import DAY_FOLDER_DAYS, DEFAULT_PERIODS, SourcePeriods
from wearcast.functions import paths
from wearcast.sources.tables import ACC_CHANNELS, CHANNELS, clean_channels

SENSOR_FAULT_TEMPERATURE = 85.0


def with_source(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    return df.withColumn("source", paths.source_of(path_col))


def in_source_period(source: Column, ts: Column, periods: SourcePeriods = DEFAULT_PERIODS) -> Column:
    cond = F.lit(False)
    for name, (start, end) in periods.items():
        cond = cond | ((source == name) & ts.between(F.lit(start), F.lit(end)))
    return cond


def merge_sources(readings: DataFrame, periods: SourcePeriods = DEFAULT_PERIODS) -> DataFrame:
    """Stack the three sources, each cut to its own valid period.

    Repeats and cross-source copies are kept; paths of another form drop.
    The period test is a plain filter, so Parquet row groups outside every
    period are skipped by the scan.
    """
    src = paths.source_of("file_path")
    merged = readings.withColumn("source", src).filter(in_source_period(F.col("source"), F.col("ts"), periods))
    return clean_channels(merged).select("device_id", "ts", *CHANNELS, "source")


def copy_order(*extra: str) -> Column:
    """Order among copies of one sample: earliest upload, then smallest path,
    then lowest channels (nulls first)."""
    return F.struct("received_at", "file_path", *CHANNELS, *extra)


def first_copies(readings: DataFrame) -> DataFrame:
    """One reading per (device, instant): the copy uploaded first wins.

    ``min_by`` over a struct is a hash aggregate with partial aggregation, so
    the copies are reduced before the shuffle.
    """
    clean = clean_channels(readings)
    order = copy_order()
    return (
        clean.groupBy("device_id", "ts")
        .agg(
            F.min_by(F.struct(*CHANNELS, "received_at"), order).alias("w"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .select("device_id", "ts", *[F.col(f"w.{c}").alias(c) for c in CHANNELS],
                "n_copies", F.col("w.received_at").alias("first_received_at"))
    )


def _bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def validation_reason(device_col: str = "device_id") -> Column:
    """The first failing rule of a raw reading, or 'ok'."""
    named = paths.device_of("file_path")
    missing = _bad("acc_x") | _bad("acc_y") | _bad("acc_z") | _bad("temperature")
    return (
        F.when(named.isNull() | (named != F.lower(F.trim(F.col(device_col)))), F.lit("path_mismatch"))
        .when(F.col("ts") > F.col("received_at"), F.lit("after_upload"))
        .when(missing, F.lit("missing_channel"))
        .when(F.col("temperature") == F.lit(SENSOR_FAULT_TEMPERATURE), F.lit("sensor_fault"))
        .otherwise(F.lit("ok"))
    )


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with the reason column; ``device_id`` normalised after the check."""
    return raw.withColumn("reason", validation_reason()).withColumn("device_id", F.lower(F.trim("device_id")))


def validation_counts(checked: DataFrame) -> DataFrame:
    return checked.groupBy("device_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def inventory(readings: DataFrame) -> DataFrame:
    """Rows, distinct instants, time extent and path forms of each device.

    Rows are first counted by instant, which keeps a short record for each and the path forms as bits.
    """
    form = paths.source_of("file_path")
    bit = F.when(form == "day", 1).when(form == "pos", 2).when(form == "range", 4).otherwise(8)
    instants = readings.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("forms"))
    return instants.groupBy("device_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("ts").alias("n_instants"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bit_count(F.bit_or("forms")).alias("n_sources"),
    )


def delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("ts")


def quality_report(readings: DataFrame) -> DataFrame:
    """Counts of dirt per device, from three levels of pre-aggregation.

    Whole rows are grouped first (exact repeats collapse with a count), then
    per instant (cross-source copies), then per device.  Every level reduces
    map-side before it shuffles.
    """
    whole = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("c"))
    acc_bad = _bad("acc_x") | _bad("acc_y") | _bad("acc_z")
    temp_bad = _bad("temperature") | (F.col("temperature") == F.lit(SENSOR_FAULT_TEMPERATURE))
    late = delay_micros() > F.lit(24 * 3600 * 1_000_000)
    per_instant = whole.groupBy("device_id", "ts").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.col("c") - 1).alias("n_exact_repeats"),
        (F.countDistinct("file_path") >= 2).alias("shared"),
        F.sum(F.when(acc_bad, F.col("c")).otherwise(0)).alias("n_missing_channel"),
        F.sum(F.when(temp_bad, F.col("c")).otherwise(0)).alias("n_bad_temperature"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("n_late"),
        F.max(delay_micros()).alias("max_delay_us"),
    )
    return per_instant.groupBy("device_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_exact_repeats").cast("long").alias("n_exact_repeats"),
        F.count_if("shared").cast("long").alias("n_shared_instants"),
        F.sum("n_missing_channel").cast("long").alias("n_missing_channel"),
        F.sum("n_bad_temperature").cast("long").alias("n_bad_temperature"),
        F.sum("n_late").cast("long").alias("n_late"),
        F.floor(F.max("max_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def consecutive_instants(points: DataFrame, key: str, ts: str = "ts", block_us: int = 3_600_000_000) -> DataFrame:
    """Each distinct instant of a key with the instant before it.

    A window over a whole key would put a hot device into one task.  Instead
    the instants are cut into epoch-aligned blocks: ``lag`` runs inside
    each (key, block), and the first instant of a block takes the last
    instant of the previous non-empty block from a small per-block table.
    """
    pts = points.select(key, ts).distinct().withColumn(
        "_block", F.floor(F.unix_micros(ts) / F.lit(block_us)).cast("long")
    )
    within = pts.withColumn("prev_ts", F.lag(ts).over(Window.partitionBy(key, "_block").orderBy(ts)))
    blocks = (
        pts.groupBy(key, "_block").agg(F.max(ts).alias("_block_last"))
        .withColumn("_prev_block_last", F.lag("_block_last").over(Window.partitionBy(key).orderBy("_block")))
        .select(key, "_block", "_prev_block_last")
    )
    return (
        within.join(blocks, [key, "_block"])
        .withColumn("prev_ts", F.coalesce("prev_ts", "_prev_block_last"))
        .drop("_block", "_prev_block_last")
    )


def gaps(readings: DataFrame, min_gap_s: float = 600.0, block_us: int = 3_600_000_000) -> DataFrame:
    pairs = consecutive_instants(readings, "device_id", "ts", block_us)
    diff_s = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return (
        pairs.filter(F.col("prev_ts").isNotNull())
        .select("device_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), diff_s.alias("gap_s"))
        .filter(F.col("gap_s") > F.lit(float(min_gap_s)))
    )


def missing_days(readings: DataFrame, days: tuple[dt.date, dt.date] = DAY_FOLDER_DAYS) -> DataFrame:
    """Device-days of the day-folder source with no file.

    Each device seen in the source is expanded to the listed calendar (a
    generator per device, not a cross join), then the seen (device, day)
    pairs are removed with an anti join.
    """
    day_rows = readings.filter(paths.source_of("file_path") == "day").select(
        paths.device_of("file_path").alias("device_id"), paths.day_of("file_path").alias("day")
    )
    seen = day_rows.distinct()
    start, end = days
    expected = (
        seen.select("device_id").distinct()
        .select("device_id", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    )
    return expected.join(seen, ["device_id", "day"], "left_anti")


def decode_paths(readings: DataFrame) -> DataFrame:
    counted = readings.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    rng_from, rng_to = paths.range_of("file_path")
    return counted.select(
        "file_path",
        F.coalesce(paths.source_of("file_path"), F.lit("unknown")).alias("source"),
        paths.device_of("file_path").alias("device_key"),
        paths.pen_of("file_path").alias("pen"),
        paths.day_of("file_path").alias("day"),
        rng_from.alias("range_from"),
        rng_to.alias("range_to"),
        "n_rows",
    )
