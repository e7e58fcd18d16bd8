"""How fast devices really log, against how they were set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators.features import bucket_start
from wearcast.operators.registry import bucket_explode
from wearcast.plans import common
from wearcast.sources.tables import device_key, load_table

HOUR_US = 3_600_000_000
NEEDED_PER_MINUTE = 120  # readings, for features at 2 Hz


def settings_at(moments: DataFrame, settings: DataFrame, at: str) -> DataFrame:
    """``moments`` with the ``interval_ms`` of the device's latest setting before ``at``, if any.

    Settings without a usable interval are passed over; of several at one time the smallest holds.
    Both tables are short beside the readings: one row a change, and one a device hour.
    """
    usable = settings.where("interval_ms >= 1").groupBy(device_key("device_id").alias("device_id"), F.col("set_at").alias("_at")).agg(
        F.min("interval_ms").cast("long").alias("_set"))
    rows = moments.withColumn("_at", F.col(at)).withColumn("_asks", F.lit(True)).unionByName(usable, allowMissingColumns=True)
    # At equal times a moment comes before the setting, which must be earlier to count.
    earlier = Window.partitionBy("device_id").orderBy("_at", F.col("_asks").asc_nulls_last())
    return rows.withColumn("interval_ms", F.last("_set", ignorenulls=True).over(earlier)).where("_asks").drop("_at", "_asks", "_set")


def audit_rates(labelled: DataFrame, deployments: DataFrame, settings: DataFrame, needed: int = NEEDED_PER_MINUTE) -> DataFrame:
    """One row per deployment and clock hour it covers, with the logging rate and a finding."""
    hours = bucket_explode(deployments.select("series_id", "device_id", "window_start", "window_end"), "window_start", "window_end", HOUR_US)
    begin = F.col("_bucket") * HOUR_US
    covered = F.least(F.unix_micros("window_end"), begin + HOUR_US) - F.greatest(F.unix_micros("window_start"), begin)
    hours = hours.select("series_id", "device_id", F.timestamp_micros(begin).alias("hour_start"), F.timestamp_micros(begin + HOUR_US).alias("_end"),
                         (covered / 1e6).alias("covered_s")).where("covered_s > 0")
    # Copies of a reading are dropped where it lies before instants are counted.
    instants = labelled.select("series_id", "ts").distinct().groupBy("series_id", bucket_start("ts", HOUR_US).alias("hour_start")).agg(F.count(F.lit(1)).alias("n_instants"))
    known = settings_at(hours, settings, "_end").join(instants, ["series_id", "hour_start"], "left").na.fill(0, ["n_instants"])
    rate, expected = 60 * F.col("n_instants") / F.col("covered_s"), F.lit(60_000.0) / F.col("interval_ms")
    finding = F.when(rate >= needed, "ok").when(F.col("interval_ms").isNull(), "no_setting").when(expected < needed, "slow_setting").otherwise("drop_out")
    return known.select("series_id", "hour_start", "covered_s", "n_instants", rate.alias("readings_per_minute"), "interval_ms",
                        expected.alias("expected_per_minute"), (rate / expected).alias("share_of_expected"), finding.alias("finding"))


def label_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tell devices that were set too slow for 2 Hz features from devices that dropped out."""
    return audit_rates(common.labelled(spark, root), common.deployments(spark, root), load_table(spark, root, "device_settings"))
