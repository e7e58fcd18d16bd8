"""Jobs over raw device uploads: merge, dedupe, checks and audits.

Each job takes the folder holding the tables and returns a DataFrame; jobs
that publish a table also take an ``out`` folder and write it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import readings as rops
from wearcast.plans import common
from wearcast.sources import sinks


def merge_device_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One time-ordered series per device from the three raw sources.

    Each source is trusted only inside its valid period; repeats and
    cross-source copies stay (``dedupe_readings`` removes them).  With
    ``out`` the series are written partitioned by device, sorted by time, a
    rerun replacing each written device's partition.
    """
    df = common.merged(spark, root)
    if out:
        sinks.write_partitioned(df, out, "device_id", "ts")
    return df


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per device and instant: the copy uploaded first wins."""
    return rops.first_copies(common.readings(spark, root))


def validate_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome counts of the raw-reading checks per device.

    With ``out``, passing rows go to ``out/clean`` and failing rows, with
    their reason, to ``out/quarantine``.
    """
    checked = rops.validate(common.readings(spark, root))
    if out:
        checked = checked.persist()
        sinks.write_table(checked.filter(F.col("reason") == "ok").drop("reason"), f"{out}/clean")
        sinks.write_table(checked.filter(F.col("reason") != "ok"), f"{out}/quarantine")
    return rops.validation_counts(checked)


def device_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every device seen in any source with row counts and time extent."""
    return rops.inventory(common.readings(spark, root))


def missing_device_days(spark: SparkSession, root: str) -> DataFrame:
    """Device-days of the day-folder source for which no file exists."""
    return rops.missing_days(common.readings(spark, root))


def parse_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw path decoded into source form, device, pen or dates."""
    return rops.decode_paths(common.readings(spark, root))


def device_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device: repeats, cross-source copies, missing channels, faults, late uploads."""
    return rops.quality_report(common.readings(spark, root))


def reading_gaps(spark: SparkSession, root: str, min_gap_s: float = 600.0) -> DataFrame:
    """Drop-outs: consecutive distinct instants of a device further apart than ``min_gap_s``."""
    return rops.gaps(common.readings(spark, root), min_gap_s)


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names.  Tests compare each job with them.

_SOURCE_SQL = r"""CASE
      WHEN regexp_full_match(file_path, '[0-9]{8}/[0-9A-Fa-f]{12}/all_data\.csv') THEN 'day'
      WHEN regexp_full_match(file_path, 'POS_[^_/]+_[0-9A-Fa-f]{12}\.csv') THEN 'pos'
      WHEN regexp_full_match(file_path, '[0-9A-Fa-f]{12}_[0-9]{8}_[0-9]{8}\.csv') THEN 'range' END"""

_DEVICE_FROM_PATH_SQL = r"""lower(CASE
      WHEN regexp_full_match(file_path, '[0-9]{8}/[0-9A-Fa-f]{12}/all_data\.csv') THEN split_part(file_path, '/', 2)
      WHEN regexp_full_match(file_path, 'POS_[^_/]+_[0-9A-Fa-f]{12}\.csv') THEN regexp_extract(file_path, '_([0-9A-Fa-f]{12})\.csv$', 1)
      WHEN regexp_full_match(file_path, '[0-9A-Fa-f]{12}_[0-9]{8}_[0-9]{8}\.csv') THEN split_part(file_path, '_', 1) END)"""

MERGED_READINGS_SQL = f"""
WITH r AS (
  SELECT lower(trim(device_id)) AS device_id, ts, acc_x, acc_y, acc_z, temperature, {_SOURCE_SQL} AS source
  FROM readings)
SELECT device_id, ts,
  CASE WHEN isnan(acc_x) THEN NULL ELSE acc_x END AS acc_x,
  CASE WHEN isnan(acc_y) THEN NULL ELSE acc_y END AS acc_y,
  CASE WHEN isnan(acc_z) THEN NULL ELSE acc_z END AS acc_z,
  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
  source
FROM r
WHERE (source = 'day' AND ts BETWEEN TIMESTAMP '2025-03-04 00:00:00' AND TIMESTAMP '2025-04-13 00:00:00')
   OR (source = 'pos' AND ts BETWEEN TIMESTAMP '2025-04-13 00:00:00' AND TIMESTAMP '2025-04-28 23:59:59')
   OR (source = 'range' AND ts BETWEEN TIMESTAMP '2025-04-29 00:00:00' AND TIMESTAMP '2025-06-02 00:00:00')
"""

FIRST_COPIES_SQL = """
WITH r AS (
  SELECT lower(trim(device_id)) AS device_id, ts,
    CASE WHEN isnan(acc_x) THEN NULL ELSE acc_x END AS acc_x,
    CASE WHEN isnan(acc_y) THEN NULL ELSE acc_y END AS acc_y,
    CASE WHEN isnan(acc_z) THEN NULL ELSE acc_z END AS acc_z,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    file_path, received_at
  FROM readings),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at, file_path,
      acc_x NULLS FIRST, acc_y NULLS FIRST, acc_z NULLS FIRST, temperature NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY device_id, ts) AS n_copies
  FROM r)
SELECT device_id, ts, acc_x, acc_y, acc_z, temperature, n_copies, received_at AS first_received_at
FROM ranked WHERE rn = 1
"""

VALIDATION_COUNTS_SQL = f"""
WITH r AS (SELECT *, {_DEVICE_FROM_PATH_SQL} AS named FROM readings)
SELECT lower(trim(device_id)) AS device_id,
  CASE
    WHEN named IS NULL OR named <> lower(trim(device_id)) THEN 'path_mismatch'
    WHEN ts > received_at THEN 'after_upload'
    WHEN acc_x IS NULL OR isnan(acc_x) OR acc_y IS NULL OR isnan(acc_y) OR acc_z IS NULL OR isnan(acc_z)
      OR temperature IS NULL OR isnan(temperature) THEN 'missing_channel'
    WHEN temperature = 85.0 THEN 'sensor_fault'
    ELSE 'ok' END AS reason,
  count(*) AS n_rows
FROM r GROUP BY ALL
"""

DEVICE_INVENTORY_SQL = f"""
SELECT lower(trim(device_id)) AS device_id, count(*) AS n_rows, count(DISTINCT ts) AS n_instants,
  min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(count(DISTINCT coalesce({_SOURCE_SQL}, 'other')) AS INTEGER) AS n_sources
FROM readings GROUP BY 1
"""

MISSING_DEVICE_DAYS_SQL = r"""
WITH d AS (
  SELECT DISTINCT lower(split_part(file_path, '/', 2)) AS device_id,
    CAST(strptime(split_part(file_path, '/', 1), '%Y%m%d') AS DATE) AS day
  FROM readings WHERE regexp_full_match(file_path, '[0-9]{8}/[0-9A-Fa-f]{12}/all_data\.csv')),
cal AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-03-04', DATE '2025-04-13', INTERVAL 1 DAY)),
dev AS (SELECT DISTINCT device_id FROM d)
SELECT dev.device_id, cal.day FROM dev CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.device_id = dev.device_id AND d.day = cal.day)
"""

DECODED_PATHS_SQL = f"""
SELECT file_path,
  coalesce({_SOURCE_SQL}, 'unknown') AS source,
  {_DEVICE_FROM_PATH_SQL} AS device_key,
  CASE WHEN regexp_full_match(file_path, 'POS_[^_/]+_[0-9A-Fa-f]{{12}}\\.csv') THEN split_part(file_path, '_', 2) END AS pen,
  CASE WHEN regexp_full_match(file_path, '[0-9]{{8}}/[0-9A-Fa-f]{{12}}/all_data\\.csv')
    THEN CAST(try_strptime(split_part(file_path, '/', 1), '%Y%m%d') AS DATE) END AS day,
  CASE WHEN regexp_full_match(file_path, '[0-9A-Fa-f]{{12}}_[0-9]{{8}}_[0-9]{{8}}\\.csv')
    THEN CAST(try_strptime(split_part(file_path, '_', 2), '%Y%m%d') AS DATE) END AS range_from,
  CASE WHEN regexp_full_match(file_path, '[0-9A-Fa-f]{{12}}_[0-9]{{8}}_[0-9]{{8}}\\.csv')
    THEN CAST(try_strptime(split_part(split_part(file_path, '_', 3), '.', 1), '%Y%m%d') AS DATE) END AS range_to,
  count(*) AS n_rows
FROM readings GROUP BY file_path
"""

QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT lower(trim(device_id)) AS device_id, ts, acc_x, acc_y, acc_z, temperature, file_path, received_at
  FROM readings),
dist AS (SELECT device_id, count(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY 1),
shared AS (
  SELECT device_id, count(*) AS n FROM (
    SELECT device_id, ts FROM r GROUP BY 1, 2 HAVING count(DISTINCT file_path) >= 2) GROUP BY 1),
base AS (
  SELECT device_id, count(*) AS n_rows,
    count(*) FILTER (WHERE acc_x IS NULL OR isnan(acc_x) OR acc_y IS NULL OR isnan(acc_y)
                      OR acc_z IS NULL OR isnan(acc_z)) AS n_missing_channel,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature) OR temperature = 85.0) AS n_bad_temperature,
    count(*) FILTER (WHERE received_at > ts + INTERVAL 24 HOUR) AS n_late,
    CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_s
  FROM r GROUP BY 1)
SELECT base.device_id, n_rows, n_rows - dist.n AS n_exact_repeats, coalesce(shared.n, 0) AS n_shared_instants,
  n_missing_channel, n_bad_temperature, n_late, max_delay_s
FROM base JOIN dist USING (device_id) LEFT JOIN shared USING (device_id)
"""

READING_GAPS_SQL = """
WITH p AS (SELECT DISTINCT lower(trim(device_id)) AS device_id, ts FROM readings),
l AS (SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev, ts FROM p)
SELECT device_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_s
FROM l WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > 600
"""
