"""Jobs over the results log that past sweeps appended to.

Reruns appended some rows a second time, so every job first reduces
identical rows to one (nulls equal to nulls), which is a plain grouped
aggregate over all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators.metrics import rate_hz
from wearcast.plans import common
from wearcast.plans.scores import best_per_stage
from wearcast.session import work_dir
from wearcast.sources import sinks
from wearcast.sources.raw_files import read_results_csv

METRIC_COLUMNS = tuple(
    f"{s}_{m}" for s in ("binary",) for m in ("accuracy", "precision", "recall", "f1", "mcc", "threshold", "size_kb")
) + tuple(f"{s}_{m}" for s in ("multiclass", "combined") for m in ("accuracy", "precision", "recall", "f1", "mcc"))


def distinct_results(log: DataFrame) -> DataFrame:
    """One row per distinct results row, with how often it occurs."""
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def _log(spark: SparkSession, root: str) -> DataFrame:
    log = common.experiment_log(spark, root)
    return distinct_results(log).drop("n_copies")


def dedupe_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove rows that reruns appended a second time; with ``out``, overwrite the table."""
    df = distinct_results(common.experiment_log(spark, root))
    if out:
        sinks.write_table(df.drop("n_copies"), out)
    return df


def best_configuration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Best configuration per stage among the per-cohort results rows.

    With ``out`` the best configurations are written as a JSON document.
    """
    rows = _log(spark, root).filter(F.col("scope") == "cohort")
    keep = ["run_name", "cohort", "sample_rate", "window_minutes", "binary_model", "multiclass_model"]
    df = best_per_stage(rows, keep).select("stage", *keep, "mcc", "accuracy")
    if out:
        sinks.write_json_lines(df.coalesce(1), out)
    return df


def best_pooled_configuration(spark: SparkSession, root: str) -> DataFrame:
    """Best configuration per stage among the pooled results rows."""
    rows = _log(spark, root).filter(F.col("scope") == "pooled")
    keep = ["run_name", "sample_rate", "window_minutes", "binary_model", "multiclass_model", "cohort"]
    return best_per_stage(rows, keep).select(
        "stage", "run_name", "sample_rate", "window_minutes", "binary_model", "multiclass_model", "mcc", "accuracy")


def best_model_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Per run, rate and window: best gate, best second stage and best pair across cohorts."""
    rows = _log(spark, root).filter(F.col("scope") == "cohort")
    key = ["run_name", "sample_rate", "window_minutes"]
    stages = F.explode(F.array(
        F.struct(F.lit("binary").alias("stage"), F.col("binary_model").alias("model"), F.col("binary_mcc").alias("mcc")),
        F.struct(F.lit("multiclass").alias("stage"), F.col("multiclass_model").alias("model"),
                 F.col("multiclass_mcc").alias("mcc")),
        F.struct(F.lit("combined").alias("stage"), F.concat_ws("+", "binary_model", "multiclass_model").alias("model"),
                 F.col("combined_mcc").alias("mcc")),
    ))
    long = rows.select(*key, "cohort", stages.alias("s")).select(*key, "cohort", "s.*").filter(F.col("mcc").isNotNull())
    w = Window.partitionBy(*key, "stage").orderBy(F.col("mcc").desc(), F.col("cohort").asc_nulls_last())
    return long.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        *key, "stage", "cohort", "model", "mcc")


def result_surface(spark: SparkSession, root: str, rates=(0.5, 1.0, 2.0), windows=tuple(range(15, 181, 15))) -> DataFrame:
    """Rate-by-window grid of pooled MCC values with each run's common range.

    Of a configuration's several rows, each column takes its greatest value.
    """
    rows = _log(spark, root).filter(F.col("scope") == "pooled").withColumn("hz", rate_hz())
    rows = rows.filter(F.col("hz").isin(list(rates)) & F.col("window_minutes").isin(list(windows)))
    grid = rows.groupBy("run_name", "hz", "window_minutes").agg(
        F.max("binary_mcc").alias("binary_mcc"),
        F.max("multiclass_mcc").alias("multiclass_mcc"),
        F.max("combined_mcc").alias("combined_mcc"))
    w = Window.partitionBy("run_name")
    lo = F.least("binary_mcc", "multiclass_mcc", "combined_mcc")
    hi = F.greatest("binary_mcc", "multiclass_mcc", "combined_mcc")
    return grid.select("run_name", "hz", "window_minutes", "binary_mcc", "multiclass_mcc", "combined_mcc",
                       F.min(lo).over(w).alias("mcc_min"), F.max(hi).over(w).alias("mcc_max"))


def format_metric(c: str):
    """Six decimals, halves to even, no thousands separator; null as ''."""
    return F.when(F.col(c).isNotNull(), F.format_string("%.6f", F.bround(F.col(c), 6))).otherwise(F.lit(""))


def export_results_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The results table rendered as text for CSV export; with ``out``, one CSV with a header."""
    log = _log(spark, root)
    cols = []
    for f in log.schema.fields:
        if f.name in METRIC_COLUMNS:
            cols.append(format_metric(f.name).alias(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name).cast("string"), F.lit("")).alias(f.name))
    df = log.select(*cols)
    if out:
        sinks.write_csv(df, out)
    return df


def reload_results(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the results table as CSV and read it back with its types."""
    path = path or f"{work_dir(spark, 'results')}/results.csv"
    export_results_csv(spark, root, path)
    return read_results_csv(spark, path)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked by pooled combined MCC per rate and window.

    A run that logged a configuration more than once counts with its best row;
    equal ones go by model name, then size.
    """
    key = ("sample_rate", "window_minutes", "run_name")
    best = F.min(F.struct((-F.col("combined_mcc")).alias("low"), "binary_model", "binary_size_kb", "combined_mcc"))
    rows = _log(spark, root).filter((F.col("scope") == "pooled") & F.col("combined_mcc").isNotNull()).groupBy(*key).agg(
        best.alias("best")).select(*key, "best.*")
    w = Window.partitionBy("sample_rate", "window_minutes")
    return rows.select(
        "sample_rate", "window_minutes", "run_name", "combined_mcc", "binary_model", "binary_size_kb",
        F.dense_rank().over(w.orderBy(F.col("combined_mcc").desc())).cast("int").alias("rank"),
        (F.max("combined_mcc").over(w) - F.col("combined_mcc")).alias("gap_to_best"))


def second_stage_wins(spark: SparkSession, root: str) -> DataFrame:
    """How often each second-stage family is the named winner, per run and rate."""
    rows = _log(spark, root).filter(F.col("scope") == "cohort")
    return rows.groupBy("run_name", "sample_rate", F.coalesce("multiclass_model", F.lit("")).alias("multiclass_model")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("multiclass_mcc").alias("mean_multiclass_mcc"))


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names.  Tests compare each job with them.

DISTINCT_RESULTS_SQL = "SELECT *, count(*) AS n_copies FROM experiment_log GROUP BY ALL"

_DEDUPED = "d AS (SELECT DISTINCT * FROM experiment_log)"

_BEST_LONG = """
long AS (
  SELECT 'binary' AS stage, *, binary_mcc AS mcc, binary_accuracy AS accuracy FROM rows
  UNION ALL SELECT 'multiclass', *, multiclass_mcc, multiclass_accuracy FROM rows
  UNION ALL SELECT 'combined', *, combined_mcc, combined_accuracy FROM rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stage ORDER BY mcc DESC,
    CAST(replace(sample_rate, 'Hz', '') AS DOUBLE), window_minutes, run_name, cohort NULLS LAST) AS rn
  FROM long WHERE mcc IS NOT NULL)"""

BEST_CONFIGURATION_SQL = f"""
WITH {_DEDUPED}, rows AS (SELECT * FROM d WHERE scope = 'cohort'), {_BEST_LONG}
SELECT stage, run_name, cohort, sample_rate, window_minutes, binary_model, multiclass_model, mcc, accuracy
FROM ranked WHERE rn = 1
"""

BEST_POOLED_CONFIGURATION_SQL = f"""
WITH {_DEDUPED}, rows AS (SELECT * FROM d WHERE scope = 'pooled'), {_BEST_LONG}
SELECT stage, run_name, sample_rate, window_minutes, binary_model, multiclass_model, mcc, accuracy
FROM ranked WHERE rn = 1
"""

BEST_MODEL_PER_CONFIG_SQL = f"""
WITH {_DEDUPED}, rows AS (SELECT * FROM d WHERE scope = 'cohort'),
long AS (
  SELECT run_name, sample_rate, window_minutes, 'binary' AS stage, cohort, binary_model AS model, binary_mcc AS mcc FROM rows
  UNION ALL SELECT run_name, sample_rate, window_minutes, 'multiclass', cohort, multiclass_model, multiclass_mcc FROM rows
  UNION ALL SELECT run_name, sample_rate, window_minutes, 'combined', cohort,
    concat_ws('+', binary_model, multiclass_model), combined_mcc FROM rows),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_name, sample_rate, window_minutes, stage
                                         ORDER BY mcc DESC, cohort NULLS LAST) AS rn
           FROM long WHERE mcc IS NOT NULL)
SELECT run_name, sample_rate, window_minutes, stage, cohort, model, mcc FROM ranked WHERE rn = 1
"""

RESULT_SURFACE_SQL = f"""
WITH {_DEDUPED},
g AS (
  SELECT run_name, CAST(replace(sample_rate, 'Hz', '') AS DOUBLE) AS hz, window_minutes,
    max(binary_mcc) AS binary_mcc,
    max(multiclass_mcc) AS multiclass_mcc,
    max(combined_mcc) AS combined_mcc
  FROM d WHERE scope = 'pooled'
    AND CAST(replace(sample_rate, 'Hz', '') AS DOUBLE) IN (0.5, 1, 2)
    AND window_minutes IN (15, 30, 45, 60, 75, 90, 105, 120, 135, 150, 165, 180)
  GROUP BY ALL)
SELECT *,
  min(least(binary_mcc, multiclass_mcc, combined_mcc)) OVER (PARTITION BY run_name) AS mcc_min,
  max(greatest(binary_mcc, multiclass_mcc, combined_mcc)) OVER (PARTITION BY run_name) AS mcc_max
FROM g
"""

COMPARE_RUNS_SQL = f"""
WITH {_DEDUPED}, p AS (
  SELECT * FROM d WHERE scope = 'pooled' AND combined_mcc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sample_rate, window_minutes, run_name
    ORDER BY combined_mcc DESC, binary_model NULLS FIRST, binary_size_kb NULLS FIRST) = 1)
SELECT sample_rate, window_minutes, run_name, combined_mcc, binary_model, binary_size_kb,
  CAST(dense_rank() OVER (PARTITION BY sample_rate, window_minutes ORDER BY combined_mcc DESC) AS INTEGER) AS rank,
  max(combined_mcc) OVER (PARTITION BY sample_rate, window_minutes) - combined_mcc AS gap_to_best
FROM p
"""

SECOND_STAGE_WINS_SQL = f"""
WITH {_DEDUPED}
SELECT run_name, sample_rate, coalesce(multiclass_model, '') AS multiclass_model, count(*) AS n_rows, avg(multiclass_mcc) AS mean_multiclass_mcc
FROM d WHERE scope = 'cohort' GROUP BY ALL
"""
