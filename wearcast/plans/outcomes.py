"""What logged predictions are worth to the keeper: how early, how exact, and for which animals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import metrics as M
from wearcast.operators.registry import series_flags
from wearcast.plans import common
from wearcast.plans.scores import CASCADE_SQL

FURTHEST_HOURS = 12  # the class furthest from the event
FLAGS = ("event_kind", "assistance", "problems")


def chained(scores: DataFrame) -> DataFrame:
    """Test rows with ``gate_fires`` and ``prediction`` by their own configuration's threshold."""
    return M.cascade(M.with_thresholds(scores, M.calibrate(scores.where("split = 'validation'"))))


def lead_times(rows: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per configuration and event: when the gate first fired in the hours before it, if it did."""
    events = deployments.where("first_event is not null").select("series_id", "first_event")
    ahead = F.unix_micros("first_event") - F.unix_micros("ts")
    near = rows.join(events, "series_id").where(ahead.between(0, FURTHEST_HOURS * 3_600_000_000))
    found = near.groupBy(*M.POOLED, "series_id", "first_event").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if("gate_fires").alias("n_fired"), F.min(F.when(F.col("gate_fires"), F.col("ts"))).alias("first_warning"))
    return found.withColumn("lead_hours", (F.unix_micros("first_event") - F.unix_micros("first_warning")) / 3.6e9)


def warning_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """For each birth with scored rows in the twelve hours before it: whether, and how early, the model would have warned.

    ``lead_hours`` and ``first_warning`` are null if the gate never fired.
    """
    return lead_times(chained(common.model_scores(spark, root)), common.deployments(spark, root))


def prediction_hour_errors(spark: SparkSession, root: str) -> DataFrame:
    """For each true hour: how many rows were missed, and by how many hours the others are off.

    Errors are positive when the birth is expected too late, and null when every row was missed.
    """
    rows = chained(common.model_scores(spark, root)).where(M.is_positive() & F.col("prediction").isNotNull())
    error = F.when(F.col("prediction") != M.BACKGROUND, F.col("prediction") - F.col("label"))
    return rows.groupBy(*M.POOLED, "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == M.BACKGROUND).alias("n_missed"), F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"), F.avg((F.abs(error) <= 1).cast("int")).alias("within_one_hour"))


def quality_by_flag(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Accuracy, recall and false alarms by what the registry says about the animal.

    ``flags`` has one row per series.  Configurations whose second stage failed, rows without a
    prediction and series that are not in ``flags`` are left out.
    """
    sound = M.failed_configs(scores).where("_failed = 0").select(*M.CONFIG)
    rows = chained(scores).where("prediction is not null").join(sound, list(M.CONFIG))
    near = M.is_positive()
    series = rows.groupBy(*M.POOLED, "series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("right"), F.count_if(near).alias("near"),
        F.count_if(near & F.col("gate_fires")).alias("warned"), F.count_if(~near & F.col("gate_fires")).alias("false"))
    flag = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.coalesce(F.col(f), F.lit("")).alias("value")) for f in FLAGS])).alias("f")
    return series.join(flags, "series_id").select("*", flag).groupBy(*M.POOLED, "f.flag", "f.value").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("rows").alias("n_rows"), (F.sum("right") / F.sum("rows")).alias("accuracy"),
        F.try_divide(F.sum("warned"), F.sum("near")).alias("recall"), F.try_divide(F.sum("false"), F.sum("rows") - F.sum("near")).alias("false_alarm_rate"))


def results_by_registry_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether a model does worse on animals with flipped collars, assisted births or twins."""
    return quality_by_flag(common.model_scores(spark, root), series_flags(common.subjects(spark, root)))


# A DuckDB statement of what ``prediction_hour_errors`` returns, over the tables registered as views.
HOUR_ERRORS_SQL = f"""
WITH c AS ({CASCADE_SQL}),
e AS (SELECT *, CASE WHEN prediction <> 13 THEN prediction - label END AS error FROM c WHERE label < 13 AND prediction IS NOT NULL)
SELECT run_name, sample_rate, window_minutes, label, count(*) AS n_rows, count(*) FILTER (WHERE prediction = 13) AS n_missed, avg(error) AS mean_error,
  avg(abs(error)) AS mean_abs_error, avg(CAST(abs(error) <= 1 AS INTEGER)) AS within_one_hour
FROM e GROUP BY ALL
"""
