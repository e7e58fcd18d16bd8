"""Alarms that the chained classifier raises, from logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators import metrics as M
from wearcast.plans import common
from wearcast.plans.scores import CASCADE_SQL
from wearcast.sources import sinks

HOUR_US = 3_600_000_000


def runs(rows: DataFrame, flag: str, by: list[str], ts: str, tie: str) -> DataFrame:
    """Unbroken runs of rows whose ``flag`` is true, in order of ``ts``, then ``tie``, within ``by``.

    Returns the flagged rows with ``run``, the ``tie`` value of the run's first row, which must be unique.
    Rows are followed day by day, so a long series is spread over tasks.  From
    one day to the next go only the last row's flag and the run that is open then.
    """
    day = F.floor(F.unix_micros(ts) / (24 * HOUR_US))
    on = rows.withColumn("_on", F.coalesce(F.col(flag), F.lit(False))).withColumn("_day", day)
    keys = [*by, "_day"]
    ends = on.groupBy(*keys).agg(F.max_by("_on", F.struct(ts, tie)).alias("_last"))
    days = Window.partitionBy(*by).orderBy("_day")
    # Null-safe keys, as a configuration's columns may be null.
    joined = _join(on, ends.select(*keys, F.coalesce(F.lag("_last").over(days), F.lit(False)).alias("_open")), keys)
    within = Window.partitionBy(*keys).orderBy(ts, tie)
    begins = F.col("_on") & ~F.coalesce(F.lag("_on").over(within), F.col("_open"))
    marked = joined.withColumn("_begins", F.when(begins, F.col(tie)))
    marked = marked.withColumn("_run", F.last("_begins", ignorenulls=True).over(within))
    latest = marked.groupBy(*keys).agg(F.max_by("_run", F.struct(ts, tie)).alias("_latest"))
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*keys, F.last("_latest", ignorenulls=True).over(before).alias("_carried"))
    flagged = _join(marked.where("_on"), carried, keys)
    return flagged.withColumn("run", F.coalesce("_run", "_carried")).select(*rows.columns, "run")


def _join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    a, b = rows.alias("a"), other.alias("b")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return a.join(b, same).select("a.*", *[f"b.{c}" for c in other.columns if c not in keys])


def event_alarms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per alarm: an unbroken run of test rows for which the gate fires.

    ``due_by`` is when the event is due by the first row's predicted class.  An alarm is false if none
    of its rows is near an event.  With ``out`` the alarms are written there.
    """
    scores = common.model_scores(spark, root)
    rows = M.cascade(M.with_thresholds(scores, M.calibrate(scores.filter(F.col("split") == "validation"))))
    by = [*M.CONFIG, "series_id"]
    fired = runs(rows.select("score_id", *by, "ts", "label", "gate_fires", "prediction"), "gate_fires", by, "ts", "score_id")
    first = F.min(F.struct("ts", "score_id", "prediction"))
    alarms = fired.groupBy(F.col("run").alias("first_score_id"), *by).agg(
        first.alias("first"), F.max("ts").alias("alarm_end"), F.count(F.lit(1)).alias("n_rows"), F.count_if(M.is_positive()).alias("n_positive"))
    hours = F.when(F.col("first.prediction") > 0, F.col("first.prediction")).when(F.col("first.prediction") <= 0, 0)
    df = alarms.select(
        "first_score_id", *by, F.col("first.ts").alias("alarm_start"), "alarm_end", F.col("first.prediction").alias("first_class"),
        F.timestamp_micros(F.unix_micros("first.ts") + hours * HOUR_US).alias("due_by"), "n_rows", "n_positive", (F.col("n_positive") == 0).alias("false_alarm"))
    if out:
        sinks.write_table(df, out)
        return spark.read.parquet(out)
    return df


# A DuckDB statement of what ``event_alarms`` returns, over the tables registered as views.
EVENT_ALARMS_SQL = f"""
WITH c AS ({CASCADE_SQL}),
r AS (SELECT s.*, coalesce(c.gate_fires, false) AS fires, c.prediction FROM c JOIN model_scores s USING (score_id)),
o AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY run_name, sample_rate, window_minutes, cohort, series_id, fires ORDER BY ts, score_id) AS island
      FROM r WINDOW w AS (PARTITION BY run_name, sample_rate, window_minutes, cohort, series_id ORDER BY ts, score_id)),
a AS (SELECT run_name, sample_rate, window_minutes, cohort, series_id, island, min(ts) AS alarm_start, max(ts) AS alarm_end,
        arg_min(score_id, row(ts, score_id)) AS first_score_id, arg_min(row(prediction), row(ts, score_id)) AS p, count(*) AS n_rows, count(*) FILTER (WHERE label < 13) AS n_positive
      FROM o WHERE fires GROUP BY ALL)
SELECT first_score_id, run_name, sample_rate, window_minutes, cohort, series_id, alarm_start, alarm_end, p[1] AS first_class,
  alarm_start + to_hours(CASE WHEN p[1] > 0 THEN p[1] WHEN p[1] <= 0 THEN 0 END) AS due_by, n_rows, n_positive, n_positive = 0 AS false_alarm
FROM a
"""
