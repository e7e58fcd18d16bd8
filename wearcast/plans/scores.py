"""Jobs over logged model scores: calibrate, chain, count and score.

A configuration is (run, sample rate, window, cohort).  Its gate threshold
is fitted on its validation rows and applied to its test rows; all metrics
come from confusion cells of the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators import metrics as M
from wearcast.plans import common
from wearcast.sources import sinks


def _thresholds(scores: DataFrame) -> DataFrame:
    return M.calibrate(scores.filter(F.col("split") == "validation"))


def _test_rows(scores: DataFrame) -> DataFrame:
    return M.with_thresholds(scores, _thresholds(scores))


def _cells(scores: DataFrame, by=M.CONFIG) -> DataFrame:
    return M.cells(M.stage_rows(_test_rows(scores), M.failed_configs(scores), by), by)


def calibrate_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Each gate's threshold, chosen on validation rows to match the positive rate."""
    return _thresholds(common.model_scores(spark, root))


def cascade_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every test row chained through gate and second stage."""
    rows = M.cascade(_test_rows(common.model_scores(spark, root)))
    return rows.select("score_id", *M.CONFIG, "label", "threshold", "gate_fires", "prediction")


def confusion_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Truth-by-prediction counts of the three stages per configuration."""
    c = _cells(common.model_scores(spark, root))
    return M.with_row_pct(c, M.CONFIG).select(*M.CONFIG, "stage", "truth", "prediction", "n", "pct")


def _cohort_results(scores: DataFrame) -> DataFrame:
    thresholds = _thresholds(scores)
    test = M.with_thresholds(scores, thresholds)
    c = M.cells(M.stage_rows(test, M.failed_configs(scores)), M.CONFIG)
    wide = M.cohort_metrics(c)
    configs = test.groupBy(*M.CONFIG).agg(F.first("threshold").alias("binary_threshold"))
    cols = [f"{s}_{m}" for s in M.STAGES for m in M.METRIC_NAMES]
    return configs.join(wide, list(M.CONFIG), "left").select(*M.CONFIG, "binary_threshold", *cols)


def cohort_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Five metrics per stage for every configuration's test rows.

    With ``out`` the rows are written to the results table; a rerun replaces
    its own configurations' rows and no others.
    """
    df = _cohort_results(common.model_scores(spark, root))
    if out:
        sinks.write_partitioned(df, out, M.CONFIG)
    return df


def _pooled(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = _cells(scores, M.CONFIG)
    pooled_cells = c.groupBy(*M.POOLED, "stage", "truth", "prediction").agg(F.sum("n").alias("n"))
    return pooled_cells, M.pooled_metrics(pooled_cells)


def pooled_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scores over all cohorts' pooled test rows of each run, rate and window.

    With ``out`` the table goes to ``out/results`` and the metric documents
    of ``pooled_metric_documents`` to ``out/documents``.
    """
    scores = common.model_scores(spark, root)
    cells, wide = _pooled(scores)
    configs = scores.filter(F.col("split") == "test").select(*M.POOLED).distinct()
    cols = [f"{s}_{m}" for s in M.STAGES for m in M.METRIC_NAMES]
    df = configs.join(wide, list(M.POOLED), "left").select(*M.POOLED, *cols)
    if out:
        sinks.write_table(df, f"{out}/results")
        write_run_documents(_documents(cells), f"{out}/documents")
    return df


def _documents(pooled_cells: DataFrame) -> DataFrame:
    return M.metric_documents(pooled_cells, M.pooled_long(pooled_cells))


def write_run_documents(documents: DataFrame, path: str) -> None:
    """One JSON document per run, with its configurations and stages in a list."""
    entry = F.struct(*[c for c in documents.columns if c != "run_name"])
    sinks.write_json_lines(documents.groupBy("run_name").agg(F.array_sort(F.collect_list(entry)).alias("results")), path)


def pooled_metric_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pooled accuracy, MCC, F1 and the dense confusion matrix per stage.

    With ``out`` one JSON document is written per run.
    """
    cells, _ = _pooled(common.model_scores(spark, root))
    df = _documents(cells)
    if out:
        write_run_documents(df, out)
    return df


def score_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """The balanced weights each evaluation applies, per configuration and class."""
    test = common.model_scores(spark, root).filter(F.col("split") == "test")
    return M.score_class_weights(test).select(*M.CONFIG, "kind", "class_value", "n_rows", "weight")


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Binary precision, recall and MCC at each candidate threshold."""
    test = common.model_scores(spark, root).filter(F.col("split") == "test")
    return M.threshold_sweep(test)


def configuration_status(spark: SparkSession, root: str) -> DataFrame:
    """A status per logged configuration so failed stages show as rows."""
    s = common.model_scores(spark, root)
    is_test = F.col("split") == "test"
    agg = s.groupBy(*M.CONFIG).agg(
        F.count_if(F.col("split") == "validation").alias("n_validation"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & M.is_positive()).alias("n_positive_test"),
        F.count_if(F.col("refiner_class").isNull()).alias("_nulls"),
    )
    status = (
        F.when(F.col("n_validation") == 0, "no_validation")
        .when(F.col("n_test") == 0, "no_test")
        .when(F.col("n_positive_test") == 0, "no_positives")
        .when(F.col("_nulls") > 0, "second_stage_failed")
        .otherwise("ok")
    )
    return agg.select(*M.CONFIG, status.alias("status"), "n_validation", "n_test", "n_positive_test")


def best_per_stage(results: DataFrame, keep, with_cohort: bool = True) -> DataFrame:
    """Top configuration per stage by MCC (nulls never chosen).

    Ties go to the lower rate in Hz, then the lower window, the smaller run
    name and the lower cohort.  Each stage is a top-1 over its own rows.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_mcc").alias("mcc"), F.col(f"{s}_accuracy").alias("accuracy"))
        for s in M.STAGES
    ]))
    long = results.select(*keep, rows.alias("r")).select(*keep, "r.*").filter(F.col("mcc").isNotNull())
    order = [F.col("mcc").desc(), M.rate_hz().asc(), F.col("window_minutes").asc(), F.col("run_name").asc()]
    if with_cohort:
        order.append(F.col("cohort").asc_nulls_last())
    w = Window.partitionBy("stage").orderBy(*order)
    return long.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def evaluate_logged_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Calibrate, chain and score every configuration, then name the best per stage.

    With ``out`` the cohort results go to ``out/results`` and the best
    configurations as a document to ``out/best``.
    """
    res = _cohort_results(common.model_scores(spark, root))
    best = best_per_stage(res, [*M.CONFIG, "binary_threshold"]).select(
        "stage", "run_name", "sample_rate", "window_minutes", "cohort", "mcc", "accuracy", "binary_threshold")
    if out:
        sinks.write_table(res, f"{out}/results")
        sinks.write_json_lines(best.coalesce(1), f"{out}/best")
    return best


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the gate score per configuration and binary truth."""
    test = common.model_scores(spark, root).filter(F.col("split") == "test")
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return test.groupBy(*M.CONFIG, M.is_positive().cast("int").alias("truth")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("gate_score", qs, accuracy).alias("deciles"),
    )


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names.  Tests compare each job with them.

_CFG = "run_name, sample_rate, window_minutes, cohort"

_THRESHOLDS_CTE = f"""
cand AS (SELECT i, i * ((CAST(0.9 AS DOUBLE) - CAST(0.1 AS DOUBLE)) / 40) + CAST(0.1 AS DOUBLE) AS t FROM range(41) r(i)),
val AS (SELECT * FROM model_scores WHERE split = 'validation'),
vg AS (SELECT {_CFG}, count(*) AS n, count(*) FILTER (WHERE label < 13) AS npos FROM val GROUP BY ALL),
vc AS (SELECT {_CFG}, cand.i, cand.t, count(*) FILTER (WHERE gate_score >= cand.t) AS k
       FROM val CROSS JOIN cand GROUP BY ALL),
vr AS (SELECT vc.*, vg.n, vg.npos,
         row_number() OVER (PARTITION BY {_CFG} ORDER BY abs(vc.k - vg.npos), vc.i) AS rn
       FROM vc JOIN vg USING ({_CFG})),
thresholds AS (SELECT {_CFG}, t AS threshold, n AS n_rows, npos / n AS positive_rate, k / n AS predicted_rate
               FROM vr WHERE rn = 1)"""

THRESHOLDS_SQL = f"WITH {_THRESHOLDS_CTE}\nSELECT * FROM thresholds"

_STAGES_CTE = f"""{_THRESHOLDS_CTE},
failed AS (SELECT {_CFG}, bool_or(refiner_class IS NULL) AS failed FROM model_scores GROUP BY ALL),
test AS (SELECT s.*, th.threshold, f.failed FROM model_scores s
         LEFT JOIN thresholds th USING ({_CFG}) JOIN failed f USING ({_CFG}) WHERE s.split = 'test'),
st AS (
  SELECT {_CFG}, 'binary' AS stage, CAST(label < 13 AS INTEGER) AS truth,
         CAST(gate_score >= threshold AS INTEGER) AS prediction FROM test
  UNION ALL
  SELECT {_CFG}, 'multiclass', label, refiner_class FROM test WHERE NOT failed AND label < 13
  UNION ALL
  SELECT {_CFG}, 'combined', label,
         CASE WHEN gate_score >= threshold THEN refiner_class WHEN gate_score < threshold THEN 13 END
  FROM test WHERE NOT failed),
cells AS (SELECT {_CFG}, stage, truth, prediction, count(*) AS n FROM st GROUP BY ALL)"""

CASCADE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT score_id, {_CFG}, label, threshold, gate_score >= threshold AS gate_fires,
  CASE WHEN gate_score >= threshold THEN refiner_class WHEN gate_score < threshold THEN 13 END AS prediction
FROM model_scores s LEFT JOIN thresholds th USING ({_CFG}) WHERE split = 'test'
"""

CONFUSION_CELLS_SQL = f"""
WITH {_STAGES_CTE}
SELECT {_CFG}, stage, truth, prediction, n,
  100.0 * n / sum(n) OVER (PARTITION BY {_CFG}, stage, truth) AS pct
FROM cells
"""


def _metric_sql(key: str, cells: str, weights: dict[str, str], f1_avg: dict[str, str],
                plain_pr: bool) -> str:
    """Metrics per (key, stage) from a cells relation, as one SELECT."""
    w_cases = " ".join(
        f"WHEN '{st}' THEN {expr}" for st, expr in weights.items()
    )
    f1_cases = " ".join(
        f"WHEN '{st}' THEN {'f1_c1' if avg == 'class1' else 'f1_sup'}" for st, avg in f1_avg.items()
    )
    pr = (
        "pu.prec_sup AS precision, pu.rec_sup AS recall"
        if plain_pr else
        "CASE m.stage WHEN 'binary' THEN m.prec_c1 ELSE m.prec_sup END AS precision, "
        "CASE m.stage WHEN 'binary' THEN m.rec_c1 ELSE m.rec_sup END AS recall"
    )
    return f"""
wc AS (SELECT {key}, stage, truth, sum(n) AS n_c FROM {cells} GROUP BY ALL),
wt AS (SELECT *, CASE stage {w_cases} ELSE 1.0 END AS weight FROM (
         SELECT *, sum(n_c) OVER (PARTITION BY {key}, stage) AS n_all,
                count(*) OVER (PARTITION BY {key}, stage) AS k_all,
                sum(n_c) OVER (PARTITION BY {key}, stage, truth < 13) AS n_grp FROM wc)),
sc AS (SELECT c.*, c.n * wt.weight AS v, CAST(c.n AS DOUBLE) AS u FROM {cells} c JOIN wt USING ({key}, stage, truth)
       WHERE c.prediction IS NOT NULL),
pcw AS (SELECT {key}, stage, k, sum(t) AS t, sum(p) AS p, sum(d) AS d FROM (
          SELECT {key}, stage, truth AS k, v AS t, 0.0 AS p, CASE WHEN truth = prediction THEN v ELSE 0.0 END AS d FROM sc
          UNION ALL SELECT {key}, stage, prediction, 0.0, v, 0.0 FROM sc) GROUP BY ALL),
pcu AS (SELECT {key}, stage, k, sum(t) AS t, sum(p) AS p, sum(d) AS d FROM (
          SELECT {key}, stage, truth AS k, u AS t, 0.0 AS p, CASE WHEN truth = prediction THEN u ELSE 0.0 END AS d FROM sc
          UNION ALL SELECT {key}, stage, prediction, 0.0, u, 0.0 FROM sc) GROUP BY ALL),
m AS (SELECT {key}, stage, sum(t) AS s, sum(d) AS c, sum(p * t) AS pt, sum(p * p) AS pp, sum(t * t) AS tt,
        coalesce(sum(t * coalesce(d / nullif(p, 0), 0)) / nullif(sum(t), 0), 0) AS prec_sup,
        coalesce(sum(t * coalesce(d / nullif(t, 0), 0)) / nullif(sum(t), 0), 0) AS rec_sup,
        coalesce(sum(t * coalesce(2 * d / nullif(t + p, 0), 0)) / nullif(sum(t), 0), 0) AS f1_sup,
        coalesce(sum(CASE WHEN k = 1 THEN coalesce(d / nullif(p, 0), 0) END), 0) AS prec_c1,
        coalesce(sum(CASE WHEN k = 1 THEN coalesce(d / nullif(t, 0), 0) END), 0) AS rec_c1,
        coalesce(sum(CASE WHEN k = 1 THEN coalesce(2 * d / nullif(t + p, 0), 0) END), 0) AS f1_c1
      FROM pcw GROUP BY ALL),
pu AS (SELECT {key}, stage,
        coalesce(sum(t * coalesce(d / nullif(p, 0), 0)) / nullif(sum(t), 0), 0) AS prec_sup,
        coalesce(sum(t * coalesce(d / nullif(t, 0), 0)) / nullif(sum(t), 0), 0) AS rec_sup
      FROM pcu GROUP BY ALL),
metrics AS (
  SELECT m.{key.replace(', ', ', m.')}, m.stage,
    coalesce(m.c / nullif(m.s, 0), 0) AS accuracy, {pr},
    CASE m.stage {f1_cases} END AS f1,
    CASE WHEN (m.s * m.s - m.pp) * (m.s * m.s - m.tt) > 0
         THEN (m.c * m.s - m.pt) / sqrt((m.s * m.s - m.pp) * (m.s * m.s - m.tt)) ELSE 0 END AS mcc
  FROM m JOIN pu USING ({key}, stage))"""


def _wide_sql(key: str, base: str, extra: str = "") -> str:
    cols = []
    for st in ("binary", "multiclass", "combined"):
        for mname in ("accuracy", "precision", "recall", "f1", "mcc"):
            cols.append(f"{st[0]}.{mname} AS {st}_{mname}")
    joins = " ".join(
        f"LEFT JOIN (SELECT * FROM metrics WHERE stage = '{st}') {st[0]} USING ({key})"
        for st in ("binary", "multiclass", "combined")
    )
    return f"SELECT {key}{extra}, {', '.join(cols)} FROM {base} {joins}"


_BALANCED = "n_all / (k_all * n_c)"
_GROUP = "n_all / (2 * n_grp)"

COHORT_RESULTS_SQL = (
    f"WITH {_STAGES_CTE},"
    + _metric_sql(_CFG, "cells", {"binary": _BALANCED, "combined": _GROUP},
                  {"binary": "class1", "multiclass": "support", "combined": "support"}, plain_pr=False)
    + f",\nbase AS (SELECT {_CFG}, any_value(threshold) AS binary_threshold FROM test GROUP BY ALL)\n"
    + _wide_sql(_CFG, "base", ", binary_threshold")
)

_POOL = "run_name, sample_rate, window_minutes"

POOLED_RESULTS_SQL = (
    f"WITH {_STAGES_CTE},\n"
    f"pcells AS (SELECT {_POOL}, stage, truth, prediction, sum(n) AS n FROM cells GROUP BY ALL),"
    + _metric_sql(_POOL, "pcells", {"binary": _BALANCED, "multiclass": _BALANCED, "combined": _GROUP},
                  {"binary": "class1", "multiclass": "support", "combined": "support"}, plain_pr=True)
    + f",\nbase AS (SELECT DISTINCT {_POOL} FROM test)\n"
    + _wide_sql(_POOL, "base")
)

THRESHOLD_SWEEP_SQL = f"""
WITH cand AS (SELECT i, i * ((CAST(0.9 AS DOUBLE) - CAST(0.1 AS DOUBLE)) / 40) + CAST(0.1 AS DOUBLE) AS t FROM range(41) r(i)),
x AS (
  SELECT {_CFG}, CAST(cand.i AS INTEGER) AS i, cand.t AS threshold,
    count(*) FILTER (WHERE label < 13 AND gate_score >= cand.t) AS tp,
    count(*) FILTER (WHERE label >= 13 AND gate_score >= cand.t) AS fp,
    count(*) FILTER (WHERE label < 13 AND gate_score < cand.t) AS fn,
    count(*) FILTER (WHERE label >= 13 AND gate_score < cand.t) AS tn
  FROM model_scores CROSS JOIN cand WHERE split = 'test' GROUP BY ALL)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
       THEN (tp * tn - fp * fn) / sqrt(CAST((tp + fp) AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
FROM x
"""

CONFIGURATION_STATUS_SQL = f"""
SELECT {_CFG},
  CASE WHEN count(*) FILTER (WHERE split = 'validation') = 0 THEN 'no_validation'
       WHEN count(*) FILTER (WHERE split = 'test') = 0 THEN 'no_test'
       WHEN count(*) FILTER (WHERE split = 'test' AND label < 13) = 0 THEN 'no_positives'
       WHEN count(*) FILTER (WHERE refiner_class IS NULL) > 0 THEN 'second_stage_failed'
       ELSE 'ok' END AS status,
  count(*) FILTER (WHERE split = 'validation') AS n_validation,
  count(*) FILTER (WHERE split = 'test') AS n_test,
  count(*) FILTER (WHERE split = 'test' AND label < 13) AS n_positive_test
FROM model_scores GROUP BY ALL
"""

SCORE_CLASS_WEIGHTS_SQL = f"""
WITH k AS (
  SELECT {_CFG}, 'binary' AS kind, CAST(label < 13 AS INTEGER) AS class_value FROM model_scores WHERE split = 'test'
  UNION ALL SELECT {_CFG}, 'multiclass', label FROM model_scores WHERE split = 'test' AND label < 13
  UNION ALL SELECT {_CFG}, 'group', CAST(label < 13 AS INTEGER) FROM model_scores WHERE split = 'test'),
c AS (SELECT {_CFG}, kind, class_value, count(*) AS n_rows FROM k GROUP BY ALL)
SELECT *, sum(n_rows) OVER (PARTITION BY {_CFG}, kind)
  / (CASE WHEN kind = 'group' THEN 2 ELSE count(*) OVER (PARTITION BY {_CFG}, kind) END * n_rows) AS weight
FROM c
"""
