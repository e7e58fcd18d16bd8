"""Thresholds, confusion cells and class-weighted metrics.

Everything is computed from confusion cells: one row per (group, stage,
truth, prediction) with a count.  A group has at most 15 x 15 cells, so the
expensive step is the single grouped count over the scored rows; weights,
totals and metrics are small aggregates over the cells.  Weights depend only
on the true class, so weighting a cell is a multiplication.

From weighted cells: ``s`` total, ``c`` diagonal sum, ``d_k`` diagonal cell,
``t_k`` true-class total, ``p_k`` predicted-class total.

* accuracy = c / s
* precision_k = d_k / p_k, recall_k = d_k / t_k, F1_k = 2 d_k / (t_k + p_k)
* support average of m = sum_k t_k m_k / s
* MCC = (c s - sum p_k t_k) / sqrt((s^2 - sum p_k^2)(s^2 - sum t_k^2))

A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFIG = ("run_name", "sample_rate", "window_minutes", "cohort")
POOLED = ("run_name", "sample_rate", "window_minutes")
BACKGROUND = 13
N_CANDIDATES = 41

# Candidate gate thresholds: 41 even steps from 0.1 to 0.9, computed in doubles
# as i * ((0.9 - 0.1) / 40) + 0.1 (candidate 10 is 0.30000000000000004).
THRESHOLDS = tuple(i * ((0.9 - 0.1) / 40) + 0.1 for i in range(N_CANDIDATES))


def safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def is_positive(label: str | Column = "label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return c < F.lit(BACKGROUND)


def calibrate(scores: DataFrame, by=CONFIG) -> DataFrame:
    """The candidate whose predicted positive rate is nearest the true rate.

    One aggregate counts, per group, the rows at or above every candidate.  Counts
    are compared, not rounded shares, so exact ties go to the lowest candidate.
    """
    by = list(by)
    counts = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_positive()).alias("n_pos"),
        *[F.count_if(F.col("gate_score") >= F.lit(t)).alias(f"c{i}") for i, t in enumerate(THRESHOLDS)],
    )
    n = F.col("n_rows").cast("double")
    gaps = F.array(*[
        F.struct(F.abs(F.col(f"c{i}") - F.col("n_pos")).alias("gap"), F.lit(i).alias("i"))
        for i in range(N_CANDIDATES)
    ])
    thresholds = F.array(*[F.lit(t) for t in THRESHOLDS])
    counts_arr = F.array(*[F.col(f"c{i}") for i in range(N_CANDIDATES)])
    best = F.array_min(gaps)["i"]
    return counts.select(
        *by,
        F.get(thresholds, best).alias("threshold"),
        "n_rows",
        (F.col("n_pos") / n).alias("positive_rate"),
        (F.get(counts_arr, best) / n).alias("predicted_rate"),
    )


def with_thresholds(scores: DataFrame, thresholds: DataFrame, by=CONFIG) -> DataFrame:
    """Test rows with their configuration's threshold (null without validation rows)."""
    test = scores.filter(F.col("split") == "test")
    return test.join(thresholds.select(*by, "threshold"), list(by), "left")


def cascade(rows: DataFrame) -> DataFrame:
    """Gate and second stage chained: background unless the gate fires."""
    fires = F.col("gate_score") >= F.col("threshold")
    pred = F.when(fires, F.col("refiner_class")).when(~fires, F.lit(BACKGROUND))
    return rows.withColumn("gate_fires", fires).withColumn("prediction", pred.cast("int"))


def failed_configs(scores: DataFrame) -> DataFrame:
    """Per configuration, 1 when any of its rows lacks a second-stage class."""
    return scores.groupBy(*CONFIG).agg(F.max(F.col("refiner_class").isNull().cast("int")).alias("_failed"))


def stage_rows(rows: DataFrame, failed: DataFrame, by=CONFIG) -> DataFrame:
    """Truth and prediction of the three stages, one row per (test row, stage).

    A configuration with any missing second-stage class (``failed``) has no
    multiclass or combined rows.
    """
    by = list(by)
    r = cascade(rows).join(failed, list(CONFIG), "left").fillna({"_failed": 0})
    ok = F.col("_failed") == 0
    pos = is_positive()
    stages = F.array(
        F.struct(F.lit("binary").alias("stage"), pos.cast("int").alias("truth"),
                 F.col("gate_fires").cast("int").alias("prediction")),
        F.when(ok & pos, F.struct(F.lit("multiclass").alias("stage"), F.col("label").alias("truth"),
                                  F.col("refiner_class").alias("prediction"))),
        F.when(ok, F.struct(F.lit("combined").alias("stage"), F.col("label").alias("truth"),
                            F.col("prediction").alias("prediction"))),
    )
    return r.select(*by, F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("s")).select(
        *by, "s.stage", "s.truth", "s.prediction")


def cells(stages: DataFrame, by) -> DataFrame:
    by = list(by)
    return stages.groupBy(*by, "stage", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))


def with_row_pct(c: DataFrame, by) -> DataFrame:
    w = Window.partitionBy(*by, "stage", "truth")
    return c.withColumn("pct", F.lit(100.0) * F.col("n") / F.sum("n").over(w))


def truth_weights(c: DataFrame, by, kind: str) -> DataFrame:
    """Weight per (group, stage, truth) from the cells' true-class counts.

    ``balanced``: N / (K n_c) over the K classes present.  ``group``:
    N / (2 n_g) with groups positive (label < 13) and background.
    """
    by = list(by) + ["stage"]
    per = c.groupBy(*by, "truth").agg(F.sum("n").alias("n_c"))
    w = Window.partitionBy(*by)
    if kind == "balanced":
        weight = F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c"))
    elif kind == "group":
        g = is_positive("truth")
        n_g = F.sum("n_c").over(Window.partitionBy(*by, g))
        weight = F.sum("n_c").over(w) / (F.lit(2) * n_g)
    else:
        weight = F.lit(1.0)
    return per.select(*by, "truth", "n_c", weight.cast("double").alias("weight"))


def metrics(c: DataFrame, by, weights: DataFrame | None, average: str, prefix: str = "") -> DataFrame:
    """Accuracy, precision, recall, F1 and MCC per (group, stage) from cells.

    ``average`` is 'class1' (scores of class 1) or 'support' (mean over
    classes weighted by t_k / s).  Cells without a prediction are not scored.
    """
    by = list(by) + ["stage"]
    scored = c.filter(F.col("prediction").isNotNull())
    if weights is not None:
        scored = scored.join(weights.select(*by, "truth", "weight"), by + ["truth"])
        v = F.col("n") * F.col("weight")
    else:
        v = F.col("n").cast("double")
    sides = scored.select(*by, "truth", "prediction", v.alias("v")).select(
        *by,
        F.explode(F.array(
            F.struct(F.col("truth").alias("k"), F.col("v").alias("t"), F.lit(0.0).alias("p"),
                     F.when(F.col("truth") == F.col("prediction"), F.col("v")).otherwise(0.0).alias("d")),
            F.struct(F.col("prediction").alias("k"), F.lit(0.0).alias("t"), F.col("v").alias("p"), F.lit(0.0).alias("d")),
        )).alias("x"),
    )
    per_class = sides.groupBy(*by, F.col("x.k").alias("k")).agg(
        F.sum("x.t").alias("t"), F.sum("x.p").alias("p"), F.sum("x.d").alias("d"))
    prec = safe_div(F.col("d"), F.col("p"))
    rec = safe_div(F.col("d"), F.col("t"))
    f1 = safe_div(2 * F.col("d"), F.col("t") + F.col("p"))
    if average == "class1":
        pick = F.col("k") == 1
        agg_p = F.sum(F.when(pick, prec).otherwise(0.0))
        agg_r = F.sum(F.when(pick, rec).otherwise(0.0))
        agg_f = F.sum(F.when(pick, f1).otherwise(0.0))
    else:
        agg_p = F.sum(F.col("t") * prec)
        agg_r = F.sum(F.col("t") * rec)
        agg_f = F.sum(F.col("t") * f1)
    g = per_class.groupBy(*by).agg(
        F.sum("t").alias("s"), F.sum("d").alias("c"),
        F.sum(F.col("p") * F.col("t")).alias("pt"), F.sum(F.col("p") * F.col("p")).alias("pp"),
        F.sum(F.col("t") * F.col("t")).alias("tt"),
        agg_p.alias("_p"), agg_r.alias("_r"), agg_f.alias("_f"),
    )
    s = F.col("s")
    scale = (lambda x: x) if average == "class1" else (lambda x: safe_div(x, s))
    mcc_den = F.sqrt((s * s - F.col("pp")) * (s * s - F.col("tt")))
    return g.select(
        *by,
        safe_div(F.col("c"), s).alias(f"{prefix}accuracy"),
        scale(F.col("_p")).alias(f"{prefix}precision"),
        scale(F.col("_r")).alias(f"{prefix}recall"),
        scale(F.col("_f")).alias(f"{prefix}f1"),
        F.when(mcc_den > 0, (F.col("c") * s - F.col("pt")) / mcc_den).otherwise(F.lit(0.0)).alias(f"{prefix}mcc"),
    )


METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "mcc")
STAGES = ("binary", "multiclass", "combined")


def _wide(per_stage: DataFrame, by) -> DataFrame:
    """One row per group with ``<stage>_<metric>`` columns."""
    by = list(by)
    out = per_stage.groupBy(*by).pivot("stage", list(STAGES)).agg(
        *[F.first(m).alias(m) for m in METRIC_NAMES])
    return out.select(*by, *[F.col(f"{s}_{m}") for s in STAGES for m in METRIC_NAMES])


def cohort_metrics(c: DataFrame, by=CONFIG) -> DataFrame:
    """Per-configuration scores: binary weighted by class and scored on class 1,
    multiclass unweighted with support averages, combined weighted by group."""
    by = list(by)
    b = c.filter(F.col("stage") == "binary")
    m = c.filter(F.col("stage") == "multiclass")
    k = c.filter(F.col("stage") == "combined")
    parts = [
        metrics(b, by, truth_weights(b, by, "balanced"), "class1"),
        metrics(m, by, None, "support"),
        metrics(k, by, truth_weights(k, by, "group"), "support"),
    ]
    return _wide(parts[0].unionByName(parts[1]).unionByName(parts[2]), by)


def pooled_metrics(c: DataFrame, by=POOLED) -> DataFrame:
    """Pooled scores: accuracy, F1 and MCC weighted by true class (binary and
    multiclass balanced, combined by group), F1 of class 1 for binary;
    precision and recall unweighted with support averages for all stages."""
    by = list(by)
    stage_parts = []
    for stage, kind, f1_avg in (("binary", "balanced", "class1"), ("multiclass", "balanced", "support"),
                                ("combined", "group", "support")):
        cs = c.filter(F.col("stage") == stage)
        weighted = metrics(cs, by, truth_weights(cs, by, kind), f1_avg)
        plain = metrics(cs, by, None, "support").select(*by, "stage", "precision", "recall")
        stage_parts.append(
            weighted.drop("precision", "recall").join(plain, by + ["stage"])
            .select(*by, "stage", *METRIC_NAMES))
    allp = stage_parts[0].unionByName(stage_parts[1]).unionByName(stage_parts[2])
    return _wide(allp, by)


def metric_documents(c: DataFrame, pooled_long: DataFrame, by=POOLED) -> DataFrame:
    """Dense confusion matrix per group and stage with row percentages."""
    by = list(by)
    scored = c.filter(F.col("prediction").isNotNull())
    key = (F.col("truth") + 100) * 1000 + (F.col("prediction") + 100)
    grouped = scored.groupBy(*by, "stage").agg(
        F.array_sort(F.array_distinct(F.concat(F.collect_set("truth"), F.collect_set("prediction")))).alias("labels"),
        F.map_from_entries(F.collect_list(F.struct(key.alias("k"), F.col("n").alias("v")))).alias("_m"),
    )
    matrix = F.transform("labels", lambda i: F.transform(
        "labels", lambda j: F.coalesce(F.element_at(F.col("_m"), (i + 100) * 1000 + (j + 100)), F.lit(0)).cast("long")))
    docs = grouped.withColumn("matrix", matrix)
    row_pct = F.transform("matrix", lambda row: F.transform(
        row, lambda x: F.coalesce(F.try_divide(F.lit(100.0) * x, F.aggregate(row, F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0.0))))
    docs = docs.withColumn("row_pct", row_pct).drop("_m")
    return docs.join(pooled_long.select(*by, "stage", "accuracy", "mcc", "f1"), by + ["stage"], "left").select(
        *by, "stage", "accuracy", "mcc", "f1", "labels", "matrix", "row_pct")


def pooled_long(c: DataFrame, by=POOLED) -> DataFrame:
    wide = pooled_metrics(c, by)
    by = list(by)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), *[F.col(f"{s}_{m}").alias(m) for m in METRIC_NAMES]) for s in STAGES
    ]))
    return wide.select(*by, rows.alias("r")).select(*by, "r.*")


def score_class_weights(test: DataFrame, by=CONFIG) -> DataFrame:
    by = list(by)
    pos = is_positive()
    kinds = F.array(
        F.struct(F.lit("binary").alias("kind"), pos.cast("int").alias("class_value")),
        F.when(pos, F.struct(F.lit("multiclass").alias("kind"), F.col("label").alias("class_value"))),
        F.struct(F.lit("group").alias("kind"), pos.cast("int").alias("class_value")),
    )
    per = test.select(*by, F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("k")).groupBy(
        *by, F.col("k.kind").alias("kind"), F.col("k.class_value").alias("class_value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*by, "kind")
    k = F.when(F.col("kind") == "group", F.lit(2)).otherwise(F.count(F.lit(1)).over(w))
    return per.withColumn("weight", (F.sum("n_rows").over(w) / (k * F.col("n_rows"))).cast("double"))


def threshold_sweep(test: DataFrame, by=CONFIG) -> DataFrame:
    """Binary counts and scores at each candidate threshold, from one aggregate."""
    by = list(by)
    pos = is_positive()
    agg = test.groupBy(*by).agg(
        F.count_if(pos).alias("n_pos"), F.count_if(~pos).alias("n_neg"),
        *[F.count_if(pos & (F.col("gate_score") >= F.lit(t))).alias(f"tp{i}") for i, t in enumerate(THRESHOLDS)],
        *[F.count_if(~pos & (F.col("gate_score") >= F.lit(t))).alias(f"fp{i}") for i, t in enumerate(THRESHOLDS)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
        for i, t in enumerate(THRESHOLDS)
    ]))
    x = agg.select(*by, "n_pos", "n_neg", rows.alias("r")).select(
        *by, "r.i", "r.threshold", "r.tp", "r.fp",
        (F.col("n_pos") - F.col("r.tp")).alias("fn"), (F.col("n_neg") - F.col("r.fp")).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return x.select(
        *by, F.col("i").cast("int").alias("i"), "threshold", "tp", "fp", "fn", "tn",
        safe_div(tp, tp + fp).alias("precision"), safe_div(tp, tp + fn).alias("recall"),
        F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0)).alias("mcc"))


def rate_hz(c: str | Column = "sample_rate") -> Column:
    """'0.5Hz' -> 0.5."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "Hz", "").cast("double")
