"""How far a configuration's quality could move with other animals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import metrics as M
from wearcast.operators.bootstrap import resampled_sums
from wearcast.plans import common
from wearcast.plans.outcomes import chained

CLASSES = tuple(range(-1, M.BACKGROUND + 1))
RESAMPLES = 2000
TAIL = 0.025  # share of the resamples left out at either end


def _counts() -> dict[str, Column]:
    """Row counts from which the combined MCC follows: truths, hits and predictions, the latter two by truth group."""
    truth, predicted, near = F.col("label"), F.col("prediction"), M.is_positive()
    counts = {f"t{i}": truth == k for i, k in enumerate(CLASSES)}
    for side, rows in (("near", near), ("far", ~near)):
        counts[f"hit_{side}"] = rows & (truth == predicted)
        counts |= {f"p{i}_{side}": rows & (predicted == k) for i, k in enumerate(CLASSES)}
    return {name: F.count_if(rows) for name, rows in counts.items()}


def group_weighted_mcc() -> Column:
    """MCC with both truth groups (near the event, background) weighing the same.

    MCC does not change if all weights grow alike, so each group is weighted by the other's
    size.  All terms are then whole numbers, and a zero denominator is exactly zero.
    """
    ks = range(len(CLASSES))
    total = lambda columns: sum((F.col(c) for c in columns), F.lit(0)).cast("double")
    near, far = total(f"t{i}" for i in ks[:-1]), total([f"t{ks[-1]}"])
    near_weight, far_weight = F.greatest(far, F.lit(1.0)), F.greatest(near, F.lit(1.0))
    truths = [F.col(f"t{i}") * (far_weight if i == ks[-1] else near_weight) for i in ks]
    predictions = [F.col(f"p{i}_near") * near_weight + F.col(f"p{i}_far") * far_weight for i in ks]
    sums = F.struct(
        (near * near_weight + far * far_weight).alias("s"), (F.col("hit_near") * near_weight + F.col("hit_far") * far_weight).alias("c"),
        F.array(*truths).alias("t"), F.array(*predictions).alias("p"))

    def mcc(x: Column) -> Column:
        dot = lambda a, b: F.aggregate(F.zip_with(x[a], x[b], lambda u, v: u * v), F.lit(0.0), lambda u, v: u + v)
        room = F.sqrt(x["s"] * x["s"] - dot("p", "p")) * F.sqrt(x["s"] * x["s"] - dot("t", "t"))
        return F.when(room > 0, (x["c"] * x["s"] - dot("p", "t")) / room).otherwise(F.lit(0.0))

    return F.transform(F.array(sums), mcc)[0]


def mcc_ranges(scores: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per run, rate and window: the pooled combined MCC and the range it keeps to in 95 % of resamples of its series.

    Rows of configurations whose second stage failed and rows without a prediction count nowhere.
    ``low`` and ``high`` are values that a resample had.  With one series both equal the MCC.
    """
    sound = M.failed_configs(scores).where("_failed = 0").select(*M.CONFIG)
    rows = chained(scores).where("prediction is not null").join(sound, list(M.CONFIG))
    counts = _counts()
    series = rows.groupBy(*M.POOLED, "series_id").agg(*[c.alias(name) for name, c in counts.items()])
    drawn = resampled_sums(series.withColumn("n_series", F.lit(1)), M.POOLED, "series_id", [*counts, "n_series"], resamples, seed)
    n_rows = sum((F.col(f"t{i}") for i in range(len(CLASSES))), F.lit(0))
    scored = drawn.select(*M.POOLED, "resample", "n_series", n_rows.cast("long").alias("n_rows"), group_weighted_mcc().alias("mcc"))
    itself = F.col("resample") == 0
    once = lambda c: F.max(F.when(itself, F.col(c)))
    found = scored.groupBy(*M.POOLED).agg(
        once("n_rows").alias("n_rows"), once("n_series").alias("n_series"), once("mcc").alias("combined_mcc"),
        F.array_sort(F.collect_list(F.when(~itself, F.col("mcc")))).alias("_all"))
    place = math.ceil(TAIL * resamples)
    return found.select("*", F.element_at("_all", place).alias("low"), F.element_at("_all", -place).alias("high")).drop("_all")


def mcc_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How far each configuration's pooled MCC could move with other animals, so that a small lead isn't taken for a better model."""
    return mcc_ranges(common.model_scores(spark, root))
