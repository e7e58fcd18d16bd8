"""Splits, samples, cohorts and class weights.

Splits are reproducible from a seed and the row keys alone: each row gets a
64-bit hash of (seed, key) and rows are ranked by it within their stratum.
Ranking a whole stratum in one window would sort it in one task, so ranks
are taken within (stratum, hash prefix) groups and shifted by the running
count of the earlier prefixes, read from a small count table.  Part sizes
per stratum come from a cumulative rounding that keeps every stratum's
count in every part within one row of its proportional share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.features_keys import SERIES_KEYS
from wearcast.session import ensure_checkpoint_dir


def _hash(seed: int, keys) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def part_sizes(n: int, fractions) -> list[int]:
    """Sequential sizes: each part takes ceil(f * remaining); the last takes the rest."""
    sizes, rest = [], n
    for f in fractions:
        k = min(rest, math.ceil(f * rest)) if rest > 0 else 0
        sizes.append(k)
        rest -= k
    sizes.append(rest)
    return sizes


def stratified_assign(df: DataFrame, strata: str | None, keys, fractions, names, seed: int = 42,
                      prefix_bits: int = 16, out: str = "split") -> DataFrame:
    """Assign each row a part, stratified on ``strata`` and fixed by seed and keys.

    ``fractions`` are sequential: the first part takes ceil(f0 N), the next
    ceil(f1 (N - first)) and so on; the last name takes the rest.
    """
    stratum = F.col(strata) if strata else F.lit(0)
    h = _hash(seed, keys)
    # The counts, the stratum totals and the ranking all read these rows;
    # checkpointing them once keeps the input's plan from running three times.
    ensure_checkpoint_dir(df.sparkSession)
    ranked_in = df.withColumn("_s", stratum).withColumn("_h", h).withColumn(
        "_p", F.shiftright(F.col("_h"), 64 - prefix_bits)).checkpoint()
    counts = ranked_in.groupBy("_s", "_p").agg(F.count(F.lit(1)).alias("_c"))
    cw = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_s", "_p", (F.sum("_c").over(cw) - F.col("_c")).alias("_off"))
    strata_n = counts.groupBy("_s").agg(F.sum("_c").alias("n_s"))
    sw = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n_s").over(Window.partitionBy())
    cum = strata_n.select("_s", "n_s", F.sum("n_s").over(sw).alias("S"), total.alias("N"))
    # Part sizes from N, then cumulative bounds per stratum:
    # bound_j(s) = floor(S_s C_j / N) - floor(S_{s-1} C_j / N).
    n_expr = F.col("N")
    sizes = []
    rest = n_expr
    for f in fractions:
        k = F.least(rest, F.ceil(F.lit(float(f)) * rest).cast("long"))
        sizes.append(k)
        rest = rest - k
    cum_sizes = []
    acc = F.lit(0).cast("long")
    for k in sizes:
        acc = acc + k
        cum_sizes.append(acc)

    def fl(a: Column, b: Column) -> Column:
        prod = a.cast("decimal(38,0)") * b.cast("decimal(38,0)")
        return F.when(F.col("N") > 0, F.floor(prod / F.col("N").cast("decimal(38,0)"))).otherwise(0).cast("long")

    prev_s = F.col("S") - F.col("n_s")
    bounds = cum.select("_s", *[(fl(F.col("S"), c) - fl(prev_s, c)).alias(f"_b{j}") for j, c in enumerate(cum_sizes)])
    ranked = (
        ranked_in.join(offsets, ["_s", "_p"])
        .withColumn("_r", F.col("_off") + F.row_number().over(
            Window.partitionBy("_s", "_p").orderBy("_h", *keys)) - 1)
        .join(F.broadcast(bounds), "_s")
    )
    part = F.lit(names[-1])
    for j in range(len(cum_sizes) - 1, -1, -1):
        part = F.when(F.col("_r") < F.col(f"_b{j}"), F.lit(names[j])).otherwise(part)
    return ranked.withColumn(out, part).drop("_s", "_h", "_p", "_off", "_r", *[f"_b{j}" for j in range(len(cum_sizes))])


def stratified_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """60/20/20 train/validation/test, stratified on the binary label."""
    return stratified_assign(features, "binary_label", SERIES_KEYS, (0.2, 0.25), ("test", "validation", "train"), seed)


def stratified_holdout(sample: DataFrame, seed: int = 42) -> DataFrame:
    """75/25 fit/holdout of the tuning sample, stratified on the binary label."""
    return stratified_assign(sample, "binary_label", SERIES_KEYS, (0.25,), ("holdout", "fit"), seed)


def series_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Whole series to train/validation/test, so no series straddles parts."""
    per_series = features.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return stratified_assign(per_series, None, ("series_id",), (0.2, 0.25), ("test", "validation", "train"), seed)


def sample_series(features: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """All rows of min(n, all) series drawn without replacement by seeded hash.

    The draw is a top-n over the distinct series keys.  The chosen keys are looked up first, so
    that only the rows of these series are computed again.
    """
    chosen = (
        features.select("series_id").distinct()
        .orderBy(_hash(seed, ("series_id",)), "series_id")
        .limit(n)
    )
    return features.where(F.col("series_id").isin([r[0] for r in chosen.collect()]))


def running_total(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows up to each one in the order of ``order``.

    Rows are summed within ranges of ``order``, which must be unique; only one total per
    range is brought together.  Rows are checkpointed once, so the ranges stay fixed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One short row for each range, so it fits beside any task.
    return ranged.join(F.broadcast(totals), "_range").withColumn(out, F.col("_before") + F.sum(value).over(within)).drop("_range", "_before")


def assign_cohorts(features: DataFrame, limit: int = 500_000) -> DataFrame:
    """Group whole series, in series order, into cohorts of bounded size.

    A cohort closes once its row total exceeds ``limit``.  So a cohort that starts after
    ``s`` rows is followed by one at the first series that starts after more than
    ``s + limit`` rows.  These links are followed from the first series, each round
    doubling how far they reach.
    """
    counts = features.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))
    series = running_total(counts, "series_id", "n_rows", "_end").withColumn("_start", F.col("_end") - F.col("n_rows")).checkpoint()
    rows = series.agg(F.max("_end")).first()[0] or 0
    starts = series.where("_start = 0").select("_start")
    if rows > limit:
        links = _next_starts(series.select("_start"), limit + 1).checkpoint()
        for _ in range((rows // (limit + 1)).bit_length()):
            ahead = starts.join(links, "_start").select(F.col("_next").alias("_start"))
            starts = starts.union(ahead).checkpoint()
            further = links.select(F.col("_start").alias("_next"), F.col("_next").alias("_after"))
            links = links.join(further, "_next").select("_start", F.col("_after").alias("_next")).checkpoint()
    opened = series.join(starts.withColumn("_opens", F.lit(1)), "_start", "left").fillna(0, ["_opens"])
    numbered = running_total(opened, "series_id", "_opens", "_cohort")
    return numbered.select("series_id", "n_rows", (F.col("_cohort") - 1).cast("int").alias("cohort"))


def _next_starts(starts: DataFrame, step: int) -> DataFrame:
    """For each start, the first one at least ``step`` later; without such a one, no row.

    Starts and the points they look from meet in stretches of ``step`` rows.  A point with
    no start behind it in its own stretch takes the first of the next stretch that has any.
    """
    points = starts.select(F.col("_start").alias("_at"), F.col("_start").alias("_found"), F.lit(None).cast("long").alias("_from")).union(
        starts.select(F.col("_start") + step, F.lit(None).cast("long"), "_start")).withColumn("_stretch", F.expr(f"_at div {step}"))
    following = Window.partitionBy("_stretch").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.orderBy("_stretch").rowsBetween(1, Window.unboundedFollowing)
    # One row for each ``step`` feature rows, not for each series.
    firsts = points.groupBy("_stretch").agg(F.min("_found").alias("_first")).select("_stretch", F.min("_first").over(later).alias("_later"))
    return points.withColumn("_own", F.min("_found").over(following)).where("_from is not null").join(firsts, "_stretch").select(
        F.col("_from").alias("_start"), F.coalesce("_own", "_later").alias("_next")).where("_next is not null")


def balanced_weights(df: DataFrame, cls: str, by=(), k_fixed: int | None = None) -> DataFrame:
    """N / (K n_c) per class present, within each group of ``by``."""
    by = list(by)
    counts = df.groupBy(*by, F.col(cls).alias("class_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    k = F.lit(k_fixed) if k_fixed else F.count(F.lit(1)).over(w)
    return counts.withColumn("weight", F.sum("n_rows").over(w) / (k * F.col("n_rows")))


def training_class_weights(split: DataFrame) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    binary = balanced_weights(train, "binary_label").withColumn("kind", F.lit("binary"))
    multi = balanced_weights(train.filter(F.col("binary_label") == 1), "label").withColumn("kind", F.lit("multiclass"))
    group = balanced_weights(train, "binary_label", k_fixed=2).withColumn("kind", F.lit("group"))
    cols = ["kind", F.col("class_value").cast("int").alias("class_value"), "n_rows", "weight"]
    return binary.select(*cols).unionByName(multi.select(*cols)).unionByName(group.select(*cols))
