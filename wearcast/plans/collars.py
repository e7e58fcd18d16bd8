"""How a collar sat on the animal, read from the direction of gravity in its channels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.config import FeatureSpec
from wearcast.operators.features import resample, scaled
from wearcast.operators.registry import series_flags
from wearcast.plans import common
from wearcast.session import ensure_checkpoint_dir
from wearcast.sources.tables import ACC_CHANNELS


def channel_drift(buckets: DataFrame, channels=ACC_CHANNELS, ts: str = "bucket_start") -> DataFrame:
    """Per series and channel: the scaled channel's mean on the first and the last day, and its change.

    Channels are scaled to [0, 1] over the whole series, a constant one to 0.  Scaling is linear, so it is
    applied to the days' means, and only one row per series and day is kept.  A day without a
    value of the channel has a null mean.
    """
    days = buckets.groupBy("series_id", F.to_date(ts).alias("day")).agg(
        *[f(c).alias(f"{n}_{c}") for c in channels for n, f in (("mean", F.avg), ("lo", F.min), ("hi", F.max))])
    ends = days.groupBy("series_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        *[F.struct(F.lit(c).alias("channel"), F.min_by(f"mean_{c}", "day").alias("first"), F.max_by(f"mean_{c}", "day").alias("last"),
                   F.min(f"lo_{c}").alias("lo"), F.max(f"hi_{c}").alias("hi")).alias(c) for c in channels])
    each = ends.select("series_id", "first_day", "last_day", F.explode(F.array(*channels)).alias("c")).select("series_id", "first_day", "last_day", "c.*")
    first, last = (scaled(c, F.col("lo"), F.col("hi")) for c in ("first", "last"))
    return each.select("series_id", "channel", "first_day", "last_day", first.alias("first_mean"), last.alias("last_mean"), (last - first).alias("drift"))


def feature_drift(spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Change of each scaled channel between a series' first and last day, to spot collars that slipped or were turned."""
    return channel_drift(resample(common.labelled(spark, root), spec.bucket_us, ACC_CHANNELS, with_label=False))


def orientation(labelled: DataFrame, flags: DataFrame, channels=ACC_CHANNELS) -> DataFrame:
    """Per series: the cosine between its mean direction and the herd's, against the registry's note of a flipped collar.

    The herd's direction is the median of the series' means.  Rows with a null or non-finite
    value do not count.  The cosine is null if either direction is zero.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    finite = reduce(lambda a, b: a & b, [F.abs(c) < float("inf") for c in channels])  # NaN is greater than infinity here
    means = [f"mean_{c[-1]}" for c in channels]
    series = labelled.where(finite).groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(m) for c, m in zip(channels, means, strict=True)]).checkpoint()
    herd = [v or 0.0 for v in series.agg(*[F.median(m) for m in means]).first()]
    total = lambda parts: reduce(lambda a, b: a + b, parts)
    length = F.sqrt(total([F.col(m) * F.col(m) for m in means])) * F.lit(sum(h * h for h in herd) ** 0.5)
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(total([F.col(m) * h for m, h in zip(means, herd, strict=True)]), length)))
    flipped = F.coalesce(F.lower(F.trim("problems")) == "flipped", F.lit(False))
    finding = F.when(F.col("cosine").isNull(), "unknown").when((F.col("cosine") < 0) & ~F.col("flagged"), "missing_flag").when(
        (F.col("cosine") >= 0) & F.col("flagged"), "doubtful_flag").otherwise("ok")
    return series.join(flags.select("series_id", "problems"), "series_id", "left").select(
        "series_id", "n_rows", *means, F.when(length > 0, cosine).alias("cosine"), flipped.alias("flagged")).withColumn("finding", finding)


def collar_orientation_check(spark: SparkSession, root: str) -> DataFrame:
    """Find collars worn upside down, flagged or not: scaling each series by itself hides this from the models."""
    return orientation(common.labelled(spark, root), series_flags(common.subjects(spark, root)))
