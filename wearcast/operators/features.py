"""Feature table: resample, scale per series, strided row lags.

The order is resample, scale, lag, drop incomplete rows, all per series.
Readings are dealt out by (series, bucket), which spreads a long series over many
tasks, and each task takes the medians of many buckets at once.  The resampled rows are
stored once.  Scaling ranges and row positions come from a small table with one
row per series and day, and lags are taken in blocks of rows that also carry the
last rows of the block before, so a series of any length is spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import RATE_BUCKET_US, RATE_HZ, FeatureSpec
from wearcast.session import ensure_checkpoint_dir

SERIES = "series_id"


def bucket_start(ts: str | Column, bucket_us: int) -> Column:
    """Start of the epoch-aligned bucket (closed on the left) holding ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(bucket_us)))


def resample(labelled: DataFrame, bucket_us: int, channels=("acc_x", "acc_y", "acc_z", "temperature"),
             with_label: bool = True, by: str = SERIES, name: str = "bucket_start") -> DataFrame:
    """Exact median per channel and majority label (ties to the lowest) per bucket.

    Empty buckets are not emitted.  The median skips nulls and averages the
    middle two values; a channel without values in a bucket is null.
    """
    start, labels = bucket_start("ts", bucket_us).alias(name), ["label"] if with_label else []
    rows = labelled.select(by, start, *[F.col(c).cast("double").alias(c) for c in channels], *labels)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    buckets = rows.repartition(by, name).sortWithinPartitions(by, name)
    return buckets.mapInArrow(bucket_values(list(channels), with_label), f"{types}, n_readings long")


def bucket_values(channels: list[str], with_label: bool):
    """What ``resample`` says of each bucket, from record batches in which a bucket's readings follow each other.

    The first two columns tell buckets apart.
    """

    def places(column, group, n_groups):
        """The values by group and size with nulls last, each group's first place, and how many are not null."""
        valid = column.is_valid().to_numpy(zero_copy_only=False)
        values = column.fill_null(0).to_numpy(zero_copy_only=False)
        order = np.lexsort((values, ~valid, group))
        return values[order], np.searchsorted(group, np.arange(n_groups)), np.bincount(group[valid], minlength=n_groups)

    def summarise(table, starts):
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(table))))
        out = [table.column(i).take(pa.array(starts)) for i in range(2)]
        for c in channels:
            values, first, n = places(table.column(c).combine_chunks(), group, len(starts))
            last = len(values) - 1
            low, high = (values[np.minimum(first + np.maximum(at, 0), last)] for at in ((n - 1) // 2, n // 2))
            out.append(pa.array(np.where(low == high, low, 0.5 * low + 0.5 * high), mask=n == 0))
        if with_label:
            column = table.column("label").combine_chunks()
            values, first, n = places(column, group, len(starts))
            counted = np.arange(len(values)) - first[group] < n[group]
            of, values = group[counted], values[counted]
            run = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (values[1:] != values[:-1]))[:len(of)])
            size = np.diff(np.append(run, len(of)))
            best = np.lexsort((values[run], -size, of[run]))
            chosen, label = np.unique(of[run][best], return_index=True)
            common = np.zeros(len(starts), dtype=values.dtype)
            common[chosen] = values[run][best][label]
            out.append(pa.array(common, mask=n == 0).cast(column.type))
        out.append(pa.array(np.bincount(group)))
        names = [*table.column_names, "n_readings"]
        return pa.Table.from_arrays(out, names=names).combine_chunks().to_batches()

    def borders(table):
        """Where a bucket begins."""
        changed = np.zeros(len(table) - 1, dtype=bool)
        for i in range(2):
            code = table.column(i).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            changed |= code[1:] != code[:-1]
        return np.append(0, np.flatnonzero(changed) + 1)

    def run(batches):
        held, n, wanted = [], 0, 100_000
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n < wanted:
                continue
            table = pa.Table.from_batches(held)
            starts = borders(table)
            if len(starts) > 1:
                yield from summarise(table[:starts[-1]], starts[:-1])
            # The last bucket may go on in the next batch.
            held = table[starts[-1]:].to_batches()
            n = len(table) - int(starts[-1])
            wanted = max(100_000, 2 * n)
        if n:
            table = pa.Table.from_batches(held)
            yield from summarise(table, borders(table))

    return run


def scaled(c: str, lo: Column, hi: Column) -> Column:
    """``c`` mapped from [lo, hi] to [0, 1]; a constant column gives 0."""
    return F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)) \
        .otherwise((F.col(c) - lo) / (hi - lo))


def minmax_scale(df: DataFrame, cols, by: str = SERIES) -> DataFrame:
    """Scale columns to [0, 1] within each series; a constant column gives 0."""
    w = Window.partitionBy(by)
    return df.withColumns({c: scaled(c, F.min(c).over(w), F.max(c).over(w)) for c in cols})


def lag_offsets(window_minutes: int, hz: float, n_channels: int = 4) -> tuple[list[int], str]:
    """Row offsets of the look-back and the column layout.

    ``steps`` rows span the window.  Short windows take every tenth of it
    (columns offset by offset); long windows take ``p`` evenly strided
    offsets, ``p`` being 16 / Hz clamped to 8..16 (columns channel by channel).
    """
    steps = int(window_minutes * 60 * hz)
    p = min(16, max(8, int(16 / hz)))
    if steps <= p * n_channels:
        s = max(1, steps // 10)
        return list(range(1, steps, s)), "offset"
    s = max(1, steps // p)
    return list(range(1, steps, s))[:p], "channel"


def lag_columns(channels, offsets, layout: str) -> list[tuple[str, str, int]]:
    """(column name, channel, offset) in output order."""
    if layout == "offset":
        return [(f"prev_{k}_{c}", c, k) for k in offsets for c in channels]
    return [(f"prev_{k}_{c}", c, k) for c in channels for k in offsets]


def add_lags(df: DataFrame, channels, offsets, layout: str, order: str, by: str = SERIES) -> DataFrame:
    """Row lags within each series in time order, in one window projection."""
    w = Window.partitionBy(by).orderBy(order)
    return df.select("*", *[F.lag(c, k).over(w).alias(name) for name, c, k in lag_columns(channels, offsets, layout)])


def build_features(labelled: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The model feature table of one sample rate and look-back window."""
    ensure_checkpoint_dir(labelled.sparkSession)
    rs = resample(labelled, spec.bucket_us, spec.channels).withColumnRenamed("bucket_start", "ts").drop("n_readings").checkpoint()
    offsets, layout = lag_offsets(spec.window_minutes, spec.hz, len(spec.channels))
    lagged = lags_by_block(scale_and_number(rs, spec.scaled), spec.channels, offsets, layout)
    return complete_rows(lagged, spec)


def scale_and_number(rows: DataFrame, cols, by: str = SERIES, order: str = "ts") -> DataFrame:
    """Columns scaled as in ``minmax_scale``, and each row's ``position`` in its series, from 0.

    Works day by day.  What a day must know of the others is a row count and the
    ranges of the columns.  ``rows`` is read twice and should be stored.
    """
    dated = rows.withColumn("day", F.floor(F.unix_micros(order) / 86_400_000_000))
    days = dated.groupBy(by, "day").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols])
    series = Window.partitionBy(by)
    earlier = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(by, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                        *[f(F.col(f"{side}_{c}")).over(series).alias(f"{side}_{c}") for c in cols for side, f in (("lo", F.min), ("hi", F.max))])
    place = F.row_number().over(Window.partitionBy(by, "day").orderBy(order)) - 1 + F.col("before")
    joined = dated.join(known, [by, "day"]).withColumn("position", place)
    return joined.withColumns({c: scaled(c, F.col(f"lo_{c}"), F.col(f"hi_{c}")) for c in cols}).select(*rows.columns, "position")


def lags_by_block(rows: DataFrame, channels, offsets, layout: str, by: str = SERIES, block_rows: int | None = None) -> DataFrame:
    """Row lags as in ``add_lags`` for rows numbered by ``position``, computed in blocks of bounded size.

    The last rows of each block, as many as the largest offset, are copied into the next.
    """
    reach = max(offsets, default=0)
    size = max(block_rows or 8 * reach, reach, 1)
    own = F.floor(F.col("position") / size)
    carried = F.col("position") % size >= size - reach
    copied = rows.withColumn("block", F.explode(F.when(carried, F.array(own, own + 1)).otherwise(F.array(own))))
    w = Window.partitionBy(by, "block").orderBy("position")
    lagged = copied.select("*", *[F.lag(c, k).over(w).alias(name) for name, c, k in lag_columns(channels, offsets, layout)])
    return lagged.where(F.col("block") == own).drop("block", "position")


def max_lag(spec: FeatureSpec) -> int:
    """The furthest row offset the feature table looks back."""
    offsets, _ = lag_offsets(spec.window_minutes, spec.hz, len(spec.channels))
    return max(offsets, default=0)


def lagged_features(scaled_buckets: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Lags, complete rows and the binary label over scaled buckets keyed by (series, ts)."""
    offsets, layout = lag_offsets(spec.window_minutes, spec.hz, len(spec.channels))
    return complete_rows(add_lags(scaled_buckets, spec.channels, offsets, layout, "ts"), spec)


def complete_rows(lagged: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows without a null, with the binary label, in the feature table's column order."""
    offsets, layout = lag_offsets(spec.window_minutes, spec.hz, len(spec.channels))
    cols = [SERIES, "ts", *spec.channels, *[n for n, _, _ in lag_columns(spec.channels, offsets, layout)], "label"]
    return (
        lagged.select(*cols)
        .dropna(how="any")
        .withColumn("binary_label", (F.col("label") < 13).cast("int"))
    )


def feature_names(df: DataFrame) -> list[str]:
    """Every column but keys, time and labels is a feature."""
    skip = {SERIES, "ts", "label", "binary_label", "split", "cohort", "subject_id", "device_id", "weight"}
    return [c for c in df.columns if c not in skip]


def label_signal(labelled: DataFrame, bucket_us: int = 60_000_000, channel: str = "acc_x",
                 lags=(1, 3, 5)) -> DataFrame:
    """Per class: complete one-minute rows and their mean scaled signal."""
    rs = resample(labelled, bucket_us, (channel,)).withColumnRenamed("bucket_start", "ts")
    scaled = minmax_scale(rs, (channel,))
    lagged = add_lags(scaled, (channel,), list(lags), "channel", "ts")
    lag_names = [f"prev_{k}_{channel}" for k in lags]
    return (
        lagged.dropna(subset=[channel, *lag_names])
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(channel).alias("mean_scaled"))
    )


PLACES = 64  # buckets that a long has a bit for


def channel_presence(labelled: DataFrame, bucket_us: int, channels, by: str = SERIES) -> DataFrame:
    """Which buckets hold readings, and which hold a value of each channel, as bits of longs.

    One row per series and ``PLACES`` buckets.  A bucket's median of a channel is null exactly when
    the bucket holds no value of it, so completeness needs no medians.
    """
    us, width = F.unix_micros("ts"), F.lit(PLACES * bucket_us)
    rows = labelled.select(by, *channels, (us - F.pmod(us, width)).alias("start_us"), F.floor(F.pmod(us, width) / bucket_us).cast("int").alias("_place"))
    bit = F.expr("shiftleft(1L, _place)")
    return rows.groupBy(by, "start_us").agg(
        F.bit_or(bit).alias("held"), *[F.bit_or(F.when(F.col(c).isNotNull(), bit).otherwise(F.lit(0))).alias(c) for c in channels])


def complete_rows_by_config(labelled: DataFrame, rates, windows,
                            channels=("acc_x", "acc_y", "acc_z", "temperature")) -> DataFrame:
    """Complete feature rows per series for every rate and look-back window.

    The readings are aggregated once, into buckets of the largest width that divides every
    rate's width; buckets are epoch-aligned, so each rate's bucket is a union of those and
    its channel presence is their OR.  A bucket is complete when all channels are present;
    for each window a bucket counts when it and every bucket an offset earlier are complete.
    Each stretch of some days leaves one bit a bucket and rate, and a series is counted
    stretch by stretch, so no task holds the buckets of a long series.
    """
    widths = {r: RATE_BUCKET_US[r] for r in rates}
    base_us = math.gcd(*widths.values())
    # No bucket of any rate reaches into the next stretch.
    common_us = math.lcm(PLACES * base_us, *widths.values())
    stretch_us = common_us * max(1, 4 * 86_400_000_000 // common_us)
    present = channel_presence(labelled, base_us, channels).withColumn("stretch", F.col("start_us") - F.pmod("start_us", F.lit(stretch_us)))
    offsets = {(r, w): lag_offsets(w, RATE_HZ[r], len(channels))[0] for r in rates for w in windows}
    named = ["held", *channels]

    def complete_buckets(rows):
        """For each rate, whether each bucket of a stretch is complete, in time order."""
        rows = rows.sort_values("start_us")
        held, *values = (np.unpackbits(rows[c].to_numpy(dtype="<i8").view(np.uint8), bitorder="little").astype(bool) for c in named)
        at = np.flatnonzero(held)
        us = rows["start_us"].to_numpy()[at // PLACES] + at % PLACES * base_us
        found = []
        for rate, width in widths.items():
            first = np.flatnonzero(np.append(True, np.diff(us // width) > 0))
            ok = np.logical_and.reduce([np.logical_or.reduceat(v[at], first) for v in values])
            found.append((rows[SERIES].iloc[0], rate, rows["stretch"].iloc[0], len(ok), np.packbits(ok).tobytes()))
        return pd.DataFrame(found, columns=[SERIES, "sample_rate", "stretch", "n", "complete"])

    def count(stretches):
        """Complete rows of one series and rate for each window."""
        rate = stretches["sample_rate"].iloc[0]
        reach = max((k for w in windows for k in offsets[rate, w]), default=0)
        earlier, n_complete = np.zeros(reach, dtype=bool), dict.fromkeys(windows, 0)
        for s in stretches.sort_values("stretch").itertuples():
            ok = np.unpackbits(np.frombuffer(s.complete, dtype=np.uint8), count=s.n).astype(bool)
            known = np.append(earlier, ok)
            for w in windows:
                n_complete[w] += int(np.logical_and.reduce([ok, *[known[reach - k:len(known) - k] for k in offsets[rate, w]]]).sum())
            earlier = known[len(known) - reach:]
        return pd.DataFrame([(rate, w, stretches[SERIES].iloc[0], stretches["n"].sum(), n_complete[w], max(offsets[rate, w], default=0)) for w in windows],
                            columns=["sample_rate", "window_minutes", SERIES, "n_buckets", "n_complete", "max_offset"])

    bits = present.groupBy(SERIES, "stretch").applyInPandas(complete_buckets, f"{SERIES} string, sample_rate string, stretch long, n long, complete binary")
    # The bits are few bytes for the work they take, so a fixed number of parts keeps them from being put into one task.
    parts = 4 * labelled.sparkSession.sparkContext.defaultParallelism
    return bits.repartition(parts, "sample_rate", SERIES).groupBy("sample_rate", SERIES).applyInPandas(
        count, f"sample_rate string, window_minutes int, {SERIES} string, n_buckets long, n_complete long, max_offset int")
