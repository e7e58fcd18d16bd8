"""Resampling whole groups with replacement, spread over tasks.

A resample of ``n`` members draws ``n`` times among them, so the draws of all members are
one multinomial sample.  Members are numbered and dealt into blocks of equal size.  Each
block works out its own share of the draws by halving: the draws that fall into one half
of the blocks are binomial, and every block follows the same seeded halvings down to
itself.  No task therefore sees more than one block of members, and together the blocks
draw exactly ``n`` members in every resample.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MEMBERS = 2048


def block_draws(key: int, members: int, block: int, resamples: int, seed: int, size: int = BLOCK_MEMBERS) -> np.ndarray:
    """How many of each resample's ``members`` draws fall into ``block``."""
    low, high = 0, -(-members // size)
    draws = np.full(resamples, members, dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        held = min(high * size, members) - low * size
        left = np.random.default_rng([seed, key, low, high]).binomial(draws, (middle - low) * size / held)
        if block < middle:
            draws, high = left, middle
        else:
            draws, low = draws - left, middle
    return draws


def resampled_sums(members: DataFrame, by, member: str, sums, resamples: int, seed: int, size: int = BLOCK_MEMBERS) -> DataFrame:
    """Sums of the ``sums`` columns over each of ``resamples`` resamples of a group's members.

    ``members`` has one row per group (``by``) and ``member``, with whole numbers to add up.
    Returns ``by``, ``resample`` and the sums; resample 0 is the group itself, each member once.
    """
    by, sums = list(by), list(sums)
    group = Window.partitionBy(*by)
    numbered = members.withColumn("_place", F.row_number().over(group.orderBy(member)) - 1).withColumn("_members", F.count(F.lit(1)).over(group))
    blocks = numbered.withColumn("_block", F.floor(F.col("_place") / size))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_place")
        first = rows.iloc[0]
        key, block = zlib.crc32(repr([str(first[c]) for c in by]).encode()), int(first["_block"])
        draws = block_draws(key, int(first["_members"]), block, resamples, seed, size)
        times = np.random.default_rng([seed, key, block]).multinomial(draws, np.full(len(rows), 1 / len(rows)))
        times = np.vstack([np.ones((1, len(rows)), dtype=np.int64), times])
        out = pd.DataFrame(times @ rows[sums].to_numpy(dtype=np.int64), columns=sums)
        out.insert(0, "resample", np.arange(resamples + 1))
        for c in reversed(by):
            out.insert(0, c, first[c])
        return out

    fields = [f"`{c}` {members.schema[c].dataType.simpleString()}" for c in by] + ["resample int"] + [f"`{c}` long" for c in sums]
    drawn = blocks.groupBy(*by, "_block").applyInPandas(draw, ", ".join(fields))
    return drawn.groupBy(*by, "resample").agg(*[F.sum(c).alias(c) for c in sums])
