"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of a link.

    ``links`` has columns ``a`` and ``b``.  In each round a node takes the smallest label
    among its neighbours, then the label of the node so named, so labels travel twice
    as far as in the round before.  Rounds are checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        met = labels.join(near, labels.id == near.a).select("id", "component", F.least("component", "near").alias("met"))
        named = labels.select(F.col("id").alias("met"), F.col("component").alias("named"))
        step = met.join(named, "met").select("id", F.col("component").alias("old"), F.least("met", "named").alias("component")).checkpoint()
        labels = step.select("id", "component")
        if not step.where("old <> component").take(1):
            return labels
