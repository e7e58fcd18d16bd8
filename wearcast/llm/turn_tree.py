"""Build the prefix tree of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Its name is a digest of running sums of turn
digests, each of which covers the turn's position, so names come from prefix sums and a
long conversation can be split over many tasks.

Sums over subtrees go by bands of depth.  Each node adds its values to its ancestors inside
its own band only.  The bands' top nodes form a smaller tree, which is summed in the same way,
and their completed totals are then passed up through the band above.  A node is copied at
most ``BAND`` times a level, and the number of levels is the logarithm of the greatest depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir

BAND = 8
_ID_BLOCK = 1 << 16
_SUMS = ("s0", "s1", "s2", "s3")


def number_turns(turns: DataFrame, **kept: Column) -> DataFrame:
    """``conv_id, part, position`` (from 1) of every turn, with ``role`` and ``text`` or the given columns instead.

    Turns are ordered by ``turn`` (null first), then role and text; null role and text become
    empty, and turns without a conversation are left out.  ``part`` and ``position`` order a
    conversation's turns, and parts split long ones.  The result is stored in the shared work folder.
    """
    path = work_dir(turns.sparkSession, "turns")
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    columns = [c.alias(n) for n, c in (kept or {"role": F.col("role"), "text": F.col("text")}).items()]
    own.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), *columns).write.option("compression", "zstd").parquet(path)
    stored = turns.sparkSession.read.parquet(path)
    here = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("at")).cast("long")
    return running(stored.withColumn("position", here), stored.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("position")), "position").drop("at")


def running(rows: DataFrame, totals: DataFrame, *names: str) -> DataFrame:
    """Running sums within a conversation's parts made to run through the whole conversation.

    ``totals`` holds the sum of each part.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "part", F.count(F.lit(1)).over(earlier).alias("parts"), *(F.sum(n).over(earlier).alias(f"{n}_before") for n in names))
    # Only a part's first conversation can have begun in an earlier part, so this has at most one row a part.
    joined = rows.join(F.broadcast(before.where("parts > 0").drop("parts")), ["conv_id", "part"], "left")
    return joined.withColumns({n: F.col(n) + F.coalesce(f"{n}_before", F.lit(0)) for n in names}).drop(*(f"{n}_before" for n in names))


def name_of(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums)))


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, bytes`` for every beginning of every conversation; ``bytes`` is its last text's length."""
    numbered = number_turns(turns, a=F.xxhash64("role", "text"), b=F.xxhash64(F.lit(1), "role", "text"), bytes=F.octet_length("text"))
    digests = F.xxhash64("position", "a", "b"), F.xxhash64("b", "position", "a")
    halves = [f(d) for d in digests for f in (lambda d: F.shiftrightunsigned(d, 32), lambda d: d.bitwiseAND(0xFFFFFFFF))]
    words = numbered.withColumns({f"w{i}": h for i, h in enumerate(halves)})
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = running(words.withColumns({s: F.sum(f"w{i}").over(so_far) for i, s in enumerate(_SUMS)}),
                   words.groupBy("conv_id", "part").agg(*(F.sum(f"w{i}").alias(s) for i, s in enumerate(_SUMS))), *_SUMS)
    now, before = [F.col(s) for s in _SUMS], [F.col(s) - F.col(f"w{i}") for i, s in enumerate(_SUMS)]
    return sums.select("conv_id", F.col("position").alias("depth"), name_of(F.col("position"), now).alias("node"),
                       name_of(F.col("position") - 1, before).alias("parent"), "bytes")


def sums_below(steps: DataFrame, values: DataFrame, names: list[str], path: str) -> DataFrame:
    """For each node with others below it, the sums of their ``names``; ``values`` holds them by ``node``.

    ``steps`` has ``conv_id, depth, node, parent`` of every beginning except the empty one.
    """
    spark = steps.sparkSession
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / BAND)).orderBy("depth")
    # A band holds at most BAND turns of a conversation.
    steps.withColumn("above", F.collect_list("parent").over(band)).groupBy("node").agg(
        F.any_value("depth").alias("depth"), F.any_value("above").alias("above")).write.parquet(f"{path}/above")
    nodes = spark.read.parquet(f"{path}/above")
    total = [F.sum(n).alias(n) for n in names]
    nodes.join(values, "node").select(F.explode("above").alias("node"), *names).groupBy("node").agg(*total).write.parquet(f"{path}/inside")
    inside = spark.read.parquet(f"{path}/inside")
    if (nodes.agg(F.max("depth")).first()[0] or 0) <= BAND:
        return inside
    tops = nodes.where(F.col("depth") % BAND == 0)
    upper = steps.where(F.col("depth") % BAND == 0)
    # The top of the band above is the first of a top's ancestors in its band.
    upper = upper.drop("parent").join(tops.select("node", F.get("above", F.lit(0)).alias("parent")), "node").withColumn("depth", F.col("depth") / BAND)
    below = sums_below(upper.withColumn("depth", F.col("depth").cast("long")), inside, names, f"{path}/tops")
    complete = inside.unionByName(below).groupBy("node").agg(*total)
    passed = tops.join(complete, "node").select(F.explode("above").alias("node"), *names)
    inside.unionByName(passed).groupBy("node").agg(*total).write.parquet(f"{path}/below")
    return spark.read.parquet(f"{path}/below")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of conversations that end at a node, ascending and joined by commas.

    Ids are joined in blocks; a node's blocks stream through one task, which holds only the hash.
    """
    block = F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")
    joined = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if name == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(node, state.hexdigest())] if state else [])

    return joined.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix tree, from the empty beginning (depth 0).

    ``turns`` has ``conv_id, turn, role, text``, ordered as in ``number_turns``.  ``conversations``
    lists further ``conv_id`` values, which may have no turns.  Returns ``conv_id`` (the smallest
    with this beginning), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (bytes of text stored once instead of for each
    conversation, at or below it) and ``ends_sha256`` (of the ids of conversations that end here).
    Without any conversation there is no node.
    """
    spark = turns.sparkSession
    path = work_dir(spark, "turn-tree")
    prefixes(turns).write.option("compression", "zstd").parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")
    root = name_of(F.lit(0), [F.lit(0)] * len(_SUMS))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    lengths = known.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), root.alias("node")).union(
        steps.select("conv_id", "depth", "node")).groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    lengths.write.parquet(f"{path}/ends")
    ends = spark.read.parquet(f"{path}/ends")

    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).alias("bytes"))
    below = steps.groupBy("node").agg(F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.count(F.lit(1)).alias("n_convs"), F.any_value("bytes").alias("bytes"))
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")
    top.union(below).join(children, "node", "left").na.fill(0, ["n_children"]).select(
        "node", "parent", "depth", "conv_id", "n_convs", "n_children", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    sums = ["n_leaves", "saved_tokens"]
    under = sums_below(steps.drop("bytes"), nodes.select("node", *sums), sums, f"{path}/sums")
    total = under.unionByName(nodes.select("node", *sums)).groupBy("node").agg(*(F.sum(n).alias(n) for n in sums))
    whole = nodes.drop(*sums).join(total, "node").join(digest_ends(ends), "node", "left")
    return with_parents(whole, nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))


def with_parents(whole: DataFrame, nodes: DataFrame) -> DataFrame:
    """``whole`` with ``parent_conv_id``; parents of very many children are broadcast."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    count = nodes.count()
    large = F.col("n_children") * 1000 > count  # fewer than 1000 nodes, as every node has one parent
    some = F.broadcast(parents.where(large).drop("n_children"))
    rest = whole.join(some, "parent", "left_anti").join(parents.where(~large).drop("n_children"), "parent", "left")
    return whole.join(some, "parent").unionByName(rest)
