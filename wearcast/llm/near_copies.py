"""Group documents that share most of their word sequences.

A document is the set of its runs of ``SHINGLE`` words; two link when the sets' Jaccard
similarity is at least ``PER_CENT`` per cent.  The join is exact:

1.  Sketches of all sets (``blocks.shared_cells``) tell which shingles recur at all.  A
    document with too many shingles of its own can have no partner and needs no join.
2.  Equal sets count as one from here on.
3.  Shingles are ordered from rare to frequent.  Linked sets must share some of their
    first few, so only those become keys.  A small set is entered under all pairs of
    them, which few others share; a large set would have too many pairs and is entered
    under single shingles, whose lists are then scanned.  The size that divides the two
    is the one with the least total cost.
4.  Each set is compared with the most typical set under its keys.  What is still apart
    afterwards is compared with everything under the same keys in other groups.  Members
    of one group are never all paired.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .blocks import codes, deal_blocks, find, shared_cells, shared_codes
from .components import connected_components
from .words import hash_windows, hash_words

SHINGLE = 5
PER_CENT = 75
_LARGEST_SMALL = 64  # sizes up to this are candidates for the boundary
_SETS = "doc_id long, n long, own long, same binary, shingles array<long>, scan long"


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text of each, ascending by text.

    A-Z count as a-z.  A text with fewer words is one shingle, a text without any has none.
    """
    words = hash_words(texts, fold_case=True)
    owner, count = words.owner(), np.diff(words.bounds)
    found = [hash_windows(words, length)]
    for n in range(1, length):
        if np.any(count == n):
            h, at = hash_windows(words, n, seed=n)
            whole = (count[owner[at]] == n)
            found.append((h[whole], at[whole]))
    h = np.concatenate([x for x, _ in found])
    text = owner[np.concatenate([at for _, at in found]).astype(np.int64)] if len(owner) else np.zeros(0, np.int64)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], text[new]


def needed(n, per_cent: int):
    """How many members of a set of ``n`` any linked set has at least."""
    return -(-per_cent * n // 100)


def candidate_sets(docs: DataFrame, id_col: str, text_col: str, length: int, per_cent: int) -> DataFrame:
    """Set size of each row, and for those that may have a partner a digest of the set.

    Of equal sets in a block, one also carries its ``shingles``, from rare to frequent;
    the first ``own`` of them occur nowhere else.
    """
    blocked, blocks = deal_blocks(docs.select(id_col, text_col), id_col, text_col)
    ranges = max(1, blocks // 3)

    def sets(docs: pa.Table, answers: pa.Table) -> pa.Table:
        h, text = shingle_sets(docs["text"], length)
        cells, spread = shared_codes(answers)
        at = find(cells, codes(h, ranges))
        ordered = np.sort(h)
        here = find(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), h) >= 0
        rank = np.where(at >= 0, spread[at] if len(spread) else 0, here.astype(np.int64))
        n = np.bincount(text, minlength=docs.num_rows)
        own = np.bincount(text, rank == 0, minlength=docs.num_rows).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(n)])
        doc_ids = docs["doc_id"].to_pylist()
        same, shingles, scan, seen = [None] * len(n), [None] * len(n), np.zeros(len(n), np.int64), set()
        for i in np.argsort(docs["doc_id"].fill_null(0).to_numpy(), kind="stable"):
            if not n[i] or doc_ids[i] is None or n[i] - own[i] < needed(n[i], per_cent):
                continue
            part = slice(bounds[i], bounds[i + 1])
            same[i] = xxhash.xxh3_128_digest(h[part].tobytes())
            if same[i] not in seen:
                seen.add(same[i])
                order = np.lexsort((h[part], rank[part]))
                shingles[i] = h[part][order].view(np.int64)
                scan[i] = rank[part][order][: n[i] - needed(n[i], per_cent) + 1].sum()
        return pa.table({"doc_id": docs["doc_id"], "n": n, "own": own, "same": pa.array(same, pa.binary()),
                         "shingles": pa.array(shingles, pa.list_(pa.int64())), "scan": scan})

    answers = shared_cells(blocked, ranges, lambda table: shingle_sets(table["text"], length)[0])
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sets, _SETS)


def small_size(sets: DataFrame, per_cent: int) -> int:
    """The largest size for which entering sets under pairs of shingles costs less than scanning lists.

    Costs by size: the pairs a set is entered under, against the entries in its lists.
    """
    rest = F.col("n") - F.ceil(F.col("n") * per_cent / 100) + 2 - F.col("own")
    costs = {r.n: (r.pairs, r.scan) for r in sets.where(F.col("n") <= _LARGEST_SMALL).groupBy("n").agg(
        F.sum(rest * (rest - 1) / 2).alias("pairs"), F.sum("scan").alias("scan")).collect()}

    def total(size: int) -> float:
        # Sets a little below the boundary also need lists, to meet the large ones above it.
        return sum((pairs if n <= size else 0) + (scan if 100 * n > per_cent * size else 0) for n, (pairs, scan) in costs.items())

    return min(range(_LARGEST_SMALL + 1), key=total)


def set_keys(sets: DataFrame, small: int, per_cent: int) -> DataFrame:
    """``key, id, n, own`` for every key a set is entered under."""
    first = F.col("n") - F.ceil(F.col("n") * per_cent / 100)
    single = F.slice("shingles", (F.col("own") + 1).cast("int"), F.greatest(first + 1 - F.col("own"), F.lit(0)).cast("int"))
    double = F.slice("shingles", (F.col("own") + 1).cast("int"), F.greatest(first + 2 - F.col("own"), F.lit(0)).cast("int"))
    pairs = F.flatten(F.transform(double, lambda x, i: F.transform(
        F.slice(double, i + 2, F.greatest(F.size(double) - i - 1, F.lit(0))), lambda y: F.xxhash64(x, y))))
    none = F.array().cast("array<long>")
    keys = F.concat(F.when(100 * F.col("n") > per_cent * small, single).otherwise(none), F.when(F.col("n") <= small, pairs).otherwise(none))
    return sets.select(F.explode(keys).alias("key"), "id", "n", "own")


def similar(shared: Column, n: Column, m: Column, per_cent: int) -> Column:
    """Whether sets of ``n`` and ``m`` that share so many members link."""
    return 100 * shared >= per_cent * (n + m - shared)


def may_link(a: str, b: str, per_cent: int) -> Column:
    """Whether two sets' sizes, less what each has alone, leave room for a link."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return similar(F.least(n - F.col(f"{a}.own"), m - F.col(f"{b}.own")), n, m, per_cent)


def may_link_around(a: str, b: str, per_cent: int) -> Column:
    """The same from how far both sets are from a third one (``away``).

    Where both differ from it they may agree, but not in what each has alone.
    """
    (n, own, away), (m, own_b, away_b) = ([F.col(f"{x}.{c}") for c in ("n", "own", "away")] for x in (a, b))
    apart = away + away_b - 2 * F.least(away - own, away_b - own_b)
    return similar((n + m - apart) / 2, n, m, per_cent)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, n, m``: how many members the sets of each pair share, and their sizes."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), F.size("x").alias("n"), F.size("y").alias("m"))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SHINGLE, per_cent: int = PER_CENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest id that links lead to, the row's own included.
    Texts without words link with nothing.  Rows with null id have null
    ``component_id``; rows with equal ids share the smallest one of theirs.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "near-copies")
    candidate_sets(docs, id_col, text_col, length, per_cent).write.option("compression", "zstd").parquet(f"{path}/sets")
    stored = spark.read.parquet(f"{path}/sets")
    classes = stored.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"))
    with_sets = stored.where("shingles is not null")
    one = with_sets.groupBy("same").agg(F.min("doc_id").alias("id"))
    with_sets.join(one, (with_sets.same == one.same) & (with_sets.doc_id == one.id)).select(
        "id", "n", "own", "shingles", "scan").dropDuplicates(["id"]).write.option("compression", "zstd").parquet(f"{path}/distinct")
    sets = spark.read.parquet(f"{path}/distinct")

    set_keys(sets, small_size(sets, per_cent), per_cent).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    typical = keys.groupBy("key").agg(F.min(F.struct("own", "id", "n")).alias("hub"), F.count(F.lit(1)).alias("entries")).where("entries > 1").select("key", "hub.*")
    near = keys.alias("s").join(typical.alias("t"), "key").where("s.id <> t.id").where(may_link("s", "t", per_cent)).select(
        F.col("s.id").alias("a"), F.col("t.id").alias("b")).distinct()
    alike = similar(F.col("shared"), F.col("n"), F.col("m"), per_cent)
    compare(near, sets).write.parquet(f"{path}/compared/step=1")
    compared = spark.read.parquet(f"{path}/compared/step=1")

    groups = connected_components(compared.where(alike))
    away = compared.select(F.col("a").alias("id"), F.col("b").alias("hub"), (F.col("n") + F.col("m") - 2 * F.col("shared")).alias("away"))
    keys.join(typical.select("key", F.col("id").alias("hub")), "key").join(away, ["id", "hub"], "left").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id")).write.parquet(f"{path}/grouped")
    grouped = spark.read.parquet(f"{path}/grouped")
    # Sets that were both compared with one hub meet under the hub, once; others under their keys.
    members = grouped.where("away is not null").select("hub", "id", "n", "own", "away", "component").distinct()
    main = grouped.where("id = hub").select("key", "hub", F.col("component").alias("main"))
    open_pair = (F.col("s.component") != F.col("t.component")) & may_link("s", "t", per_cent)
    apart = members.join(main.select("hub", "main").distinct(), "hub").where("component <> main")
    around = apart.alias("s").join(members.alias("t"), (F.col("s.hub") == F.col("t.hub")) & open_pair & may_link_around("s", "t", per_cent))
    apart = grouped.join(main.select("key", "main"), "key").where("component <> main")
    under = apart.alias("s").join(grouped.alias("t"), (F.col("s.key") == F.col("t.key")) & open_pair & (F.col("t.id") != F.col("t.hub")) & (
        F.col("s.away").isNull() | F.col("t.away").isNull()))
    ends = F.least("s.id", "t.id").alias("a"), F.greatest("s.id", "t.id").alias("b")
    rest = around.select(*ends).union(under.select(*ends)).distinct()
    compare(rest, sets).write.parquet(f"{path}/compared/step=2")

    groups = connected_components(spark.read.parquet(f"{path}/compared").where(alike))
    labels = classes.join(groups, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    grouped = stored.where("same is not null").select("doc_id", "same").join(labels, "same").groupBy("doc_id").agg(F.min("component").alias("component"))
    return stored.select("doc_id", F.col("n").alias("n_shingles")).join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest document."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
