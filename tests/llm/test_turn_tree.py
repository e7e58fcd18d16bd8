import random
from hashlib import sha256

import pytest

from wearcast.llm.turn_tree import conversation_tree, number_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(talks):
    """The tree of ``{conv_id: [(role, text), ...]}``, every prefix as a key of a dict."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaf = [n for n in under if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
                    len(leaf), saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed):
    """Invented conversations that branch at every depth, one of them far longer than the rest."""
    rng = random.Random(seed)
    trunk = [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", "", "long " * 3])) for _ in range(150)]
    talks = {i: trunk[: rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 30])] + [("user", rng.choice("xyz")) for _ in range(rng.randint(0, 3))] for i in range(80)}
    return talks | {100: trunk, 65_600: trunk[:9], 200_000: trunk[:9]}


@pytest.mark.parametrize("partitions", ["2", "7"])
def test_equals_brute_force_also_across_bands_and_parts(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        talks = made_up(3)
        rows = [(c, k, role, text, None) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
        got = conversation_tree(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")).select(COLUMNS).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(talks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    rows = [(1, None, "b", None, "x"), (1, None, None, "t", "x"), (1, 0, "a", "t", "x"), (1, 0, "a", "t", "x"), (2, 5, "", "t", None), (None, 1, "a", "b", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    talks = {1: [("", "t"), ("b", ""), ("a", "t"), ("a", "t")], 2: [("", "t")]}
    got = conversation_tree(turns).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(talks)
    assert [(r.position, r.role, r.text) for r in sorted(number_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)) if r.conv_id == 1] == [
        (k, *t) for k, t in enumerate(talks[1], 1)]
    assert conversation_tree(turns.limit(0)).count() == 0
