import random
import re

import pytest

from wearcast.llm.components import connected_components
from wearcast.llm.near_copies import group_near_copies


def brute_force(rows):
    """Groups from comparing all pairs of sets."""
    sets = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k: k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr("wearcast.llm.blocks.BLOCK_BYTES", 20_000)
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("aeiou") * rng.randint(1, 3)
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(25):  # copies drift from copies, so that groups hold chains at the threshold
        family = [[word() for _ in range(rng.choice([3, 6, 8, 12, 20, 40, 120]))] + rng.choice([[], passage])]
        for _ in range(rng.choice([1, 2, 12])):
            text = list(rng.choice(family))
            for _ in range(rng.randint(0, max(1, len(text) // 40)) if text else 0):
                text[rng.randrange(len(text))] = word()
            family.append(text[: len(text) - rng.choice([0, 0, 1, 2])])
        rows += [(0, rng.choice([str.upper, str.lower])(" ".join(t))) for t in family]
    rng.shuffle(rows)
    rows = [(3 * i - 50, t) for i, (_, t) in enumerate(rows)]
    rows += [(5000, None), (5001, ""), (5002, "one Two"), (5003, "one\ttwo"), (5004, "é " * 3000)]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_odd_tables(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "x"), (2, None)]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0), (1, 2, 1), (2, 0, 1), (2, 1, 1), (2, 2, 1)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(500, 300), (300, 400), (400, 500)]
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, **{i: 300 for i in (300, 400, 500)}}
