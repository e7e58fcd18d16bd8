from wearcast.llm.repeated_passages import cut_repeated_passages


def brute_force(rows, length):
    """Removed words by comparing every window with every document."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k: k + length]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k: k + length])] < i for j in range(length)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_cuts_equal_brute_force_over_many_blocks(spark, monkeypatch):
    import random

    monkeypatch.setattr("wearcast.llm.blocks.BLOCK_BYTES", 4000)
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3)
    passages = [" ".join(word() for _ in range(rng.randint(10, 40))) for _ in range(6)]
    rows = [(7 * i, rng.choice([" ", "\n", "\t "]).join(
        rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(20)) for _ in range(rng.randint(0, 8))))
        for i in range(120)]
    rows += [(900 + i, rows[3][1]) for i in range(40)]
    rows += [(1000, None), (1001, ""), (1002, " \n\v"), (1003, "é" * 70_000), (1004, "é" * 70_000 + " x"), (1005, "one two")]
    got = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_force(rows, 13)


def test_other_columns_come_back_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5, None), (2, None, 6, "x")], "doc_id long, text string, block int, `a.b` string")
    got = cut_repeated_passages(docs).select("doc_id", "rest.block", "rest.`a.b`").collect()
    assert sorted(map(tuple, got)) == [(1, 5, None), (2, 6, "x")]


def test_an_empty_table_gives_an_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
