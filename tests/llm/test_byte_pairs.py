import os
import random

import numpy as np
import tiktoken

from wearcast.llm.byte_pairs import PATTERN, decode_ids, encode_texts, merge_word, read_ranks


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, data_root):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rng = random.Random(2)
    part = [" ", "  ", "\n", "\t", "\xa0", "\0", "'s", "don't", "É", "12", "...", "ab", "über", "漢字", "🙂", "<|endoftext|>", "\x1c", "é", "the"]
    rows = [(i, "".join(rng.choices(part, k=rng.randint(0, 12)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "x" * 700 + "ñ" * 300), (None, " a"), (503, " a"), (503, "b ")]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text").where("doc_id < 60").collect()
    rows += [(1000 + r.doc_id, r.text) for r in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded).decode()) for r in decode_ids(encode_texts(table, ranks), ranks).collect()]
    want = [(i, len(x := library.encode_ordinary(t or "")), x, t or "") for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_empty_table(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_very_long_words_end_soon_with_the_ids_of_the_library():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    words = ["x" * 100_000, "".join(rng.choices("abcdeé", k=100_000)), "漢字" * 9000, "".join(rng.choices("aab", k=300))]
    assert all(merge_word(w.encode(), ranks) == library.encode_ordinary(w) for w in words)
