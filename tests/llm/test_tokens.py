import os
import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wearcast.llm import packing, token_files
from wearcast.llm.tokens import Encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ROWS = [(i, ("Some words, it's  %d\n" % i) * (i * 37 % 400)) for i in range(60)]
ROWS += [(70, None), (71, ""), (72, "<|endoftext|> x"), (73, "é  \n  b   c \t d "), (-5, "x" * 3000), (80, " a"), (81, ROWS[9][1])]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct(name, text):
    t = Tokenizer.from_file(path(name))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_by_piece_equal_ids_of_the_whole_text(name):
    own, whole = Encoder(path(name)), Tokenizer.from_file(path(name))
    whole.encode_special_tokens = True
    part = st.sampled_from([" ", "  ", "\n", "\t", " ", "\x1c", "́", "'s", "don't", "A", "É", "12", "...", "ab", "<|endoftext|>", "Σ", "漢字"])

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(part | st.characters(exclude_categories=["Cs"]), max_size=12).map("".join))
    def same(text):
        ids, counts = own.encode([text, "x"])
        assert ids[: counts[0]].tolist() == whole.encode(text, add_special_tokens=False).ids

    same()


def test_files_give_back_every_document_in_order(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, path(FILES[0]), str(tmp_path / "ids"), block_ids=256)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    for row, (doc_id, text) in zip(got, sorted(ROWS, key=lambda r: r[0]), strict=True):
        ids = [*direct(FILES[0], text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    # The same blocks in other files and in another order.
    spark.read.parquet(str(tmp_path / "ids")).repartition(7, "block").write.parquet(str(tmp_path / "dealt"))
    assert sorted(token_files.read_token_files(spark, str(tmp_path / "dealt")).collect()) == got


def test_pieces_fill_sequences_and_join_to_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    got = packing.pack_documents(docs, path(FILES[1]), length=512).collect()
    for doc_id, pieces in groupby(sorted(got, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        pieces, ids = list(pieces), [*direct(FILES[1], dict(ROWS)[doc_id]), 2]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert all(p.length * 4 == len(p.ids) and p.doc_tokens == len(ids) for p in pieces)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    sequences = {k: sorted((p.offset, p.length) for p in v) for k, v in
                 groupby(sorted(got, key=lambda r: r.sequence_id), key=lambda r: r.sequence_id)}
    assert sorted(sequences) == list(range(len(sequences)))
    for k, pieces in sequences.items():
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert k == len(sequences) - 1 or sum(n for _, n in pieces) == 512


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, path(FILES[1])).count() == 0
    token_files.write_token_files(none, path(FILES[0]), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_checksums_are_of_little_endian_ids(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    got = packing.pack_documents(docs, path(FILES[1])).select(F.crc32("ids")).first()[0]
    assert got == zlib.crc32(np.array([*direct(FILES[1], "a"), 2], "<u4").tobytes())
