"""Byte-level BPE encoding from a rank file, with the merges done by Spark expressions.

Texts are split by the pattern into words, and each distinct word is encoded once: a
fold over an array of its bytes joins the neighbouring pair of lowest rank until none is
left.  Very long words, for which that would take too many steps, are merged with a queue
of pairs instead.  Documents travel in compressed blocks, as numbers of the block's distinct words.  A
block sends those words to the tasks that encode them and gets back their ids in the order
sent, so texts are split once and neither texts nor single words are shuffled row by row.
"""

from __future__ import annotations

import base64
import json
import math
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import pack, unpack
from .tokens import Numbered, ids_column

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK_BYTES = 4 << 20
_FOLDED = 256  # bytes of a word that the fold encodes
_BUCKETS = 1 << 15
_NEVER = 1 << 30
_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("numbers", pa.binary()),
                    ("ranges", pa.binary()), ("lengths", pa.list_(pa.binary())), ("words", pa.list_(pa.binary()))])
_SPACE_IN_GAP = regex.compile(r"\s \s")
_BEFORE_GAP = regex.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=1)
def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(rank_file).read_bytes().splitlines())}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: small maps in an array, addressed by checksum, because
    Spark looks through a map entry by entry.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % _BUCKETS][text] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def rank_in(table: Column) -> Callable[[Column], Column]:
    """A function from a string column (one character a byte) to its rank in ``table``, ``_NEVER`` if it is no token."""
    return lambda text: _bound(text, lambda t: F.coalesce(
        F.try_element_at(F.get(table, (F.crc32(t.cast("binary")) % _BUCKETS).cast("int")), t), F.lit(_NEVER)))


def encode_word(word: Column, table: Column) -> Column:
    """The ids of a word given as bytes: repeatedly join the first pair of lowest rank in ``table``."""
    # Bound once, as every further mention of the table would put a copy of it into the plan and each task.
    return _bound(table, lambda known: _fold_word(word, rank_in(known)))


def _fold_word(word: Column, rank: Callable[[Column], Column]) -> Column:
    def begin(parts: Column) -> Column:
        following = F.slice(parts, 2, F.size(parts))
        ranks = F.zip_with(parts, following, lambda a, b: F.when(b.isNull(), _NEVER).otherwise(rank(F.concat(a, b))))
        return F.struct(parts.alias("parts"), ranks.alias("ranks"))  # ranks[i]: of part i joined to the next

    def join(state: Column, _: Column) -> Column:
        p, r = state["parts"], state["ranks"]

        def after(i: Column, joined: Column) -> Column:
            left = F.when(i > 1, F.array(rank(F.concat(F.get(p, i - 2), joined)))).otherwise(F.array().cast("array<int>"))
            right = F.when(i + 1 < F.size(p), rank(F.concat(joined, F.get(p, i + 1)))).otherwise(_NEVER)
            return F.struct(F.concat(F.slice(p, 1, i - 1), F.array(joined), F.slice(p, i + 2, F.size(p))).alias("parts"),
                            F.concat(F.slice(r, 1, F.greatest(i - 2, F.lit(0))), left, F.array(right), F.slice(r, i + 2, F.size(r))).alias("ranks"))

        first = F.array_position(r, F.array_min(r)).cast("int")
        return _bound(first, lambda i: F.when(F.get(r, i - 1) == _NEVER, state).otherwise(
            _bound(F.concat(F.get(p, i - 1), F.get(p, i)), lambda joined: after(i, joined))))

    def fold(text: Column) -> Column:
        merged = _bound(F.split(text, ""), lambda parts: F.aggregate(parts, begin(parts), join))
        return _bound(rank(text), lambda whole: F.when(whole < _NEVER, F.array(whole)).otherwise(F.transform(merged["parts"], rank)))

    return _bound(F.decode(word, "ISO-8859-1"), fold)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: its pairs wait in a queue by rank, then place."""
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))  # of the part that starts at a byte
    queue = [(r, i, i + 2) for i in range(len(word) - 1) if (r := ranks.get(word[i: i + 2])) is not None]
    heapify(queue)

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word) and (r := ranks.get(word[i: (end := ends[ends[i]])])) is not None:
            heappush(queue, (r, i, end))

    while queue:
        _, i, end = heappop(queue)
        # Skip a pair if one of its parts has changed since.
        if ends[i] < 0 or ends[i] >= end or ends[ends[i]] != end:
            continue
        ends[ends[i]], ends[i] = -1, end
        if end < len(word):
            before[end] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i: ends[i]]])
        i = ends[i]
    return out


def _pieces(text: str) -> list[str]:
    """The text cut before spaces, where a new word starts in any case."""
    if "\0" in text or _SPACE_IN_GAP.search(text):
        return _BEFORE_GAP.split(text)
    return text.replace(" ", "\0 ").split("\0")


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` of every row; ``ids`` holds little-endian unsigned 32-bit integers.

    Null text counts as empty and has no ids.  Strings of special tokens are ordinary text.
    ``pattern`` must start a new word at each space that follows other text.
    """
    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of texts as numbers of their distinct words, and those words dealt into ranges."""
        find, made = regex.compile(pattern).findall, 0
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // _BLOCK_BYTES)) + 1):
                if not len(cut):
                    continue
                pieces, words = Numbered(), Numbered()
                in_texts = [np.fromiter(map(pieces.__getitem__, _pieces(t)), np.int64) for t in [t or "" for t in batch["text"].slice(cut[0], len(cut)).to_pylist()]]
                flat, ends = array("I"), array("q", [0])
                for piece in pieces:
                    flat.extend([words[w] for w in find(piece)])
                    ends.append(len(flat))
                flat, ends = np.array(flat, np.uint32), np.array(ends, np.int64)
                numbers = [_ragged(flat, ends, t) for t in in_texts]
                coded = [w.encode() for w in words]
                ranges = np.fromiter((zlib.crc32(w) % ranges_wanted for w in coded), np.uint32, len(coded))
                sent = [(r, [coded[i] for i in np.flatnonzero(ranges == r).tolist()]) for r in np.unique(ranges).tolist()]
                row = {"block": TaskContext.get().partitionId() << 32 | made, "doc_ids": batch["doc_id"].slice(cut[0], len(cut)).to_pylist(),
                       "n_words": [len(t) for t in numbers], "numbers": pack(np.concatenate(numbers)), "ranges": pack(ranges),
                       "lengths": [pack(np.array([len(w) for w in own], np.uint32)) for _, own in sent],
                       "words": [zstandard.compress(b"".join(own), 3) for _, own in sent]}
                pieces = words = in_texts = coded = None
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK)
                made += 1
        pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                present = np.unique(unpack(row["ranges"], np.uint32)).tolist()
                yield pa.record_batch([pa.array(present, pa.int64()), pa.array([row["block"]] * len(present), pa.int64()),
                                       pa.array(row["lengths"], pa.binary()), pa.array(row["words"], pa.binary())],
                                      names=["range", "block", "lengths", "words"])

    def read(row: dict) -> list[bytes]:
        body, ends = zstandard.decompress(row["words"]), np.cumsum(unpack(row["lengths"], np.uint32)).tolist()
        return [body[a:b] for a, b in zip([0, *ends], ends)]

    def all_words(table: pa.Table) -> list[bytes]:
        return sorted({w for i in range(table.num_rows) for w in read(table.slice(i, 1).to_pylist()[0])})

    def distinct(table: pa.Table) -> pa.Table:
        found = all_words(table)
        long = [merge_word(w, read_ranks(rank_file)) if len(w) > _FOLDED else None for w in found]
        return pa.table({"range": pa.array([table["range"][0].as_py()] * len(found), pa.int64()), "place": np.arange(len(found)), "word": pa.array(found, pa.binary()),
                         "long": pa.array(long, pa.list_(pa.int32()))})

    def answer(sent: pa.Table, encoded: pa.Table) -> pa.Table:
        # The ids come back by place among the range's words in order, without the words.
        number = {w: i for i, w in enumerate(all_words(sent))}
        encoded = encoded.sort_by("place")
        ids = encoded["ids"].combine_chunks() if encoded.num_rows else pa.array([], pa.list_(pa.int32()))
        ends, flat = _ends(ids.value_lengths().to_numpy()), ids.flatten().to_numpy()
        rows = []
        for i in range(sent.num_rows):
            row = sent.slice(i, 1).to_pylist()[0]
            own = np.array([number[w] for w in read(row)])
            rows.append((row["range"], row["block"], pack((ends[own + 1] - ends[own]).astype(np.uint32)), pack(_ragged(flat, ends, own).astype(np.uint32))))
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)], names=["range", "block", "lengths", "ids"]) if rows else pa.schema(
            [("range", pa.int64()), ("block", pa.int64()), ("lengths", pa.binary()), ("ids", pa.binary())]).empty_table()

    def assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, counts, ids = [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        got = sorted(answers.to_pylist(), key=lambda a: a["range"])
        for row in texts.to_pylist():
            lengths, flat = (np.concatenate([np.zeros(0, np.uint32), *(unpack(a[c], np.uint32) for a in got)]) for c in ("lengths", "ids"))
            ranges = unpack(row["ranges"], np.uint32)
            place = np.empty(len(ranges), np.int64)  # of each word among the answers, which come by range
            place[np.argsort(ranges, kind="stable")] = np.arange(len(ranges))
            words = place[unpack(row["numbers"], np.uint32)]
            ids.append(_ragged(flat, _ends(lengths), words))
            counts.append(np.diff(_ends(lengths[words])[_ends(row["n_words"])]))
            doc_ids += row["doc_ids"]
        counts = np.concatenate(counts)
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": counts, "ids": ids_column(np.concatenate(ids), counts)})

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Distinct words grow about as the square root of the text, and so do the ranges they are dealt into.
    size = own.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges_wanted = 8 + 3 * math.isqrt(size >> 20)
    blocks = own.mapInArrow(bundle, "block long, doc_ids array<long>, n_words array<long>, numbers binary, ranges binary, "
                                     "lengths array<binary>, words array<binary>").repartition("block")
    sent = blocks.mapInArrow(words, "range long, block long, lengths binary, words binary")
    table = rank_table(read_ranks(rank_file))
    encoded = sent.groupBy("range").applyInArrow(distinct, "range long, place long, word binary, long array<int>").select(
        "range", F.col("place").cast("int").alias("place"), F.when(F.col("long").isNotNull(), F.col("long")).otherwise(encode_word(F.col("word"), table)).alias("ids"))
    answers = sent.groupBy("range").cogroup(encoded.groupBy("range")).applyInArrow(answer, "range long, block long, lengths binary, ids binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, "doc_id long, n_tokens long, ids binary")


def _ends(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _ragged(flat: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the given rows of a ragged array, end to end."""
    length = ends[rows + 1] - ends[rows]
    stop = np.cumsum(length)
    return flat[np.arange(stop[-1] if len(stop) else 0) + np.repeat(ends[rows] - stop + length, length)]


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = [t for t, _ in sorted(read_ranks(rank_file).items(), key=lambda x: x[1])]
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = [b"".join([token[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in part["ids"].to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
