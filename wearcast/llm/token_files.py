"""Store token ids as compressed byte planes, in document order.

Each Parquet file holds one stretch of the corpus's id stream in blocks of equal
length.  A block's ids are transposed into four byte planes, each compressed with
zstandard: the high planes of small ids shrink to almost nothing.  The columns
beside the planes are the chunk index: which documents start in a block, and where.
Blocks are numbered, so they can be read back from any splits of the files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .tokens import encode_rows, ids_column

BLOCK = 1 << 14
END_ID = 2
_BLOCKS = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID,
                      block_ids: int = BLOCK, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids to ``path`` in ascending id order.

    ``end_id`` follows each document; null or empty text has only that.  Null ids come
    first; rows with equal ids follow each other by text.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block = TaskContext.get().partitionId(), 0
        ids, doc_ids, starts = np.zeros(0, np.uint32), [], np.zeros(0, np.int64)
        for rows, more, counts in encode_rows(batches, tokenizer_file, end_id):
            starts = np.concatenate([starts, len(ids) + np.cumsum(counts) - counts])
            ids = np.concatenate([ids, more])
            doc_ids += rows["doc_id"].to_pylist()
            full = len(ids) // block_ids
            if full:
                yield _blocks(file, block, ids[: full * block_ids], doc_ids, starts, block_ids)
                n = int(np.searchsorted(starts, full * block_ids))
                ids, doc_ids, starts, block = ids[full * block_ids:], doc_ids[n:], starts[n:] - full * block_ids, block + full
        if len(ids):
            yield _blocks(file, block, ids, doc_ids, starts, block_ids)

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, "file int, block int, n_ids int, planes array<binary>, doc_ids array<long>, doc_starts array<int>").write.option(
        "compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document; ``start`` counts all ids before it."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, before, doc, ids = None, 0, 0, None, []  # doc: the document that is still open

        def closed(docs: list) -> pa.RecordBatch:
            counts = np.array([sum(map(len, d[1])) for d in docs], np.int64)
            return pa.record_batch({
                "file": pa.array([d[0][0] for d in docs], pa.int32()), "doc_id": pa.array([d[0][1] for d in docs], pa.int64()),
                "before": pa.array([d[0][2] for d in docs], pa.int64()), "n_tokens": counts,
                "ids": ids_column(np.concatenate([x for d in docs for x in d[1]]), counts)})

        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                done = []
                if row["file"] != file:
                    if doc:
                        done.append((doc, ids))
                    file, block, before, doc, ids = row["file"], 0, 0, None, []
                if row["block"] != block:
                    raise ValueError(f"file {file}: block {row['block']} follows where {block} belongs")
                block += 1
                found = _ids(row["planes"])
                starts = row["doc_starts"]
                ids.append(found[: starts[0] if starts else len(found)])
                for doc_id, a, b in zip(row["doc_ids"], starts, [*starts[1:], len(found)][: len(starts)], strict=True):
                    if doc:
                        done.append((doc, ids))
                    doc, ids = (file, doc_id, before + a), [found[a:b]]
                before += len(found)
                if done:
                    yield closed(done)
        if doc:
            yield closed([(doc, ids)])

    stored = spark.read.parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    # Spark may read a large file in several splits; this brings its compressed blocks together in order.
    ordered = stored.repartition("file").sortWithinPartitions("file", "block")
    docs = ordered.mapInArrow(decode, "file int, doc_id long, before long, n_tokens long, ids binary")
    # One short row for each file, so it fits beside any task.
    return docs.join(F.broadcast(files), "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def _blocks(file: int, block: int, ids: np.ndarray, doc_ids: list, starts: np.ndarray, size: int) -> pa.RecordBatch:
    rows = []
    for k, a in enumerate(range(0, len(ids), size)):
        part = ids[a: a + size]
        planes = [zstandard.compress(p.tobytes()) for p in part.astype("<u4").view(np.uint8).reshape(-1, 4).T]
        i, j = np.searchsorted(starts, [a, a + len(part)])
        rows.append((file, block + k, len(part), planes, doc_ids[i:j], (starts[i:j] - a).tolist()))
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _BLOCKS, strict=True)], schema=_BLOCKS)


def _ids(planes: list[bytes]) -> np.ndarray:
    """One block's ids from its byte planes."""
    parts = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1)
    return np.ascontiguousarray(parts).view("<u4").reshape(-1)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise all documents, store the ids, and read back each document's place and checksum."""
    path = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
