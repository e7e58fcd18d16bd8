"""Pack tokenised documents end to end into sequences of one length.

All documents form one stream, cut every ``length`` ids, so only the last sequence
can need padding.  A document's place in the stream is the sum of three counts: the
ids of earlier partitions, of earlier documents in its partition, and its own.  Only
one total per partition is brought together for that.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .tokens import encode_rows, ids_column

LENGTH = 4096
END_ID = 2


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the piece
    starts at the document's id number ``start`` and at ``offset`` in its sequence;
    ``ids`` holds little-endian unsigned 32-bit integers.  Each document ends with
    ``end_id``; null or empty text has only that.  Rows with equal ids are packed each
    for itself.  The ids are stored once in the shared work folder.
    """
    spark = docs.sparkSession

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for rows, ids, counts in encode_rows(batches, tokenizer_file, end_id):
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.record_batch({"part": np.full(len(counts), part, np.int32), "before": before, "doc_id": rows["doc_id"],
                                   "doc_tokens": counts, "ids": ids_column(ids, counts)})

    path = work_dir(spark, "packing")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own.mapInArrow(encode, "part int, before long, doc_id long, doc_tokens long, ids binary").write.option(
        "compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    at = F.col("part_start") + F.col("before")
    # One short row for each partition written, so it fits beside any task.
    placed = stored.join(F.broadcast(parts), "part").withColumn("at", at).withColumn("sequence_id", F.explode(F.sequence(
        F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}"))))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    pieces = placed.withColumns({"start": begin - F.col("at"), "length": end - begin, "offset": begin - F.col("sequence_id") * length})
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select("doc_id", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies among the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
