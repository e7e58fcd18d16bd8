"""Turn raw documents into packed training sequences, one stored table a stage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import language, near_copies, packing, quality, repeated_passages
from wearcast.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter.

    Every other text is given the likeliest of the known languages and stays, however low its score.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(language.has_letters())
    return language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts and those that are mostly boilerplate."""
    model = quality.fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge_texts(docs, model).where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Rows with equal ids are one document: they stay or go together, and of those with
    equal texts one stays.  Rows without an id belong to no group and all stay.
    """
    first = near_copies.group_near_copies(docs).where("doc_id = component_id").groupBy("doc_id").agg((F.count(F.lit(1)) > 1).alias("id_recurs"))
    found = docs.join(first, "doc_id")
    once = found.where("id_recurs").dropDuplicates(["doc_id", "text"])
    return found.where("not id_recurs").union(once).select(docs.columns).union(docs.where("doc_id is null"))


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without words go."""
    cut = repeated_passages.cut_repeated_passages(docs).where("n_words > n_removed")
    kept = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(kept.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and lay it out in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_text),
    ("near copies", one_of_each),
    ("repeated passages", first_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    base = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
