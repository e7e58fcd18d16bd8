"""Name the language of texts with a string kernel.

Two texts are alike in so far as the same byte n-grams of several lengths occur in
both (a blended spectrum of presences, normalised).  Kernel values against a few
hundred landmark texts give each text a short vector (Nystroem's method); one ridge
regression for each language scores it.  Scoring is two matrix products a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import joined_bytes

NGRAMS = (1, 2, 3)
LANDMARKS = 200
TRAINING_TEXTS = 3000
_SLOTS = 1 << 13  # n-grams are hashed to this many
_BATCH_BYTES, _BATCH_ROWS = 1 << 20, 512
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # n-gram slots by landmark text
    weights: np.ndarray  # landmarks and a constant by language


def presences(texts: pa.Array) -> np.ndarray:
    """Which n-gram slots each text fills, scaled to unit length; A-Z count as a-z."""
    data, at = joined_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) * _SLOTS, np.diff(at))
    out = np.zeros(len(texts) * _SLOTS, np.float32)
    for n in NGRAMS:
        if len(data) < n:
            break
        size = len(data) - n + 1
        gram = np.full(size, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(256) + data[k: k + size]
        slot = (gram * np.uint32(2654435761)) >> np.uint32(32 - 13)
        inside = owner[:size] == owner[n - 1:]
        out[(owner[:size] + slot)[inside]] = 1
    out = out.reshape(len(texts), _SLOTS)
    return out / np.maximum(np.sqrt(out.sum(axis=1, keepdims=True)), 1)


def fit_languages(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem features; the first texts are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((_SLOTS, 0), np.float32), np.zeros((1, 0), np.float32))
    return fit_presences(presences(pa.array(texts, pa.string())), languages, landmarks, ridge)


def fit_presences(x: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel:
    """The same from what ``presences`` gives for the texts."""
    names = sorted(set(languages))
    marks = x[:landmarks]
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = value > 1e-6 * value[-1]
    whiten = vector[:, good] / np.sqrt(value[good])
    features = np.column_stack([(x @ marks.T) @ whiten, np.ones(len(x))])
    truth = np.array([[lang == name for name in names] for lang in languages], np.float64)
    fitted = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ truth)
    weights = np.vstack([whiten @ fitted[:-1], fitted[-1:]])
    return LanguageModel(names, np.ascontiguousarray(marks.T), weights.astype(np.float32))


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most ``texts`` labelled texts, drawn by a hash of their ids.

    Whole texts are read where they lie; only the slots they fill come to the driver.
    """
    own = labelled.select(F.xxhash64(id_col).alias("order"), F.xxhash64(text_col).alias("same"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = own.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = usable.select("order", "same").orderBy("order", "same").limit(texts)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                slots = np.flatnonzero(presences(row["text"])[0]).astype(np.int32)
                yield pa.record_batch({"order": row["order"], "same": row["same"], "lang": row["lang"], "slots": pa.array([slots], pa.list_(pa.int32()))})

    # At most ``texts`` short rows are drawn, so they fit beside any task.
    rows = usable.join(F.broadcast(drawn.distinct()), ["order", "same"], "left_semi").mapInArrow(
        fill, "order long, same long, lang string, slots array<int>").orderBy("order", "same", "lang").limit(texts).toArrow()
    if not rows.num_rows:
        return fit_languages([], [])
    x = np.zeros((rows.num_rows, _SLOTS), np.float32)
    for i, slots in enumerate(rows["slots"].to_pylist()):
        x[i, slots] = 1 / np.sqrt(len(slots))
    return fit_presences(x, rows["lang"].to_pylist())


def has_letters(text_col: str = "text") -> F.Column:
    """Whether a text has a letter of any script; false for null texts."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns), ``lang_pred`` and ``score`` (0 to 1) of every row.

    Null texts, texts without a letter, and all texts if the model knows no language
    are ``und`` with score 0.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).cast("string").alias("text"),
                         has_letters(text_col).alias("letters"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            size = np.cumsum([len(t or "") for t in batch["text"].to_pylist()])
            chunk = size // _BATCH_BYTES + np.arange(len(size)) // _BATCH_ROWS
            for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(chunk)) + 1):
                if not len(cut):
                    continue
                rows = batch.slice(cut[0], len(cut))
                known = rows["letters"].to_numpy(zero_copy_only=False) & bool(model.languages)
                best, value = np.full(len(cut), len(names) - 1), np.zeros(len(cut))
                if known.any():
                    scores = (presences(rows["text"]) @ model.landmarks) @ model.weights[:-1] + model.weights[-1]
                    best = np.where(known, scores.argmax(axis=1), best)
                    value = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0.0)
                yield pa.record_batch({"row": rows["row"], "lang_pred": pa.array(names[best], pa.string()), "score": value.astype(np.float64)})

    return packed.mapInArrow(score, f"row {packed.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fifth of all documents, by a checksum of their ids, from which nothing is learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
