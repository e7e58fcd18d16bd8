"""Decide which texts to keep by labelling their lines as content or boilerplate.

A linear-chain conditional random field labels each line from what it looks like and
from its neighbours: Viterbi decoding finds the likeliest labelling of a whole text.
A text stays if enough of its words stand in content lines and its plain measures
(length, repetition) are sound.  The field is trained on texts labelled good or bad as
a whole, with each line taking its text's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, hash_windows, hash_words, joined_bytes, mix

MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of words in repeated windows
REPEAT_WINDOW = 8
MIN_CONTENT = 0.5  # share of words in content lines
TRAINING_TEXTS = 2000
TRAINING_LINES = 40  # long texts are learnt in stretches of so many lines
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = np.zeros((4, 256), bool)  # letters (all bytes above ASCII among them), digits, sentence marks, symbols
_CLASSES[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLASSES[1, 48:58] = True
_CLASSES[2, list(b".,;:!?'\"-()")] = True
_CLASSES[3] = _SYMBOLS
_BATCH_BYTES = 1 << 19
_FEATURES = 11  # of each line
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


class Lines:
    """Lines with a word, over a batch of texts; ``owner`` is the text of each."""

    def __init__(self, words: Words, text_starts: np.ndarray):
        data = words.data
        ends = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([text_starts[:-1], ends + 1])).astype(np.int64)
        starts = starts[starts < len(data)]
        stops = np.append(starts[1:], len(data))
        first = np.searchsorted(words.begin, starts)
        last = np.searchsorted(words.begin, stops)
        some = last > first
        self.first, self.last, starts, stops = first[some], last[some], starts[some], stops[some]
        self.owner = np.searchsorted(text_starts, starts, side="right") - 1
        self.starts, self.ends = starts, np.where(data[stops - 1] == 10, stops - 1, stops)


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Plain measures of each text, the owner of each line with a word, and the lines' features."""
    words = hash_words(texts)
    n = len(texts)
    text_starts = joined_bytes(texts)[1]
    owner = words.owner()
    data = words.data
    chars = _counter((data & 0xC0) != 0x80)
    spaces = chars[words.end] - chars[words.begin]
    lines = Lines(words, text_starts)

    raw = [data[a:b].tobytes() for a, b in zip(lines.starts, lines.ends, strict=True)]
    seen: set[tuple[int, bytes]] = set()
    repeated = np.zeros(len(raw), bool)
    for i, key in enumerate(zip(lines.owner.tolist(), raw, strict=True)):
        repeated[i] = key in seen
        seen.add(key)

    h, at = hash_windows(words, REPEAT_WINDOW)
    in_text = mix(h + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) if len(at) else h
    _, back, count = np.unique(in_text, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    twice = at[count[back] > 1]
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + REPEAT_WINDOW, -1)
    again = _counter(np.cumsum(edge[:-1]) > 0)

    n_words = np.diff(words.bounds)
    n_repeat = again[words.bounds[1:]] - again[words.bounds[:-1]]
    symbols = _counter(_SYMBOLS[data])
    out = {
        "n_words": n_words,
        "word_chars": np.bincount(owner, spaces, n).astype(np.int64),
        "n_symbols": symbols[text_starts[1:]] - symbols[text_starts[:-1]],
        "n_dup_lines": np.bincount(lines.owner, repeated, n).astype(np.int64),
        "n_repeat_words": n_repeat,
        "base_failed": (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED * n_words),
    }
    size = np.maximum(lines.ends - lines.starts, 1)
    share = [(c[lines.ends] - c[lines.starts]) / size for c in (_counter(k[data]) for k in _CLASSES)]
    in_line = lines.last - lines.first
    capital = _counter((data >= 65) & (data <= 90))
    f = np.column_stack([
        np.ones(len(raw)), *share, repeated, (again[lines.last] - again[lines.first]) / np.maximum(in_line, 1),
        np.log1p(in_line) / 5, np.minimum(size / np.maximum(in_line, 1), 30) / 10,
        np.minimum((capital[lines.ends] - capital[lines.starts]) / np.maximum(in_line, 1), 2),
        np.isin(data[lines.ends - 1], list(b".!?:;\"')")),
    ]) if len(raw) else np.zeros((0, _FEATURES))
    return out | {"_line_words": in_line}, lines.owner, f


def _counter(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.concatenate([[0], np.cumsum(flags)])


def _padded(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lines grouped by text: each line's row (its text) and its place in the text."""
    new = np.diff(owner, prepend=-1) != 0
    row = np.cumsum(new) - 1
    return row, np.arange(len(owner)) - np.flatnonzero(new)[row] if len(owner) else row


def stretches(features: np.ndarray, label: int) -> list[tuple[np.ndarray, int, float]]:
    """A text's lines in stretches of at most ``TRAINING_LINES``, each with its label and the weight of a line.

    A text counts once, however many lines it has.
    """
    return [(features[a: a + TRAINING_LINES], label, 1 / len(features)) for a in range(0, len(features), TRAINING_LINES)]


def train_lines(samples: list[tuple[np.ndarray, int, float]], rounds: int = 150, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Fit the field to stretches of lines and their labels (1: content) by gradient ascent with Adam's step sizes.

    Forward and backward sums run over all stretches at once, line by line.
    """
    longest = max(len(f) for f, *_ in samples)
    x = np.zeros((len(samples), longest, samples[0][0].shape[1]))
    there = np.zeros((len(samples), longest), bool)
    for i, (f, *_) in enumerate(samples):
        x[i, : len(f)], there[i, : len(f)] = f, True
    y = np.array([label for _, label, _ in samples])
    truth = np.eye(2)[y][:, None, :] * there[..., None]
    w, pairs = np.zeros((x.shape[2], 2)), np.zeros((2, 2))
    lengths = there.sum(axis=1)
    weight = np.array([w for *_, w in samples])
    texts = weight @ lengths
    mean, power = np.zeros(w.size + 4), np.zeros(w.size + 4)
    for k in range(1, rounds + 1):
        score = x @ w
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + pairs, axis=1), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(pairs + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        one = np.where(there[..., None], np.exp(np.where(there[..., None], ahead + back - total[:, None, None], 0)), 0)
        two = np.exp(np.where(there[:, 1:, None, None], ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None, :] - total[:, None, None, None], -np.inf))
        seen = np.zeros((2, 2))
        np.add.at(seen, (y, y), weight * (lengths - 1))
        slope = np.concatenate([np.tensordot(x, (truth - one) * weight[:, None, None], ((0, 1), (0, 1))).ravel(),
                                (seen - np.tensordot(weight, two, 1).sum(axis=0)).ravel()]) / texts
        slope -= 1e-4 * np.concatenate([w.ravel(), pairs.ravel()])
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        step = rate * mean / (1 - 0.9**k) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
        w, pairs = w + step[:-4].reshape(w.shape), pairs + step[-4:].reshape(2, 2)
    return {"lines": w, "pairs": pairs}


def decode_lines(model: dict[str, np.ndarray], owner: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Viterbi: the likeliest labelling of each text's lines, all texts of a batch side by side."""
    row, place = _padded(owner)
    score = features @ model["lines"]
    best, came = score.copy(), np.zeros((len(score), 2), np.int64)
    by_place = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[by_place], prepend=-1))[1:]
    steps = np.split(by_place, cuts)
    for here in steps[1:]:
        ways = best[here - 1][:, :, None] + model["pairs"]
        came[here] = ways.argmax(axis=1)
        best[here] += ways.max(axis=1)
    label = best.argmax(axis=1)
    for here in reversed(steps[1:]):
        label[here - 1] = came[here, label[here]]
    return label


def fit_line_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray] | None:
    """Train on at most ``texts`` labelled texts of ``docs``, drawn by a hash of their ids.

    None unless both good and bad texts are drawn: one kind alone does not show what tells them apart.
    """
    present = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0d]")).select("doc_id")
    drawn = labels.where("quality is not null").join(present, "doc_id", "left_semi").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(texts)
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                yield pa.record_batch({"doc_id": row["doc_id"], "quality": row["quality"], "lines": pa.array([measure(row["text"])[2].astype(np.float32).tobytes()], pa.binary())})

    # Whole texts are read where they lie; their lines' features come to the driver.
    own = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = own.where("text is not null").join(F.broadcast(drawn.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("quality").cast("double").alias("quality"))), "doc_id").select(
        "doc_id", "text", "quality").mapInArrow(describe, "doc_id string, quality double, lines binary").orderBy("doc_id", "lines").toArrow()
    samples = [s for q, lines in zip(sample["quality"].to_pylist(), sample["lines"].to_pylist(), strict=True)
               if lines for s in stretches(np.frombuffer(lines, np.float32).reshape(-1, _FEATURES).astype(np.float64), int(q > 0))]
    return train_lines(samples) if len({label for _, label, _ in samples}) == 2 else None


def judge_texts(docs: DataFrame, model: dict[str, np.ndarray] | None, text_col: str = "text", min_content: float = MIN_CONTENT) -> DataFrame:
    """``docs`` with its measures, ``content_share`` of each text's words, and ``kept``.

    Null or empty texts have no words and are not kept.  Without a model all lines
    count as content, so that the plain measures alone decide.
    """
    others = [F.col(f"`{c}`") for c in docs.columns]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t or "") for t in batch["text"].to_pylist()])
            for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // _BATCH_BYTES)) + 1):
                if not len(cut):
                    continue
                rows = batch.slice(cut[0], len(cut))
                out, owner, features = measure(rows["text"])
                line_words = out.pop("_line_words")
                label = decode_lines(model, owner, features) if model and len(owner) else 1
                content = np.bincount(owner, line_words * label, len(cut))
                share = content / np.maximum(out["n_words"], 1)
                yield pa.record_batch({"row": rows["row"], **out, "content_share": share, "kept": ~out["base_failed"] & (share >= min_content)})

    schema = f"row {packed.schema['row'].dataType.simpleString()}, {MEASURES}, content_share double, kept boolean"
    return packed.mapInArrow(judge, schema)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: plain quality measures and whether its text is worth keeping."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_texts(docs, model).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
