r"""Render conversations for training so that the text can be read back exactly.

A turn becomes ``<|im_start|>role\ntext<|im_end|>\n``.  Every rendered turn is parsed
again; if that does not give back its role and text, what conflicts with the grammar is
escaped, and the turn is rendered and parsed once more.  In texts, the escape puts one
``~`` after the ``<`` of a control string, or one more where some stand there already;
in roles, it is percent-encoding.  A rendered turn so holds two control strings, its own.

Each turn is a row of its own, so a conversation may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A turn's text ends at the first control string, whichever it is.
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_(?:(end)\|>\n|(?:start|end)\|>)", re.DOTALL)
_CONTROL_STRING = re.compile(r"<\|im_(?:start|end)\|>")
_CONTROL = re.compile(r"<(~*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<~(~*)\|(im_start|im_end)\|>")


def render(role: str, text: str) -> str:
    """One turn's text, escaped only if it would not read back as it is."""
    plain = _write(role, text)
    if parse(plain) == [(role, text)]:
        return plain
    safe = _write(quote(role, safe=" "), _CONTROL.sub(r"<~\1|\2|>", text))
    if parse(safe) != [(role, text)]:
        raise ValueError(f"turn does not read back: {safe[:200]!r}")
    return safe


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The turns of rendered text, or None if it is not a sequence of turns."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found or not found[3] or _CONTROL_STRING.search(found[1]):
            return None
        turns.append((unquote(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def _write(role: str, text: str) -> str:
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row a turn: ``conv_id, position, formatted, loss_start, loss_chars``.

    A conversation's text is its rows' ``formatted`` by ``position`` (from 0, in order of
    ``turn``, then role and text; null turns first).  The loss mask covers the characters
    from ``loss_start`` of that row, ``loss_chars`` of them: the text of turns whose role
    is ``learn_from``, none in others.  Null roles and texts count as empty; repeated rows
    are turns of their own.
    """
    def rendered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch[c].to_pylist() for c in ("role", "text"))
            out = [render(r, t) for r, t in zip(roles, texts, strict=True)]
            # The text starts after the first line, which holds the role.
            start = [x.index("\n") + 1 for x in out]
            chars = [len(x) - a - len("<|im_end|>\n") if r == learn_from else 0 for x, a, r in zip(out, start, roles, strict=True)]
            yield pa.record_batch({"conv_id": batch["conv_id"], "position": batch["position"], "formatted": pa.array(out, pa.string()),
                                   "loss_start": pa.array(start, pa.int64()), "loss_chars": pa.array(chars, pa.int64())})

    own = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    return own.withColumn("position", place.cast("long")).mapInArrow(
        rendered, "conv_id long, position long, formatted string, loss_start long, loss_chars long")


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each with counts and digests of what they hold.

    Rows stream through in order, so that no conversation has to fit in memory.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        now, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now[0]:
                    if now:
                        done.append(now)
                    now = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                text, a = row["formatted"], row["loss_start"]
                for role, said in parse(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                learnt = unescape(text[a: a + row["loss_chars"]])
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += len(text)
            yield _digests(done, schema)
            done = []
        yield _digests([now] if now else [], schema)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(done: list[list], schema: pa.Schema) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
    return pa.record_batch([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)
