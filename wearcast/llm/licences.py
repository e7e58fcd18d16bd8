"""Recognise licences by the digest of their normalised text.

Texts that differ only in case, punctuation, spacing, copyright lines or equivalent
spellings have the same digest.  Whole documents and their single lines are compared
with the digests of licence texts and of one-line notices; a licence that fills only
some lines of a document is found by its notice, not by its text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDER = Path(__file__).parent / "licences"
# Words that follow "copyright" and "(c)" in the sentences of licences, where a wrapped line may start with them.
_PROSE = (r"and|or|on|in|of|to|for|if|is|are|as|that|those|more|also|then|like|including|resulting|notices?|holders?|owners?|ownership|"
          r"laws?|treaty|permission|licen[sc]es?|disclaimers?|lines?|patents?|statements?|interests?|doctrines|the *(?:software|library|program|$)")
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]+(?!(?:" + _PROSE + r")(?![\p{L}\p{N}]))[\p{L}\p{N}]|"
                   r"(?:\(c\)|©)[^\p{L}\p{N}\n]*(?!(?:you|under)\b)[\p{L}\p{N}]|all rights reserved)[^\n]*")
_SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "noncommercial": "non commercial",
              "merchantibility": "merchantability", "acknowledgement": "acknowledgment", "favour": "favor", "per cent": "percent",
              "copyright owner": "copyright holder", "free of charge and without royalty": "free of charge", "https": "http"}
_END = "END OF TERMS AND CONDITIONS"
_PHRASES = ["licensed under", "released under", "distributed under", "available under", "this work is licensed under",
            "this project is licensed under", "this software is licensed under", "this file is licensed under",
            "SPDX-License-Identifier:"]


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces; line ends stay, lines that state a copyright are empty."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return _usual(plain, _SPELLINGS)


def _usual(plain: Column, spellings: dict[str, str]) -> Column:
    for spelling, usual in spellings.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def _joined(plain: Column) -> Column:
    """All lines as one, with the spellings that a line end had parted."""
    return _usual(F.regexp_replace(plain, r"\s+", " "), {k: v for k, v in _SPELLINGS.items() if " " in k})


def _digest(plain: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(plain, r"\s+", " ")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` (SPDX id) and ``digest`` of every licence text and notice shipped with the library."""
    texts = [(p.stem, p.read_text()) for p in sorted(_FOLDER.glob("*.txt"))]
    texts += [(name, body[: body.index(_END) + len(_END)]) for name, body in texts if _END in body]  # advice on use after the terms is often left out
    texts += [(name, body.split("\n", 1)[1]) for name, body in texts]  # and so is the title line
    for line in (_FOLDER / "notices.tsv").read_text().splitlines():
        name, spelled = line.split("\t")
        texts += [(name, f"{phrase} {spelled}") for phrase in _PHRASES]
    pairs = F.inline(F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("known")) for name, text in texts)))
    return spark.range(1).select(pairs).select("licence", _digest(_joined(normalised(F.col("known")))).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, licences, text_licence``.

    ``licences`` lists, in order, the licences of all lines or of the whole text; it is
    empty where none is found.  ``text_licence`` is the licence that the text as a whole
    is, or null.  Null and empty texts have none.  Rows with the same id are one document.
    ``known`` is a small table of ``licence`` and ``digest``.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("plain"))
    lines = F.filter(F.array_distinct(F.split("plain", "\n")), lambda line: F.length(line) > 1)
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), _digest(_joined(F.col("plain"))).alias("digest"))),
                     F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest"))))
    found = plain.where("plain is not null").select("doc_id", F.inline(units)).join(F.broadcast(known), "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"))
    return docs.select(F.col(id_col).alias("doc_id")).distinct().join(found.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "text_licence")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states or consists of."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licences(spark))
