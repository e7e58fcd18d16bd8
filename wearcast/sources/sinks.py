"""Writers: partitioned tables, documents and text exports.

Partitioned writes use dynamic partition overwrite, so a rerun replaces the
partitions it writes (a device's series, a series' rows) and never appends
duplicates.  Rows are range-partitioned on the partition key and time before
the write: files of one key hold disjoint, sorted time ranges, and a key
holding a large share of the rows is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: str | tuple[str, ...], order: str | None = None, fmt: str = "parquet") -> None:
    keys = [by] if isinstance(by, str) else list(by)
    cols = keys + ([order] if order else [])
    (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """One CSV file with a header line; the result table is small by design
    (one row per configuration), so it is written by a single task.

    All fields are quoted and quotes doubled, so any text can be read back unchanged.
    """
    df.coalesce(1).write.mode("overwrite").options(
        header=True, sep=sep, quoteAll=True, escape='"', nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_text_documents(df: DataFrame, path: str, name_col: str, body_col: str) -> None:
    """One document per row, in folders named by ``name_col``."""
    df.select(name_col, body_col).write.mode("overwrite").partitionBy(name_col).text(path)
