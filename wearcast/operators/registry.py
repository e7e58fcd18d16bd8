"""Cleaning and resolving the deployment registry.

Two registries describe who wore which device and when events happened:
raw sheet rows typed by hand (all text, several time formats, junk cells)
and cleaned JSON documents kept by other groups.  These operators turn both
into one deployment record per subject, report what could not be used, and
write the clean registry back as documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.config import DEFAULT_TRIM, Trim
from wearcast.functions.labels import last_event
from wearcast.functions.timeparse import (
    format_iso_time,
    parse_iso_time,
    parse_registry_time,
    registry_time_format,
)

EVENT_CELLS = ("event_time_1", "event_time_2", "event_time_3")
TIME_CELLS = ("placement", "removal") + EVENT_CELLS
TEXT_FIELDS = ("event_kind", "assistance", "comments", "problems")

CLEAN_COLUMNS = (
    "subject_id", "device_id", "start_ts", "end_ts", "event_times",
    "event_kind", "assistance", "comments", "problems",
)


def _text(c: str) -> Column:
    """Trimmed text; a missing cell counts as blank."""
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def unique_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in (sheet, row_no) are copies of one sheet row."""
    return rows.dropDuplicates(["sheet", "row_no"])


def parsed_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows with every time cell parsed and text fields trimmed."""
    ev = F.filter(F.array(*[parse_registry_time(c) for c in EVENT_CELLS]), lambda x: x.isNotNull())
    return unique_rows(rows).select(
        "sheet",
        "row_no",
        _text("subject_id").alias("subject_id"),
        F.lower(_text("device_id")).alias("device_id"),
        F.coalesce(F.col("device_id"), F.lit("")).alias("raw_device_id"),
        parse_registry_time("placement").alias("placement_ts"),
        parse_registry_time("removal").alias("removal_ts"),
        ev.alias("event_times"),
        *[_text(c).alias(c) for c in TEXT_FIELDS],
        *[F.col(c).alias(f"raw_{c}") for c in TIME_CELLS],
    )


def clean_registry(rows: DataFrame, trim: Trim = DEFAULT_TRIM) -> DataFrame:
    """One deployment record per subject from raw sheet rows.

    Rows whose placement or removal cannot be read are dropped; of the rest
    the last by (sheet, row_no) wins.  The winner is taken with ``max_by``
    in an aggregate, which reduces map-side.  The wear interval is trimmed
    by the registry margins.
    """
    valid = parsed_rows(rows).filter(F.col("placement_ts").isNotNull() & F.col("removal_ts").isNotNull())
    rec = F.struct(
        "device_id", "placement_ts", "removal_ts", "event_times", *TEXT_FIELDS, "sheet", "row_no"
    )
    winners = valid.groupBy("subject_id").agg(F.max_by(rec, F.struct("sheet", "row_no")).alias("w"))
    return winners.select(
        "subject_id",
        F.col("w.device_id").alias("device_id"),
        (F.col("w.placement_ts") + F.make_interval(secs=F.lit(trim.registry_head_s))).alias("start_ts"),
        (F.col("w.removal_ts") - F.make_interval(secs=F.lit(trim.registry_tail_s))).alias("end_ts"),
        F.col("w.event_times").alias("event_times"),
        *[F.col(f"w.{c}").alias(c) for c in TEXT_FIELDS],
        F.col("w.sheet").alias("sheet"),
        F.col("w.row_no").alias("row_no"),
    )


def registry_issues(rows: DataFrame) -> DataFrame:
    """Every problem found while cleaning, one row per finding."""
    p = parsed_rows(rows)
    finding = F.struct
    checks = [
        F.when(_blank("raw_placement") | F.col("placement_ts").isNull(),
               finding(F.lit("placement").alias("field"), F.lit("bad_placement").alias("reason"),
                       F.coalesce(F.col("raw_placement"), F.lit("")).alias("value"))),
        F.when(_blank("raw_removal") | F.col("removal_ts").isNull(),
               finding(F.lit("removal").alias("field"), F.lit("bad_removal").alias("reason"),
                       F.coalesce(F.col("raw_removal"), F.lit("")).alias("value"))),
    ]
    for c in EVENT_CELLS:
        checks.append(
            F.when(~_blank(f"raw_{c}") & parse_registry_time(f"raw_{c}").isNull(),
                   finding(F.lit(c).alias("field"), F.lit("bad_event").alias("reason"), F.col(f"raw_{c}").alias("value")))
        )
    kept = F.col("placement_ts").isNotNull() & F.col("removal_ts").isNotNull()
    checks.append(
        F.when(kept & (F.col("device_id") == ""),
               finding(F.lit("device_id").alias("field"), F.lit("blank_device").alias("reason"), F.col("raw_device_id").alias("value")))
    )
    row_findings = p.select(
        "sheet", "row_no", "subject_id",
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"),
    )
    valid = p.filter(kept)
    last = valid.groupBy("subject_id").agg(F.max(F.struct("sheet", "row_no")).alias("last"))
    replaced = (
        valid.join(last, "subject_id")
        .filter(F.struct("sheet", "row_no") < F.col("last"))
        .select("sheet", "row_no", "subject_id",
                F.struct(F.lit("").alias("field"), F.lit("replaced").alias("reason"), F.lit("").alias("value")).alias("f"))
    )
    return row_findings.unionByName(replaced).select(
        "sheet", "row_no", F.col("f.field").alias("field"), "subject_id",
        F.col("f.reason").alias("reason"), F.col("f.value").alias("value"),
    )


def time_formats(rows: DataFrame) -> DataFrame:
    """Which accepted format each non-blank time cell uses, and its instant."""
    cells = unique_rows(rows).select(
        "sheet", "row_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in TIME_CELLS])).alias("cell"),
    ).select("sheet", "row_no", "cell.field", "cell.raw")
    return cells.filter(F.col("raw").isNotNull() & (F.trim("raw") != "")).select(
        "sheet", "row_no", "field", "raw",
        registry_time_format("raw").alias("format_no"),
        parse_registry_time("raw").alias("parsed_ts"),
    )


DOC_RECORD = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("removal", T.StringType()),
    T.StructField("event_times", T.ArrayType(T.StringType())),
    T.StructField("event_kind", T.StringType()),
    T.StructField("assistance", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("problems", T.StringType()),
])

SUBJECT_PREFIX = "Subject_"


def parse_registry_docs(docs: DataFrame) -> DataFrame:
    """One deployment record per subject from subject-keyed JSON documents.

    Absent events mean none, an absent kind means 'Single', other absent
    fields are blank.  A subject in several documents takes the latest
    edited one (ties to the greatest document name).
    """
    parsed = docs.select(
        "doc_name", "edited_at",
        F.explode(F.from_json("body", T.MapType(T.StringType(), DOC_RECORD))).alias("key", "r"),
    )
    rec = parsed.select(
        F.regexp_replace("key", "^" + SUBJECT_PREFIX, "").alias("subject_id"),
        F.lower(F.trim(F.coalesce(F.col("r.device"), F.lit("")))).alias("device_id"),
        parse_iso_time("r.placement").alias("start_ts"),
        parse_iso_time("r.removal").alias("end_ts"),
        F.coalesce(F.transform("r.event_times", parse_iso_time), F.array().cast("array<timestamp>")).alias("event_times"),
        F.coalesce(F.col("r.event_kind"), F.lit("Single")).alias("event_kind"),
        *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in ("assistance", "comments", "problems")],
        "doc_name", "edited_at",
    )
    body = F.struct(*[c for c in CLEAN_COLUMNS if c != "subject_id"], "doc_name")
    win = rec.groupBy("subject_id").agg(F.max_by(body, F.struct("edited_at", "doc_name")).alias("w"))
    return win.select("subject_id", *[F.col(f"w.{c}").alias(c) for c in CLEAN_COLUMNS if c != "subject_id"],
                      F.col("w.doc_name").alias("doc_name"))


def all_subjects(clean: DataFrame, from_docs: DataFrame) -> DataFrame:
    """Both registries together; a subject in the sheets keeps its sheet record."""
    sheets = clean.select(*CLEAN_COLUMNS)
    docs = from_docs.select(*CLEAN_COLUMNS).join(sheets.select("subject_id"), "subject_id", "left_anti")
    return sheets.unionByName(docs)


def series_key() -> Column:
    """A series is named by its subject and device."""
    return F.concat_ws("_", "subject_id", F.upper("device_id")).alias("series_id")


def series_flags(subjects: DataFrame) -> DataFrame:
    """What the registry notes about the animal of each series."""
    return subjects.filter(F.col("device_id") != "").select(series_key(), "event_kind", "assistance", "problems")


def resolve_deployments(subjects: DataFrame, trim: Trim = DEFAULT_TRIM) -> DataFrame:
    """The labelling table: window, first and last event, series key."""
    return subjects.filter(F.col("device_id") != "").select(
        series_key(),
        "subject_id",
        "device_id",
        (F.col("start_ts") + F.make_interval(secs=F.lit(trim.label_head_s))).alias("window_start"),
        (F.col("end_ts") - F.make_interval(secs=F.lit(trim.label_tail_s))).alias("window_end"),
        F.get("event_times", 0).alias("first_event"),
        last_event("event_times", "event_kind").alias("last_event"),
        F.size("event_times").cast("int").alias("n_events"),
        "event_kind",
        "event_times",
    )


def kind_consistency(subjects: DataFrame) -> DataFrame:
    declared = (F.when(F.col("event_kind") == "Single", 1).when(F.col("event_kind") == "Double", 2)
                .when(F.col("event_kind") == "Triple", 3).cast("int"))
    n_listed = F.size("event_times").cast("int")
    n_distinct = F.size(F.array_distinct("event_times")).cast("int")
    return subjects.select(
        "subject_id", "event_kind", declared.alias("declared"),
        n_listed.alias("n_listed"), n_distinct.alias("n_distinct"),
    ).withColumn(
        "finding",
        F.when(F.col("declared").isNull(), "unknown_kind")
        .when(F.col("n_listed") < F.col("declared"), "too_few")
        .when(F.col("n_listed") > F.col("declared"), "too_many")
        .when(F.col("n_distinct") < F.col("n_listed"), "repeated_time")
        .otherwise("ok"),
    )


def registry_documents(clean: DataFrame) -> DataFrame:
    """One subject-keyed JSON document per sheet that holds a winning row.

    A document gathers one sheet's subjects, so its size is bounded by the
    sheet it came from.
    """
    member = F.struct(
        F.concat(F.lit(SUBJECT_PREFIX), "subject_id").alias("key"),
        F.struct(
            F.upper("device_id").alias("device"),
            format_iso_time("start_ts").alias("placement"),
            format_iso_time("end_ts").alias("removal"),
            F.transform("event_times", format_iso_time).alias("event_times"),
            *[F.col(c) for c in TEXT_FIELDS],
        ).alias("value"),
    )
    return clean.groupBy("sheet").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(member)))).alias("body"),
        F.count(F.lit(1)).cast("int").alias("n_subjects"),
    )


def bucket_explode(df: DataFrame, start: str, end: str, bucket_us: int, name: str = "_bucket") -> DataFrame:
    """One row per epoch-aligned bucket an interval touches."""
    b0 = F.floor(F.unix_micros(start) / F.lit(bucket_us)).cast("long")
    b1 = F.floor(F.unix_micros(end) / F.lit(bucket_us)).cast("long")
    return df.filter(F.col(start) <= F.col(end)).withColumn(name, F.explode(F.sequence(b0, b1)))


def overlapping_pairs(deployments: DataFrame, bucket_us: int = 86_400_000_000) -> DataFrame:
    """Pairs of subjects whose windows overlap on one device.

    Windows are expanded to the days they touch and joined on (device, day),
    so only subjects active on the same device-day are paired, never every
    pair of a device's subjects.
    """
    d = bucket_explode(
        deployments.select("device_id", "subject_id", "window_start", "window_end"),
        "window_start", "window_end", bucket_us,
    )
    a = d.select("device_id", "_bucket", F.col("subject_id").alias("subject_a"),
                 F.col("window_start").alias("a_start"), F.col("window_end").alias("a_end"))
    b = d.select("device_id", "_bucket", F.col("subject_id").alias("subject_b"),
                 F.col("window_start").alias("b_start"), F.col("window_end").alias("b_end"))
    pairs = (
        a.join(b, ["device_id", "_bucket"])
        .filter(F.col("subject_a") < F.col("subject_b"))
        .select("device_id", "subject_a", "subject_b",
                F.greatest("a_start", "b_start").alias("overlap_start"),
                F.least("a_end", "b_end").alias("overlap_end"))
        .filter(F.col("overlap_start") <= F.col("overlap_end"))
    )
    return pairs.dropDuplicates(["device_id", "subject_a", "subject_b"])
