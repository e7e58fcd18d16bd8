"""Jobs over the deployment registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import labelling, registry as reg
from wearcast.plans import common
from wearcast.sources import sinks


def clean_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean deployment record per subject from the raw sheet rows.

    With ``out``, the clean registry goes to ``out/registry`` and the
    findings of ``registry_issues`` to ``out/issues``.
    """
    df = common.clean(spark, root)
    if out:
        sinks.write_table(df, f"{out}/registry")
        sinks.write_table(registry_issues(spark, root), f"{out}/issues")
    return df


def registry_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every problem met while cleaning the sheets, for the sheet keepers."""
    return reg.registry_issues(common.registry_rows(spark, root))


def registry_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Which accepted format each registry time cell uses and the instant it means."""
    return reg.time_formats(common.registry_rows(spark, root))


def parse_registry_docs(spark: SparkSession, root: str) -> DataFrame:
    """Deployment records from the hand-edited JSON registries."""
    return common.docs(spark, root)


def resolve_deployments(spark: SparkSession, root: str) -> DataFrame:
    """The labelling table built from both registries."""
    return common.deployments(spark, root).drop("event_times")


def export_registry_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean registry as one subject-keyed JSON document per sheet."""
    df = reg.registry_documents(common.clean(spark, root))
    if out:
        sinks.write_text_documents(df, out, "sheet", "body")
    return df


def unmatched_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that cannot be labelled and devices no subject wore."""
    subjects = common.subjects(spark, root)
    return labelling.unmatched(subjects, common.readings(spark, root), reg.resolve_deployments(subjects))


def overlapping_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of subjects whose labelling windows overlap on one device."""
    return reg.overlapping_pairs(common.deployments(spark, root))


def event_kind_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Declared number of events against the event times actually listed."""
    return reg.kind_consistency(common.subjects(spark, root))


def sheet_names(rows: DataFrame) -> list[str]:
    """The distinct sheet names, in order (one small value per sheet)."""
    return [r[0] for r in rows.select("sheet").distinct().orderBy("sheet").collect()]
