"""Shared inputs of the jobs, built from the tables in a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import labelling, readings as rops, registry
from wearcast.sources import tables


def readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.readings(spark, root)


def merged(spark: SparkSession, root: str) -> DataFrame:
    return rops.merge_sources(readings(spark, root))


def registry_rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_table(spark, root, "registry_rows")


def clean(spark: SparkSession, root: str) -> DataFrame:
    return registry.clean_registry(registry_rows(spark, root))


def docs(spark: SparkSession, root: str) -> DataFrame:
    return registry.parse_registry_docs(tables.load_table(spark, root, "registry_docs"))


def subjects(spark: SparkSession, root: str) -> DataFrame:
    return registry.all_subjects(clean(spark, root), docs(spark, root))


def deployments(spark: SparkSession, root: str) -> DataFrame:
    return registry.resolve_deployments(subjects(spark, root))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return labelling.label_readings(merged(spark, root), deployments(spark, root))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_table(spark, root, "model_scores")


def experiment_log(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_table(spark, root, "experiment_log")
