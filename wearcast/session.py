"""Session helpers: UTC wall clock and a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def builder(app_name: str = "wearcast", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    and skew-join splitting protects the hot device that can hold a large
    share of all readings.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        b = b.master(master)
    return b


def use_utc(spark: SparkSession) -> None:
    """Times in the tables are zone-less wall clock; read and write them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder, not made yet, under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by all executors,
    so jobs cut lineage and keep intermediate tables there.  Only a local
    session without that setting gets a private temporary folder, which is
    then registered as its checkpoint folder.
    """
    base = shared_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="wearcast-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, or of its configuration, if any."""
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    base = shared_dir(spark)
    if base:
        return base
    work_dir(spark, "checkpoints")
    return spark.sparkContext.getCheckpointDir()
