"""Loaders for the Parquet tables the jobs read.

Every loader takes the folder holding the tables as an argument.  Zone-less
timestamps are read as Spark ``timestamp`` values in a UTC session, so that
epoch arithmetic (bucketing, microsecond differences) is plain integer math.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.session import use_utc

CHANNELS = ("acc_x", "acc_y", "acc_z", "temperature")
ACC_CHANNELS = ("acc_x", "acc_y", "acc_z")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; zone-less timestamps become UTC ``timestamp`` columns."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    casts = {
        f.name: F.col(f.name).cast(T.TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def nan_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def device_key(c: str | Column) -> Column:
    """Device ids compare without case and without edge spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with the device key normalised (case and edge spaces)."""
    return load_table(spark, root, "readings").withColumn("device_id", device_key("device_id"))


def clean_channels(df: DataFrame, channels=CHANNELS) -> DataFrame:
    """NaN is not a measurement: turn it into null before any median or max."""
    return df.withColumns({c: nan_to_null(c) for c in channels})
