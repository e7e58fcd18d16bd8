"""Readers for the raw upload files and hand-kept sheets.

Device files come in several CSV dialects: comma-separated daily folders and
source files with text times, semicolon-separated device files with epoch
milliseconds, and semicolon-separated labelled series with millisecond text
times.  The device or series key is taken from the file path
(``_metadata.file_path``), never from the file's position in a listing.
Channel headers carry units (``Acc_X (mg)``); readers map them to plain
names and read with explicit schemas, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.functions.paths import DAY_PATH, POS_PATH, RANGE_PATH

# Column headers of raw device files, in file order, with the plain names they map to.
RAW_CHANNEL_HEADERS = (
    ("Time", "ts"),
    ("Acc_X (mg)", "acc_x"),
    ("Acc_Y (mg)", "acc_y"),
    ("Acc_Z (mg)", "acc_z"),
    ("Temperature (C)", "temperature"),
)

# Plain names of the nineteen registry sheet columns, in sheet order.
REGISTRY_COLUMNS = (
    "subject_id", "device_id", "pen", "placement", "removal", "event_time_1", "event_time_2", "event_time_3",
    "event_kind", "first_event", "camera", "elapsed", "video_name", "processing", "assistance", "comments",
    "problems", "extra_1", "extra_2",
)

MILLIS_TEXT = "yyyy-MM-dd HH:mm:ss[.SSS]"


def _schema(time_type: T.DataType, extra=()) -> T.StructType:
    fields = [T.StructField(h, time_type if n == "ts" else T.DoubleType()) for h, n in RAW_CHANNEL_HEADERS]
    return T.StructType(fields + [T.StructField(h, t) for h, t in extra])


def _plain(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{h}`").alias(n) for h, n in RAW_CHANNEL_HEADERS],
                     *[c for c in df.columns if c not in dict(RAW_CHANNEL_HEADERS)])


def _path_tail(levels: int) -> Column:
    """The last ``levels`` components of the file path."""
    parts = F.split(F.col("_metadata.file_path"), "/")
    return F.array_join(F.slice(parts, -levels, levels), "/")


def read_day_folders(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """``{yyyyMMdd}/{DEVICE}/all_data.csv`` files of the listed days (all days when None).

    Missing days simply match no file.
    """
    pattern = "*" if not days else "{" + ",".join(days) + "}"
    df = (
        spark.read.option("header", True).schema(_schema(T.StringType()))
        .csv(f"{root.rstrip('/')}/{pattern}/*/all_data.csv")
        .withColumn("file_path", _path_tail(3))
    )
    out = _plain(df).withColumn("ts", F.to_timestamp("ts"))
    return out.withColumn("device_id", F.lower(F.regexp_extract("file_path", DAY_PATH, 2)))


def read_source_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Comma-separated source files named ``POS_pp_DEVICE.csv`` or ``DEVICE_from_to.csv``."""
    df = (
        spark.read.option("header", True).option("pathGlobFilter", glob).schema(_schema(T.StringType()))
        .csv(folder)
        .withColumn("file_path", _path_tail(1))
    )
    device = F.coalesce(
        F.when(F.col("file_path").rlike(POS_PATH), F.regexp_extract("file_path", POS_PATH, 2)),
        F.when(F.col("file_path").rlike(RANGE_PATH), F.regexp_extract("file_path", RANGE_PATH, 1)),
    )
    return _plain(df).withColumn("ts", F.to_timestamp("ts")).withColumn("device_id", F.lower(device))


def read_device_series(spark: SparkSession, folder: str) -> DataFrame:
    """Semicolon-separated ``{DEVICE}.csv`` files whose time is epoch milliseconds."""
    df = (
        spark.read.option("header", True).option("sep", ";").schema(_schema(T.LongType()))
        .csv(folder)
        .withColumn("device_id", F.lower(F.regexp_extract(_path_tail(1), r"^([0-9A-Fa-f]{12})\.csv$", 1)))
    )
    return _plain(df).withColumn("ts", F.timestamp_millis("ts"))


def read_labelled_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Semicolon-separated labelled files, one per series; the series key is the file stem."""
    df = (
        spark.read.option("header", True).option("sep", ";")
        .schema(_schema(T.StringType(), extra=(("Class", T.IntegerType()),)))
        .csv(folder)
        .withColumn("series_id", F.regexp_extract(_path_tail(1), r"^(.*)\.csv$", 1))
    )
    out = _plain(df).withColumn("ts", F.to_timestamp("ts", MILLIS_TEXT))
    return out.withColumnRenamed("Class", "label")


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry sheets as all-text rows numbered from 2 in file order.

    Quoted fields may hold commas, doubled quotes and line breaks, so each
    sheet is read whole (one partition per file), which also keeps the file
    order that decides which of a subject's rows is the latest.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("inferSchema", False).csv(path)
    )
    named = raw.toDF(*[REGISTRY_COLUMNS[i] if i < len(REGISTRY_COLUMNS) else f"extra_{i}" for i in range(len(raw.columns))])
    with_file = named.withColumn("sheet", _path_tail(1)).withColumn("_pos", F.monotonically_increasing_id())
    numbered = with_file.withColumn(
        "row_no", (F.row_number().over(Window.partitionBy("sheet").orderBy("_pos")) + 1).cast("int"))
    return numbered.drop("_pos").select("sheet", "row_no", *REGISTRY_COLUMNS)


RESULTS_SCHEMA = T.StructType(
    [T.StructField("run_name", T.StringType()), T.StructField("scope", T.StringType()), T.StructField("cohort", T.IntegerType()),
     T.StructField("sample_rate", T.StringType()), T.StructField("window_minutes", T.IntegerType()),
     T.StructField("binary_model", T.StringType())]
    + [T.StructField(f"binary_{m}", T.DoubleType()) for m in ("accuracy", "precision", "recall", "f1", "mcc",
                                                               "threshold", "size_kb")]
    + [T.StructField("multiclass_model", T.StringType())]
    + [T.StructField(f"{s}_{m}", T.DoubleType()) for s in ("multiclass", "combined")
       for m in ("accuracy", "precision", "recall", "f1", "mcc")]
)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """A results table from CSV, its columns found by the header's names.

    Empty fields are null in number columns and empty text in others; columns that the
    file lacks are null, and columns that the results table does not have are left out.
    """
    text = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path)

    def column(f: T.StructField) -> F.Column:
        if f.name not in text.columns:
            return F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            return F.coalesce(F.col(f.name), F.lit(""))
        return F.nullif(F.trim(F.col(f.name)), F.lit("")).cast(f.dataType)

    return text.select(*[column(f).alias(f.name) for f in RESULTS_SCHEMA.fields])
