"""Table layouts of the raw inputs and readers that declare them.

Every raw input arrives as text: each column is a nullable string named as in
the source header.  Readers declare that schema instead of inferring one, so a
malformed value never changes a column's type and Parquet scans read only the
columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Labelled discussion comments: id, text and six 0/1 labels.
COMMENT_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
COMMENT_TRAIN_COLUMNS = ["id", "comment_text", *COMMENT_LABELS]
COMMENT_TEST_COLUMNS = ["id", "comment_text"]

# Ten-year heart-disease study, in source column order.
HEART_FEATURES = [
    "male", "age", "currentSmoker", "cigsPerDay", "BPMeds", "prevalentStroke",
    "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose",
]
HEART_COLUMNS = [
    "male", "age", "education", "currentSmoker", "cigsPerDay", "BPMeds", "prevalentStroke",
    "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose",
    "TenYearCHD",
]

# Census records of adults, in source column order.
CENSUS_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "educationnum", "maritalstatus", "occupation",
    "relationship", "race", "sex", "capitalgain", "capitalloss", "hoursperweek",
    "nativecountry", "class",
]


def string_schema(columns: list[str]) -> T.StructType:
    """All-string, all-nullable schema with the given column order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, columns: list[str], file_format: str = "parquet") -> DataFrame:
    """Read a table (file or folder) with a declared all-string schema.

    ``file_format`` is ``parquet``, ``csv``, or ``multiline_csv`` for files whose
    quoted fields hold line breaks.
    """
    if file_format == "parquet":
        return spark.read.schema(string_schema(columns)).parquet(path)
    from sifter.sources.csv import csv_scan

    return csv_scan(spark, path, columns, multiline=file_format == "multiline_csv")


def is_file(spark: SparkSession, path: str) -> bool:
    """True for a single file, in whichever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isFile()


def stream_source_pattern(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch.

    A folder is watched as it is.  A single file is watched through a glob that
    matches only that file, since a stream source needs a folder or a pattern.
    """
    if is_file(spark, path) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(
    spark: SparkSession, path: str, columns: list[str], files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared all-string schema."""
    reader = spark.readStream.schema(string_schema(columns))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_pattern(spark, path))
