"""CSV source and sink.

The reader always declares an all-string schema (or reads every column as a
string from the header) and maps empty fields to null.  Default parsing is one
record per line, as a plain ``spark.read.csv`` does; ``multiline=True`` lets a
quoted field span lines and reads doubled quotes as one quote.  A multi-line
file cannot be split between tasks, so large inputs should be many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.sources.tables import string_schema


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a headered CSV file or folder; every column is a nullable string.

    With ``columns`` the schema is declared, and a file whose header differs
    from it raises an error.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if columns is not None:
        reader = reader.schema(string_schema(columns)).option("enforceSchema", False)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def csv_scan_directory(
    spark: SparkSession, directory: str, columns: list[str] | None = None, multiline: bool = False
) -> DataFrame:
    """Read every CSV file of a folder as one table."""
    return csv_scan(spark, directory.rstrip("/") + "/", columns=columns, multiline=multiline)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder that reads back exactly, one file per partition.

    Every non-null field is double-quoted with inner quotes doubled; null is an
    empty unquoted field.  Surrounding white space is written as it is.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )
