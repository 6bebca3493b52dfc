"""Readers and writers: Parquet tables and CSV files with declared all-string schemas."""

from sifter.sources.tables import (
    CENSUS_COLUMNS,
    COMMENT_TEST_COLUMNS,
    COMMENT_TRAIN_COLUMNS,
    HEART_COLUMNS,
    read_table,
    stream_table,
    string_schema,
    table_path,
)
from sifter.sources.csv import csv_scan, csv_scan_directory, write_csv

__all__ = [
    "CENSUS_COLUMNS",
    "COMMENT_TEST_COLUMNS",
    "COMMENT_TRAIN_COLUMNS",
    "HEART_COLUMNS",
    "csv_scan",
    "csv_scan_directory",
    "read_table",
    "stream_table",
    "string_schema",
    "table_path",
    "write_csv",
]
