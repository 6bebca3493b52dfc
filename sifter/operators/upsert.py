"""Keyed tables that grow by numbered loads.

Each load writes only its own rows, to a folder of its own.  A reader takes, for
every key, the row of the highest load.  So loads may arrive late or run again:
an old load never replaces a newer one, and a repeated load changes nothing.
``compact`` writes the current rows as a new table when old loads pile up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_folder(path: str, load: int) -> str:
    """A new folder for the files of load number ``load`` of the keyed table at ``path``."""
    return f"{path.rstrip('/')}/load={load}/attempt=a-{uuid.uuid4().hex}"


def write_load(rows: DataFrame, path: str, load: int) -> None:
    """Add ``rows``, one per key, to the keyed table at ``path`` as load number ``load``."""
    rows.write.parquet(load_folder(path, load))


def read_current(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The row of the highest load for each key; without key columns, the row of the highest load."""
    return current_rows(spark.read.parquet(path), key)


def current_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """As ``read_current``, of the rows of all loads as read from a keyed table."""
    columns = [c for c in rows.columns if c not in ("load", "attempt")]
    values = [c for c in columns if c not in key]
    latest = F.max(F.struct("load", "attempt", *values)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*[c if c in key else f"latest.{c}" for c in columns])


def compact(spark: SparkSession, path: str, target: str, key: list[str], load: int) -> None:
    """Write the current rows of ``path`` as load ``load`` of the new table ``target``."""
    write_load(read_current(spark, path, key), target, load)
