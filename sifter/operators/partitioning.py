"""Partitioning and caching of tables that iterative fits read many times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def fit_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """Partitions of a training table: those asked for, or as many as the session's shuffles have.

    Two or three times the cluster's cores keep them all busy in every pass of a
    solver; a partition's rows should fit in an executor's memory.
    """
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows to ``partitions`` (see ``fit_partitions``) by their content, in a fixed order within each.

    Estimators that draw random numbers per partition, such as forests, then
    give the same model however many cores read the input, and after a retry.
    """
    return df.repartition(fit_partitions(df, partitions), *df.columns).sortWithinPartitions(*df.columns)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory, spilling to disk, for the duration of a ``with`` block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def as_report(df: DataFrame) -> DataFrame:
    """Compute a report of a few rows now, so that what it was made from can be released."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
