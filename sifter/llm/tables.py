"""Reading the corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps read only the columns that they need.
    """
    return written(df, f"{run_folder(df.sparkSession, job)}/table")


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as read back from the new folder ``path``."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` whose tables are removed at the end of the ``with`` block.

    What the block returns must not read them any more.
    """
    folder, numbers = run_folder(spark, job), count()
    try:
        yield lambda df: written(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def whole_text(text: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
