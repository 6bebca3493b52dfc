"""Category dictionaries and coding.

A dictionary ranks a column's distinct exact values by row count, most
frequent first, ties by ascending code point; the code is the rank from 0.

``category_dictionary`` returns the dictionaries as a table.  It stacks the
columns into (column_name, value) pairs, aggregates with map-side partial
counts (so a hot value costs one row per task, whatever its share), and ranks
within each column.  The ranking window holds one column's distinct values, a
number bounded by the category domain, not by the row count.

``fit_category_indexer`` / ``apply_category_indexer`` code columns with one
multi-column MLlib ``StringIndexer`` (one counting pass for all columns, the
same ranking rule) and apply it as a map-only projection.  Codes come out as
plain floats: the cast drops the nominal metadata, so models treat codes as
ordered numbers and a value unseen in training gets the dictionary size.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) for every row and column of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows) over ``cols``."""
    return stack_columns(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``code``: rank by rows descending then value ascending, from 0."""
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def category_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code, rows) for each column of ``cols``."""
    return rank_values(value_counts(df, cols)).select("column_name", "value", "code", "rows")


def fit_category_indexer(
    train: DataFrame, cols: list[str], handle_invalid: str = "keep", suffix: str = "_index"
) -> StringIndexerModel:
    """Fit every column's dictionary in one pass."""
    indexer = StringIndexer(
        inputCols=cols,
        outputCols=[c + suffix for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    return indexer.fit(train)


def apply_category_indexer(model: StringIndexerModel, df: DataFrame, dtype: str = "float") -> DataFrame:
    """Append ``<col>_index`` codes as plain numbers (no nominal metadata)."""
    out = model.transform(df)
    return out.withColumns({c: F.col(c).cast(dtype) for c in model.getOutputCols()})
