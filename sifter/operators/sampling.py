"""Splits, ordered limits and previews.

Splits draw from a hash of a key column (see ``sifter.functions.draws``), so a
row's side never depends on partitioning or on a random seed, and exact
repeats stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.draws import uniform_draw, whole_draw


def in_training(key: Column, train_fraction: float = 0.8) -> Column:
    """True for rows of the training side: those whose draw is below ``train_fraction``."""
    return uniform_draw("split", key) < F.lit(train_fraction)


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row, from 1 to ``folds``."""
    return (whole_draw("fold", key) % folds + 1).cast("int")


def train_test_split(df: DataFrame, is_train: str) -> tuple[DataFrame, DataFrame]:
    """The two sides of a table that a boolean column tells apart, without that column."""
    return df.where(is_train).drop(is_train), df.where(~F.col(is_train)).drop(is_train)


def limit_rows(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order (Spark plans it as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
