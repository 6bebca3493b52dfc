"""Joins that assemble score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_scores(base: DataFrame, scores: DataFrame, on: str | list[str] = "id") -> DataFrame:
    """Inner equi-join of ``base`` with a score table; null keys drop out, repeats multiply."""
    return base.join(scores, on, "inner")
