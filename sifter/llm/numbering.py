"""Numbering the rows of sorted groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.llm import tables


def numbered(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """Add ``position`` (0, 1, ... by ``order`` within each group) and ``group_rows``.

    Rows are sorted over all tasks, so one group may spread over many of them.
    Each task's run of a group starts after the group's rows of earlier tasks;
    only the lengths of these runs are gathered.  ``group`` must not be null.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = tables.stored(
        ordered.withColumns({"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), job
    )
    runs = placed.groupBy("run", group).agg(F.min("place").alias("begin"), F.count("*").alias("run_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "run", group,
        (F.coalesce(F.sum("run_rows").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
        F.sum("run_rows").over(whole).alias("group_rows"),
    )
    return placed.join(starts, ["run", group]).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("position"), "group_rows"
    )
