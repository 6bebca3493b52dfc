"""Mix sources to target weights by cutting a random order of each source at its budget.

Every row gets a hash-random key.  Within a source, rows are put in key order,
a running sum of their sizes is formed, and the source's budget is cut from it:
whole epochs first, then the front of the order until the budget is met.  The
order is cut into slices of the key range, so that a running sum is a small
window inside a slice plus the total of the slices before it, however large a
source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm import tables

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_SLICE = 4096


def word_count(text: str = "text"):
    """Words in a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take the weights in turn, in code-point order with null last, and
    share the sum of all sizes by weight.  A target stops at ``most_epochs``
    times its source's size and the others share the rest by weight.  So all
    targets below their limit are one common level times their weight: sources
    that reach their limit first are those with the least size per weight, and
    the level is the first one that the next source can still hold.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.get(cycle, place % len(weights)))
    totals = totals.withColumn("most", F.col("source_size") * F.lit(most_epochs))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    totals = totals.withColumns({"level": level, "turn": F.row_number().over(by_room)})
    holds = F.col("level") * F.col("weight") <= F.col("most")
    common = F.min(F.when(holds, F.struct("turn", "level"))).over(everything)["level"]
    return totals.withColumn("common", common).select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.col("common") * F.col("weight")).alias("target"),
    )


def mix_sources(
    rows: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Say how much of each row a mix of its sources takes.

    ``rows`` has ``doc_id``, ``source`` (null is a source of its own) and
    ``size``; other columns pass through.  Adds (or replaces) ``source_size``,
    ``target`` and ``taken``: the size units taken from the row, repeats counted.  The taken
    sizes of a source sum to its rounded target exactly, so the last row may be
    taken in part.  Rows of size 0 are taken 0 times; rows that agree in id and
    size are interchangeable.  An empty table gives an empty result.
    """
    # Halving the unsigned hash keeps its order and makes it a non-negative long.
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    slices = max(1, -(-rows.count() // rows_per_slice))
    part = F.shiftright(F.shiftright(key, 32) * F.lit(slices), 31)
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    kept = F.struct(*[name for name in rows.columns if name not in ("source_size", "target", "taken")])
    rows = rows.select(
        kept.alias("row"), "doc_id", "source", "size",
        name.alias("mix_source"), key.alias("mix_key"), part.alias("mix_slice"),
    )

    by_slice = rows.groupBy("mix_source", "mix_slice", "source").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most_epochs
    ).withColumn("mix_source", name).drop("source")
    earlier = Window.partitionBy("mix_source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = (
        by_slice.withColumn("slices_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .drop("source", "slice_size")
        .join(targets, "mix_source")
    )

    in_slice = (
        Window.partitionBy("mix_source", "mix_slice")
        .orderBy("mix_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    before = F.col("slices_before") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - before))
    return (
        rows.join(by_slice, ["mix_source", "mix_slice"])
        .withColumn("taken", (F.col("size") * epochs + last).cast("long"))
        .select("row.*", "source_size", "target", "taken")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 1-2-3 weighted mix of all sources takes from each document."""
    sizes = tables.read(spark, sf_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(tables.stored(sizes, "source_mixing")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    The document at a source's cut stays whole if at least half of it is taken,
    and goes otherwise.  Columns are those of ``documents``.
    """
    rows = documents.select(
        F.struct("*").alias("document"), "doc_id", "source", word_count().alias("size")
    )
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (
        mix_sources(rows)
        .select("document", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
        .select("document.*")
    )
