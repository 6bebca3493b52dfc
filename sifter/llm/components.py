"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``, in either order, repeated or not.
    ``keep`` writes a table and reads it back, which cuts its lineage.
    In turns, every node's larger neighbours and its smaller ones are linked to
    its smallest neighbour instead.  Paths shrink to stars in a number of turns
    that grows with the logarithm of their length.  No node's neighbours are
    ever gathered: each turn is a minimum per node and a join.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Now every link leads to a smaller node.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = keep(
            smaller.where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
            .distinct()
        )
