"""Exact top-k search by inner product: postings of each vector component, added term by term.

Vectors become sparse rows of whole numbers.  Candidates are split into blocks,
and so are queries; every pair of blocks is scored on its own in bounded
memory.  In a block, each component has postings: the candidates where it is
not zero, and their weights.  The queries' components are taken one after the
other and their weighted postings are added to dense score arrays.  Partition
selection keeps each query's best of the block, and the blocks' best are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm import tables

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
#: Queries whose dense score arrays are held at once.
QUERIES_AT_ONCE = 64
#: Components up to this size are whole 64-bit numbers.
LARGEST = 2**62

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component, or null if one is null or not finite.

    A component that doesn't fit in 64 bits raises an error.
    """
    doubles = vector.cast("array<double>")
    # A comparison with null is null, and NaN is larger than any number.
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a scaled vector component exceeds {LARGEST}")).cast("long")
    return F.when(
        finite, F.transform(doubles, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(too_large))
    )


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components are zero."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()) if width else np.zeros((len(vectors), 0), np.int32)
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def longest(vectors: np.ndarray) -> float:
    """The greatest Euclidean length of any row."""
    return float(np.sqrt(np.square(vectors, dtype=float).sum(axis=1).max(initial=0)))


def in_64_bits(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit numbers; an error if one doesn't fit."""
    if scores.dtype == object and any(abs(score) >= 2**63 for score in scores):
        raise OverflowError("a score does not fit in 64 bits")
    return scores.astype(np.int64)


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best candidates of one block; ties go to the smaller id."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    candidates = candidates.sort_values("vec_id", ignore_index=True)
    ids = candidates["vec_id"].to_numpy()
    width = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
    weights, asked = as_matrix(candidates["vector"], width), as_matrix(queries["vector"], width)
    # No sum of products exceeds the product of the lengths, so short numbers do for short vectors.
    largest = longest(weights) * longest(asked)
    kind = next((kind for kind in (np.int16, np.int32, np.int64) if largest < 0.999 * np.iinfo(kind).max), object)
    postings = [np.flatnonzero(weights[:, term]) for term in range(width)]
    weights, asked = np.asfortranarray(weights, kind), asked.astype(kind)
    query_ids, found = queries["query_id"].to_numpy(), []
    for start in range(0, len(asked), QUERIES_AT_ONCE):
        rows, own = asked[start : start + QUERIES_AT_ONCE], query_ids[start : start + QUERIES_AT_ONCE]
        scores = np.zeros((len(ids), len(rows)), kind)
        for term, held in enumerate(postings):
            using = np.flatnonzero(rows[:, term])
            if held.size == 0 or using.size == 0:
                continue
            if 2 * held.size * using.size > scores.size:
                # So many postings that adding the zeros between them is cheaper than skipping them.
                scores += weights[:, term, None] * rows[:, term]
            else:
                scores[np.ix_(held, using)] += weights[held, term][:, None] * rows[using, term]
        for query, column in zip(own, np.ascontiguousarray(scores.T), strict=True):
            open_to = np.flatnonzero(ids != query)
            column = column[open_to]
            if len(column) > k:
                least = np.partition(column, len(column) - k)[len(column) - k]
                better, tied = np.flatnonzero(column > least), np.flatnonzero(column == least)
                chosen = np.concatenate([better, tied[: k - len(better)]])
            else:
                chosen = np.arange(len(column))
            found.append((np.full(len(chosen), query), ids[open_to[chosen]], in_64_bits(column[chosen])))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Each query's k highest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); rows with a null in
    either take no part.  Missing components of shorter vectors count as zero.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id
    and queries with fewer than k candidates return them all.  Scores are exact;
    one among a query's best that doesn't fit in 64 bits raises an error.
    """
    rows = tables.stored(
        vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
            "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")
        ),
        "vector_search",
    )
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    c_blocks = max(1, -(-sizes["all"] // candidates_per_block))
    q_blocks = max(1, -(-sizes["asking"] // queries_per_block))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", block(q_blocks).alias("q"), every(c_blocks).alias("c")
    )
    held = rows.select("vec_id", "vector", block(c_blocks).alias("c"), every(q_blocks).alias("q"))

    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(queries, candidates, k)

    found = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInPandas(score, FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, components in 64ths."""
    vectors = tables.read(spark, sf_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, F.col("vec_id") % 20 == 0)
