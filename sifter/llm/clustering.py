"""Exact k-means of whole-number vectors, with bounds that rule most distances out.

Every vector remembers its nearest centroid, its second nearest one, a distance
that the nearest is surely within, and one that all others are surely beyond.
After the centroids moved, the bounds are widened by how far they moved.  Where
they still settle the matter, nothing is computed.  Elsewhere the search starts
from the closer of the two remembered centroids and walks through that one's
neighbours, nearest first.  A centroid can only matter if it lies in a ball
around the start, and the ball shrinks with every better one found.

Bounds are floating-point numbers with a margin.  What they leave open is
compared in whole numbers, so the result is that of comparing all distances.

The vectors stay where they are: a round is a pass over each partition, and only
sums by cluster and component are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables

#: Components up to this size have squared distances that fit in 64 bits, for up to 64 of them.
LARGEST = 2**27
#: What bounds have to differ by, beyond rounding: a part of the distance and a fixed amount.
MARGIN, LEAST_MARGIN = 1e-9, 1e-3

POINT = np.dtype("<i4")
STATE_SCHEMA = "vec_id long, point binary, nearest int, second int, upper double, lower double"


def whole_numbers(vector: Column, scale: int, width: int) -> Column:
    """floor(scale * x) of each component; null unless there are ``width`` of them, all finite.

    A component that is too large for exact distances raises an error.
    """
    doubles = vector.cast("array<double>")
    # A comparison with null is null, and NaN is larger than any number.
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a scaled vector component exceeds {LARGEST}")).cast("int")
    scaled = F.transform(
        doubles, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large)
    )
    return F.when((F.size(doubles) == width) & finite, scaled)


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance between the rows of two tables of whole numbers."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def surely_below(distance: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """True where a distance is smaller than a bound, whatever was rounded."""
    return distance * (1 + MARGIN) + LEAST_MARGIN < bound


def neighbours(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By centroid, all others from near to far, and how far they are."""
    k = len(centroids)
    apart = np.sqrt([squared(centroids, own) for own in centroids]).reshape(k, k)
    np.fill_diagonal(apart, -1.0)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def search(
    points: np.ndarray, first: np.ndarray, other: np.ndarray, centroids: np.ndarray,
    order: np.ndarray, gaps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second nearest centroid of each point, and their squared distances.

    ``first`` and ``other`` are the two centroids to begin with.  Of equally near
    centroids the one with the smaller number is the nearest.
    """
    best, best_d = first.copy(), squared(points, centroids[first])
    after, after_d = other.copy(), squared(points, centroids[other])
    swap = (after_d < best_d) | ((after_d == best_d) & (after < best))
    best[swap], after[swap] = after[swap], best[swap]
    best_d[swap], after_d[swap] = after_d[swap], best_d[swap]
    start, radius, seen = best.copy(), np.sqrt(best_d), after.copy()
    left = np.arange(len(points))
    for step in range(gaps.shape[1]):
        # Beyond this gap, every centroid is farther from the point than the second nearest so far.
        within = ~surely_below(radius[left] + np.sqrt(after_d[left]), gaps[start[left], step])
        left = left[within]
        who = left[order[start[left], step] != seen[left]]
        if not left.size:
            break
        new = order[start[who], step]
        new_d = squared(points[who], centroids[new])
        nearer = (new_d < best_d[who]) | ((new_d == best_d[who]) & (new < best[who]))
        into = who[nearer]
        after[into], after_d[into] = best[into], best_d[into]
        best[into], best_d[into] = new[nearer], new_d[nearer]
        second = ~nearer & (new_d < after_d[who])
        after[who[second]], after_d[who[second]] = new[second], new_d[second]
    return best, after, best_d, after_d


def reassign(
    points: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray,
    centroids: np.ndarray, moved: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The new nearest, second, upper and lower of each point after each centroid has ``moved`` so far."""
    order, gaps = neighbours(centroids)
    half_gap = gaps[:, 0] / 2 if gaps.shape[1] else np.full(1, np.inf)
    farthest = int(np.argmax(moved))
    runner_up = np.delete(moved, farthest).max(initial=0.0)
    upper = upper + moved[nearest]
    lower = lower - np.where(nearest == farthest, runner_up, moved[farthest])
    unsure = np.flatnonzero(~surely_below(upper, np.maximum(lower, half_gap[nearest])))
    # The exact distance often settles it where its bound did not.
    upper[unsure] = np.sqrt(squared(points[unsure], centroids[nearest[unsure]]))
    unsure = unsure[~surely_below(upper[unsure], np.maximum(lower[unsure], half_gap[nearest[unsure]]))]
    found = search(points[unsure], nearest[unsure], second[unsure], centroids, order, gaps)
    nearest, second = nearest.copy(), second.copy()
    nearest[unsure], second[unsure] = found[0], found[1]
    upper[unsure], lower[unsure] = np.sqrt(found[2]), np.sqrt(found[3])
    return nearest, second, upper, lower


def points_of(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The points of a batch as rows of 64-bit numbers."""
    return np.frombuffer(b"".join(batch["point"].to_pylist()), POINT).reshape(-1, width).astype(np.int64)


def assignment(centroids: np.ndarray, moved: np.ndarray) -> Callable:
    """A pass that brings the state of all vectors up to date."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["nearest", "second", "upper", "lower"]
        for batch in batches:
            state = [batch[name].to_numpy() for name in names]
            new = reassign(points_of(batch, centroids.shape[1]), *state, centroids, moved)
            columns = [batch["vec_id"], batch["point"], *(pa.array(n, batch[name].type) for name, n in zip(names, new, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "point", *names])

    return assign


def cluster_sums(state: DataFrame, k: int, width: int) -> np.ndarray:
    """By cluster, the sum of each component and, last, the number of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            points, nearest = points_of(batch, width), batch["nearest"].to_numpy()
            for own in np.unique(nearest):
                sums[own, :width] += points[nearest == own].sum(axis=0)
                sums[own, width] += np.count_nonzero(nearest == own)
        place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place[0], pa.int32()), pa.array(place[1], pa.int32()), pa.array(sums.reshape(-1))],
            ["cluster", "component", "total"],
        )

    totals = np.zeros((k, width + 1), np.int64)
    parts = state.mapInArrow(add, "cluster int, component int, total long")
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # k * (width + 1) rows
        totals[row["cluster"], row["component"]] = row["total"]
    return totals


def moved_to_means(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def first_centroids(points: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose salted ids have the smallest SHA-256; fewer if there are fewer."""
    draw = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(draw.asc_nulls_last(), "point").limit(k).collect()
    return np.array([np.frombuffer(row["point"], POINT) for row in rows], np.int64)


def k_means(vectors: DataFrame, k: int, rounds: int, salt: str) -> DataFrame:
    """Cluster ``vectors`` (vec_id, vector: array<int> of one length up to 64; null vectors take no part).

    Every round assigns each vector to its nearest centroid, ties to the smaller
    number, and moves the centroids to the means of their vectors, rounded down.
    After the last round vectors are assigned once more.

    Returns one row per vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (sums of distances in its cluster and in all),
    and centroid (the components).  Repeated vectors count each time, those with
    a null id become first centroids only if there are no others, and an empty
    table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            flat, ends = lists.flatten().to_numpy().astype(POINT), np.diff(lists.offsets.to_numpy())
            ends = np.cumsum(ends) * POINT.itemsize
            data = flat.tobytes()
            points = [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) else []
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(points, pa.binary())], ["vec_id", "point"])

    kept = vectors.where("vector IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    points = tables.stored(kept.mapInArrow(pack, "vec_id long, point binary"), "clustering")
    centroids = first_centroids(points, k, salt)
    if not len(centroids):
        return points.select(
            "vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(n) for n in ("distance", "cluster_inertia", "inertia")),
            F.array().cast("array<long>").alias("centroid"),
        )
    k, width = centroids.shape
    state = points.select(
        "*", F.lit(0).alias("nearest"), F.lit(min(1, k - 1)).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    moved, before = np.zeros(k), None
    for _ in range(rounds):
        # Rounds follow each other without a shuffle: a lost partition is recomputed from its own vectors.
        state = state.mapInArrow(assignment(centroids, moved), STATE_SCHEMA).persist()
        means = moved_to_means(centroids, cluster_sums(state, k, width))
        moved, centroids = np.sqrt(squared(means, centroids)), means
        if before is not None:
            before.unpersist()
        before = state
    state = state.mapInArrow(assignment(centroids, moved), STATE_SCHEMA)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = squared(points_of(batch, width), centroids[batch["nearest"].to_numpy()])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["nearest"], pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = tables.stored(state.mapInArrow(measure, "vec_id long, cluster int, distance long"), "clustering")
    if before is not None:
        before.unpersist()
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = assigned.sparkSession.createDataFrame(
        [(own, total, sum(inertia.values()), centroids[own].tolist()) for own, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, in 1024ths, among 8, with a digest of its centroid."""
    vectors = tables.read(spark, sf_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 1024, 64).alias("vector")
    )
    found = k_means(vectors, k=8, rounds=10, salt="3:")
    written = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(written, 256)).drop("centroid")
