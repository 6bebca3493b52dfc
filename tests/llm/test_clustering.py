"""Clustering with bounds against computing every distance."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sifter.llm import clustering


def plain_k_means(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> tuple[dict, list[list[int]]]:
    """Cluster and squared distance by id, in Python's own whole numbers."""
    hashed = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows)
    centroids = [v for _, v in hashed[:k]]
    for turn in range(rounds + 1):
        found = {}
        for i, v in rows:
            found[i] = min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
        if turn == rounds:
            return found, centroids
        for n in range(len(centroids)):
            own = [v for i, v in rows if found[i][1] == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]


@pytest.mark.parametrize(("width", "spread", "k"), [(2, 3, 8), (3, 40, 8), (64, 900, 8), (5, 10**7, 3), (2, 5, 1), (1, 2, 400)])
def test_clusters_equal_those_of_all_distances(spark, width, spread, k):
    # Small spreads give many ties and repeated vectors, and clusters that run empty.
    draw = np.random.default_rng(width)
    middles = draw.integers(-spread, spread + 1, (6, width))
    rows = [(i, (middles[i % 6] + draw.integers(-spread, spread + 1, width)).tolist()) for i in range(300)]
    want, centroids = plain_k_means(rows, k, 10)
    found = clustering.k_means(spark.createDataFrame(rows, "vec_id long, vector array<int>"), k, 10, "3:").collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == want
    assert len(found) == len(rows)
    for row in found:
        assert row["centroid"] == centroids[row["cluster"]]
        assert row["cluster_inertia"] == sum(d for d, c in want.values() if c == row["cluster"])
        assert row["inertia"] == sum(d for d, _ in want.values())


def test_the_search_ball_leaves_most_centroids_out(monkeypatch):
    draw = np.random.default_rng(1)
    centroids = draw.integers(-(10**6), 10**6, (200, 4))
    points = centroids[draw.integers(0, 200, 500)] + draw.integers(-9, 9, (500, 4))
    order, gaps = clustering.neighbours(centroids)
    nearest = np.array([int(np.argmin(clustering.squared(centroids, p))) for p in points])
    measured, squared = [], clustering.squared
    monkeypatch.setattr(clustering, "squared", lambda a, b: measured.append(len(a)) or squared(a, b))
    found = clustering.search(points, nearest, (nearest + 1) % 200, centroids, order, gaps)
    assert (found[0] == nearest).all()
    assert sum(measured) < 0.5 * 200 * len(points)


def test_odd_vectors_take_no_part(spark):
    # Made-up vectors: short, with nulls, not finite, absent; and two rows that repeat each other.
    good = [[0.5, -0.25], [0.5, -0.25], [float(2**16), 0.0]]
    bad = [[0.5], [0.5, None], [float("nan"), 0.0], [float("inf"), 0.0], None, []]
    table = spark.createDataFrame([(1, v, "x") for v in good + bad], "vec_id long, embedding array<double>, cluster string")
    vectors = table.select("vec_id", clustering.whole_numbers(F.col("embedding"), 1024, 2).alias("vector"), "cluster")
    found = clustering.k_means(vectors, 8, 2, "3:").collect()
    assert sorted(r["distance"] for r in found) == [0, 0, 0]
    assert {tuple(r["centroid"]) for r in found} == {(512, -256), (2**26, 0)}
    assert clustering.k_means(vectors.where("vec_id = 7"), 8, 2, "3:").count() == 0


def test_components_without_exact_distances_are_refused(spark):
    table = spark.createDataFrame([([float(2**17)],)], "embedding array<double>")
    with pytest.raises(PySparkException, match="exceeds"):
        table.select(clustering.whole_numbers(F.col("embedding"), 1024, 1)).collect()


def test_every_embedding_has_a_cluster(spark, sf0001):
    found = clustering.embedding_clusters(spark, sf0001)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    usable = [
        (r["vec_id"], [int(np.floor(1024 * float(x))) for x in r["embedding"]])
        for r in rows
        if r["embedding"] is not None and len(r["embedding"]) == 64
        and all(x is not None and np.isfinite(x) for x in r["embedding"])
    ]
    want, centroids = plain_k_means(usable, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert {(r["vec_id"], r["distance"], r["cluster"], r["centroid_sha256"]) for r in found.collect()} == {
        (i, d, c, digests[c]) for i, (d, c) in want.items()
    }
