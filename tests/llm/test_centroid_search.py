"""Clusters against a plain reading of all distances."""

from __future__ import annotations

import hashlib
import math
import random

from reelmetrics.llm import centroid_search

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k=16, rounds=3):
    """{vec_id: (cluster, distance)} and the centroids, with Python's own integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(nearest(v)[1], []).append(v)
        for j, vs in own.items():
            centroids[j] = [sum(parts) // len(vs) for parts in zip(*vs)]
    return [(i, *reversed(nearest(v))) for i, v in kept], centroids


def made_rows(n=300):
    """Vectors around few points, many of them equal, and rows that can't be used."""
    rng = random.Random(8)
    points = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(k, [round(x + rng.choice([0, 0, 0.25]), 2) for x in points[k % 9]], "x") for k in range(n)]
    rows += [(1000 + k, [0.5] * 64, None) for k in range(40)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [0.1] * 63, "x"), (2003, [0.1] * 63 + [None], "x"),
             (2004, [0.1] * 63 + [math.nan], "x"), (2005, [0.1] * 63 + [-math.inf], "x"), (None, [0.3] * 64, "x"), (5, [0.25] * 64, "x")]
    return rows


def test_clusters_are_those_of_all_distances(spark):
    rows = spark.createDataFrame(made_rows(), SCHEMA)
    read = [tuple(r) for r in rows.collect()]  # as floats of 32 bits
    want, centroids = plain_clusters(read)
    found = centroid_search.clustered(rows.repartition(5)).collect()
    assert sorted(((r["vec_id"] or -1), r["cluster"], r["distance"]) for r in found) == sorted((i or -1, c, d) for i, c, d in want)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(k, [float(k)] * 64, "x") for k in range(3)] + [(9, [1e30] * 64, "far")], SCHEMA)
    found = centroid_search.clustered(few).collect()
    assert {r["vec_id"] for r in found} == {0, 1, 2} and all(r["distance"] == 0 for r in found)
    assert centroid_search.clustered(spark.createDataFrame([], SCHEMA)).count() == 0
