"""Cluster 64-component vectors around centroids, exactly and repeatably.

Components become integers, so sums and distances are exact and a run gives the
same clusters on any number of executors.  The nearest centroid is found through
the Walsh-Hadamard transform, an integer transform that multiplies every squared
distance by 64 and gathers much of it in the first coefficients.  Squared
differences are added from coarse coefficients to fine ones.  What has been added
can only grow, so a centroid that is already strictly worse than a finished one
is given up; equally near ones stay, and the smaller number wins.

Executors read vectors and send back one sum per centroid and task.  Only the
centroids themselves, at most ``k`` rows, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.tables import stored

SIZE = 64
#: Integer components are at most this large, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Coefficients that are added before the next look at which centroids remain.
STEPS = (4, 12, 32, SIZE)
ROWS = 4096


def _transform() -> np.ndarray:
    """Walsh-Hadamard matrix with its rows ordered from no sign change to 63 of them."""
    matrix = np.ones((1, 1))
    while len(matrix) < SIZE:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1))]


TRANSFORM = _transform()


def integers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their components as floor(scale * x)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sized = np.asarray(pc.list_value_length(vectors).fill_null(0)) == SIZE
    parts = vectors.filter(pa.array(sized)).flatten()
    x = np.asarray(parts.cast(pa.float64()).fill_null(np.nan)).reshape(-1, SIZE)
    with np.errstate(invalid="ignore"):
        x = np.floor(x * scale)
        usable = (np.abs(x) <= LARGEST).all(1)
    sized[sized] = usable
    return sized, x[usable].astype(np.int64)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, and the squared distance."""
    # Products of these sizes are exact in doubles, which multiply faster than integers.
    at, to = ((v.astype(float) @ TRANSFORM.T).astype(np.int64) for v in (x, centroids))
    n, k = len(x), len(centroids)
    row, centroid = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    total = ((at[:, None, :STEPS[0]] - to[None, :, :STEPS[0]]) ** 2).sum(2).reshape(-1)
    # One centroid of each row, the nearest so far, is finished at once: it bounds the others.
    first = total.reshape(n, k).argmin(1)
    bound = ((at - to[first]) ** 2).sum(1)
    for done, more in zip(STEPS, STEPS[1:]):
        left = total <= bound[row]
        row, centroid, total = row[left], centroid[left], total[left]
        total = total + ((at[row, done:more] - to[centroid, done:more]) ** 2).sum(1)
    np.minimum.at(bound, row, total)
    best = total == bound[row]
    row, centroid = row[best], centroid[best]
    _, smallest = np.unique(row, return_index=True)  # pairs stand in order of row, then centroid
    return centroid[smallest], bound // SIZE


def _each(vectors: pa.Array, centroids: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some vectors at a time: their places, integers, clusters and distances."""
    for start in range(0, len(vectors), ROWS):
        usable, x = integers(vectors.slice(start, ROWS), scale)
        if len(x):
            yield start + np.flatnonzero(usable), x, *nearest(x, centroids)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, list[int]]:
    """Exact floor(sum / count) of the vectors of each cluster that has any."""
    k = len(centroids)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, SIZE), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, x, cluster, _ in _each(batch.column(0), centroids, scale):
                order = np.argsort(cluster, kind="stable")
                own, start = np.unique(cluster[order], return_index=True)
                sums[own] += np.add.reduceat(x[order], start)
                counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(counts), pa.array(list(sums))], ["cluster", "n", "sums"])

    found = vectors.select("vector").mapInArrow(part, "cluster long, n long, sums array<long>")
    totals = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(SIZE)]).alias("sums"))
    return {r["cluster"]: [s // r["n"] for s in r["sums"]] for r in totals.where("n > 0").collect()}


def clustered(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
              seed: int = 1, scale: int = 64) -> DataFrame:
    """Cluster of every usable vector: (key, cluster, distance, cluster_inertia, inertia, centroid).

    Usable are vectors of exactly 64 finite components; others have no row.  A
    component x counts as floor(scale * x), and a vector with one beyond 2**24
    either way isn't usable, as its distances don't fit a long.  The first
    centroids are the ``k`` vectors whose text "seed:key" has the smallest
    SHA-256; equal keys are ordered by their vectors, a null key comes last.
    With fewer than ``k`` vectors each is a centroid.  ``rounds`` times, vectors
    go to the nearest centroid (the smaller number on a tie) and each centroid
    becomes the floor of their mean; one without vectors stays.  Then vectors go
    to the nearest one again.  ``distance`` is squared; inertia is its sum, null
    beyond a long.  Repeated rows each count.  An empty table has no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, x = integers(batch.column(1), scale)
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, SIZE, dtype=np.int32), x.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(fits)), lists], ["digest", "x"])

    first = rows.select(digest.alias("digest"), "vector").mapInArrow(usable, "digest string, x array<long>")
    starts = first.orderBy(F.asc_nulls_last("digest"), "x").limit(k).collect()
    centroids = np.array([r["x"] for r in starts], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        for number, mean in _sums(rows, centroids, scale).items():
            centroids[number] = mean

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(centroids) else ():
            for place, _, cluster, distance in _each(batch.column(1), centroids, scale):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(place)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["key", "cluster", "distance"])

    key_type = rows.schema["key"].dataType.simpleString()
    found = stored(rows.mapInArrow(assign, f"key {key_type}, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    whole = sum(map(int, inertia.values()))
    of_cluster = spark.createDataFrame(
        [(c, *(int(v) if v < 1 << 63 else None for v in (own, whole)), centroids[c].tolist()) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
