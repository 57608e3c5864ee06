"""Centroid clustering of integer vectors, exact, with an n-simplex projection to leave out far centroids.

A few pivots span a simplex.  A vector's distances to them, measured once and
stored, place it as the apex above that simplex: coordinates in the pivots'
space and a height over it.  For two apexes the distance between their points
bounds the true distance from below, and the distance with one of them below
the simplex from above.  In each round a centroid whose lower bound exceeds
the least upper bound can't be the nearest; the others are compared exactly,
in integers.

Vectors of another length, with a null or non-finite component, or with one
beyond +-2**27 after scaling (its squared distances would not fit 64 bits) are
left out.  Rows are kept one by one, so repeated or null ids give repeated
rows.  With fewer vectors than clusters, every vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LARGEST = 1 << 27


class Simplex:
    """Places points by their distances to the pivots (rows of integers)."""

    def __init__(self, pivots: np.ndarray):
        # Pivots that lie in the space of those before them add nothing.
        origin, base = pivots[0].astype(np.float64), []
        used = [0]
        for i, p in enumerate(pivots[1:].astype(np.float64), 1):
            rest = p - origin
            for b in base:
                rest = rest - (rest @ b) * b
            height = np.sqrt(rest @ rest)
            if height > 1e-6 * (1 + np.abs(p).max()):
                base.append(rest / height)
                used.append(i)
        self.pivots = pivots[used]
        # Places of the pivots within their own space: a lower triangle.
        self.places = (self.pivots - self.pivots[0]).astype(np.float64) @ np.array(base).reshape(-1, pivots.shape[1]).T

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots."""
        return np.stack([squared(x, p) for p in self.pivots], axis=1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' space and, last, the height over it, from squared distances."""
        d = distances.astype(np.float64)
        at = np.zeros((len(d), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            p = self.places[i]
            at[:, i - 1] = (d[:, 0] - d[:, i] + p @ p - 2 * at[:, :i - 1] @ p[:i - 1]) / (2 * p[i - 1])
        at[:, -1] = np.sqrt(np.maximum(d[:, 0] - (at[:, :-1] ** 2).sum(1), 0))
        return at


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(-1)


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equal ones), its squared distance, and how many were compared."""
    c = simplex.apexes(simplex.distances(centroids))
    flat = squared(apexes[:, None, :-1], c[:, :-1])
    lower = flat + (apexes[:, None, -1] - c[:, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + c[:, -1]) ** 2
    # Roundings of the projection are far below this margin.
    scale = apexes[:, -1] ** 2 + (apexes[:, :-1] ** 2).sum(1) + squared(c, 0).max()
    possible = lower <= (upper.min(1) + 1e-6 * scale + 1)[:, None]
    best, cluster = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int32)
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, j])
        d = squared(x[rows], centroid)
        closer = d < best[rows]
        best[rows[closer]], cluster[rows[closer]] = d[closer], j
    return cluster, best, int(possible.sum())


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, dims)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id and `x`, the components times `scale`, rounded down, of all usable vectors."""
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    usable = F.coalesce((F.size("embedding") == dims) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) <= LARGEST)), F.lit(False))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v)).alias("x"))


def cluster_vectors(spark: SparkSession, vectors: DataFrame, folder: str, clusters: int = 16, rounds: int = 3,
                    dims: int = 64, scale: int = 64, pivots: int = 8, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector (vec_id, embedding) after some rounds of moving centroids.

    Centroids start at the vectors with the smallest hash of `seed` and id.
    A round assigns every vector to its nearest centroid and moves each
    centroid to the mean of its vectors, rounded down; one without vectors
    stays.  Returns vec_id, cluster, distance (squared), the sum of distances
    in the cluster and over all, and a digest of the cluster's centroid.
    Tables are written below `folder`; only centroids and their sums, a number
    of rows set by `clusters`, reach the driver."""

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    points = integer_vectors(vectors, dims, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(rank.alias("rank"), "x").orderBy(F.col("rank").asc_nulls_last(), "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = np.array([r["x"] for r in first], np.int64)
    simplex = Simplex(centroids[:pivots])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            distances = simplex.distances(_matrix(batch.column("x"), dims))
            bounds = pa.array(np.arange(len(distances) + 1, dtype=np.int32) * distances.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(distances.ravel()))], names=["vec_id", "x", "to_pivots"])

    measured = store(points.mapInArrow(measure, "vec_id long, x array<long>, to_pivots array<long>"), "measured")

    def assigned(batch: pa.RecordBatch, current: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column("x"), dims)
        apexes = simplex.apexes(_matrix(batch.column("to_pivots"), len(simplex.pivots)))
        return x, *nearest(x, apexes, current, simplex)[:2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], current: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                x, cluster, _ = assigned(batch, current)
                order = np.argsort(cluster, kind="stable")
                found, start = np.unique(cluster[order], return_index=True)
                sums = np.add.reduceat(x[order], start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.diff(start, append=len(x))), *map(pa.array, sums.T)],
                    names=["cluster", "n", *(f"s{i}" for i in range(dims))])

        columns = [f"s{i}" for i in range(dims)]
        sums = (measured.mapInArrow(add_up, "cluster int, n long, " + ", ".join(f"{c} long" for c in columns))
                .groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col(c).cast("decimal(30,0)")).alias(c) for c in columns)))
        centroids = centroids.copy()
        for row in sums.collect():  # one row for each cluster
            centroids[row["cluster"]] = [int(row[c]) // row["n"] for c in columns]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    final = store(measured.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {r["cluster"]: int(r["total"]) for r in
               final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(30,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
