"""Exact k-means over whole-number vectors, with fewer distance computations.

Each vector's distances to a few pivots are computed once.  Together with the
pivots they fix where the vector lies, but for a rotation around the pivots:
it is the apex of a simplex that stands on them, and the apex has one
coordinate per dimension of the pivots' base, and a height.  Two apexes are
at least as far apart as if their heights pointed the same way, and at most
as far as if they pointed apart.  These bounds leave few centroids per vector
to compare, and these are compared exactly, in integers.

The vectors are written once with their apexes to the shared work folder.
Each round reads them, keeps the k centroids in every task, and adds up sums
per centroid and component, so only k times as many numbers as a vector has
ever reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.session import staged

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 12
SEED = 1
LARGEST = 2 ** 27
"""Components beyond this would give squared distances too large for a long."""
MARGIN = 1e-6


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with whole numbers floor(64 * x) for components x.

    Left out are vectors that are null, have another number of components
    than 64, or a component that is null, not finite, or beyond ``LARGEST``
    once scaled."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return (embeddings.filter((F.size("embedding") == COMPONENTS) & fits)
            .select("vec_id", F.transform(scaled, lambda x: x.cast("int")).alias("vector")))


def first_centroids(vectors: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors with the k smallest SHA-256 of ``seed:vec_id``, in that
    order; equal ones by their components.  Rows without a vec_id are never
    picked.  Fewer than k vectors give fewer centroids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = (vectors.filter(F.col("vec_id").isNotNull())
            .select("vector", order.alias("order")).orderBy("order", "vector").limit(k).collect())
    return np.array([row["vector"] for row in rows], np.int64).reshape(-1, COMPONENTS)


class Base:
    """The simplex base that pivots span."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        """Takes up to ``most`` of the candidates, each of which adds a
        dimension to those before it."""
        self.pivots, axes = candidates[:1].astype(float), np.zeros((0, COMPONENTS))
        for point in candidates[1:].astype(float):
            side = point - self.pivots[0]
            rest = side - axes.T @ (axes @ side)
            if len(self.pivots) < most and np.linalg.norm(rest) > 1e-3 * (1 + np.linalg.norm(side)):
                axes = np.vstack((axes, rest / np.linalg.norm(rest)))
                self.pivots = np.vstack((self.pivots, point))
        self.corners = (self.pivots[1:] - self.pivots[0]) @ axes.T

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates from squared distances to the pivots: one per
        dimension of the base, and last the height above it."""
        first, others = distances[:, :1], distances[:, 1:]
        sides = (first + (self.corners ** 2).sum(1) - others) / 2
        flat = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        height = np.sqrt(np.maximum(first[:, 0] - (flat ** 2).sum(1), 0))
        return np.column_stack((flat, height))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.apexes(np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], axis=1))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, its squared distance, and how many
    distances were computed; of equally near ones the smaller number."""
    flat = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(2)
    height, other = apexes[:, -1:], centroid_apexes[:, -1]
    lower, upper = flat + (height - other) ** 2, flat + (height + other) ** 2
    # Rounding may shift a bound by a little of what it was made from.
    slack = MARGIN * (1 + upper)
    possible = lower - slack <= (upper + slack).min(1, keepdims=True)
    best = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = found < distance[rows]
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance, int(possible.sum())


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def with_apexes(vectors: DataFrame, base: Base) -> DataFrame:
    """``vectors`` with the column ``apex``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = base.project(_matrix(batch["vector"], np.int64, COMPONENTS))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(list(apexes), pa.list_(pa.float64()))], ["vec_id", "vector", "apex"])

    return vectors.mapInArrow(run, "vec_id long, vector array<int>, apex array<double>")


def assign(points: DataFrame, base: Base, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for ``points`` with apexes."""
    above = base.project(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance, _ = nearest(_matrix(batch["vector"], np.int64, COMPONENTS),
                                        _matrix(batch["apex"], float, above.shape[1]), centroids, above)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved(points: DataFrame, base: Base, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each takes the floored mean of its vectors; one
    without vectors stays."""
    above, k = base.project(centroids), len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, COMPONENTS + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], np.int64, COMPONENTS)
            best, _, _ = nearest(vectors, _matrix(batch["apex"], float, above.shape[1]), centroids, above)
            for number in np.unique(best):
                mine = vectors[best == number]
                sums[number] += np.append(mine.sum(0), len(mine))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(sums[cluster, place])],
            ["cluster", "place", "total"])

    totals = (points.select("vector", "apex").mapInArrow(run, "cluster int, place int, total long")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = {(row["cluster"], row["place"]): int(row["total"]) for row in totals}
    return np.array([[sums.get((number, place), 0) // sums[number, COMPONENTS] for place in range(COMPONENTS)]
                     if (number, COMPONENTS) in sums else old.tolist()
                     for number, old in enumerate(centroids)], np.int64)


def cluster(embeddings: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256`` for every vector that :func:`whole_vectors` keeps.

    Rows without a vec_id, and rows that repeat one, are clustered like all
    others.  Without any vector that has a vec_id the result is empty."""
    vectors = whole_vectors(embeddings)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return (vectors.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"))
    base = Base(centroids)
    points = staged(with_apexes(vectors, base), "apexes")
    for _ in range(rounds):
        centroids = moved(points, base, centroids)
    found = staged(assign(points, base, centroids), "assigned")
    # One row per cluster, k at most.
    inertia = {row["cluster"]: int(row["total"]) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(number, inertia.get(number, 0), sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
            for number, centroid in enumerate(centroids)]
    clusters = embeddings.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
