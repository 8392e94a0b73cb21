"""k-means on whole numbers, with results that are exact and the same on every run.

A vector finds its nearest centroid by a tournament. For two centroids, the sign of
one linear function tells which is nearer: its normal is twice their difference,
its threshold the difference of their squared lengths. With the functions of all
pairs at hand, k - 1 signs leave one winner, and only its distance is worked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.llm.texts import materialize

SCALE = 1024
DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
# Beyond this size of a component, distances would not fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``: each component times 1,024, rounded down.

    Vectors that are null, of another length, or with null or non-finite components are left out.
    """
    good = f"size(embedding) = {dimensions} and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return vectors.where(good).select("vec_id", F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("vector"))


class Bisectors:
    """For each pair of centroids, the plane between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        squares = (centroids**2).sum(axis=1)
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller one if two are as near."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distances(self, vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimensions)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: the centroids after each took the mean of its vectors, rounded down."""
    k, dimensions = centroids.shape
    planes = Bisectors(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            members = planes.nearest(vectors)
            found = np.unique(members)
            total = [vectors[members == c].sum(axis=0) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(members)[found]), pa.array(total, pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = rows.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(dimensions)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).collect():  # k rows at most
        moved[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(dimensions)]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 3) -> DataFrame:
    """Assign vectors to ``k`` clusters.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored, and vectors that
    ``whole_vectors`` leaves out take no part. The first centroids are the vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256; with fewer than ``k`` vectors there are as many
    clusters as vectors. Each round moves every centroid to the mean of the vectors nearest to it,
    rounded down; one without vectors stays. Rounds that would change nothing are skipped.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), ``centroid_sha256``. Repeated rows
    count as often as they occur; rows without a ``vec_id`` are clustered, and start a cluster only
    if too few others do. Components may reach 131,072 in size; larger ones raise an error.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, dimensions), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    largest = rows.select(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if (largest or 0) > LARGEST:
        raise ValueError(f"a component exceeds {LARGEST // SCALE} in size, so distances would not fit 64 bits")
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(rows, centroids)
        if (before == centroids).all():
            break
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch["vector"], dimensions)
            cluster = planes.nearest(found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(planes.distances(found, cluster))], ["vec_id", "cluster", "distance"])

    placed = materialize(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows at most
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
