"""Clusters of embedding vectors around centroids.

Distances are looked up, not computed for every vector: for each dimension, a
table holds the squared difference between every whole number that occurs there
and every centroid. The distance of a vector is the sum of its table rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import materialise, read_columns, struct
from churnwise.llm.vectors import floor_means, is_finite, sum_over, whole_numbers

SCALE, LENGTH, CLUSTERS, ROUNDS, SEED = 1024, 64, 8, 10, 3


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every point (rows) to every centroid (columns)."""
    distances = np.zeros((len(points), len(centroids)), np.int64)
    for values, centres in zip(points.T, centroids.T, strict=True):
        occurring, place = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - centres) ** 2
        distances += table[place]
    return distances


def cluster_sums(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each centroid, the number of its points and the sum of each of their components, in one row."""
    nearest = squared_distances(points, centroids).argmin(axis=1)
    own = [points[nearest == cluster] for cluster in range(len(centroids))]
    return np.concatenate([[len(members), *members.sum(axis=0)] for members in own])


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE) -> np.ndarray:
    """Centroids of all of ``vectors(vec_id, vector)``, starting from vectors drawn by a hash of their ids."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(draw, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = whole_numbers(first, scale)
    for _ in range(rounds if len(first) else 0):
        sums = sum_over(vectors.select("vector"), scale, lambda points, now=centroids: cluster_sums(points, now), centroids.size + len(centroids))
        centroids = floor_means(sums.reshape(len(centroids), -1), centroids)
    return centroids


def nearest_centroid(vector: Column, centroids: np.ndarray, scale: int = SCALE) -> Column:
    """A struct of ``cluster``, the smaller number of ties, and its squared ``distance``."""

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def nearest(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return struct("cluster:int32 distance:int64", [], [])
        distances = squared_distances(whole_numbers(vectors, scale), centroids)
        return struct("cluster:int32 distance:int64", distances.argmin(axis=1), distances.min(axis=1))

    return nearest(vector)


def cluster_vectors(vectors: DataFrame, length: int = LENGTH, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster of each row of ``vectors(vec_id, vector)``, with the squared distances summed by cluster and over all.

    Left out are null vectors, those of another ``length`` and those with null
    or non-finite components. Repeated rows count each. A missing id counts as
    an empty one. With fewer vectors than clusters, each starts a cluster.
    """
    usable = vectors.where(is_finite(F.col("vector")) & (F.size("vector") == length))
    centroids = fit_centroids(usable, clusters, rounds)
    placed = materialise(usable.select("vec_id", nearest_centroid(F.col("vector"), centroids).alias("x")).select("vec_id", "x.*"))
    inertia = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    totals = [(cluster, int(own), int(sum(inertia.values())), digests[cluster]) for cluster, own in inertia.items()]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return placed.join(F.broadcast(placed.sparkSession.createDataFrame(totals, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    rows = read_columns(spark, root, "embeddings", "vec_id", "embedding")
    return cluster_vectors(rows.withColumnRenamed("embedding", "vector"))
