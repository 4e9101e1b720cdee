"""Clusters of embedding vectors around centroids, in whole numbers.

Components are scaled to integers, so few different values occur. In each round
a table holds, for every dimension, the squared difference between each
occurring value and each centroid; the distance of a vector is then a sum of
looked-up numbers. All arithmetic is exact, so the result doesn't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import discard, stage

# Keeps sums of 64 squared differences within 64 bits.
LARGEST = 1 << 27
DISTANCES_AT_ONCE = 1 << 21


def whole_vectors(vectors: DataFrame, dims: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and the integers ``floor(scale * x)`` of each vector that has
    ``dims`` components, none of them null or non-finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.where((F.size("embedding") == dims) & finite).select(F.col("vec_id").cast("long"), scaled.alias("whole"))


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row (the first of equally near ones) and its squared distance."""
    distances = np.zeros((len(values), len(centroids)), np.int64)
    for own, means in zip(values.T, centroids.T):
        occurring, code = np.unique(own, return_inverse=True)
        table = (occurring[:, None] - means) ** 2
        distances += table[code]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(values)), cluster]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    rows = max(1, DISTANCES_AT_ONCE // len(centroids))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            values = part.column("whole").flatten().to_numpy().reshape(len(part), -1)
            yield part, values, *nearest(values, centroids)


def _cluster_batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, _, cluster, distance in _assigned(batches, centroids):
        yield pa.record_batch([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _sum_batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the task's vectors, by cluster."""
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, values, cluster, _ in _assigned(batches, centroids):
        counts += np.bincount(cluster, minlength=len(centroids))
        np.add.at(sums, cluster, values)
    held = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean, if it has any."""
    parts = vectors.mapInArrow(partial(_sum_batches, centroids=centroids), "cluster int, n long, sums array<long>")
    exact = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect():
        moved[row.cluster] = [int(s) // row.n for s in row.sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64,
                    scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Deal ``vectors`` (``vec_id``, ``embedding``) into ``clusters``.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Returns ``vec_id``, ``cluster`` and ``distance``
    (squared, in scaled units) of every usable vector, and the centroids.

    Vectors of another length than ``dims``, null ones and those with a null or
    non-finite component are left out; components beyond 2**27 once scaled
    count as that. Repeated rows count each. With fewer vectors than clusters,
    each starts one; without any, the result is empty. Only the centroids and
    their sums reach the driver.
    """
    whole = stage(whole_vectors(vectors, dims, scale), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = whole.orderBy(order, "whole").limit(clusters).collect()
    centroids = np.array([r.whole for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    assigned = stage(whole.mapInArrow(partial(_cluster_batches, centroids=centroids), "vec_id long, cluster int, distance long"), "clusters")
    discard(whole)
    return assigned, centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with the distance summed over each
    cluster and over all, and a digest of each final centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    figures = spark.createDataFrame([(k, n, sum(inertia.values()), digests[k]) for k, n in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
