"""Clusters of vectors around centroids, with exact whole-number arithmetic.

The squared distance of two vectors, times their length, is at least the square of
the difference of their sums plus that of their deviations.  So centroids are
sorted by their sums, and each vector searches them outward from its own sum: it
stops where the sums alone are too far apart, passes over centroids whose
deviation differs too much, and computes the distance to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import settled


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids, after ``rounds`` rounds of moving these to their means.

    ``vectors`` has ``vec_id`` and ``embedding``.  Each component x becomes the
    whole number floor(``scale`` * x).  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``; means are rounded down, and a centroid
    without vectors stays.  Ties go to the centroid with the smaller number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all) and ``centroid_sha256`` for
    each vector.  Those of another length than ``size``, and null ones or with a
    null or non-finite component, are left out.  Repeated rows all count; a null id
    never starts a centroid.  With fewer than ``k`` vectors there are as many
    centroids.  Components are held within 2**30 / ``size``, so that sums stay exact.
    """
    limit = 2**30 // size
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(scale * x.cast("double")))).cast("int"))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == size) & finite)
    rows = settled(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")), "vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(order, "vector").limit(k).collect()  # k vectors
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    totals = [F.sum(F.get("total", F.lit(n))).alias(f"c{n}") for n in range(size)]
    for _ in range(rounds if len(centroids) else 0):
        # One row for each cluster and task is shuffled, and one for each cluster comes back.
        summed = rows.mapInArrow(partial(_summed, centroids), "cluster int, n long, total array<long>")
        for cluster, n, *total in summed.groupBy("cluster").agg(F.sum("n"), *totals).collect():
            centroids[cluster] = [t // n for t in total]

    assigned = settled(rows.mapInArrow(partial(_assigned, centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()]
    clusters = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(clusters), "cluster").select(columns)  # at most k rows


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _assigned(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows and len(centroids):
            cluster, distance = nearest(_matrix(batch), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _summed(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each cluster in this partition."""
    n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch)
            cluster, _ = nearest(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            own, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
            n[own] += sizes
            total[own] += np.add.reduceat(vectors[order], starts)
    own = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(n[own]), pa.array(list(total[own]), pa.list_(pa.int64()))], ["cluster", "n", "total"])


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance."""

    def traits(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = rows.sum(axis=1)
        return total, np.sqrt((rows.shape[1] * np.einsum("ij,ij->i", rows, rows) - total * total).astype(float))

    size, far = vectors.shape[1], np.iinfo(np.int64).max
    (sums, deviations), (own_sum, own_deviation) = traits(centroids), traits(vectors)
    order = np.argsort(sums, kind="stable")
    sums, deviations = sums[order], deviations[order]
    best, found = np.full(len(vectors), far // size), np.full(len(vectors), len(centroids))
    above = np.searchsorted(sums, own_sum)
    below = above - 1
    left = np.arange(len(vectors))
    while len(left):
        low, high = below[left], above[left]
        down = np.where(low >= 0, own_sum[left] - sums[low], far)
        up = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - own_sum[left], far)
        gap = np.minimum(down, up)
        near = gap < far  # there are centroids left
        near[near] = gap[near] ** 2 <= size * best[left[near]]
        left, goes_up, gap = left[near], (up < down)[near], gap[near]
        at = np.where(goes_up, above[left], below[left])
        above[left] += goes_up
        below[left] -= ~goes_up
        # Deviations are rounded, whence the slack.
        bound = gap.astype(float) ** 2 + (own_deviation[left] - deviations[at]) ** 2
        close = bound <= size * best[left].astype(float) * (1 + 1e-9) + 1
        rows, candidates = left[close], order[at[close]]
        apart = vectors[rows] - centroids[candidates]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[rows]) | (distance == best[rows]) & (candidates < found[rows])
        best[rows[better]], found[rows[better]] = distance[better], candidates[better]
    return found, best
