"""K-means over vectors on a grid of whole numbers, with bounds that spare most
distances.

A vector keeps its distances to all centroids from the round in which they were
last computed. By the triangle inequality they are off by no more than the
centroids have moved since then. All centroids of all rounds are retained, so
that is the length of their total displacement, not the sum of every round's
way. A vector whose cluster these bounds don't settle is compared with all
centroids exactly.

The bounds lie in a stored table beside the vectors. Old ones stay valid, so a
round writes this table anew only if the last one had to compute the distances
of many vectors; other rounds only read it. Sums are exact, so any number of
tasks gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.integer_vectors import matrix
from returnscope.llm.stored import stored

CLUSTERS = 8
ROUNDS = 10
# The table of bounds is written anew once so large a share of them fails.
WORN_OUT = 0.5
BOUNDS = "vec_id long, x array<long>, seen int, distances array<double>"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (row) to each centroid (column)."""
    highest = int(np.abs(x).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    if highest ** 2 * x.shape[1] < 1 << 52:
        x, centroids = x.astype(float), centroids.astype(float)
        both = (x * x).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
        return (both - 2 * x @ centroids.T).astype(np.int64)
    x = x.astype(object)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def settle(x: np.ndarray, seen: np.ndarray, distances: np.ndarray,
           history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the last centroids to each vector, and which vectors the
    bounds did not settle. Updates ``seen`` and ``distances`` of the latter."""
    moved = np.linalg.norm((history[-1] - history).astype(float), axis=2)
    rows = np.arange(len(x))
    cluster = distances.argmin(axis=1)
    highest = distances[rows, cluster] + moved[seen, cluster]
    others = distances - moved[seen]
    others[rows, cluster] = np.inf
    # Vectors halfway between centroids are compared exactly, as rounding could
    # decide otherwise; so are new ones, whose distances are all 0.
    rounding = 1e-9 * (distances.max(axis=1) + moved.max()) + 1e-6
    open_ = ~(others.min(axis=1) - highest > rounding)
    if open_.any():
        exact = squared_distances(x[open_], history[-1])
        cluster[open_] = exact.argmin(axis=1)
        distances[open_] = np.sqrt(exact.astype(float))
        seen[open_] = len(history) - 1
    return cluster, open_


def _settled(batch: pa.RecordBatch, history: np.ndarray):
    """Vectors, round and distances of the last exact comparison, cluster, and
    which ones were compared just now."""
    x, seen = matrix(batch), batch.column("seen").to_numpy().copy()
    distances = matrix(batch, "distances").copy()
    cluster, open_ = settle(x, seen, distances, history)
    return x, seen, distances, cluster, open_


def _with_bounds(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with bounds that hold for the last centroids, stored."""
    shared = rows.sparkSession.sparkContext.broadcast(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, seen, distances, _, _ = _settled(batch, shared.value)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * distances.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(seen),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(distances.ravel()))],
                names=[field.split()[0] for field in BOUNDS.split(", ")])

    return stored(rows.select("vec_id", "x", "seen", "distances").mapInArrow(run, BOUNDS))


def _sums(bounds: DataFrame, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per cluster the sum and the number of its vectors, and how many vectors
    the bounds did not settle."""
    shared = bounds.sparkSession.sparkContext.broadcast(history)
    count, width = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One column more than the vectors have: the number of vectors.
        total, rescanned = np.zeros((count, width + 1), np.int64), 0
        for batch in batches:
            if batch.num_rows:
                x, _, _, cluster, open_ = _settled(batch, shared.value)
                rescanned += int(open_.sum())
                for own in np.unique(cluster):
                    total[own, :width] += x[cluster == own].sum(axis=0)
                total[:, width] += np.bincount(cluster, minlength=count)
        values = np.append(total.ravel(), rescanned)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)],
                                         names=["at", "total"])

    found = np.zeros(count * (width + 1) + 1, np.int64)
    for at, total in (bounds.select("vec_id", "x", "seen", "distances")
                      .mapInArrow(run, "at long, total long")
                      .groupBy("at").agg(F.sum("total")).collect()):
        found[at] = total
    table = found[:-1].reshape(count, width + 1)
    return table[:, :width], table[:, width], int(found[-1])


def first_centroids(rows: DataFrame, clusters: int = CLUSTERS, seed: str = "3") -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; of rows
    with the same id the smaller vector comes first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = rows.orderBy(order, "x").limit(clusters).select("x").collect()
    return np.array([r["x"] for r in found], np.int64)


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: str = "3") -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` per row, and the final centroids.

    ``rows`` has ``vec_id`` and ``x`` (longs, all of one length). Each round
    assigns every vector to the nearest centroid, of equally near ones to the
    one with the smallest number, and puts the rounded-down mean of its vectors
    in place of each centroid that has any. ``distance`` is the exact squared
    distance. Fewer vectors than ``clusters`` give as many clusters; an empty
    table gives no rows. Repeated rows count each."""
    start = first_centroids(rows, clusters, seed)
    if not len(start):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    history = start[None]
    unknown = F.array_repeat(F.lit(0.0), len(start))
    bounds = _with_bounds(rows.select("vec_id", "x", F.lit(0).alias("seen"),
                                      unknown.alias("distances")), history)
    for _ in range(rounds):
        sums, sizes, rescanned = _sums(bounds, history)
        means = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], history[-1])
        if (means == history[-1]).all():
            break
        history = np.concatenate([history, means[None]])
        if rescanned > WORN_OUT * sizes.sum():
            bounds = _with_bounds(bounds, history)
    return _nearest(bounds, history), history[-1].tolist()


def _nearest(bounds: DataFrame, history: np.ndarray) -> DataFrame:
    shared = bounds.sparkSession.sparkContext.broadcast(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, _, _, cluster, _ = _settled(batch, shared.value)
            distance = np.zeros(len(x), np.int64)
            for own in np.unique(cluster):
                here = cluster == own
                distance[here] = squared_distances(x[here], shared.value[-1][own:own + 1])[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return bounds.select("vec_id", "x", "seen", "distances").mapInArrow(
        run, "vec_id long, cluster int, distance long")
