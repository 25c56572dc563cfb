"""Cluster vectors around centroids, finding each vector's nearest centroid by the threshold algorithm.

Every dimension keeps its centroids sorted by their value there. For one vector, all these
lists are walked outward from the vector's own value, the closer side first. A centroid met for
the first time gets its exact distance. What the walks have reached bounds every centroid not
met yet: it is at least as far as the frontier in each dimension. So the search stops when the
squared frontier gaps sum to strictly more than the best exact distance; on equality it goes on,
as a centroid with a smaller number may lie exactly as far.

Components are whole numbers, ``floor(SCALE * x)``, so distances, sums and means are exact and
don't depend on how Spark deals out the rows. Each round sends the centroids to the tasks and
adds up their sums per cluster and dimension, which is all that reaches the driver.

Only vectors of ``dimensions`` finite components count; others have no row in the result. Values
beyond ``LIMIT`` count as that limit, so that squared distances fit 64 bits. Repeated rows are
vectors of their own. Fewer vectors than clusters give as many clusters as there are vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqlens.sources.storage import write_table

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 8, 10, 3
SCALE = 1024
LIMIT = 2**27
#: Vectors searched together, a few megabytes.
ROWS = 4_096


def whole_vectors(table: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, vector`` with whole-number components, from ``vec_id, embedding``."""
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter((F.size("embedding") == dimensions) & finite).select("vec_id", scaled.alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on a tie, and its squared distance."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.full((k + 2, dimensions), 4 * LIMIT)
    values[0] = -4 * LIMIT
    values[1:-1] = np.take_along_axis(centroids, order, 0)
    right = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in range(dimensions)], 1)
    left, each = right - 1, np.arange(dimensions)
    exact = np.full((len(vectors), k), np.iinfo(np.int64).max)
    met = np.zeros((len(vectors), k), bool)
    live = np.arange(len(vectors))
    while len(live):
        below, above = vectors[live] - values[left[live], each], values[right[live], each] - vectors[live]
        down = below <= above
        reached = order[np.where(down, left[live], right[live]) - 1, each]
        left[live] -= down
        right[live] += ~down
        before = met[live]
        met[live[:, None], reached] = True
        new, centroid = np.nonzero(met[live] & ~before)
        exact[live[new], centroid] = ((vectors[live[new]] - centroids[centroid]) ** 2).sum(1)
        frontier = (np.minimum(below, above) ** 2).sum(1)
        live = live[(frontier <= exact[live].min(1)) & ~met[live].all(1)]
    return exact.argmin(1), exact.min(1)


def _rows(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, len(whole), ROWS):
            batch = whole.slice(start, ROWS)
            yield batch, batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _tallies(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per cluster: the sum of each component, the number of vectors and the sum of distances."""
    k, dimensions = centroids.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), np.int64)
        for _, rows in _rows(batches, dimensions):
            cluster, distance = nearest(rows, centroids)
            np.add.at(sums, cluster, np.column_stack([rows, np.ones(len(rows), np.int64), distance]))
        at, column = np.nonzero(sums)
        yield pa.record_batch({"cluster": pa.array(at, pa.int32()), "column": pa.array(column, pa.int32()), "total": pa.array(sums[at, column])})

    totals = np.zeros((k, dimensions + 2), object)
    found = vectors.select("vector").mapInArrow(tally, "cluster int, column int, total long").groupBy("cluster", "column").agg(F.sum("total").alias("total"))
    for row in found.collect():  # at most k * (dimensions + 2) numbers
        totals[row.cluster, row.column] = row.total
    return totals


def cluster_vectors(table: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """``vec_id, cluster, distance`` of every vector, and ``cluster, n_vectors, inertia, centroid``.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each round
    assigns all vectors and moves every centroid with vectors to their mean, rounded down.
    """
    spark = table.sparkSession
    vectors = write_table(whole_vectors(table, dimensions), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    shape = "cluster int, n_vectors long, inertia long, centroid array<long>"
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), spark.createDataFrame([], shape)
    for _ in range(rounds):
        for c, (*sums, n, _) in enumerate(_tallies(vectors, centroids)):
            if n:
                centroids[c] = [total // n for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _rows(batches, dimensions):
            cluster, distance = nearest(rows, centroids)
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    assigned = vectors.mapInArrow(assign, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
    last = [(c, int(row[-2]), int(row[-1]), centroids[c].tolist()) for c, row in enumerate(_tallies(vectors, centroids))]
    return assigned, spark.createDataFrame(last, shape)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's cluster, with the cluster's inertia, all inertia and the centroid's digest."""
    assigned, clusters = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = [(r.cluster, r.inertia, hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()) for r in clusters.collect()]
    total = sum(inertia for _, inertia, _ in found)
    of = spark.createDataFrame([(*row, total) for row in found], "cluster int, cluster_inertia long, centroid_sha256 string, inertia long")
    # One row per cluster.
    return assigned.join(F.broadcast(of), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
