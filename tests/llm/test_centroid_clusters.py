import hashlib
import math

import numpy as np

from faqlens.llm.centroid_clusters import cluster_vectors, embedding_clusters, nearest

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string, distance string"


def brute_force(rows, dimensions, clusters, rounds):
    """Plain-Python clustering: ``{vec_id: (cluster, distance)}`` and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        of = assigned()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, of) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, d) for (i, _), (d, k) in zip(kept, assigned())}, centroids


def test_nearest_equals_all_distances_with_ties():
    rng = np.random.default_rng(4)
    for dimensions, k, spread in ((1, 5, 4), (2, 9, 3), (3, 1, 5), (16, 40, 100)):
        vectors, centroids = rng.integers(-spread, spread, (300, dimensions)), rng.integers(-spread, spread, (k, dimensions))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_odd_vectors_against_plain_python(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 3, 4).astype(np.float32).tolist()) for i in range(80)]
    rows += [(100, None), (101, []), (102, [1.0]), (103, [1.0, None, 1.0, 1.0]), (104, [float("nan")] * 4), (105, [math.inf, 0.0, 0.0, 0.0]), (106, [0.3, -0.3, 0.1, -0.1])]
    table = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
    assigned, clusters = cluster_vectors(table, dimensions=4, clusters=5, rounds=3)
    expected, centroids = brute_force(rows, 4, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in clusters.orderBy("cluster").collect()] == centroids
    assert sum(r.n_vectors for r in clusters.collect()) == len(expected)


def test_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1e30], "", "", ""), (1, [0.5, 1e30], "", "", "")], SCHEMA)
    assigned, clusters = cluster_vectors(few, dimensions=2)
    assert [(r.cluster, r.distance) for r in assigned.collect()] == [(0, 0), (0, 0)]
    assert [r.n_vectors for r in clusters.orderBy("cluster").collect()] == [2, 0]
    assigned, clusters = cluster_vectors(few.limit(0), dimensions=2)
    assert assigned.columns == ["vec_id", "cluster", "distance"] and assigned.count() == clusters.count() == 0


def test_all_embeddings(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        expected, centroids = brute_force(rows, 64, 8, 10)
        got = embedding_clusters(spark, folder).collect()
        assert len(got) == sum(r[1] is not None for r in rows)
        assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
        assert {r.centroid_sha256 for r in got} <= {hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids}
        assert {r.inertia for r in got} == {sum(r.distance for r in got)}
        assert all(r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster) for r in got[:20])
