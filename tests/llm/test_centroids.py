"""Clusters of integer vectors against a plain version over small made-up rows."""

import hashlib
import math
import random

from sensorlog.llm import centroids


def plain_version(vectors, count, rounds, seed):
    """``vectors`` are (id, integers); returns their clusters with distances, and the centroids."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centers = [list(v) for _, v in order[:count]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centers)), key=lambda j: (apart(v, centers[j]), j))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v), []).append(v)
        for j, group in groups.items():
            centers[j] = [sum(x) // len(group) for x in zip(*group)]
    return sorted((i, nearest(v), apart(v, centers[nearest(v)])) for i, v in vectors), centers


def test_clusters_equal_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(6)], "x") for i in range(300)]
    rows += [(400 + i, [0.5] * 6, None) for i in range(60)] + [rows[3], rows[4]]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 5, "x"), (903, [1.0] * 5 + [None], "x"),
           (904, [math.nan] * 6, "x"), (905, [math.inf] + [0.0] * 5, "x"), (906, [1e30] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string")
    singles = {r.vec_id: r.embedding for r in table.collect()}
    whole = [(i, [math.floor(1024 * x) for x in singles[i]]) for i, _, _ in rows]
    for rounds in (0, 1, 10):
        got, centers = centroids.cluster_vectors(table, 8, rounds, 6, 3)
        expected, expected_centers = plain_version(whole, 8, rounds, 3)
        assert sorted(map(tuple, got.collect())) == expected and centers == expected_centers


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<double>")
    got, centers = centroids.cluster_vectors(table, 8, 10, 2)
    assert sorted(r.distance for r in got.collect()) == [0, 0] and len(centers) == 2
    got, centers = centroids.cluster_vectors(table.limit(0), 8, 10, 2)
    assert got.columns == ["vec_id", "cluster", "distance"] and got.count() == 0 and centers == []


def test_embeddings_are_all_clustered(spark, odd):
    got = centroids.cluster_embeddings(spark, odd).collect()
    vectors = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
               if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, centers = plain_version([(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in vectors], 8, 10, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, _, d in expected)}
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster) for r in got)
