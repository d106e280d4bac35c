"""Cluster vectors around centroids in exact integer arithmetic.

Every vector keeps its dot product with each centroid. When centroids move, only the
components that changed are multiplied again, and the nearest centroid follows from the
products. Integers make the result independent of how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import written

SCALE = 1024  # steps between two whole numbers


def to_integers(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and the ``vector`` floor(SCALE * embedding), where all components are finite numbers.

    Vectors of another length are left out, and so are those so large (2 ** 17 in 64
    dimensions) that a squared distance would not fit into a long.
    """
    limit = 2.0**30 / dimensions**0.5 / SCALE
    kept = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.abs(x) < limit)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(kept).select("vec_id", vector.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors with the least hash of seed and id, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def update_products(state: DataFrame, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Bring ``products`` up to date after a ``change`` of the centroids, and choose ``cluster`` again.

    Adds the squared ``distance``. Without ``products`` all centroids were zero before.
    """
    changed = [(j, np.flatnonzero(row)) for j, row in enumerate(change) if row.any()]
    norms = (centroids**2).sum(1)
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            vectors = batch["vector"].flatten().to_numpy().reshape(rows, dimensions).astype(np.int64)
            if "products" in batch.schema.names:
                products = batch["products"].flatten().to_numpy().reshape(rows, count).copy()
            else:
                products = np.zeros((rows, count), np.int64)
            for j, places in changed:
                products[:, j] += vectors[:, places] @ change[j, places]
            apart = norms - 2 * products  # squared distance less the vector's own square
            cluster = apart.argmin(1)
            distance = (vectors**2).sum(1) + apart[np.arange(rows), cluster]
            ends = pa.array(np.arange(rows + 1) * count, pa.int32())
            kept = pa.ListArray.from_arrays(ends, pa.array(products.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], kept, pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "vector", "products", "cluster", "distance"],
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(run, f"vec_id {kind}, vector array<int>, products array<long>, cluster int, distance long")


def move_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [t // size for t in total]
    return moved


def cluster_vectors(
    vectors: DataFrame, count: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """Assign the vectors (``vec_id``, ``embedding``) to ``count`` centroids after ``rounds`` moves.

    Returns ``vec_id``, ``cluster`` and squared ``distance`` for every vector that
    ``to_integers`` keeps, and the centroids. A vector between equally near centroids goes to
    the first. Repeated rows are vectors of their own, and a NULL id is an id like any other.
    With fewer vectors than ``count`` each is a centroid, and an empty table gives no rows.
    The driver holds nothing but the centroids and the sums of their clusters.
    """
    state = to_integers(vectors, dimensions).persist(StorageLevel.MEMORY_AND_DISK)
    centroids = first_centroids(state, count, seed)
    if not len(centroids):
        return state.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []
    change = centroids
    for turn in range(rounds + 1):
        before, state = state, update_products(state, change, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        moved = move_centroids(state, centroids)
        before.unpersist()
        change = moved - centroids
        if turn == rounds or not change.any():
            break
        centroids = moved
    assigned = written(state.select("vec_id", "cluster", "distance"), "clusters")
    state.unpersist()
    return assigned, centroids.tolist()


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
