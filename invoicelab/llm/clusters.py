"""Clusters of vectors around centroids, found by Orchard's search.

Every centroid has a list of the others, nearest first. A vector walks the
list of the nearest centroid it knows; whenever it meets a nearer one it jumps
to that one's list, and it never looks at a centroid twice. By the triangle
inequality the walk can stop at the first centroid that is more than twice as
far from the current one as the vector is. All vectors of a batch take their
steps together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import checkpointed, read_corpus_table

#: Components beyond this have no exact squared distance in 64 bits.
LARGEST = 2**25


class Centroids:
    """Centroids with their neighbour lists; memory grows with the square of their number."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places
        gaps = np.stack([((places - c) ** 2).sum(axis=1) for c in places])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # A last gap that no vector can reach ends every list.
        self.gaps = np.pad(np.take_along_axis(gaps, self.order, 1), ((0, 0), (0, 1)), constant_values=2**63 - 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (the smaller number on a tie) and the squared distance to it."""
        n = len(vectors)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((vectors - self.places[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, len(self.places)), bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            met = self.order[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = ((vectors[rows] - self.places[met]) ** 2).sum(axis=1)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = met[nearer], found[nearer], 0
        return best, distance


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """Ids and vectors of ``size`` components, each turned into floor(scale * x); unusable vectors are left out."""
    whole = lambda x: F.floor(x.cast("double") * scale)
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))  # NaN is above all numbers
    return vectors.where((F.size(vector_col) == size) & usable).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: whole(x).cast("int")).alias("v")
    )


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _moved(rows: DataFrame, centroids: Centroids) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay.

    Each task adds up its own vectors, so one row per centroid and component
    leaves it, and as many reach the driver.
    """
    k, size = centroids.places.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            vectors = _matrix(batch, size)
            cluster = centroids.nearest(vectors)[0]
            count += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, vectors)
        cluster, part = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(part), pa.array(count[cluster]), pa.array(sums.ravel())], names=["cluster", "part", "n", "total"]
        )

    added = rows.mapInArrow(add_up, "cluster long, part long, n long, total long")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    places = centroids.places.copy()
    for row in added.groupBy("cluster", "part").agg(exact("n"), exact("total")).where("n > 0").collect():
        places[row["cluster"], row["part"]] = int(row["total"]) // int(row["n"])
    return places


def cluster_vectors(
    vectors: DataFrame,
    first: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids; also returns the centroids.

    Components are first turned into whole numbers, floor(``scale`` * x), so
    results do not depend on how rows are spread. The centroids start as the
    ``k`` vectors that come first by ``first``, an order over the column
    ``id``. Each of the ``rounds`` assigns all vectors and moves each
    centroid to the floor of its vectors' mean.

    Returns ``id_col``, ``cluster`` and the squared ``distance``, one row per
    usable row. Vectors that are null, have another number of components than
    ``size``, or have null or non-finite ones (or some beyond 2**25 after
    scaling) take no part. Repeated rows count each time, null ids come last
    among the first centroids, and with fewer than ``k`` vectors each is a
    centroid. Other columns are not read. ``vectors`` is read once a round.
    """
    rows = _whole_vectors(vectors, id_col, vector_col, size, scale)
    start = rows.orderBy(F.asc_nulls_last(first), "v").limit(k).select("v").collect()
    centroids = Centroids(np.array([r["v"] for r in start], np.int64).reshape(-1, size)) if start else None
    for _ in range(rounds if start else 0):
        centroids = Centroids(_moved(rows, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = centroids.nearest(_matrix(batch, size))
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], names=["id", "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"id {kind}, cluster long, distance long").withColumn("cluster", F.col("cluster").cast("int"))
    return assigned.withColumnRenamed("id", id_col), centroids.places if start else np.zeros((0, size), np.int64)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia and a digest of its centroid.

    The centroids start at the embeddings whose ids have the smallest hashes.
    """
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    assigned, centroids = cluster_vectors(read_corpus_table(spark, tables_dir, "embeddings"), by_hash)
    assigned = checkpointed(assigned)
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, whatever the number of vectors.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
