"""Exact clustering of integer vectors around centroids.

Vectors are scaled to integers, so distances, sums and centroids have no rounding and a run
gives the same clusters however the rows are dealt.  Each vector keeps its squared length and
its dot product with every centroid.  When a centroid moves, only its components that changed
are multiplied again, and the nearest centroid follows from the dot products:
``|v - c|^2 = |v|^2 - 2 v.c + |c|^2``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import Rounds, spread

#: Components of larger size could give distances beyond 64 bits.
LARGEST = 1 << 26
#: Vectors whose dot products are held at once.
ROWS = 4096


def integer_vectors(rows: DataFrame, size: int, scale: int, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has exactly ``size`` finite components, with ``v``, the floor of
    ``scale`` times each.  Rows with null or other vectors go."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.filter((F.size(vector) == size) & F.coalesce(finite, F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    return whole.withColumn("v", F.when(fits, scaled).otherwise(F.raise_error(F.lit("a component is too large for exact 64-bit distances")).cast("array<long>")))


def seeds(vectors: DataFrame, key: str, clusters: int, seed: int) -> np.ndarray:
    """Vectors of the ``clusters`` smallest hashes of seed and key, one row each; a null key is
    never a seed.  Fewer vectors give fewer rows."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.select(digest.alias("_digest"), "v").filter("_digest is not null").orderBy("_digest", "v").limit(clusters).collect()
    return np.array([r["v"] for r in first], dtype=np.int64)


def _assign(rows: DataFrame, schema: str, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Dot products with the centroids, brought up to date by how they ``moved`` (None: made
    anew), and the nearest centroid of each vector."""
    lengths = (centroids**2).sum(axis=1)
    steps = [(k, at, delta[at]) for k, delta in enumerate(moved if moved is not None else centroids) if len(at := np.flatnonzero(delta))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                n = batch.num_rows
                # Column by column, so that a step reads only the components that changed.
                v = np.ascontiguousarray(batch.column("v").flatten().to_numpy().reshape(n, -1).T)
                if moved is None:
                    dots = np.zeros((len(centroids), n), dtype=np.int64)
                else:
                    dots = np.ascontiguousarray(batch.column("dots").flatten().to_numpy().reshape(n, -1).T)
                for k, at, delta in steps:
                    for j, d in zip(at, delta):
                        dots[k] += d * v[j]
                apart = lengths[:, None] - 2 * dots
                nearest = apart.argmin(axis=0)
                distance = (v**2).sum(axis=0) + apart[nearest, np.arange(n)]
                offsets = pa.array(np.arange(n + 1, dtype=np.int32) * len(centroids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"), batch.column("v"),
                        pa.ListArray.from_arrays(offsets, pa.array(dots.T.ravel())),
                        pa.array(nearest, pa.int32()), pa.array(distance),
                    ],
                    names=["id", "v", "dots", "cluster", "distance"],
                )

    return rows.mapInArrow(run, schema)


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean vector of each cluster; an empty one keeps its centroid.  Sums are
    formed within each task first, and one row a cluster reaches the driver."""
    sums = [F.sum(F.col("v")[j]).alias(f"s{j}") for j in range(centroids.shape[1])]
    new = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return new


def cluster(
    rows: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(key, cluster, distance, centroid)`` of every vector after ``rounds`` rounds.

    Vectors of ``size`` finite components take part, scaled to integers by ``scale``; others,
    nulls included, have no row.  The centroids start at the vectors with the smallest hashes
    of seed and key.  Ties go to the smaller cluster number.  ``distance`` is squared, in scaled
    units, and ``centroid`` is the cluster's.  Repeated rows and keys each count; a null key
    is clustered but never a seed.  An empty table, or one without keys, gives no rows.  Other
    columns are ignored.  Components so large that a distance may not fit 64 bits are an error.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType.simpleString()
    written = Rounds(spark, "centroids")
    picked = rows.select(F.col(key).alias("id"), F.col(vector).alias("embedding"))
    state = written.cut(spread(integer_vectors(picked, size, scale).select("id", "v")))
    centroids = seeds(state, "id", clusters, seed)
    schema = f"id {kind}, v array<long>, dots array<long>, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, centroid array<long>")
    moved = None
    for _ in range(rounds):
        state = written.cut(_assign(state, schema, centroids, moved), "dots")
        new = _means(state, centroids)
        centroids, moved = new, new - centroids
    final = written.cut(_assign(state, schema, centroids, moved).select("id", "cluster", "distance"))
    places = F.array(*[F.array(*[F.lit(x).cast("long") for x in c]) for c in centroids.tolist()])
    return final.select(F.col("id").alias(key), "cluster", "distance", F.element_at(places, F.col("cluster") + 1).alias("centroid"))


def with_inertia(clustered: DataFrame) -> DataFrame:
    """``clustered`` with ``cluster_inertia`` and ``inertia``: its distances summed over each
    cluster and over all.  Clusters are few, so their sums are broadcast."""
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return clustered.join(F.broadcast(sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))), "cluster")


def digest_of(vector: Column) -> Column:
    """SHA-256, in lower-case hex, of a vector's components in decimal, joined by commas."""
    return F.sha2(F.array_join(F.transform(vector, lambda x: x.cast("string")), ","), 256)
