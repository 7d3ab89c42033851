"""Grouping vectors around centroids, each found by Orchard's search.

Every centroid has the list of all others, nearest first. A vector walks down
the list of its best centroid so far and moves to another's list as soon as that
one is closer. By the triangle inequality it can stop at the first entry further
from its centroid than twice its own distance. All distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_spark.llm.text import stored

# Below this size squared distances of up to 256 components, and four times those, fit into 64 bits.
LARGEST_COMPONENT = 2 ** 25


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


@dataclass
class Neighbours:
    """Centroids, and for each the others ordered by distance with their squared distances."""

    centroids: np.ndarray

    def __post_init__(self):
        gaps = np.stack([squared(self.centroids - one) for one in self.centroids])
        order = np.argsort(gaps, axis=1, kind="stable")
        k = len(gaps)
        self.order = order[order != np.arange(k)[:, None]].reshape(k, k - 1)
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of every vector, equal distances by smaller number, and the squared distance."""
        n, k = len(vectors), len(self.centroids)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = squared(vectors - self.centroids[0])
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while k > 1 and len(walking):
            at, own = place[walking], best[walking]
            going = at < k - 1
            going[going] = self.gaps[own[going], at[going]] <= 4 * distance[walking[going]]
            walking = walking[going]
            candidate = self.order[own[going], at[going]]
            place[walking] += 1
            fresh = ~visited[walking, candidate]
            rows, candidate = walking[fresh], candidate[fresh]
            visited[rows, candidate] = True
            found = squared(vectors[rows] - self.centroids[candidate])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (candidate < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = candidate[closer], found[closer], 0
        return best, distance


def whole_components(column: pa.Array, scale: int) -> np.ndarray:
    """Components as ``floor(scale * x)``, one row per vector."""
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(values).max(initial=0) >= LARGEST_COMPONENT:
        raise ValueError("vector components are too large for exact distances")
    return values.astype(np.int64).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
                    dimensions: int = 64, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster of every vector after ``rounds`` of moving the centroids to the means of their vectors.

    The first centroids are the vectors whose hash of seed and id is smallest; a
    smaller table has fewer. Means are rounded down, and a centroid without
    vectors stays where it is. Returns ``vec_id``, ``cluster``, ``distance``
    (squared, in units of 1/``scale``), ``cluster_inertia``, ``inertia`` and the
    ``centroid`` as an array.

    Vectors of another length, or with a null or non-finite component, take no
    part. Repeated rows each count and keep their row, a null id never starts a
    centroid, and an empty table gives no rows. Components of 2^25 or more after
    scaling stop the job, as their distances would not be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where((F.size(vector) == dimensions) & finite).select(F.col(vec_id).alias("vec_id"),
                                                                        F.col(vector).alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = (kept.where(F.col("vec_id").isNotNull()).orderBy(rank, "vec_id", "vector").limit(clusters)
             .select("vector").collect())
    id_type = kept.schema["vec_id"].dataType
    output = T.StructType([T.StructField("vec_id", id_type), T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType()), T.StructField("cluster_inertia", T.LongType()),
                           T.StructField("inertia", T.LongType()), T.StructField("centroid", T.ArrayType(T.LongType()))])
    if not first:
        return vectors.sparkSession.createDataFrame([], output)
    centroids = whole_components(pa.array([row["vector"] for row in first], pa.list_(pa.float64())), scale)
    for _ in range(rounds):
        centroids = _moved(kept, centroids, scale)
    placed = stored(_assigned(kept, centroids, scale), "clusters")
    # One row per centroid, however large the table is.
    totals = {row["cluster"]: row["total"]
              for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = vectors.sparkSession.createDataFrame(
        [(number, total, sum(totals.values()), centroids[number].tolist()) for number, total in totals.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(summary), "cluster").select(*output.names)


def _moved(kept: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round; every task adds up its own vectors first."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = Neighbours(centroids)
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            values = whole_components(batch.column(0), scale)
            near, _ = neighbours.nearest(values)
            count += np.bincount(near, minlength=len(centroids))
            np.add.at(total, near, values)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])
    parts = kept.select("vector").mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>")
    means = (parts.select("cluster", "n", F.posexplode("total").alias("component", "total"))
             .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    moved = centroids.copy()
    for row in means:
        moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def _assigned(kept: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = Neighbours(centroids)
        for batch in batches:
            near, distance = neighbours.nearest(whole_components(batch.column(1), scale))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    schema = T.StructType([kept.schema["vec_id"], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    return kept.mapInArrow(assign, schema)

