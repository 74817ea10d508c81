"""Grouping vectors around centroids, with the nearest centroid found in a vantage-point tree.

Each round builds a tree over the centroids and broadcasts it.  An inner node holds one
centroid and splits the others by their distance to it; by the triangle inequality that
bounds how near a branch can be.  Every vector visits the branches with the least bound
first and stops when no other can hold a centroid as near as the best one.  Bounds equal
to the best distance are visited too, so that ties go to the smallest number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stationstats.llm.frames import column, unpacked
from stationstats.llm.vectors import SUMS, is_finite, moved_to_means, squared_distances, sums_by_cell, whole_numbers
from stationstats.session import checkpoint_dir

LEAF = 4
# Numbers that the bounds of one block of vectors may take.
BLOCK_BOUNDS = 1 << 20
# Bounds come from square roots; this covers their rounding.
SLACK = 1e-9


@dataclass
class Node:
    """``points`` are compared with each vector that comes here.  Of an inner node that is
    one, and each branch has the least and greatest distance of its centroids to it."""

    points: np.ndarray
    branches: list[tuple[int, float, float]] = field(default_factory=list)


class VantageTree:
    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self.grow(np.arange(len(centroids)))

    def grow(self, members: np.ndarray) -> int:
        """Add a node over ``members`` and return its number."""
        number = len(self.nodes)
        self.nodes.append(Node(members))
        if len(members) > LEAF:
            point, others = members[:1], members[1:]
            distances = np.sqrt(squared_distances(self.centroids[others], self.centroids[point]))
            order = np.argsort(distances, kind="stable")
            self.nodes[number].points = point
            for part in np.array_split(order, 2):
                self.nodes[number].branches.append((self.grow(others[part]), distances[part].min(), distances[part].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and the squared distance to it."""
        size = max(1, BLOCK_BOUNDS // len(self.nodes))
        parts = [self.search(vectors[at:at + size]) for at in range(0, len(vectors), size)]
        return (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in (0, 1))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        chosen = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            going = bound <= np.sqrt(best[active])
            active, node, bound = active[going], node[going], bound[going]
            bounds[active, node] = np.inf
            for number in np.unique(node):
                here = self.nodes[number]
                rows, least = active[node == number], bound[node == number]
                for point in here.points:
                    distance = squared_distances(vectors[rows], self.centroids[point])
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (point < chosen[rows]))
                    best[rows[nearer]], chosen[rows[nearer]] = distance[nearer], point
                for branch, low, high in here.branches:
                    away = np.sqrt(distance)
                    gap = np.maximum(low - away, away - high) - SLACK * (away + high)
                    bounds[rows, branch] = np.maximum(least, gap)
        return chosen, best


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, scale: float, width: int, seed: int = 1, id: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without the vector itself but with ``cluster``, the number of its nearest
    centroid, and ``distance``, squared; and the centroids, one a row.

    Components count as floor(``scale`` * x).  Centroids start as the ``k`` vectors whose
    ids hash smallest, and move ``rounds`` times to the floor of their vectors' mean; one
    without vectors stays.  Ties go to the smaller number.

    Vectors that are null, have not exactly ``width`` components, or hold a null or
    non-finite one are left out.  Repeated rows count each; null ids hash last; fewer than
    ``k`` vectors are as many centroids, and an empty table has none.  Other columns may
    have any name; ones named like the results are replaced.  Components too large for
    exact 64-bit distances raise an error.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    others = [column(c) for c in vectors.columns if c != vector]
    rows = vectors.where((F.size(column(vector)) == width) & is_finite(column(vector))).select(
        F.struct(*others).alias("row"), column(vector).alias("vector"))
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), column("row")[id].cast("string")).cast("binary"), 256)
    first = rows.select("vector", F.when(column("row")[id].isNotNull(), order).alias("order")).orderBy(F.asc_nulls_last("order"), "vector").limit(k)
    starts = [r["vector"] for r in first.collect()]
    centroids = whole_numbers(pa.array(starts, pa.list_(pa.float64())), scale, width)
    schema = StructType([rows.schema["row"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not len(centroids):
        return unpacked(spark.createDataFrame([], schema), vectors.drop(vector)), centroids

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(VantageTree(centroids))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = whole_numbers(batch["vector"], scale, width)
                yield sums_by_cell(numbers, next(iter(shared.value.nearest(numbers))))

        centroids = moved_to_means(centroids, rows.select("vector").mapInArrow(sums, SUMS))
    final = spark.sparkContext.broadcast(VantageTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = final.value.nearest(whole_numbers(batch["vector"], scale, width))
            yield pa.record_batch({"row": batch["row"], "cluster": cluster.astype(np.int32), "distance": distance})

    return unpacked(rows.mapInArrow(assigned, schema), vectors.drop(vector)), centroids
