"""Vectors as whole numbers, and the means of their groups.

Whole numbers make distances and means exact, so that results do not depend on how
Spark splits and orders the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = "cell int, n long, totals array<long>"


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are neither null nor non-finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    """A row of ``width`` integers floor(``scale`` * x) for each vector; missing components
    are zero.  Fails if a squared distance between such rows could exceed 64 bits."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    scaled = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(scaled).max(initial=0) > 2.0**30 / max(width, 1) ** 0.5:
        raise ValueError("a vector component is too large for exact 64-bit distances")
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = scaled
    return out


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``left`` to the same row of ``right``."""
    gap = left - right
    return np.einsum("...i,...i->...", gap, gap)


def sums_by_cell(values: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
    """A row for each cell in use: how many rows of ``values`` it has, and their sum."""
    order = np.argsort(cells, kind="stable")
    used, first, sizes = np.unique(cells[order], return_index=True, return_counts=True)
    totals = (np.add.reduceat(values[order], first, axis=0, dtype=np.int64) if len(used) else values[:0]).astype(np.int64)
    lists = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * values.shape[1], totals.ravel())
    return pa.record_batch({"cell": used.astype(np.int32), "n": sizes.astype(np.int64), "totals": lists})


def moved_to_means(points: np.ndarray, sums: DataFrame) -> np.ndarray:
    """``points`` with each one whose cell has rows in ``sums`` at the floor of their mean.
    One row a point comes to the driver, however many vectors there are."""
    width, out = points.shape[1], points.copy()
    totals = sums.groupBy("cell").agg(F.sum("n"), *(F.sum(F.get("totals", F.lit(i))) for i in range(width)))
    for cell, n, *total in totals.collect():
        out[cell] = [t // n for t in total]
    return out
