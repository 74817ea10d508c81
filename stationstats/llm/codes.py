"""Vectors compressed to one byte a part, each naming an entry of that part's codebook.

Finding the nearest of many entries is most of the work, so distances to a few fixed
*pivots* rule entries out.  A part's distances to the pivots never change and are computed
once, with the table that all rounds read; the entries' are computed each round.  How much
the two differ is a lower bound for the distance between part and entry.  A part meets the
entry with the least bound first, and then only those whose bound is within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stationstats.llm.frames import column, unpacked
from stationstats.llm.vectors import SUMS, is_finite, moved_to_means, squared_distances, sums_by_cell, whole_numbers
from stationstats.session import checkpoint_dir

PIVOTS = 8
# Parts compared with all entries at a time.
BLOCK = 1 << 10
# Distances to pivots are kept in 32 bits; this covers their rounding.
SLACK = 1e-6


def spread_points(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of ``points``, each the farthest from those before it."""
    chosen, gap = [0], squared_distances(points, points[0])
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(points[:, None], pivots)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, book_to_pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """The index in ``book`` of the entry nearest to each part, and the squared distance."""
    bounds = np.zeros((len(parts), len(book)), np.float32)
    for own, others in zip(to_pivots.T, book_to_pivots.T):
        np.maximum(bounds, np.abs(own[:, None] - others), out=bounds)
    near = bounds.argmin(axis=1)
    reach = np.sqrt(squared_distances(parts, book[near]))
    slack = SLACK * (reach + to_pivots.max(axis=1) + book_to_pivots.max())
    rows, entries = np.nonzero(bounds <= (reach + slack).astype(np.float32)[:, None])
    exact = squared_distances(parts[rows], book[entries])
    # Every part has its first entry among these, and entries are in order: of equal ones the first counts.
    first = np.searchsorted(rows, np.arange(len(parts)))
    least = np.minimum.reduceat(exact, first)
    places = np.flatnonzero(exact == least[rows])
    return entries[places[np.searchsorted(rows[places], np.arange(len(parts)))]], least


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024.0,
                     id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without the vector itself but with ``code``, one byte a part, and
    ``error``, the squared distance to what the code stands for; and the codebooks, an array
    of parts, entries and components.

    Components count as floor(``scale`` * x), and each vector is cut into ``parts`` equal
    parts.  The codebooks start as the vectors with the smallest ids, up to ``entries`` of
    256 at most, and entries move ``rounds`` times to the floor of their parts' mean; unused
    ones stay.  Ties go to the lower index.

    Vectors that are null or hold a null or non-finite component are left out; shorter ones
    count as filled up with zeros.  Repeated rows count each; null ids come last; an empty
    table stays empty.  Other columns may have any name; ones named like the results are
    replaced.  Components too large for exact 64-bit distances raise an error.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    others = [column(c) for c in vectors.columns if c != vector]
    rows = vectors.where(is_finite(column(vector))).select(F.struct(*others).alias("row"), column(vector).alias("vector"))
    schema = StructType([rows.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    starts = [r["vector"] for r in rows.orderBy(F.asc_nulls_last(column("row")[id]), "vector").limit(entries).select("vector").collect()]
    if not starts:
        return unpacked(spark.createDataFrame([], schema), vectors.drop(vector)), np.zeros((parts, 0, 0), np.int64)
    size = -(-rows.agg(F.max(F.size("vector"))).first()[0] // parts)
    books = whole_numbers(pa.array(starts, pa.list_(pa.float64())), scale, parts * size)
    books = np.ascontiguousarray(books.reshape(len(starts), parts, size).transpose(1, 0, 2))
    pivots = [spread_points(book, PIVOTS) for book in books]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["vector"], scale, parts * size)
            cut = numbers.reshape(-1, parts, size)
            away = np.concatenate([distances(cut[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield pa.record_batch({"row": batch["row"], "numbers": [r.tobytes() for r in numbers.astype("<i4")],
                                   "to_pivots": [r.tobytes() for r in away.astype("<f4")]},
                                  schema=pa.schema([("row", batch["row"].type), ("numbers", pa.binary()), ("to_pivots", pa.binary())]))

    table = rows.mapInArrow(measured, StructType([
        rows.schema["row"], StructField("numbers", BinaryType()), StructField("to_pivots", BinaryType())])).checkpoint()

    def coded(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Place, part, the parts themselves, their entries and squared distances, a block at a time."""
        numbers = np.frombuffer(b"".join(batch["numbers"].to_pylist()), "<i4").reshape(-1, parts, size)
        # Half as wide where squared distances fit, which takes less time.
        greatest = max(float(np.abs(m).max(initial=0)) for m in (numbers, books))
        numbers = numbers.astype(np.int32 if size * (2 * greatest) ** 2 < 2**31 else np.int64)
        books = books.astype(numbers.dtype)
        away = np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), "<f4").reshape(len(numbers), -1)
        ends = np.cumsum([0, *map(len, pivots)])
        for p in range(parts):
            to_pivots = distances(books[p], pivots[p])
            for at in range(0, len(numbers), BLOCK):
                some = numbers[at:at + BLOCK, p]
                yield at, p, some, *nearest_entries(some, away[at:at + BLOCK, ends[p]:ends[p + 1]], books[p], to_pivots)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, p, some, entry, _ in coded(batch, books):
                    yield sums_by_cell(some, entry + p * len(starts))

        flat = moved_to_means(books.reshape(-1, size), table.select("numbers", "to_pivots").mapInArrow(sums, SUMS))
        books = flat.reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for at, p, some, entry, away in coded(batch, books):
                codes[at:at + len(some), p] = entry
                error[at:at + len(some)] += away
            yield pa.record_batch({"row": batch["row"], "code": [c.tobytes() for c in codes], "error": error},
                                  schema=pa.schema([("row", batch["row"].type), ("code", pa.binary()), ("error", pa.int64())]))

    return unpacked(table.mapInArrow(encode, schema), vectors.drop(vector)), books
