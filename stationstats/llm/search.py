"""Exact nearest vectors by inner product, with MaxScore pruning.

Each dimension is a term of the query whose posting list holds the vectors' components.
Per shard of vectors a term has an upper and a lower bound.  Terms with the widest bounds
are *essential*: a vector that gets their least cannot reach the results even with the most
of all others.  Essential postings are added up for every vector; the other terms are
probed a few at a time, and only for vectors that can still reach the k-th best score.
Shards are searched apart and their best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.frames import column

SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 12
SEEDS = 256
PROBED = 8

HITS = "query_id long, vec_id long, score long"


def integers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """A row of floor(scale * x) for each vector; shorter vectors are filled with zeros."""
    lists = vectors.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return out


def search(ids: np.ndarray, postings: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` vectors (columns of ``postings``) that score highest,
    ties to the smaller id; rows with the id ``own`` take no part."""
    bounds = np.sort(np.stack([postings.min(axis=1) * query, postings.max(axis=1) * query]), axis=0)
    terms = np.argsort(bounds[0] - bounds[1], kind="stable")
    least = np.append(0, np.cumsum(bounds[0][terms]))
    most = np.append(0, np.cumsum(bounds[1][terms][::-1]))[::-1]  # of the terms from here on
    seeds = query @ postings[:, :SEEDS]
    seeds = np.sort(seeds[ids[:SEEDS] != own])
    reach = seeds[-k] if len(seeds) >= k else least[-1]
    essential = int(np.argmax(least + most < reach)) if (least + most < reach).any() else len(terms)
    score = np.zeros(len(ids), postings.dtype)
    for term in terms[:essential]:
        score += query[term] * postings[term]
    left = np.flatnonzero((score + most[essential] >= reach) & (ids != own))
    score = score[left]
    for at in range(essential, len(terms), PROBED):
        some = terms[at:at + PROBED]
        score = score + query[some] @ postings[np.ix_(some, left)]
        close = score + most[min(at + PROBED, len(terms))] >= reach
        left, score = left[close], score[close]
    best = np.lexsort((ids[left], -score))[:k]
    return ids[left[best]], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256.0, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Components count as floor(``scale`` * x) and must keep scores within 64 bits.  Ties go
    to the smaller id, and a query's own id is no result.  Rows with a null id, a null
    vector, or a null or non-finite component take no part; missing components of a shorter
    vector are zero.  Of queries with one id the smallest vector counts; repeated vectors
    are results each.  Fewer than ``k`` others give fewer rows, an empty table none.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(column(id).cast("long").alias("id"), column(vector).alias("vector")).where("id is not null").where(finite)

    def find(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        rows = integers(candidates["vector"], scale)
        wanted = integers(asked["vector"], scale)
        size = max(rows.shape[1], wanted.shape[1])
        rows, wanted = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (rows, wanted))
        # Sums that fit a double exactly are faster that way.
        if float(np.abs(rows).max(initial=0)) * np.abs(wanted).max(initial=0) * size < 2**53:
            rows, wanted = rows.astype(np.float64), wanted.astype(np.float64)
        ids, postings = candidates["id"].to_numpy(), np.ascontiguousarray(rows.T)
        names = asked["id"].to_numpy()
        hits = [search(ids, postings, own, query, k) for own, query in zip(names, wanted)] if len(ids) and size else []
        return pa.table({"query_id": np.repeat(names[:len(hits)], [len(h) for h, _ in hits]),
                         "vec_id": np.concatenate([h for h, _ in hits] or [np.empty(0, np.int64)]),
                         "score": np.concatenate([s for _, s in hits] or [np.empty(0)]).astype(np.int64)})

    candidates, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    # The query set meets every shard once, a block of queries at a time.
    placed = candidates.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    hits = placed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda left, right: find(left, right), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
