"""Join and ranking helpers that keep plans safe at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.session import checkpoint_dir

# Rows a small side may have to be broadcast; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, with a broadcast hint only if it holds at most ``max_rows`` rows.

    The side is written to the shared checkpoint folder, counted there and read from there
    whether or not it is broadcast.  Nothing stays cached under its plan, so a later call
    over the same path computes it anew and sees files that have arrived since.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.limit(max_rows + 1).count() <= max_rows else kept


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, without a single-partition window.

    Rows are range-partitioned and sorted by ``order``; each partition numbers its rows
    and adds the row count of all partitions before it.  Only the per-partition counts
    (one row per partition) are combined in one place.
    """
    checkpoint_dir(df.sparkSession)
    # Materialise once, so both uses below see the same partition of every row.
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = sorted_df.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int"))
            .drop("_part", "_pos", "_offset"))
