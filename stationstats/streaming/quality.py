"""Continuous per-unit quality records over the current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationstats.operators.quality_counts import COUNTS_SCHEMA, quality_counts, quality_from_counts
from stationstats.plans.landing import Landing
from stationstats.streaming.upsert import read_arrivals, run_until_caught_up


def stream_quality_report(spark: SparkSession, source_path: str, schema: StructType,
                          state_path: str, checkpoint_path: str, max_files: int = 1) -> DataFrame:
    """Keep quality records current as fetches stream in.  Only counts are stored; a newer
    fetch of a unit replaces that unit's counts and an older one is ignored, so no micro-batch
    reads earlier readings or writes other units again.  Returns the records once the stream
    has caught up."""
    store = Landing(spark, state_path, StructType.fromDDL(COUNTS_SCHEMA), reduce=quality_counts)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, label=f"micro-batch-{batch_id}")

    run_until_caught_up(read_arrivals(spark, source_path, schema, max_files), merge, checkpoint_path)
    return quality_from_counts(store.rows())
