"""Continuous merge of arriving fetches into the current-rows landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationstats.plans.landing import Landing


def read_arrivals(spark: SparkSession, source_path: str, schema: StructType | str, max_files: int = 1) -> DataFrame:
    """The Parquet files arriving in ``source_path`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false").parquet(source_path))


def run_until_caught_up(stream: DataFrame, handler, checkpoint_path: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_latest_fetch_upsert(spark: SparkSession, source_path: str, schema: StructType,
                               target_path: str, checkpoint_path: str, max_files: int = 1) -> DataFrame:
    """Merge each micro-batch of readings into the landing at ``target_path``: a fetch
    replaces its unit only when newer than the fetch the unit holds.  Returns the
    landing's current rows once the stream has caught up."""
    landing = Landing(spark, target_path, schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        landing.apply(batch, label=f"micro-batch-{batch_id}")

    run_until_caught_up(read_arrivals(spark, source_path, schema, max_files), merge, checkpoint_path)
    return landing.rows()
