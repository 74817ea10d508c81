"""Event-time windows over arriving readings, with a watermark for late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationstats.functions.numeric import valid_or_null
from stationstats.streaming.upsert import read_arrivals


def event_time(ts_ntz: str = "obs_ts"):
    """The local-standard reading hour as an instant (its wall clock read as UTC), the
    type event-time watermarks need; independent of the session time zone.  The time since
    1970 is taken over as a whole, many times faster than field by field."""
    since = F.col(ts_ntz) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros((since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint"))


def windowed_readings(stream: DataFrame, window: str = "1 hour", delay: str = "7 days") -> DataFrame:
    """Per station and event-time window: rows, usable values and their mean, minimum
    and maximum.  Rows whose time is older than the watermark (the latest time seen
    minus ``delay``) when they arrive are dropped; a window is emitted once the
    watermark passes its end."""
    v = valid_or_null("temp_c")
    return (stream.where(F.col("obs_ts").isNotNull())
            .withColumn("_event", event_time())
            .withWatermark("_event", delay)
            .groupBy("station_id", F.window("_event", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
                 F.avg(v).alias("avg_temp"), F.min(v).alias("min_temp"), F.max(v).alias("max_temp"))
            .select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_rows", "n_values", "avg_temp", "min_temp", "max_temp"))


def stream_hourly_watermark(spark: SparkSession, source_path: str, schema: StructType, out_path: str,
                            checkpoint_path: str, window: str = "1 hour", delay: str = "7 days",
                            max_files: int = 1) -> DataFrame:
    """Run :func:`windowed_readings` over arriving readings into a Parquet sink in append
    mode until caught up, and return what the sink holds."""
    windows = windowed_readings(read_arrivals(spark, source_path, schema, max_files), window, delay)
    query = (windows.writeStream.format("parquet").outputMode("append").option("path", out_path)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path)
