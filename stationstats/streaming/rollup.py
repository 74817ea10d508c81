"""Continuous monthly rollup in which a newer fetch replaces its unit's contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationstats.columns import MONTHLY_COLUMNS, UNIT
from stationstats.functions.numeric import valid_or_null
from stationstats.plans.landing import Landing
from stationstats.streaming.upsert import read_arrivals, run_until_caught_up

# Per unit and calendar month of the reading time: the unit's fetch and its partial
# sums.  A unit without usable readings keeps one row with n = 0, so its partition
# is rewritten when it changes.
PARTIALS_SCHEMA = (
    "station_id string, data_year int, req_month int, fetch_id bigint, year int, month int, "
    "n bigint, total double, lo double, hi double")


def unit_month_partials(rows: DataFrame) -> DataFrame:
    """Partial aggregates of the winning fetches' rows per unit and calendar month."""
    v = F.when(F.col("obs_ts").isNotNull(), valid_or_null("temp_c"))
    return (rows.groupBy(*UNIT, "fetch_id", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"))
            .agg(F.count(v).alias("n"), F.sum(v).alias("total"), F.min(v).alias("lo"), F.max(v).alias("hi")))


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly mean, minimum and maximum per station from the current partials."""
    return (partials.where(F.col("n") > 0)
            .groupBy("station_id", "year", "month")
            .agg((F.sum("total") / F.sum("n")).alias("temperature_celsius_avg"),
                 F.min("lo").alias("temperature_celsius_min"),
                 F.max("hi").alias("temperature_celsius_max"))
            .withColumn("date_month", F.format_string("%04d-%02d", "year", "month"))
            .select(*MONTHLY_COLUMNS))


def stream_monthly_rollup(spark: SparkSession, source_path: str, schema: StructType,
                          state_path: str, checkpoint_path: str, max_files: int = 1) -> DataFrame:
    """Keep the monthly rollup current as fetches stream in.  State is one row of
    partials per unit and month; a newer fetch of a unit replaces its partials and an
    older one is ignored, so the result does not depend on how the stream is cut."""
    store = Landing(spark, state_path, StructType.fromDDL(PARTIALS_SCHEMA), reduce=unit_month_partials)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, label=f"micro-batch-{batch_id}")

    run_until_caught_up(read_arrivals(spark, source_path, schema, max_files), merge, checkpoint_path)
    return rollup_from_partials(store.rows())
