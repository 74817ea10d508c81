"""Readings and places as SQL tables that are clustered by station.

Most jobs join and group by station.  Over these tables they need no shuffle: all rows of
a station are in one bucket, and both tables have the same buckets.  That pays when a
table is read more often than it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.columns import PUBLISHED_COLUMNS
from stationstats.operators.monthly import monthly_rollup, normalise_observations, with_yoy_delta

READINGS_TABLE = "station_readings"
PLACES_TABLE = "station_places"

# Readings a bucket should hold; some hundred megabytes of Parquet.
ROWS_PER_BUCKET = 20_000_000


def store_by_station(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    """Create or replace the SQL table ``table`` at ``path`` with ``rows`` in ``buckets`` files,
    one a bucket, sorted by station."""
    (rows.repartition(buckets, "station_id").write.mode("overwrite").option("path", path)
     .bucketBy(buckets, "station_id").sortBy("station_id").saveAsTable(table))


def store_station_tables(current: DataFrame, links: DataFrame, places: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store current rows and each linked station's places under ``path``.  The number of
    buckets follows the number of rows unless given, with at least one for every core."""
    spark = current.sparkSession
    buckets = buckets or max(spark.sparkContext.defaultParallelism, current.count() // ROWS_PER_BUCKET + 1)
    store_by_station(current, READINGS_TABLE, f"{path}/readings", buckets)
    linked = links.join(places, F.col("link") == F.col("climate_id")).drop("link")
    store_by_station(linked, PLACES_TABLE, f"{path}/places", buckets)


def monthly_from_station_tables(spark: SparkSession) -> DataFrame:
    """The published monthly table from the stored tables: statistics, change to the year
    before and place.  Neither grouping nor join moves rows between tasks."""
    monthly = with_yoy_delta(monthly_rollup(normalise_observations(spark.table(READINGS_TABLE))))
    return monthly.join(spark.table(PLACES_TABLE), "station_id").select(*PUBLISHED_COLUMNS)
