"""Station registry: which place each station links to and which years it is fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.functions.text import strip_ws


def latest_registration(registry: DataFrame) -> DataFrame:
    """One row per station: its registration with the greatest ``registered_at``."""
    return (registry.groupBy("station_id")
            .agg(F.max(F.struct("registered_at", "climate_id", "first_year", "last_year")).alias("_r"))
            .select("station_id", "_r.registered_at", "_r.climate_id", "_r.first_year", "_r.last_year"))


def station_links(registry: DataFrame) -> DataFrame:
    """``station_id, link``: the trimmed ``climate_id`` of each station's latest
    registration; null when it is null or blank."""
    latest = latest_registration(registry)
    link = strip_ws(F.col("climate_id"))
    return latest.select("station_id", F.when(link != "", link).alias("link"))


def station_mapping(registry: DataFrame, feed_ids: DataFrame, places: DataFrame) -> DataFrame:
    """The place of every station that the registry or the feed files know.

    ``feed_ids`` has the climate id that each station's files show, ``places`` the place
    dimension.  ``climate_id`` is the registry's id if a place has it, else that of the
    files if a place has it, else null; ``source`` says which.  ``agrees`` tells whether
    both ids are the same, null if either is missing."""
    known = places.select("climate_id").where("climate_id is not null").distinct()
    ids = (station_links(registry).withColumnRenamed("link", "registry_climate_id").join(feed_ids, "station_id", "full")
           .join(known.select(F.col("climate_id").alias("registry_climate_id"), F.lit(True).alias("_r")), "registry_climate_id", "left")
           .join(known.select(F.col("climate_id").alias("feed_climate_id"), F.lit(True).alias("_f")), "feed_climate_id", "left"))
    return ids.select(
        "station_id", "registry_climate_id", "feed_climate_id",
        F.when(F.col("_r"), F.col("registry_climate_id")).when(F.col("_f"), F.col("feed_climate_id")).alias("climate_id"),
        F.when(F.col("_r"), "registry").when(F.col("_f"), "feed").otherwise("none").alias("source"),
        (F.col("registry_climate_id") == F.col("feed_climate_id")).alias("agrees"))


LATEST_REGISTRATION_SQL = """
SELECT station_id, arg_max(climate_id, registered_at) AS climate_id,
       arg_max(first_year, registered_at) AS first_year, arg_max(last_year, registered_at) AS last_year
FROM station_registry GROUP BY station_id
"""

STATION_LINKS_SQL = f"""
SELECT station_id, nullif(trim(climate_id, ' \t\n\r'), '') AS link FROM ({LATEST_REGISTRATION_SQL}) r
"""
