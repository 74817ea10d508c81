"""Enrichment of monthly rows with gazetteer places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.columns import PUBLISHED_COLUMNS
from stationstats.operators.current import CURRENT_ROWS_SQL
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.operators.monthly import YOY_DELTA_SQL
from stationstats.session import checkpoint_dir
from stationstats.sources.places import PLACE_DIMENSION_SQL
from stationstats.sources.registry import STATION_LINKS_SQL

# The gazetteer is a fixed reference table; this bounds what is broadcast of it.
MAX_BROADCAST_PLACES = 5_000_000
# Pairs of a month and a place that one task makes, and so rows of a written file.
PAIRS_PER_TASK = 500_000


def station_monthly_keyed(monthly: DataFrame, links: DataFrame, places: DataFrame,
                          max_broadcast_places: int = MAX_BROADCAST_PLACES, also: tuple[str, ...] = ()) -> DataFrame:
    """Monthly rows (with deltas) joined to each station's place through its registry
    link.  Stations without a usable link, and links that match no place, drop out; a
    place listed twice gives two rows.  Links and places (both dimension-sized) are
    joined first; the resulting station-to-place table is broadcast after a size
    check, so the monthly rows are never shuffled for the join.  Columns of ``monthly``
    named in ``also`` come first."""
    station_place = (links.where(F.col("link").isNotNull())
                     .join(places, F.col("link") == F.col("climate_id"))
                     .drop("link"))
    station_place = broadcast_if_bounded(station_place, max_broadcast_places)
    return monthly.join(station_place, "station_id").select(*also, *PUBLISHED_COLUMNS)


def station_monthly_cross(monthly: DataFrame, places: DataFrame,
                          max_broadcast_places: int = MAX_BROADCAST_PLACES) -> DataFrame:
    """Every monthly row paired with every place, as a constant-key join does: M x G
    rows, station_id dropped, so every place name receives every station's months.
    The bounded gazetteer is broadcast into a nested-loop join; the monthly side
    streams.  Few months make many pairs, so they are dealt to tasks by the number of pairs."""
    checkpoint_dir(monthly.sparkSession)
    months, n = monthly.checkpoint(), places.count()
    dim = F.broadcast(places) if n <= max_broadcast_places else places
    tasks = months.count() * n // PAIRS_PER_TASK + 1
    return months.repartition(tasks).crossJoin(dim).select(*PUBLISHED_COLUMNS)


def attach_places(monthly: DataFrame, places: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """The published table: monthly rows joined to places through ``links``
    (``station_id, link``) when a mapping is given, else crossed with every place."""
    if links is None:
        return station_monthly_cross(monthly, places)
    return station_monthly_keyed(monthly, links, places)


def unlinked_stations(current: DataFrame, links: DataFrame, places: DataFrame) -> DataFrame:
    """Stations with current rows that cannot be enriched, with the reason:
    ``unregistered`` (no registry row), ``no_link`` (blank link) or ``unknown_place``
    (no place has that id)."""
    stations = current.select("station_id").distinct()
    place_ids = places.select(F.col("climate_id").alias("link")).distinct().withColumn("_known", F.lit(True))
    registered = links.withColumn("_registered", F.lit(True))
    return (stations
            .join(registered, "station_id", "left")
            .join(place_ids, "link", "left")
            .select("station_id",
                    F.when(F.col("_registered").isNull(), "unregistered")
                     .when(F.col("link").isNull(), "no_link")
                     .when(F.col("_known").isNull(), "unknown_place").alias("reason"),
                    "link")
            .where(F.col("reason").isNotNull()))


_PUBLISHED_SELECT = ", ".join(
    [f"p.{c}" for c in ["station_name", "climate_id", "latitude", "longitude"]]
    + ["m.date_month", "p.feature_id", "p.map", "m.temperature_celsius_avg",
       "m.temperature_celsius_min", "m.temperature_celsius_max", "m.temperature_celsius_yoy_avg"])

STATION_MONTHLY_KEYED_SQL = f"""
SELECT {_PUBLISHED_SELECT}
FROM ({YOY_DELTA_SQL}) m
JOIN ({STATION_LINKS_SQL}) l ON l.station_id = m.station_id
JOIN ({PLACE_DIMENSION_SQL}) p ON p.climate_id = l.link
"""

STATION_MONTHLY_CROSS_SQL = f"""
SELECT {_PUBLISHED_SELECT}
FROM ({YOY_DELTA_SQL}) m CROSS JOIN ({PLACE_DIMENSION_SQL}) p
"""

UNLINKED_STATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT station_id FROM ({CURRENT_ROWS_SQL}) c),
l AS ({STATION_LINKS_SQL})
SELECT s.station_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM station_registry r WHERE r.station_id = s.station_id) THEN 'unregistered'
            WHEN l.link IS NULL THEN 'no_link'
            ELSE 'unknown_place' END AS reason,
       l.link
FROM s LEFT JOIN l USING (station_id)
WHERE l.link IS NULL OR NOT EXISTS (SELECT 1 FROM places p WHERE p.id = l.link)
"""
