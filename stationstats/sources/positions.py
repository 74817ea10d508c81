"""Finding the place nearest to each station from the coordinates in its feed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.session import checkpoint_dir
from stationstats.sources.feed import accepted_files, field_value

LATITUDE_HEADER, LONGITUDE_HEADER = "Latitude (y)", "Longitude (x)"
EARTH_RADIUS_KM = 6371.0
# Edges of the cells that are searched one after the other, in radii of the earth: 32 km first.
CELL_EDGES = [0.005 * 4**i for i in range(5)]


def feed_positions(parsed: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude``: the pair that most data lines of a station's
    accepted files show, of equally frequent ones the least."""

    def number(header: str) -> Column:
        return field_value(F.col("_row"), F.array_position("header", header).cast("int")).try_cast("double")

    lines = accepted_files(parsed).select("station_id", "header", F.explode("rows").alias("_row"))
    pairs = lines.select("station_id", number(LATITUDE_HEADER).alias("latitude"), number(LONGITUDE_HEADER).alias("longitude"))
    counts = (pairs.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .groupBy("station_id", "latitude", "longitude").agg(F.count("*").alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("n"), "latitude", "longitude")).alias("best")
    return counts.groupBy("station_id").agg(best).select("station_id", "best.latitude", "best.longitude")


def with_cell(points: DataFrame, edge: float, name: str, around: bool = False) -> DataFrame:
    """``points`` with the cell of space that they lie in, or each cell ``around`` theirs."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    cells = [F.floor(axis / edge) for axis in axes]
    if not around:
        return points.withColumn(name, F.array(*cells))
    near = [F.array(*(c + F.lit(a) for c, a in zip(cells, step))) for step in ((x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1))]
    return points.withColumn(name, F.explode(F.array(*near)))


def distance_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(latitude), F.radians(to_latitude)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """``positions`` with ``nearest_id`` and ``nearest_km``, the place nearest to each and its
    distance; of equally near ones the least id.  Places without coordinates do not count.

    Stations meet the places in the cells around their own.  What is nearer than a cell's
    edge is certainly among them; stations without such a place go on to larger cells, the
    largest of which hold the whole earth.  So only remote stations meet many places."""
    checkpoint_dir(positions.sparkSession)
    located = places.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)").select(
        F.col("climate_id").alias("id"), "latitude", "longitude").distinct()
    left, found = positions, None
    for edge in CELL_EDGES:
        there = with_cell(located, edge, "cell").select("id", "cell", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
        km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        # Rounded to a micrometre, so that equal distances are ties.
        nearest = F.min(F.struct(F.round(km, 9).alias("rank"), "id", km.alias("km"))).alias("nearest")
        met = with_cell(left, edge, "cell", around=True).join(there, "cell").groupBy("station_id").agg(nearest)
        searched = left.join(met, "station_id", "left").checkpoint()
        # The straight line through the earth is shorter than the way over it.
        sure = F.lit(edge == CELL_EDGES[-1]) | F.coalesce(F.col("nearest.km") <= edge * EARTH_RADIUS_KM, F.lit(False))
        done = searched.where(sure).select("station_id", "latitude", "longitude", F.col("nearest.id").alias("nearest_id"), F.col("nearest.km").alias("nearest_km"))
        found = done if found is None else found.union(done)
        left = searched.where(~sure).drop("nearest")
        if left.isEmpty():
            break
    return found


def complete_mapping(mapping: DataFrame, positions: DataFrame, places: DataFrame) -> DataFrame:
    """The station ``mapping`` with each station's position and nearest place, which stands in
    where neither registry nor files name a known one: ``source`` is then ``position``."""
    near = nearest_places(positions, places)
    return mapping.join(near, "station_id", "left").select(
        "station_id", "latitude", "longitude", "nearest_id", "nearest_km", F.coalesce("climate_id", "nearest_id").alias("climate_id"),
        F.when(F.col("climate_id").isNotNull(), F.col("source")).when(F.col("nearest_id").isNotNull(), "position").otherwise("none").alias("source"))
