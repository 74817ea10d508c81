"""The gazetteer as the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.sinks.files import CSV_READ_OPTIONS

# Gazetteer columns the dimension needs, in the order they are checked.
REQUIRED_PLACE_COLUMNS = ["id", "name", "feature_id", "latitude", "longitude", "map"]

# The same columns as gazetteer files name them.
GAZETTEER_FILE_COLUMNS = ["id", "name", "feature.id", "latitude", "longitude", "map"]


class MissingColumnError(ValueError):
    """A required input column is absent."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail naming the first required column that ``df`` lacks (names compared exactly)."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise MissingColumnError(f"required column missing: {name}")


def place_dimension(places: DataFrame) -> DataFrame:
    """Six dimension columns from the gazetteer: ``climate_id`` (from ``id``),
    ``station_name`` (from ``name``), ``feature_id``, ``latitude``, ``longitude`` and
    ``map``.  Gazetteer files may call ``feature_id`` ``feature.id``.  Values are copied unchanged and repeated ids are kept."""
    places = trim_headers(places)
    if "feature_id" not in places.columns:
        places = places.toDF(*["feature_id" if c == "feature.id" else c for c in places.columns])
    require_columns(places, REQUIRED_PLACE_COLUMNS)
    return places.select(
        F.col("id").cast("string").alias("climate_id"),
        F.col("name").cast("string").alias("station_name"),
        F.col("feature_id").cast("string").alias("feature_id"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("map").cast("string").alias("map"))


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """A gazetteer CSV file or folder, all columns as text exactly as written; white space
    around header names is dropped and empty fields are null.  Fails naming the first
    missing column that the dimension needs."""
    places = trim_headers(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    require_columns(places, GAZETTEER_FILE_COLUMNS)
    return places.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in places.columns))


PLACE_DIMENSION_SQL = """
SELECT id AS climate_id, name AS station_name, feature_id, latitude, longitude, map FROM places
"""
