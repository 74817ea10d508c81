"""Lineage carried by feed file names such as ``station_0020009_2023.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_scanned_name(name: Column) -> Column:
    """True when the raw scan picks the file up: the name matches ``station_*.csv``
    exactly, case-sensitive."""
    return name.startswith("station_") & name.endswith(".csv")


def name_parts(name: Column) -> Column:
    """The name without any lower-case ``.csv``, split on underscores."""
    return F.split(F.replace(name, F.lit(".csv"), F.lit("")), "_")


def name_station(name: Column) -> Column:
    """Second part of the name: the station id as text, leading zeros kept."""
    return F.try_element_at(name_parts(name), F.lit(2))


def name_year_text(name: Column) -> Column:
    return F.try_element_at(name_parts(name), F.lit(3))


def name_year(name: Column) -> Column:
    """Third part of the name as an int, or null when it is missing or not a whole number."""
    text = name_year_text(name)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def unit_key(station_id: Column, year: Column) -> Column:
    """Key of an ingest unit in quality output: ``station_<id>_<year>``."""
    return F.concat(F.lit("station_"), station_id, F.lit("_"), year.cast("string"))
