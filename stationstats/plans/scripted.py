"""The scripted entry point: extraction and profiling first, then the transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.functions.names import name_station, name_year
from stationstats.plans.extract import land_and_profile
from stationstats.plans.transform import publish
from stationstats.sources.feed import parse_current_files


def select_files(feed_files: DataFrame, stations: list[str] | None = None,
                 years: list[int] | None = None) -> DataFrame:
    """Feed files of the chosen stations and years; all files by default."""
    out = feed_files
    if stations:
        out = out.where(name_station(F.col("file_name")).isin(stations))
    if years:
        out = out.where(name_year(F.col("file_name")).isin(years))
    return out


def scripted_run(feed_files: DataFrame, places: DataFrame, out_dir: str,
                 stations: list[str] | None = None, years: list[int] | None = None) -> DataFrame:
    """Run extraction (landing and quality records) and then, only if it succeeded, the
    transformation over the same files.  Returns the published rows."""
    out_dir = out_dir.rstrip("/")
    parsed = parse_current_files(select_files(feed_files, stations, years))
    land_and_profile(parsed, f"{out_dir}/raw", f"{out_dir}/quality", f"{out_dir}/rejected").count()
    return publish(parsed, places, f"{out_dir}/published")
