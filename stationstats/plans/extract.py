"""The extraction jobs over landed feed files: land accepted files, as typed rows with a
quality record each or with all of their fields, and keep rejected ones apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.sinks.files import write_partitioned
from stationstats.sources import feed

FILE_QUALITY_SCHEMA = (
    "file_name string, unit string, station_id string, year int, record_count bigint, "
    "null_counts map<string,bigint>, missing_dates array<date>, temperature_outliers bigint")


def extract_and_profile(feed_files: DataFrame, landing_path: str, quality_path: str, rejected_path: str) -> DataFrame:
    """Parse the current feed files and :func:`land_and_profile` them."""
    return land_and_profile(feed.parse_current_files(feed_files), landing_path, quality_path, rejected_path)


def land_and_profile(parsed: DataFrame, landing_path: str, quality_path: str, rejected_path: str) -> DataFrame:
    """Land the rows of accepted files partitioned by station and data year, and write one
    JSON quality record per accepted file with data lines.  Rejected files are
    quarantined whole: none of their rows land, and ``rejected_path`` holds their text and
    reason.  Returns the quality records read back from the JSON output."""
    write_partitioned(feed.feed_observations(parsed), landing_path, ["station_id", "data_year"])
    write_rejected(parsed, rejected_path)
    quality = feed.file_quality(parsed)
    (quality.withColumn("missing_dates", F.transform("missing_dates", lambda d: F.date_format(d, "yyyy-MM-dd")))
     .write.mode("overwrite").option("ignoreNullFields", "false").json(quality_path))
    return parsed.sparkSession.read.schema(FILE_QUALITY_SCHEMA).json(quality_path)


def write_rejected(parsed: DataFrame, path: str) -> None:
    """The rejected files of a run with their reason and text, replacing those of the last run."""
    feed.rejected_feed_files(parsed).join(parsed.select("file_id", "body"), "file_id").write.mode("overwrite").parquet(path)


def land_full_feed(feed_files: DataFrame, landing_path: str, rejected_path: str) -> DataFrame:
    """Land every field of every accepted current feed file in one table, whatever each
    file's header (see :func:`stationstats.sources.feed.feed_fields`), and the rejected
    files with their reason in another.  Both replace those of the last run.

    Fails when no file has a name that is scanned or every such file is rejected."""
    parsed = feed.parse_current_files(feed_files)
    feed.check_inputs(parsed)
    write_rejected(parsed, rejected_path)
    feed.feed_fields(parsed).write.mode("overwrite").parquet(landing_path)
    return parsed.sparkSession.read.parquet(landing_path)
