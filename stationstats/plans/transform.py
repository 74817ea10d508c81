"""The transformation job: feed files to monthly statistics with deltas, crossed with
the gazetteer and published as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.operators import enrich, monthly
from stationstats.sinks.files import read_published_csv, write_csv_folder
from stationstats.sources import feed
from stationstats.sources.places import place_dimension


def chosen_columns(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """``station_id, _t, _v``: time and measure chosen once for all ``lines``.

    ``flags`` is one row: ``_lst``, whether any line has the LST time column, and ``_temp``,
    whether any file has a ``Temp (°C)`` column.  With the first, lines from files without
    that time have none; without the second, the measure is ``Mean Temp (°C)``.  Lines
    lacking either drop out."""
    obs = lines.crossJoin(F.broadcast(flags))
    t = F.when(~F.coalesce("_lst", F.lit(False)) | (F.col("time_header") == feed.TIME_HEADERS[0]), F.col("obs_ts"))
    v = F.when(F.coalesce("_temp", F.lit(False)), F.col("temp_c")).otherwise(F.col("mean_temp_c"))
    return (obs.select("station_id", t.alias("_t"), v.alias("_v"))
            .where(F.col("_t").isNotNull() & F.col("_v").isNotNull() & ~F.isnan("_v")))


def chosen_observations(parsed: DataFrame) -> DataFrame:
    """The chosen time and measure of all data lines of parsed feed files."""
    flags = feed.accepted_files(parsed).agg(
        F.max((F.col("time_header") == feed.TIME_HEADERS[0]) & (F.size("rows") > 0)).alias("_lst"),
        F.max(F.col("temp_idx") > 0).alias("_temp"))
    return chosen_columns(feed.feed_observations(parsed), flags)


def transform(feed_files: DataFrame, places: DataFrame, out_path: str) -> DataFrame:
    """Run the transformation and write the published CSV folder at ``out_path``;
    returns the published rows read back."""
    return publish(feed.parse_current_files(feed_files), places, out_path)


def publish(parsed: DataFrame, places: DataFrame, out_path: str) -> DataFrame:
    """As :func:`transform`, from parsed feed files."""
    dim = place_dimension(places)
    feed.check_inputs(parsed)
    rolled = monthly.monthly_rollup(chosen_observations(parsed), time_col="_t", value_col="_v")
    published = enrich.station_monthly_cross(monthly.with_yoy_delta(rolled), dim)
    write_csv_folder(published, out_path)
    return read_published_csv(parsed.sparkSession, out_path)
