"""Entry points of the form ``(spark, root) -> DataFrame``.

``root`` is a folder holding the landing tables as ``<name>.parquet``: ``readings``,
``feed_files``, ``fetch_log``, ``station_registry`` and ``places``.  Each function
works on whole tables; small sides and tables read several times are written to the
shared checkpoint folder while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import audit, changes, coverage, enrich, monthly, quality, reports, series
from stationstats.operators.current import current_rows
from stationstats.plans import analyse, extract, incremental, refresh, scripted, station_tables, transform
from stationstats.session import checkpoint_dir, work_dir
from stationstats.sinks import files as sinks
from stationstats.sources import feed, positions
from stationstats.sources.places import place_dimension as _place_dimension
from stationstats.sources.registry import station_links, station_mapping
from stationstats.sources.tables import read_table

# Fetches from here on count as new when published statistics are compared.
CHANGES_SINCE = "2024-01-01T00:00:00Z"


def current(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(read_table(spark, root, "readings"))


def places(spark: SparkSession, root: str) -> DataFrame:
    return _place_dimension(read_table(spark, root, "places"))


def links(spark: SparkSession, root: str) -> DataFrame:
    return station_links(read_table(spark, root, "station_registry"))


def written_once(df: DataFrame) -> DataFrame:
    """``df`` from the shared checkpoint folder, for plans that read it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def normalise_observations(spark: SparkSession, root: str) -> DataFrame:
    return monthly.normalise_observations(current(spark, root))


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_rollup(normalise_observations(spark, root))


def daily_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly.daily_summary(normalise_observations(spark, root))


def station_year_extremes(spark: SparkSession, root: str) -> DataFrame:
    return monthly.station_year_extremes(normalise_observations(spark, root))


def yoy_delta(spark: SparkSession, root: str) -> DataFrame:
    return monthly.with_yoy_delta(monthly_rollup(spark, root))


def yoy_gap_deltas(spark: SparkSession, root: str) -> DataFrame:
    return monthly.yoy_gap_deltas(monthly_rollup(spark, root))


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_climatology(monthly_rollup(spark, root))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly.temperature_trend(monthly_rollup(spark, root))


def station_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return series.level_shifts(monthly_rollup(spark, root))


def fill_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    return series.fill_missing_hours(normalise_observations(spark, root))


def publication_changes(spark: SparkSession, root: str, since: str = CHANGES_SINCE) -> DataFrame:
    return changes.publication_changes(read_table(spark, root, "readings"), since)


def place_dimension(spark: SparkSession, root: str) -> DataFrame:
    return places(spark, root)


def station_monthly_keyed(spark: SparkSession, root: str) -> DataFrame:
    return enrich.station_monthly_keyed(yoy_delta(spark, root), links(spark, root), places(spark, root))


def station_monthly_cross(spark: SparkSession, root: str) -> DataFrame:
    return enrich.station_monthly_cross(yoy_delta(spark, root), places(spark, root))


def unlinked_stations(spark: SparkSession, root: str) -> DataFrame:
    return enrich.unlinked_stations(current(spark, root), links(spark, root), places(spark, root))


def avg_temp_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_temp_by_station_year(station_monthly_keyed(spark, root))


def monthly_temp_variations(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_temp_variations(station_monthly_keyed(spark, root))


def yoy_temp_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.yoy_temp_change(station_monthly_keyed(spark, root))


def extreme_high_temps(spark: SparkSession, root: str) -> DataFrame:
    return reports.extreme_high_temps(station_monthly_keyed(spark, root))


def extreme_low_temps(spark: SparkSession, root: str) -> DataFrame:
    return reports.extreme_low_temps(station_monthly_keyed(spark, root))


def reports_over_cross(spark: SparkSession, root: str) -> DataFrame:
    """The five reports over the cross-joined publication, as one long table.  Every place
    has the same months there, so they are reported on once and then given to each place."""
    dim = places(spark, root)
    one_place = written_once(enrich.station_monthly_cross(yoy_delta(spark, root), dim.limit(1)))
    return reports.reports_long(reports.reports_for_every_place(reports.run_reports(one_place), dim))


# Quality of current rows per ingest unit.

def unit_record_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.unit_record_counts(current(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(current(spark, root))


def observed_span(spark: SparkSession, root: str) -> DataFrame:
    return quality.observed_span(current(spark, root))


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_days(current(spark, root))


def missing_day_runs(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_day_runs(current(spark, root))


def sigma_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.sigma_bounds(current(spark, root))


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.outlier_counts(current(spark, root))


def out_of_band_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_band_readings(current(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(current(spark, root))


def station_month_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_month_quality(current(spark, root))


def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_days(current(spark, root))


# Requests, coverage and refetch planning.

def request_grid(spark: SparkSession, root: str) -> DataFrame:
    return coverage.request_grid(read_table(spark, root, "station_registry"))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return coverage.fetch_outcomes(read_table(spark, root, "fetch_log"))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return coverage.fetch_failure_summary(read_table(spark, root, "fetch_log"))


def unit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage.unit_coverage(request_grid(spark, root), read_table(spark, root, "readings"),
                                  read_table(spark, root, "fetch_log"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return coverage.quality_gate(unit_coverage(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_gaps(unit_coverage(spark, root))


def stale_units(spark: SparkSession, root: str) -> DataFrame:
    return coverage.stale_units(read_table(spark, root, "readings"))


def refetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return coverage.refetch_requests(request_grid(spark, root), unit_coverage(spark, root),
                                     stale_units(spark, root))


# Audits of the landing log.

def exact_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return audit.exact_duplicate_readings(read_table(spark, root, "readings"))


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    return audit.conflicting_readings(current(spark, root))


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    return audit.reading_revisions(read_table(spark, root, "readings"))


def spillover_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.spillover_rows(current(spark, root))


def station_row_share(spark: SparkSession, root: str) -> DataFrame:
    return audit.station_row_share(current(spark, root))


def weather_condition_hours(spark: SparkSession, root: str) -> DataFrame:
    return audit.weather_condition_hours(current(spark, root))


# Feed files.

def parsed_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Current feed-file versions with their parsed layout and reject reason."""
    return feed.parse_feed_files(feed.current_feed_files(read_table(spark, root, "feed_files")))


def feed_observations(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_observations(parsed_feed_files(spark, root))


def rejected_feed_files(spark: SparkSession, root: str) -> DataFrame:
    return feed.rejected_feed_files(parsed_feed_files(spark, root))


def feed_header_signatures(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_header_signatures(parsed_feed_files(spark, root))


def file_name_lineage(spark: SparkSession, root: str) -> DataFrame:
    return feed.file_name_lineage(read_table(spark, root, "feed_files"))


def feed_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Quality records of the accepted feed files; nothing is landed or written."""
    return feed.file_quality(parsed_feed_files(spark, root))


def station_map(spark: SparkSession, root: str, parsed: DataFrame) -> DataFrame:
    """The place of each station by registry or feed files."""
    return station_mapping(read_table(spark, root, "station_registry"), feed.feed_climate_ids(parsed), places(spark, root))


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return changes.source_reconciliation(feed_observations(spark, root), current(spark, root))


# Jobs that write and read back.  Their folders are fresh ones under the session's
# shared checkpoint folder.


def monthly_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "published-csv")
    sinks.write_csv_folder(station_monthly_keyed(spark, root), path)
    return sinks.read_published_csv(spark, path)


def monthly_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyed publication written as CSV and loaded twice into ``weather_data``."""
    base = work_dir(spark, "table-load")
    sinks.write_csv_folder(station_monthly_keyed(spark, root), f"{base}/csv")
    sinks.load_table(spark, f"{base}/csv", analyse.TABLE_NAME, f"{base}/table")
    return sinks.load_table(spark, f"{base}/csv", analyse.TABLE_NAME, f"{base}/table")


def monthly_from_station_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current rows and places stored clustered by station, and the publication from them."""
    station_tables.store_station_tables(current(spark, root), links(spark, root), places(spark, root), work_dir(spark, "station-tables"))
    return station_tables.monthly_from_station_tables(spark)


def quality_report_json(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "quality-json")
    sinks.write_quality_json(quality.quality_report(current(spark, root)), path)
    back = sinks.read_quality_json(spark, path)
    return back.select("unit", "station_id", "year", "record_count",
                       F.size("null_counts").cast("int").alias("n_null_columns"),
                       F.size("missing_dates").cast("int").alias("n_missing_dates"),
                       "temperature_outliers")


def reports_json(spark: SparkSession, root: str) -> DataFrame:
    return analyse.write_reports_json(reports.run_reports(written_once(station_monthly_keyed(spark, root))),
                                      work_dir(spark, "reports-json"))


def analyse_and_report(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "analysis")
    sinks.write_csv_folder(station_monthly_keyed(spark, root), f"{base}/csv")
    return analyse.analyse(spark, f"{base}/csv", f"{base}/table", f"{base}/reports")


def build_station_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The stations' places, written as a table that replaces the earlier one."""
    path = work_dir(spark, "station-mapping")
    station_map(spark, root, parsed_feed_files(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def map_stations_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The stations' places, by position where no id is known, written as a table that
    replaces the earlier one."""
    path, parsed = work_dir(spark, "completed-mapping"), feed.parse_current_files(read_table(spark, root, "feed_files"))
    mapping = positions.complete_mapping(station_map(spark, root, parsed), positions.feed_positions(parsed), places(spark, root))
    mapping.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_reports(spark: SparkSession, root: str, since: str = CHANGES_SINCE) -> DataFrame:
    """Report figures that fetches from ``since`` on changed: the state is first built from the
    earlier ones and then brought up to date."""
    readings, state = read_table(spark, root, "readings"), work_dir(spark, "incremental")
    sides = links(spark, root), places(spark, root), state
    incremental.update_publication(readings.where(F.col("fetched_at") < F.lit(since).cast("timestamp")), *sides)
    return incremental.update_publication(readings, *sides)


def extract_and_profile(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "extract")
    return extract.extract_and_profile(read_table(spark, root, "feed_files"), f"{base}/raw", f"{base}/quality", f"{base}/rejected")


def land_full_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every accepted feed file, landed in one table."""
    base = work_dir(spark, "full-feed")
    return extract.land_full_feed(read_table(spark, root, "feed_files"), f"{base}/lines", f"{base}/rejected")


def transform_and_publish(spark: SparkSession, root: str) -> DataFrame:
    return transform.transform(read_table(spark, root, "feed_files"), read_table(spark, root, "places"),
                               work_dir(spark, "published"))


def scripted_run(spark: SparkSession, root: str) -> DataFrame:
    return scripted.scripted_run(read_table(spark, root, "feed_files"), read_table(spark, root, "places"),
                                 work_dir(spark, "scripted"))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refresh runs over the whole log; the second finds nothing new."""
    state = work_dir(spark, "refresh")
    args = (read_table(spark, root, "readings"), read_table(spark, root, "fetch_log"),
            read_table(spark, root, "station_registry"), read_table(spark, root, "places"))
    refresh.daily_refresh(spark, *args, state)
    return refresh.daily_refresh(spark, *args, state)
