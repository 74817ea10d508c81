"""Results worked out by hand on a few rows made up for these tests."""

import datetime as dt

import pytest
from helpers import UTC, reading, readings_df, same_rows

from pyspark.sql import functions as F

from stationstats.operators import audit, coverage, monthly

LOG_DDL = ("request_id bigint, station_id string, data_year int, req_month int, requested_at timestamp, "
           "attempts int, status string")


def at(day, hour=0, month=1, year=2024):
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        (1, "A", 2023, 1, at(1), 3, "error"),
        (1, "A", 2023, 1, at(1), 3, "error"),  # written twice
        (2, "A", 2023, 1, at(2), 1, "ok"),
        (3, "A", 2023, 2, at(1), 3, "error"),
        (4, "A", 2023, 3, at(1), 2, "ok"),
        (5, "B", 2023, 1, at(1), 1, "ok"),
    ], LOG_DDL)


def test_request_grid_takes_the_latest_registration(spark):
    registry = spark.createDataFrame([
        ("A", 2020, 2023, at(1)), ("A", 2022, 2023, at(2)),  # the later one starts in 2022
        ("B", 2024, None, at(1)), ("C", 2024, 2023, at(1)),
    ], "station_id string, first_year int, last_year int, registered_at timestamp")
    registry = registry.selectExpr("*", "'x' climate_id", "'x' link")
    grid = coverage.request_grid(registry, open_end_year=2025).collect()
    assert len(grid) == len(set(grid)) == 48
    assert {(r.station_id, r.data_year) for r in grid} == {("A", 2022), ("A", 2023), ("B", 2024), ("B", 2025)}
    assert {r.req_month for r in grid} == set(range(1, 13))


def test_fetch_outcomes_and_failures_count_a_request_once(log):
    rows = {(r.station_id, r.req_month): r for r in coverage.fetch_outcomes(log).collect()}
    first = rows["A", 1]
    assert (first.n_requests, first.n_ok, first.n_failed, first.total_attempts, first.last_status) == (2, 1, 1, 4, "ok")
    assert rows["A", 2].last_status == "error"
    failures = coverage.fetch_failure_summary(log).select("data_year", "status", "n_requests", "n_attempts", "n_retried", "n_stations")
    assert same_rows(failures.collect(), [(2023, "error", 2, 6, 2, 1), (2023, "ok", 3, 4, 1, 2)])


def test_gaps_and_stale_units_are_requested_again(spark, log):
    grid = spark.createDataFrame([("A", 2023, m) for m in range(1, 5)] + [("B", 2023, 1)],
                                 "station_id string, data_year int, req_month int")
    readings = readings_df(spark, [
        reading("A", "2023-01-05 00:00", 1.0, fetch_id=1, fetched=at(1)),
        reading("B", "2023-01-05 00:00", 1.0, fetch_id=2, fetched=at(31, 23, year=2023)),  # an hour too early
        reading("B", "2023-01-04 00:00", 1.0, fetch_id=3, fetched=at(30, year=2023)),
        reading("Z", "2023-01-04 00:00", 1.0, fetch_id=4, fetched=at(1, month=2, year=2023)),
    ])
    covered = coverage.unit_coverage(grid, readings, log)
    assert same_rows(coverage.coverage_gaps(covered).collect(), [
        ("A", 2023, 2, "failed"), ("A", 2023, 3, "ok_without_rows"), ("A", 2023, 4, "never_requested")])
    stale = coverage.stale_units(readings)
    assert [(r.station_id, r.fetch_id) for r in stale.collect()] == [("B", 2)]
    assert same_rows(coverage.refetch_requests(grid, covered, stale).collect(), [
        ("A", 2023, 2, "failed"), ("A", 2023, 3, "missing"), ("A", 2023, 4, "missing"), ("B", 2023, 1, "partial")])


def test_duplicates_conflicts_and_revisions(spark):
    rows = [
        reading("A", "2023-01-01 00:00", 1.0, fetch_id=1, fetched=at(1)),
        reading("A", "2023-01-01 00:00", 1.0, fetch_id=1, fetched=at(1)),
        reading("A", "2023-01-01 01:00", 2.0, fetch_id=1, fetched=at(1)),
        reading("A", "2023-01-01 01:00", None, fetch_id=1, fetched=at(1)),
        reading("A", "2023-01-01 02:00", 5.0, fetch_id=1, fetched=at(1)),
        reading("A", "2023-01-01 02:00", 6.5, fetch_id=2, fetched=at(2)),
        reading("A", "2023-01-01 00:00", 1.0, fetch_id=2, fetched=at(2)),
    ]
    log = readings_df(spark, rows)
    hour = dt.datetime(2023, 1, 1)
    assert same_rows(audit.exact_duplicate_readings(log).collect(), [(1, "A", hour, 1.0, 2)])
    assert same_rows(audit.conflicting_readings(readings_df(spark, rows[:5])).collect(),
                     [("A", hour.replace(hour=1), 2, 2, 2.0, 2.0)])
    revised = audit.reading_revisions(log).select("obs_ts", "prev_fetch_id", "fetch_id", "prev_temp", "temp_c")
    assert same_rows(revised.collect(), [(hour.replace(hour=2), 1, 2, 5.0, 6.5)])


def test_spillover_share_and_weather(spark):
    current = readings_df(spark, [
        reading("A", "2023-12-31 23:00", 1.0, weather="Rain,  Light   Fog,rain"),
        reading("A", "2024-01-01 00:00", 1.0, data_year=2023, req_month=12, weather="RAIN"),
        reading("A", "2023-12-30 00:00", 1.0, weather=" , "),
        reading("B", "2023-12-30 00:00", 1.0),
    ])
    new_year = dt.datetime(2024, 1, 1)
    assert same_rows(audit.spillover_rows(current).collect(), [("A", 2023, 12, 1, new_year, new_year, True)])
    assert same_rows(audit.station_row_share(current).collect(), [("A", 3, 0.75, 1, 1), ("B", 1, 0.25, 1, 2)])
    assert same_rows(audit.weather_condition_hours(current).collect(), [
        ("A", 2023, 12, "rain", 1), ("A", 2023, 12, "light fog", 1), ("A", 2024, 1, "rain", 1)])


def test_days_and_extremes(spark):
    usable = monthly.normalise_observations(readings_df(spark, [
        reading("A", "2023-01-01 00:00", 1.0), reading("A", "2023-01-01 05:00", 4.0),
        reading("A", "2023-01-02 00:00", 4.0), reading("A", "2023-01-02 01:00", float("nan")),
    ]))
    days = monthly.daily_summary(usable).collect()
    assert sorted(tuple(r)[-4:] for r in days) == [(1, 4.0, 4.0, 4.0), (2, 2.5, 1.0, 4.0)]
    extremes = monthly.station_year_extremes(usable).first().asDict()
    assert dt.datetime(2023, 1, 1, 5) in extremes.values() and dt.datetime(2023, 1, 1) in extremes.values()


def test_revisions_are_looked_for_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(audit, "REVISED_ROWS_PER_TASK", 10)
    log = readings_df(spark, [reading("1", f"2023-01-{day:02d} 00:00", float(fetch), fetch_id=fetch) for day in range(1, 31) for fetch in (1, 2)])
    found = audit.reading_revisions(log).withColumn("part", F.spark_partition_id()).collect()
    assert len(found) == 30 and len({r.part for r in found}) > 2
