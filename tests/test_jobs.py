import datetime as dt
import os

import pytest
from helpers import reading, readings_df

from stationstats.operators import enrich
from stationstats.plans.refresh import daily_refresh
from stationstats.plans.scripted import scripted_run
from stationstats.plans.transform import transform
from stationstats.sources.feed import NoFeedFilesError

FEED_DDL = "file_id bigint, request_id bigint, file_name string, landed_at timestamp, body string"
PLACES_DDL = "id string, name string, feature_id string, latitude double, longitude double, map string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

HOURLY = "Date/Time (LST),Temp (°C)\n2023-01-01 00:00,5.0\n2023-01-01 01:00,7.0\n"
PLAIN_TIME = "Date/Time,Temp (°C)\n2023-02-01 00:00,1.0\n"
DAILY = "Date/Time,Mean Temp (°C)\n2023-03-01,2.5\n2023-03-02,3.5\n"


def feed_df(spark, files):
    return spark.createDataFrame(
        [(i, None, n, T0 + dt.timedelta(hours=i), b) for i, (n, b) in enumerate(files)], FEED_DDL)


def places_df(spark):
    return spark.createDataFrame([("P1", "One", "CITY", 1.0, 2.0, "M"), ("P2", "Two", "LAKE", 3.0, 4.0, None)],
                                 PLACES_DDL)


def test_time_and_measure_are_chosen_once(spark, tmp_path):
    files = [("station_1_2023.csv", HOURLY), ("station_2_2023.csv", PLAIN_TIME), ("station_3_2023.csv", DAILY)]
    out = transform(feed_df(spark, files), places_df(spark), str(tmp_path / "a")).collect()
    # Only the LST file keeps its time; two places cross one monthly row.
    assert sorted((r.station_name, r.date_month, r.temperature_celsius_avg) for r in out) == [
        ("One", "2023-01", 6.0), ("Two", "2023-01", 6.0)]
    daily = transform(feed_df(spark, [files[2]]), places_df(spark), str(tmp_path / "b")).collect()
    assert sorted((r.date_month, r.temperature_celsius_avg) for r in daily) == [("2023-03", 3.0)] * 2


def test_transform_fails_without_loadable_files(spark, tmp_path):
    with pytest.raises(NoFeedFilesError):
        transform(feed_df(spark, [("notes.csv", HOURLY)]), places_df(spark), str(tmp_path / "c"))
    with pytest.raises(NoFeedFilesError):
        transform(feed_df(spark, [("station_1_2023.csv", "")]), places_df(spark), str(tmp_path / "d"))


def registry_df(spark, first_year):
    return spark.createDataFrame([("1", "P1", first_year, first_year, T0)],
                                 "station_id string, climate_id string, first_year int, last_year int, "
                                 "registered_at timestamp")


def fetch_log_df(spark):
    return spark.createDataFrame([], "request_id bigint, station_id string, data_year int, req_month int, "
                                     "requested_at timestamp, attempts int, status string, http_status int, "
                                     "error string")


def files_under(path):
    return sorted((os.path.relpath(os.path.join(d, f), path), os.path.getmtime(os.path.join(d, f)))
                  for d, _, fs in os.walk(path) for f in fs)


def test_refresh_gate_and_rerun(spark, tmp_path):
    log = readings_df(spark, [reading("1", "2023-01-01 00:00", 4.0, fetch_id=1),
                              reading("1", "2023-01-01 01:00", 6.0, fetch_id=1)])
    state = str(tmp_path / "state")
    # The grid asks for 2020 only: no expected unit has rows, so the gate fails.
    out = daily_refresh(spark, log, fetch_log_df(spark), registry_df(spark, 2020), places_df(spark), state)
    assert out.count() == 0
    out = daily_refresh(spark, log, fetch_log_df(spark), registry_df(spark, 2023), places_df(spark), state)
    assert [(r.station_name, r.temperature_celsius_avg) for r in out.collect()] == [("One", 5.0)]
    before = files_under(state)
    again = daily_refresh(spark, log, fetch_log_df(spark), registry_df(spark, 2023), places_df(spark), state)
    assert [(r.station_name, r.temperature_celsius_avg) for r in again.collect()] == [("One", 5.0)]
    after = files_under(state)
    assert after == before


def test_command_line_jobs(spark, tmp_path, data_dir):
    from stationstats.__main__ import main
    root = f"{data_dir}/sf0.001"
    published = main(["transform", "--feed", f"{root}/feed_files.parquet", "--places", f"{root}/places.parquet",
                      "--out", str(tmp_path / "pub")])
    reports = main(["analyse", "--csv", str(tmp_path / "pub"), "--out", str(tmp_path / "analysis")])
    assert published.count() > 0
    assert {r.report for r in reports.collect()} <= {
        "avg_temp_by_station_year", "monthly_temp_variations", "yoy_temp_change", "extreme_high_temps",
        "extreme_low_temps"}


def months_of_two_years():
    lines = [f"{year}-{month:02d}-01 00:00,{month}.0" for year in (2022, 2023) for month in range(1, 13)]
    return [("station_1_2022.csv", "\n".join(["Date/Time (LST),Temp (°C)", *lines]))]


def test_publication_is_written_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enrich, "PAIRS_PER_TASK", 10)
    assert transform(feed_df(spark, months_of_two_years()), places_df(spark), str(tmp_path)).count() == 48
    assert len(list(tmp_path.glob("*.csv"))) == 5


def test_scripted_run_writes_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enrich, "PAIRS_PER_TASK", 10)
    assert scripted_run(feed_df(spark, months_of_two_years()), places_df(spark), str(tmp_path)).count() == 48
    assert len(list(tmp_path.glob("published/*.csv"))) == 5
