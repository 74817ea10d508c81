"""Fetch jobs against a made-up feed; no network is used and no wait is real."""

import datetime as dt
import json
from pathlib import Path

import pytest

from stationstats.plans import fetch
from stationstats.sources.remote import TransportError

UNITS = "station_id string, data_year int, req_month int"


def feed(bodies):
    """Made-up feed: answers each unit with its body; units without one time out."""

    def answer(request):
        unit = (request["station_id"], request["data_year"], request["req_month"])
        if unit not in bodies:
            raise TransportError("timeout", "made-up timeout")
        return 200, bodies[unit]

    return {"transport": answer, "partitions": 2, "sleep": lambda seconds: None}


LONG_ROW = "Date/Time (LST),Temp (°C)\n2023-03-01 00:00,1.0,9\n"
BODIES = {
    ("1", 2023, 1): "Date/Time (LST), Temp (°C) ,Weather\n2023-01-01 00:00,5.0,\n2023-01-03 00:00,,\"Rain,Fog\"\n",
    ("1", 2023, 2): "Date/Time (LST),Temp (°C)\n2023-01-05 00:00,7.0\n2023-01-05 00:00,7.0\n",
    ("1", 2023, 3): LONG_ROW,
    ("3", 2023, 1): "Date/Time (LST),Temp (°C)\n",
    ("4", 2023, 1): "",
}
ASKED = [("1", 2023, 1), ("1", 2023, 2), ("1", 2023, 3), ("1", 2023, 4), ("3", 2023, 1), ("4", 2023, 1)]


def quality_records(path):
    return [json.loads(line) for f in Path(path, "quality").rglob("*.json") for line in f.read_text().splitlines()]


def test_months_are_profiled_together(spark, tmp_path):
    requests = spark.createDataFrame(ASKED, UNITS)
    report = {r.station_id: r for r in fetch.fetch_and_profile(requests, str(tmp_path), **feed(BODIES)).collect()}
    one = report["1"]
    assert (one.months_requested, one.months_failed, one.months_rejected, one.record_count) == (4, 1, 1, 4)
    assert one.null_counts == {"Temp (°C)": 1, "Weather": 1}
    assert one.missing_dates == [dt.date(2023, 1, 2), dt.date(2023, 1, 4)] and one.temperature_outliers == 0
    assert (report["3"].months_rejected, report["3"].record_count, report["3"].null_counts) == (0, 0, {})
    assert (report["4"].months_rejected, report["4"].missing_dates) == (1, [])

    log = spark.read.parquet(f"{tmp_path}/requests/*").collect()
    assert {(r.station_id, r.req_month): (r.status, r.attempts, r.n_lines) for r in log if r.station_id == "1"} == {
        ("1", 1): ("ok", 1, 2), ("1", 2): ("ok", 1, 2), ("1", 3): ("ok", 1, 0), ("1", 4): ("timeout", 3, 0)}
    held = spark.read.parquet(f"{tmp_path}/quarantine/*").collect()
    assert {(r.station_id, r.reason, r.body) for r in held} == {("1", "long_row", LONG_ROW), ("4", "empty", "")}
    records = quality_records(tmp_path)
    assert [(r["station_id"], r["missing_dates"]) for r in records] == [("1", ["2023-01-02", "2023-01-04"])]


def test_quality_records_of_other_stations_stay(spark, tmp_path):
    bodies = {(station, 2023, 1): "Date/Time (LST),Temp (°C)\n2023-01-01 00:00,5.0\n" for station in ("1", "2")}
    for unit in (("1", 2023, 1), ("2", 2023, 1), ("2", 2023, 1)):
        fetch.fetch_and_profile(spark.createDataFrame([unit], UNITS), str(tmp_path), **feed(bodies))
    assert sorted((r["station_id"], r["year"], r["record_count"]) for r in quality_records(tmp_path)) == [("1", 2023, 1), ("2", 2023, 1)]


def test_failed_fetches_leave_landed_lines(spark, tmp_path):
    requests = spark.createDataFrame(ASKED[:2], UNITS)
    fetch.fetch_and_profile(requests, str(tmp_path), **feed(BODIES))
    later = {("1", 2023, 2): "Date/Time (LST),Temp (°C)\n2023-02-01 00:00,1.0\n"}
    row = fetch.fetch_and_profile(requests, str(tmp_path), **feed(later)).first()
    assert (row.months_failed, row.record_count) == (1, 3)


def test_workflow_reports_on_the_earlier_publication(spark, tmp_path):
    requests = spark.createDataFrame([("1", 2023, 1), ("2", 2023, 1)], UNITS)
    links = spark.createDataFrame([("1", "A"), ("2", "A")], "station_id string, link string")
    places = spark.createDataFrame([("A", "Alpha", "CITY", 1.0, 2.0, "m")],
                                   "climate_id string, station_name string, feature_id string, latitude double, longitude double, map string")

    def run(bodies):
        return sorted(map(tuple, fetch.feed_to_reports(requests, links, places, str(tmp_path), **feed(bodies)).collect()))

    with pytest.raises(fetch.NoPublicationError):
        run({})
    # The second station's lines lack the local-standard time and drop out.
    both = {("1", 2023, 1): "Date/Time (LST),Temp (°C)\n2023-01-01 00:00,1.0\n2023-01-01 01:00,2.0\n",
            ("2", 2023, 1): "Date/Time,Temp (°C)\n2023-01-01 00:00,30.0\n"}
    expected = [("avg_temp_by_station_year", "Alpha", "2023", 1.5), ("extreme_high_temps", "Alpha", "2023-01", 2.0),
                ("extreme_low_temps", "Alpha", "2023-01", 1.0), ("monthly_temp_variations", "Alpha", "01", 1.0)]
    assert run(both) == expected
    assert run({}) == expected


def test_answers_and_profiles_are_shared_among_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "ANSWERS_PER_FILE", 2)
    monkeypatch.setattr(fetch, "PROFILES_PER_TASK", 5)
    bodies = {(str(station), 2023, 1): "Date/Time (LST),Temp (°C)\n2023-01-01 00:00,5.0\n" for station in range(20)}
    fetch.fetch_and_profile(spark.createDataFrame(list(bodies), UNITS), str(tmp_path), **feed(bodies))
    assert len(list(tmp_path.glob("responses/*/part-*"))) >= 10 and len(quality_records(tmp_path)) == 20
    assert len({f.name.split("-")[1] for f in tmp_path.glob("quality/*/*/part-*")}) > 1
