"""Landing all fields of feed files, and loading each file as a table."""

import csv
import datetime as dt
import io

import pytest

from stationstats.plans import extract
from stationstats.sinks.files import load_table, write_csv_folder
from stationstats.sources.feed import NoFeedFilesError

# Files made up for the test.
BODIES = {
    "station_007_2020.csv": '﻿Date/Time (LST), Temp (°C) ,Note,Note,Note.1\r\n2020-01-01 00:00, 1.5 ,"a ""b"", c", 09 ,\r\n\r\n2020-01-01 01:00,2\r\n',
    "station_8_2021.csv": "Note,Temp (°C),Date/Time (LST),Humidity (%)\nx,-3,2021-01-01 00:00,80\nx,,2021-01-01 01:00,81\n",
    "station_9_2021.csv": "Date/Time,Only header\n",
    "station_5_2021.csv": "Date/Time\n2021-01-01 00:00,too,long\n",
    "station_6_2021.csv": "",
    "notes.txt": "a,b\n1,2\n",
}


def feed_files(spark, bodies=BODIES):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, None, name, now, body) for i, (name, body) in enumerate(bodies.items())],
                                 "file_id long, request_id long, file_name string, landed_at timestamp, body string")


def test_every_field_lands_whatever_the_header(spark, tmp_path):
    out = extract.land_full_feed(feed_files(spark), f"{tmp_path}/lines", f"{tmp_path}/rejected")
    assert {(r["file_name"], r["line_no"]): r["fields"] for r in out.collect()} == {
        ("station_007_2020.csv", 1): {"Date/Time (LST)": "2020-01-01 00:00", "Temp (°C)": "1.5", "Note": 'a "b", c', "Note.1": "09", "Note.1.1": None},
        ("station_007_2020.csv", 2): {"Date/Time (LST)": "2020-01-01 01:00", "Temp (°C)": "2", "Note": None, "Note.1": None, "Note.1.1": None},
        ("station_8_2021.csv", 1): {"Note": "x", "Temp (°C)": "-3", "Date/Time (LST)": "2021-01-01 00:00", "Humidity (%)": "80"},
        ("station_8_2021.csv", 2): {"Note": "x", "Temp (°C)": None, "Date/Time (LST)": "2021-01-01 01:00", "Humidity (%)": "81"}}
    assert {r["station_id"] for r in out.collect()} == {"007", "8"}
    rejected = {r["file_name"]: (r["reason"], r["body"]) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {"station_5_2021.csv": ("long_row", BODIES["station_5_2021.csv"]), "station_6_2021.csv": ("empty", "")}


@pytest.mark.parametrize("names", [["notes.txt"], ["station_5_2021.csv", "station_6_2021.csv"]])
def test_nothing_to_land_fails(spark, tmp_path, names):
    files = feed_files(spark, {name: BODIES[name] for name in names})
    with pytest.raises(NoFeedFilesError):
        extract.land_full_feed(files, f"{tmp_path}/lines", f"{tmp_path}/rejected")


def test_fields_equal_those_of_a_csv_reader(spark, tmp_path, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/feed_files.parquet")
    bodies = {r["file_id"]: r["body"] for r in files.collect()}
    newest = {r["file_name"]: r["file_id"] for r in files.orderBy("landed_at", "file_id").collect()}
    out = extract.land_full_feed(files, f"{tmp_path}/lines", f"{tmp_path}/rejected")
    got = {}
    for r in out.collect():
        got.setdefault(r["file_name"], {})[r["line_no"]] = r["fields"]
    assert got
    for name, lines in got.items():
        rows = [r for r in csv.reader(io.StringIO(bodies[newest[name]].lstrip("﻿")), skipinitialspace=True) if any(f.strip() for f in r)]
        header = [h.strip() for h in rows[0]]
        want = {i: dict(zip(header, [f.strip() or None for f in r] + [None] * len(header))) for i, r in enumerate(rows[1:], 1)}
        assert lines == want, name


def test_published_tables_take_further_columns(spark, tmp_path):
    rows = spark.createDataFrame([("Ort", "1.5", "2", "x")], "station_name string, temperature_celsius_avg string, `Hours (n)` string, note string")
    write_csv_folder(rows, f"{tmp_path}/csv")
    table = load_table(spark, f"{tmp_path}/csv", "wide_weather_data", f"{tmp_path}/table")
    assert table.dtypes == [("station_name", "string"), ("temperature_celsius_avg", "double"), ("Hours (n)", "bigint"), ("note", "string")]
    assert table.collect() == [("Ort", 1.5, 2, "x")]
