"""Streams that watch requests and follow the remote feed, with stops and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from stationstats.sources.remote import TransportError
from stationstats.streaming import overdue, remote

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
UNITS = "station_id string, data_year int, req_month int"


def minute(n):
    return T0 + dt.timedelta(minutes=n)


def test_unanswered_requests_are_reported_once(spark, tmp_path):
    requests = spark.createDataFrame([(i, "007", 2023, i, minute(10 * i), "ok") for i in (1, 2, 3, 4, 5, 5)] + [(9, "007", 2023, 9, minute(100), "timeout")],
                                     overdue.REQUESTS_SCHEMA)
    # Month 1 comes on the last minute, 2 too late, 3 before it was asked for; a file answers request 4.
    readings = spark.createDataFrame([("007", 2023, 1, minute(20)), ("007", 2023, 2, minute(31)), ("007", 2023, 3, minute(29))], f"{UNITS}, fetched_at timestamp")
    files = spark.createDataFrame([(4, minute(45)), (None, minute(50))], "request_id long, landed_at timestamp")
    tables = {"fetch_log": requests, "readings": readings, "feed_files": files}
    sources = {name: (str(tmp_path / name), rows.schema) for name, rows in tables.items()}

    def run():
        return sorted(r.request_id for r in overdue.stream_overdue_requests(spark, sources, str(tmp_path / "state"), str(tmp_path / "check")).collect())

    early = {name: rows.where(F.col(next(c for c in rows.columns if c.endswith("_at"))) <= F.lit(minute(31))) for name, rows in tables.items()}
    for name, rows in early.items():
        rows.coalesce(1).write.parquet(sources[name][0])
    assert run() == [2]
    for name, rows in tables.items():
        rows.exceptAll(early[name]).coalesce(1).write.mode("append").parquet(sources[name][0])
    assert run() == [2, 3, 5]
    assert run() == [2, 3, 5]


def test_each_month_is_fetched_once_when_it_is_over(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    def feed(request):
        """Made-up feed: records each call; station 2 never answers, station 3 sends nonsense."""
        name = "{station_id}-{data_year}-{req_month}".format(**request)
        with open(asked / name, "a") as calls:
            calls.write("x")
        if request["station_id"] == "2":
            raise TransportError("timeout", "made-up timeout")
        day = f"{request['data_year']}-{request['req_month']:02d}-01"
        return 200, f"Date/Time,Temp (°C),Weather\n{day} 00:00,1.5,\"Rain,Fog\"\n{day} 00:00,,\n" if request["station_id"] == "1" else "Date/Time\nnonsense\n"

    requests = spark.createDataFrame([(s, 2023, m) for s in "123" for m in (10, 11, 12)], UNITS)

    def follow(until):
        out = remote.stream_remote_feed(requests, str(tmp_path / "out"), str(tmp_path / "check"), feed, 2, lambda seconds: None, until)
        return sorted((r.station_id, r.req_month, r.line_no, r.obs_ts.day, r.temp_c, r.weather) for r in out.collect())

    def lines(*months):
        return [("1", m, *line) for m in months for line in ((1, 1, 1.5, "Rain,Fog"), (2, 1, None, None))]

    assert follow("2023-11-30") == lines(10)
    assert follow("2023-12-01") == lines(10, 11)
    assert follow("2024-02-01") == follow("2024-02-01") == lines(10, 11, 12)
    assert {f.name: len(f.read_text()) for f in asked.iterdir()} == {f"{s}-2023-{m}": 3 if s == "2" else 1 for s in "123" for m in (10, 11, 12)}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/*").select("reason").distinct().collect() == [("bad_date",)]
    assert spark.read.parquet(f"{tmp_path}/out/requests/*").where("status = 'timeout'").count() == 3


def test_only_the_columns_of_the_facts_are_streamed(spark, tmp_path, monkeypatch):
    streamed = []
    monkeypatch.setattr(overdue, "run_until_caught_up", lambda stream, *rest: streamed.append(stream.columns))
    sources = {"fetch_log": (str(tmp_path), f"{overdue.REQUESTS_SCHEMA}, attempts int"),
               "readings": (str(tmp_path), "station_id string, data_year int, req_month int, fetched_at timestamp, weather string"),
               "feed_files": (str(tmp_path), "request_id bigint, landed_at timestamp, body string")}
    overdue.stream_overdue_requests(spark, sources, str(tmp_path / "state"), str(tmp_path / "check"))
    assert streamed[1:] == [["station_id", "data_year", "req_month", "arrived_at"], ["request_id", "arrived_at"]]
