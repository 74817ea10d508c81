"""Remote fetch with made-up transports and a fake clock; no network is used."""

import pytest

from stationstats.sources.remote import (
    TransportError,
    fetch_units,
    fetch_with_retries,
    land_responses,
    read_landed_responses,
    request_url,
)

BODY = "\n  Date/Time,Temp (°C)\n  2023-01-01 00:00,5.2\n  2023-01-01 01:00,4.8\n  \n"


class Flaky:
    """Fails the first ``failures`` calls with a timeout, then answers ``body``."""

    def __init__(self, failures, body=BODY):
        self.failures, self.body, self.calls = failures, body, 0

    def __call__(self, request):
        self.calls += 1
        if self.calls <= self.failures:
            raise TransportError("timeout", "made-up timeout")
        return 200, self.body


def test_third_attempt_succeeds_after_two_waits():
    waits = []
    out = fetch_with_retries({"station_id": "12345", "data_year": 2023, "req_month": 1}, Flaky(2), sleep=waits.append)
    assert (out["status"], out["attempts"], out["body"]) == ("ok", 3, BODY)
    assert waits == [2.0, 4.0]


def test_failing_transport_gives_an_error_row():
    waits = []
    out = fetch_with_retries({"station_id": "1", "data_year": 2023, "req_month": 1}, Flaky(99), sleep=waits.append)
    assert (out["status"], out["attempts"], out["body"]) == ("timeout", 3, None)
    assert out["error"] == "made-up timeout" and waits == [2.0, 4.0]


def test_request_url_carries_feed_parameters():
    url = request_url("12345", 2023, 1)
    for part in ("format=csv", "stationID=12345", "Year=2023", "Month=1", "Day=1", "time=LST", "timeframe=1"):
        assert part in url


def no_wait(seconds):
    return None


def test_distributed_fetch_and_landing(spark, tmp_path):
    class ByStation:
        """Made-up feed: one station fails with HTTP 503, one answers an empty body."""

        def __call__(self, request):
            if request["station_id"] == "bad":
                raise TransportError("http_error", "made-up 503", 503)
            if request["station_id"] == "empty":
                return 200, ""
            return 200, BODY

    requests = spark.createDataFrame([("12345", 2023, 1), ("bad", 2023, 1), ("empty", 2023, 1)],
                                     "station_id string, data_year int, req_month int")
    outcomes = fetch_units(requests, ByStation(), partitions=2, sleep=lambda seconds: None).collect()
    got = {r.station_id: (r.status, r.attempts, r.http_status) for r in outcomes}
    assert got == {"12345": ("ok", 1, 200), "bad": ("http_error", 3, 503), "empty": ("ok", 1, 200)}
    path = str(tmp_path / "raw")
    land_responses(fetch_units(requests, ByStation(), partitions=2, sleep=lambda seconds: None), path)
    landed = read_landed_responses(spark, path).collect()
    assert [(r.station_id, r.data_year) for r in landed] == [("12345", 2023)]


def test_unknown_errors_are_not_retried():
    def broken(request):
        raise KeyError("not a transport error")
    with pytest.raises(KeyError):
        fetch_with_retries({"station_id": "1", "data_year": 2023, "req_month": 1}, broken, sleep=no_wait)


def test_a_pause_follows_every_unit(spark):
    requests = spark.createDataFrame([("1", 2023, 1)], "station_id string, data_year int, req_month int")

    def wait(seconds):
        raise RuntimeError(f"waited {seconds}")

    with pytest.raises(Exception, match="waited 1.0"):
        fetch_units(requests, lambda request: (200, BODY), partitions=1, sleep=wait).collect()


def test_missing_values_reach_the_transport_as_none(spark):
    requests = spark.createDataFrame([("1", 2023, 1, None), ("1", 2023, 2, 7)], "station_id string, data_year int, req_month int, size int")
    got = fetch_units(requests, lambda request: (200, repr(request["size"])), partitions=1, sleep=lambda seconds: None).collect()
    assert {r.req_month: r.body for r in got} == {1: "None", 2: "7"}
