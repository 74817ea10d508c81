"""Fetching units from the remote CSV feed on the executors.

Requests are a DataFrame of (station_id, data_year, req_month).  They are spread over
``partitions`` tasks, which bounds how many requests run at once, and each task
fetches its requests one by one with retries.  Outcomes come back as rows, failures
included, so one failed request never fails the job.  Each action on the result
repeats the requests: write it once (for example with :func:`land_responses`)
before using it twice.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.sinks.files import write_partitioned

# Query parameters of the station feed's CSV download, as the feed expects them.
FEED_URL = "https://climate.weather.gc.ca/climate_data/bulk_data_e.html"
FEED_PARAMS = {"format": "csv", "time": "LST", "timeframe": "1", "submit": "Download Data"}

ATTEMPTS = 3
BACKOFF_SECONDS = (2.0, 4.0)
TIMEOUT_SECONDS = 60.0
# Wait after each unit, whatever its outcome, to spare the feed.
PAUSE_SECONDS = 1.0
# Requests taken up and responses handed over at a time, which bounds the texts a task holds.
UNITS_AT_ONCE = 32

OUTCOME_SCHEMA = (
    "station_id string, data_year int, req_month int, status string, http_status int, "
    "attempts int, error string, body string")
OUTCOME_FIELDS = pa.schema([
    ("station_id", pa.string()), ("data_year", pa.int32()), ("req_month", pa.int32()), ("status", pa.string()),
    ("http_status", pa.int32()), ("attempts", pa.int32()), ("error", pa.string()), ("body", pa.string())])


class TransportError(Exception):
    """A failed request: ``kind`` is ``http_error``, ``timeout`` or ``connection_error``."""

    def __init__(self, kind: str, message: str, http_status: int | None = None):
        super().__init__(message)
        self.kind = kind
        self.http_status = http_status


def request_url(station_id: str, year: int, month: int, day: int = 1, base: str = FEED_URL) -> str:
    params = dict(FEED_PARAMS, stationID=station_id, Year=year, Month=month, Day=day)
    return f"{base}?{urllib.parse.urlencode(params)}"


class HttpTransport:
    """GET over HTTP with a timeout; picklable, so executors can build it."""

    def __init__(self, base: str = FEED_URL, timeout: float = TIMEOUT_SECONDS):
        self.base = base
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str]:
        url = request_url(request["station_id"], request["data_year"], request["req_month"], base=self.base)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8-sig", errors="replace")
        except urllib.error.HTTPError as e:
            raise TransportError("http_error", str(e), e.code) from e
        except TimeoutError as e:
            raise TransportError("timeout", str(e)) from e
        except (urllib.error.URLError, OSError) as e:
            raise TransportError("connection_error", str(e)) from e


def fetch_with_retries(request: dict, transport: Callable[[dict], tuple[int, str]],
                       attempts: int = ATTEMPTS, backoff: tuple[float, ...] = BACKOFF_SECONDS,
                       sleep: Callable[[float], None] = time.sleep) -> dict:
    """One request with up to ``attempts`` tries, waiting ``backoff[i]`` after failure i.
    Only transport and HTTP errors are retried.  Returns the outcome row."""
    last: TransportError | None = None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(request)
            return dict(request, status="ok", http_status=status, attempts=attempt, error=None, body=body)
        except TransportError as e:
            last = e
            if attempt < attempts:
                sleep(backoff[min(attempt - 1, len(backoff) - 1)])
    return dict(request, status=last.kind, http_status=last.http_status, attempts=attempts,
                error=str(last), body=None)


def fetch_units(requests: DataFrame, transport: Callable[[dict], tuple[int, str]] | None = None,
                partitions: int = 8, attempts: int = ATTEMPTS, backoff: tuple[float, ...] = BACKOFF_SECONDS,
                sleep: Callable[[float], None] = time.sleep, pause: float = PAUSE_SECONDS) -> DataFrame:
    """Fetch every request row on the executors; ``transport`` defaults to HTTP.
    Each task waits ``pause`` seconds after each unit.  Extra request columns are passed
    to the transport but not returned."""
    transport = transport or HttpTransport()

    def fetch(request: dict) -> dict:
        outcome = fetch_with_retries(request, transport, attempts, backoff, sleep)
        sleep(pause)
        return outcome

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, UNITS_AT_ONCE):
                some = batch.slice(start, UNITS_AT_ONCE).to_pylist()
                yield pa.RecordBatch.from_pylist([fetch(request) for request in some], OUTCOME_FIELDS)

    return requests.repartition(partitions).mapInArrow(run, OUTCOME_SCHEMA)


def land_responses(outcomes: DataFrame, path: str) -> None:
    """Write successful non-empty responses partitioned by unit (station, data year,
    month), replacing only the units fetched again; failed or empty fetches, and other
    months of the same year, leave earlier data alone."""
    good = outcomes.where((F.col("status") == "ok") & F.col("body").isNotNull() & (F.trim("body") != ""))
    write_partitioned(good, path, ["station_id", "data_year", "req_month"])


def read_landed_responses(spark, path: str) -> DataFrame:
    """Landed responses read with their schema, so station ids stay text."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)
