"""Following the remote feed: each expected unit is fetched once when its month is over.

A stream source gives the months that have ended; Spark records how far it has come.  For
each of them the expected units are requested and their usable answers landed.  Units with an
outcome on record are not requested again, so neither a repeated batch nor a restart lands
anything twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from stationstats.columns import UNIT
from stationstats.plans.fetch import fetch_into, lines_landing
from stationstats.sinks.files import read_or_empty
from stationstats.streaming.upsert import run_until_caught_up

DONE_SCHEMA = "station_id string, data_year int, req_month int"


class EndedMonths(DataSource):
    """An endless source of the months that have ended, in UTC.  Options: ``first``, the first
    month as ``yyyy-MM``, and ``until``, a time as ``yyyy-MM-dd`` at which it stands still
    (default: now)."""

    @classmethod
    def name(cls) -> str:
        return "ended_months"

    def schema(self) -> str:
        return "data_year int, req_month int"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return EndedMonthsReader(self.options)


class MonthRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class EndedMonthsReader(DataSourceStreamReader):
    """Offsets count months: the next one to be given."""

    def __init__(self, options: dict):
        year, month = map(int, options["first"].split("-"))
        self.first, self.until = 12 * year + month - 1, options.get("until")

    def initialOffset(self) -> dict:
        return {"month": self.first}

    def latestOffset(self) -> dict:
        now = dt.date.fromisoformat(self.until) if self.until else dt.datetime.now(dt.timezone.utc).date()
        return {"month": max(self.first, 12 * now.year + now.month - 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [MonthRange(start["month"], end["month"])]

    def read(self, partition: MonthRange) -> Iterator[tuple[int, int]]:
        for month in range(partition.start, partition.end):
            yield month // 12, month % 12 + 1


def stream_remote_feed(requests: DataFrame, out_dir: str, checkpoint_path: str, transport: Callable | None = None, partitions: int = 8,
                       sleep: Callable[[float], None] = time.sleep, until: str | None = None) -> DataFrame:
    """Fetch every unit of ``requests`` (``station_id, data_year, req_month``) whose month has
    ended and that was not asked for yet, and return all landed lines.

    Lines, outcomes and rejected bodies are kept under ``out_dir`` as
    :func:`stationstats.plans.fetch.fetch_into` does.  Failed units are recorded and passed
    over."""
    spark, out_dir = requests.sparkSession, out_dir.rstrip("/")
    spark.dataSource.register(EndedMonths)
    landing = lines_landing(spark, out_dir)
    first = requests.agg(F.min(F.struct("data_year", "req_month"))).first()[0]
    if first:
        stream = spark.readStream.format("ended_months").option("first", f"{first[0]}-{first[1]}")

        def fetch(months: DataFrame, batch_id: int) -> None:
            done = read_or_empty(spark, f"{out_dir}/requests/*", DONE_SCHEMA)
            due = requests.join(F.broadcast(months), ["data_year", "req_month"]).join(done, UNIT, "left_anti").select(*requests.columns)
            fetch_into(landing, due, out_dir, transport, partitions, sleep)

        run_until_caught_up((stream.option("until", until) if until else stream).load(), fetch, checkpoint_path)
    return landing.rows().select(*UNIT, "line_no", "obs_ts", "temp_c", "weather")
