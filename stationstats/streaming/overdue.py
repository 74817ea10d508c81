"""Requests whose data has not arrived in time, from the streams of requests and landings.

Each stream is taken in by itself and kept as small facts: requests, and arrivals of units or
answers.  Only when all streams have caught up is it decided which requests are overdue, so
it does not matter which of them runs ahead or how they are cut into batches.  A batch writes
a folder of its own, which a repetition after a restart replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationstats.columns import UNIT
from stationstats.session import checkpoint_dir
from stationstats.sinks.files import read_or_empty
from stationstats.streaming.upsert import read_arrivals, run_until_caught_up

REQUESTS_SCHEMA = "request_id bigint, station_id string, data_year int, req_month int, requested_at timestamp, status string"
UNITS_SCHEMA = "station_id string, data_year int, req_month int, arrived_at timestamp"
ANSWERS_SCHEMA = "request_id bigint, arrived_at timestamp"
OVERDUE_SCHEMA = ("request_id bigint, station_id string, data_year int, req_month int, requested_at timestamp, "
                  "due_at timestamp, status string")


def due_at(minutes: int):
    return F.col("requested_at") + F.make_dt_interval(mins=F.lit(minutes))


def report_overdue(spark: SparkSession, state_path: str, minutes: int) -> None:
    """Append the requests that are overdue now and were not reported before.

    The clock is the latest time that any stream has brought.  A request is answered by rows
    of its unit, or by a file that names it, from the time it was made until it is due."""
    requests = read_or_empty(spark, f"{state_path}/requests", REQUESTS_SCHEMA).dropDuplicates(["request_id"])
    units = read_or_empty(spark, f"{state_path}/units", UNITS_SCHEMA)
    answers = read_or_empty(spark, f"{state_path}/answers", ANSWERS_SCHEMA)
    times = [requests.select(F.col("requested_at").alias("at")), *(t.select(F.col("arrived_at").alias("at")) for t in (units, answers))]
    clock = times[0].union(times[1]).union(times[2]).agg(F.max("at").cast("string")).first()[0]
    reported = read_or_empty(spark, f"{state_path}/overdue", OVERDUE_SCHEMA)
    # What was never due before the last clock cannot have been reported, and the rest is small.
    open_requests = (requests.withColumn("due_at", due_at(minutes)).where(F.col("due_at") < F.lit(clock).cast("timestamp"))
                     .join(reported.select("request_id"), "request_id", "left_anti"))
    in_time = F.col("arrived_at").between(F.col("requested_at"), F.col("due_at"))
    by_unit = open_requests.join(units.distinct(), UNIT).where(in_time).select("request_id")
    by_file = open_requests.join(answers.distinct(), "request_id").where(in_time).select("request_id")
    overdue = open_requests.join(by_unit.union(by_file).distinct(), "request_id", "left_anti")
    overdue.select(*StructType.fromDDL(OVERDUE_SCHEMA).fieldNames()).checkpoint().write.mode("append").parquet(f"{state_path}/overdue")


def stream_overdue_requests(spark: SparkSession, sources: dict[str, tuple[str, StructType]], state_path: str, checkpoint_path: str,
                            minutes: int = 10, max_files: int = 1) -> DataFrame:
    """Take in what has arrived of ``fetch_log``, ``readings`` and ``feed_files`` (``sources``
    gives each one's folder and schema) and report every request once whose data was not there
    ``minutes`` after it was made.  Returns all requests reported so far."""
    checkpoint_dir(spark)
    state_path = state_path.rstrip("/")
    facts: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
        "fetch_log": ("requests", lambda rows: rows.select(*StructType.fromDDL(REQUESTS_SCHEMA).fieldNames())),
        "readings": ("units", lambda rows: rows.select(*UNIT, F.col("fetched_at").alias("arrived_at"))),
        "feed_files": ("answers", lambda rows: rows.where("request_id is not null").select("request_id", F.col("landed_at").alias("arrived_at"))),
    }
    for source, (name, fact) in facts.items():
        def keep(batch: DataFrame, batch_id: int, name: str = name) -> None:
            batch.distinct().write.mode("overwrite").parquet(f"{state_path}/{name}/batch={batch_id}")

        folder, schema = sources[source]
        # The facts are taken before the batch is cut off, so that only their columns are read.
        run_until_caught_up(fact(read_arrivals(spark, folder, schema, max_files)), keep, f"{checkpoint_path}/{source}")
    report_overdue(spark, state_path, minutes)
    return read_or_empty(spark, f"{state_path}/overdue", OVERDUE_SCHEMA)


# All requests judged at once, as of the latest time in any of the tables.
OVERDUE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, station_id, data_year, req_month, requested_at, requested_at + INTERVAL 10 MINUTE AS due_at, status FROM fetch_log),
clock AS (SELECT greatest((SELECT max(requested_at) FROM fetch_log), (SELECT max(fetched_at) FROM readings), (SELECT max(landed_at) FROM feed_files)) AS now)
SELECT r.* FROM r, clock WHERE due_at < now
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT station_id, data_year, req_month, fetched_at FROM readings) u
                  WHERE u.station_id = r.station_id AND u.data_year = r.data_year AND u.req_month = r.req_month
                    AND u.fetched_at BETWEEN r.requested_at AND r.due_at)
  AND NOT EXISTS (SELECT 1 FROM feed_files f WHERE f.request_id = r.request_id AND f.landed_at BETWEEN r.requested_at AND r.due_at)
"""
