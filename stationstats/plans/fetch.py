"""Jobs that request units from the remote feed: landing and profiling the answers, the
whole way to the reports, and the repair of a landing.

A run requests every unit once and writes the answers, so that nothing is requested again
by later steps.  Usable answers replace their unit in a landing; failed, rejected and empty
ones leave it as it is.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from stationstats.columns import INGEST_UNIT, UNIT
from stationstats.functions.names import name_parts
from stationstats.operators import enrich, monthly, quality
from stationstats.operators.reports import reports_long, run_reports
from stationstats.plans.analyse import report_orders
from stationstats.plans.landing import Landing
from stationstats.plans.transform import chosen_columns
from stationstats.session import checkpoint_dir
from stationstats.sinks.files import read_published_csv, reports_document, write_csv_folder, write_text_document
from stationstats.sources import feed
from stationstats.sources.remote import fetch_units

LINES_SCHEMA = (
    "station_id string, data_year int, req_month int, fetch_id bigint, fetched_at timestamp, line_no int, "
    "obs_ts timestamp_ntz, time_header string, temp_c double, mean_temp_c double, measure_header string, "
    "empty_fields array<string>, weather string")

# Answers in a written file.  All cores share the files, however few tasks made the requests.
ANSWERS_PER_FILE = 256
# Station-years whose folders one task writes.
PROFILES_PER_TASK = 50


class NoPublicationError(ValueError):
    """No line was landed and there is no earlier publication to report on."""


def responses_as_feed_files(responses: DataFrame) -> DataFrame:
    """Responses in the shape of the feed-file table, one file per unit named
    ``station_<id>_<year>_<MM>.csv``; a missing body is an empty one."""
    name = F.format_string("station_%s_%d_%02d.csv", F.col("station_id"), F.col("data_year"), F.col("req_month"))
    return responses.select(name.alias("file_name"), F.coalesce("body", F.lit("")).alias("body"))


def fetch_into(landing: Landing, requests: DataFrame, out_dir: str, transport: Callable | None = None,
               partitions: int = 8, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every unit of ``requests`` and merge the data lines of usable answers into
    ``landing``.

    Returns this run's log, kept under ``out_dir/requests``: a row per unit with ``status``,
    ``attempts``, ``http_status``, ``error``, the reject ``reason`` of an answer and its
    number of landed lines.  Rejected bodies go whole to ``out_dir/quarantine``."""
    spark, run = requests.sparkSession, uuid.uuid4().hex
    checkpoint_dir(spark)
    (fetch_units(requests, transport, partitions=partitions, sleep=sleep)
     .write.option("maxRecordsPerFile", ANSWERS_PER_FILE).parquet(f"{out_dir}/responses/{run}"))
    answers = spark.read.parquet(f"{out_dir}/responses/{run}")
    files = responses_as_feed_files(answers.where("status = 'ok'"))
    month = F.element_at(name_parts(F.col("file_name")), 4).cast("int")
    parsed = feed.parse_feed_files(files).withColumn("req_month", month)
    parsed = parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).checkpoint()
    parsed.where("reason is not null").select(*UNIT, "reason", "body").write.parquet(f"{out_dir}/quarantine/{run}")

    fetch = {"req_month": month, "fetched_at": F.lit(dt.datetime.now(dt.timezone.utc)), "fetch_id": F.xxhash64(F.lit(run), "file_name")}
    lines = feed.feed_lines(parsed).withColumns({
        **fetch,
        "year": F.year("obs_ts"), "month": F.month("obs_ts"), "day": F.day("obs_ts"), "time_lst": F.date_format("obs_ts", "HH:mm")})
    landing.apply(lines.select(*(
        (F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in landing.schema)), label=run,
        fetches=feed.accepted_files(parsed).where(F.size("rows") > 0).withColumns(fetch))

    landed = F.when(F.col("reason").isNull(), F.size("rows")).otherwise(0).cast("bigint")
    log = answers.drop("body").join(parsed.select(*UNIT, "reason", landed.alias("n_lines")), UNIT, "left")
    log.fillna(0, ["n_lines"]).write.parquet(f"{out_dir}/requests/{run}")
    return spark.read.parquet(f"{out_dir}/requests/{run}")


def lines_landing(spark: SparkSession, out_dir: str) -> Landing:
    return Landing(spark, f"{out_dir}/landing", StructType.fromDDL(LINES_SCHEMA))


def profile_landed(landing: Landing, log: DataFrame, path: str) -> DataFrame:
    """One row per station and year of the request ``log``: months requested, failed and
    rejected and, over all its lines in ``landing``, their number, empty fields by header
    name, days without a line, and temperatures outside the three-sigma band.  Rows with
    lines are written to ``path`` as JSON records, a folder for each station and year, which
    replace earlier ones of the same station and year only."""
    asked = log.groupBy(*INGEST_UNIT).agg(
        F.count("*").alias("months_requested"), F.count_if(F.col("status") != "ok").alias("months_failed"),
        F.count_if(F.col("reason").isNotNull()).alias("months_rejected"))
    lines = landing.rows(asked)
    empty = (lines.select(*INGEST_UNIT, F.explode("empty_fields").alias("name")).groupBy(*INGEST_UNIT, "name").count()
             .groupBy(*INGEST_UNIT).agg(F.map_from_entries(F.collect_list(F.struct("name", "count"))).alias("null_counts")))
    profiles = quality.quality_report(lines, ["temp_c"]).drop("null_counts").withColumnRenamed("year", "data_year")
    report = asked.join(profiles, INGEST_UNIT, "left").join(empty, INGEST_UNIT, "left").select(
        "station_id", F.col("data_year").alias("year"), "months_requested", "months_failed", "months_rejected",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("null_counts", F.create_map().cast("map<string,bigint>")).alias("null_counts"),
        F.coalesce("missing_dates", F.array().cast("array<date>")).alias("missing_dates"),
        F.coalesce("temperature_outliers", F.lit(0)).cast("bigint").alias("temperature_outliers")).checkpoint()
    folders = {"station": F.col("station_id"), "data_year": F.col("year")}
    tasks = report.count() // PROFILES_PER_TASK + 1
    (report.where("record_count > 0").withColumns(folders).repartition(tasks, *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).json(path))
    return report


def fetch_and_profile(requests: DataFrame, out_dir: str, transport: Callable | None = None, partitions: int = 8,
                      sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request (``station_id, data_year, req_month``), land the usable answers
    under ``out_dir/landing`` and return a profile of each station and year (see
    :func:`profile_landed`), also written under ``out_dir/quality``."""
    out_dir = out_dir.rstrip("/")
    landing = lines_landing(requests.sparkSession, out_dir)
    log = fetch_into(landing, requests, out_dir, transport, partitions, sleep)
    return profile_landed(landing, log, f"{out_dir}/quality")


def feed_to_reports(requests: DataFrame, links: DataFrame, places: DataFrame, out_dir: str, transport: Callable | None = None,
                    partitions: int = 8, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """The daily workflow: fetch, land and profile; if any line was landed, rebuild the
    publication (``out_dir/published``, CSV) from the whole landing; then write the five
    reports on it (``out_dir/reports``, one JSON document) and return them as one long table.

    ``links`` and ``places`` are the stations' links and the place dimension.  Without a
    landed line the earlier publication is reported on; if there is none the job fails."""
    spark, out_dir = requests.sparkSession, out_dir.rstrip("/")
    landing = lines_landing(spark, out_dir)
    log = fetch_into(landing, requests, out_dir, transport, partitions, sleep)
    profile_landed(landing, log, f"{out_dir}/quality")
    if log.where("n_lines > 0").limit(1).count():
        lines = landing.rows()
        flags = lines.agg(F.max(F.col("time_header") == feed.TIME_HEADERS[0]).alias("_lst"),
                          F.max(F.col("measure_header") == feed.MEASURE_HEADERS[0]).alias("_temp"))
        months = monthly.monthly_rollup(chosen_columns(lines, flags), time_col="_t", value_col="_v")
        write_csv_folder(enrich.station_monthly_keyed(monthly.with_yoy_delta(months), links, places), f"{out_dir}/published")
    try:
        published = read_published_csv(spark, f"{out_dir}/published")
    except AnalysisException as e:
        raise NoPublicationError("no line was landed and there is no earlier publication") from e
    reports = run_reports(published)
    write_text_document(reports_document(reports, report_orders()), f"{out_dir}/reports")
    return reports_long(reports)


def refetch_and_merge(landing: Landing, requests: DataFrame, out_dir: str, transport: Callable | None = None,
                      partitions: int = 8, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch the units of ``requests`` (with the ``reason`` for each) again and merge the
    usable answers into ``landing``, whose other units stay as they are.

    Returns what became of each unit: ``outcome`` (``replaced``, ``no_rows``, ``rejected`` or
    ``failed``), its rows before and after, and the hours that it gained and lost."""

    def hours(column: str) -> DataFrame:
        rows = landing.rows(requests).join(requests.select(*UNIT), UNIT, "left_semi")
        return rows.groupBy(*UNIT, "obs_ts").agg(F.count("*").alias(column))

    before = hours("before").checkpoint()
    log = fetch_into(landing, requests, out_dir.rstrip("/"), transport, partitions, sleep)
    both = before.unionByName(hours("after"), allowMissingColumns=True)
    both = both.groupBy(*UNIT, "obs_ts").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("before", "after")))
    timed = F.col("obs_ts").isNotNull()
    changes = both.groupBy(*UNIT).agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.count_if(timed & (F.col("before") == 0)).alias("hours_gained"), F.count_if(timed & (F.col("after") == 0)).alias("hours_lost"))
    outcome = (F.when(F.col("status") != "ok", "failed").when(F.col("reject").isin("long_row", "bad_date"), "rejected")
               .when(F.col("n_lines") == 0, "no_rows").otherwise("replaced"))
    counts = ["rows_before", "rows_after", "hours_gained", "hours_lost"]
    return (requests.select(*UNIT, "reason").join(log.withColumnRenamed("reason", "reject").select(*UNIT, "status", "reject", "n_lines"), UNIT)
            .join(changes, UNIT, "left").fillna(0, counts).select(*UNIT, "reason", outcome.alias("outcome"), *counts))
