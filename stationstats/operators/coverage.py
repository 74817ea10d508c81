"""Request planning and coverage: what should be fetched, what was asked for, what landed.

The request grid comes from each station's latest registration.  The request log
may hold a request several times (identical copies), so it is reduced to distinct
requests first.  Coverage, gaps and refetch plans work on per-unit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.columns import UNIT
from stationstats.sources.registry import LATEST_REGISTRATION_SQL, latest_registration

# Last data year of a station that is still active (its last_year is null).
OPEN_END_YEAR = 2024


def request_grid(registry: DataFrame, open_end_year: int = OPEN_END_YEAR) -> DataFrame:
    """Every (station, data year, month) the latest registration asks for: years from
    ``first_year`` to ``last_year`` (or the open end) inclusive, months 1 to 12."""
    latest = latest_registration(registry)
    end = F.coalesce(F.col("last_year"), F.lit(open_end_year))
    years = F.when(F.col("first_year") <= end, F.sequence(F.col("first_year"), end)) \
        .otherwise(F.array().cast("array<int>"))
    return (latest
            .select("station_id", F.explode(years).alias("data_year"))
            .select("station_id", "data_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("req_month")))


def distinct_requests(fetch_log: DataFrame) -> DataFrame:
    """One row per request id; the log writes some requests twice, identically."""
    return fetch_log.dropDuplicates(["request_id"])


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per requested unit: distinct requests, successes, failures, attempts, the first
    and last request time and the status of the last request."""
    req = distinct_requests(fetch_log)
    ok = F.col("status") == "ok"
    return (req.groupBy(*UNIT)
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(ok).alias("n_ok"),
                 F.count_if(~ok).alias("n_failed"),
                 F.sum("attempts").cast("bigint").alias("total_attempts"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at"),
                 F.max(F.struct("requested_at", "request_id", "status")).alias("_last"))
            .withColumn("last_status", F.col("_last.status")).drop("_last"))


def fetch_failure_summary(fetch_log: DataFrame) -> DataFrame:
    """Per data year and status: distinct requests, their attempts, how many needed a
    retry and how many stations they cover."""
    return (distinct_requests(fetch_log).groupBy("data_year", "status")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("attempts").cast("bigint").alias("n_attempts"),
                 F.count_if(F.col("attempts") > 1).alias("n_retried"),
                 F.count_distinct("station_id").alias("n_stations")))


def unit_coverage(grid: DataFrame, readings: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """For each grid unit: whether readings landed, the distinct fetches that landed,
    and the distinct (and successful) requests logged.  Units outside the grid are
    not listed."""
    landed = readings.groupBy(*UNIT).agg(F.count_distinct("fetch_id").alias("n_fetches"))
    asked = (distinct_requests(fetch_log).groupBy(*UNIT)
             .agg(F.count(F.lit(1)).alias("n_requests"),
                  F.count_if(F.col("status") == "ok").alias("n_ok_requests")))
    return (grid.join(landed, UNIT, "left").join(asked, UNIT, "left")
            .select(*UNIT,
                    F.col("n_fetches").isNotNull().alias("received"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
                    F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
                    F.coalesce("n_ok_requests", F.lit(0)).cast("bigint").alias("n_ok_requests")))


def quality_gate(coverage: DataFrame) -> DataFrame:
    """One row: expected units, received units, and ``proceed`` when any unit landed.
    Quality metrics are not examined."""
    return (coverage.agg(F.count(F.lit(1)).alias("n_expected"),
                         F.count_if("received").alias("n_received"))
            .withColumn("proceed", F.col("n_received") > 0))


def coverage_gaps(coverage: DataFrame) -> DataFrame:
    """Grid units without landed readings and why: never requested, failed, or an
    ``ok`` request that left no rows."""
    return (coverage.where(~F.col("received"))
            .select(*UNIT,
                    F.when(F.col("n_requests") == 0, "never_requested")
                     .when(F.col("n_ok_requests") == 0, "failed")
                     .otherwise("ok_without_rows").alias("reason")))


def stale_units(readings: DataFrame) -> DataFrame:
    """Units whose latest fetch was taken before their month ended (before 00:00 UTC on
    the first day of the next month), with that fetch and its last reading time.

    Two aggregates and no join: per fetch the last reading time, then per unit the
    latest fetch together with it."""
    per_fetch = (readings.groupBy(*UNIT, "fetch_id")
                 .agg(F.max("fetched_at").alias("fetched_at"), F.max("obs_ts").alias("last_obs_ts")))
    latest = (per_fetch.groupBy(*UNIT)
              .agg(F.max(F.struct("fetched_at", "fetch_id", "last_obs_ts")).alias("_l"))
              .select(*UNIT, "_l.fetch_id", "_l.fetched_at", "_l.last_obs_ts"))
    december = F.col("req_month") == 12
    month_end_utc = F.try_make_timestamp(
        F.col("data_year") + F.when(december, 1).otherwise(0),
        F.when(december, 1).otherwise(F.col("req_month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return latest.where(F.col("fetched_at") < month_end_utc)


def refetch_requests(grid: DataFrame, coverage: DataFrame, stale: DataFrame) -> DataFrame:
    """Grid units the next refresh must request: ``missing`` (never requested, or ok
    without rows), ``failed``, or ``partial`` (landed before the month ended)."""
    gaps = coverage_gaps(coverage).select(
        *UNIT, F.when(F.col("reason") == "failed", "failed").otherwise("missing").alias("reason"))
    partial = (stale.select(*UNIT).join(grid, UNIT, "left_semi")
               .withColumn("reason", F.lit("partial")))
    return gaps.unionByName(partial)


REQUEST_GRID_SQL = f"""
SELECT station_id, CAST(y AS INT) AS data_year, CAST(m AS INT) AS req_month
FROM ({LATEST_REGISTRATION_SQL}) r,
     LATERAL (SELECT unnest(CASE WHEN first_year <= coalesce(last_year, {OPEN_END_YEAR})
                            THEN range(first_year, coalesce(last_year, {OPEN_END_YEAR}) + 1) ELSE [] END) AS y) ys,
     LATERAL (SELECT unnest(range(1, 13)) AS m) ms
"""

_REQ = "(SELECT DISTINCT * FROM fetch_log) req"

FETCH_OUTCOMES_SQL = f"""
SELECT station_id, data_year, req_month, count(*) AS n_requests,
       count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status <> 'ok') AS n_failed,
       CAST(sum(attempts) AS BIGINT) AS total_attempts,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       arg_max(status, (requested_at, request_id)) AS last_status
FROM {_REQ} GROUP BY ALL
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
SELECT data_year, status, count(*) AS n_requests, CAST(sum(attempts) AS BIGINT) AS n_attempts,
       count(*) FILTER (WHERE attempts > 1) AS n_retried, count(DISTINCT station_id) AS n_stations
FROM {_REQ} GROUP BY ALL
"""

UNIT_COVERAGE_SQL = f"""
SELECT g.station_id, g.data_year, g.req_month, l.n IS NOT NULL AS received,
       coalesce(l.n, 0) AS n_fetches, coalesce(a.n, 0) AS n_requests, coalesce(a.n_ok, 0) AS n_ok_requests
FROM ({REQUEST_GRID_SQL}) g
LEFT JOIN (SELECT station_id, data_year, req_month, count(DISTINCT fetch_id) AS n FROM readings GROUP BY ALL) l
  USING (station_id, data_year, req_month)
LEFT JOIN (SELECT station_id, data_year, req_month, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS n_ok
           FROM {_REQ} GROUP BY ALL) a USING (station_id, data_year, req_month)
"""

QUALITY_GATE_SQL = f"""
SELECT count(*) AS n_expected, count(*) FILTER (WHERE received) AS n_received,
       count(*) FILTER (WHERE received) > 0 AS proceed
FROM ({UNIT_COVERAGE_SQL}) c
"""

COVERAGE_GAPS_SQL = f"""
SELECT station_id, data_year, req_month,
       CASE WHEN n_requests = 0 THEN 'never_requested' WHEN n_ok_requests = 0 THEN 'failed'
            ELSE 'ok_without_rows' END AS reason
FROM ({UNIT_COVERAGE_SQL}) c WHERE NOT received
"""

STALE_UNITS_SQL = """
WITH f AS (SELECT station_id, data_year, req_month, fetch_id, max(fetched_at) AS fetched_at,
                  max(obs_ts) AS last_obs_ts FROM readings GROUP BY ALL),
l AS (SELECT station_id, data_year, req_month, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM f GROUP BY ALL)
SELECT f.station_id, f.data_year, f.req_month, f.fetch_id, f.fetched_at, f.last_obs_ts
FROM f JOIN l USING (station_id, data_year, req_month, fetch_id)
WHERE f.fetched_at < CAST(make_date(f.data_year, f.req_month, 1) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

REFETCH_REQUESTS_SQL = f"""
SELECT station_id, data_year, req_month, CASE WHEN reason = 'failed' THEN 'failed' ELSE 'missing' END AS reason
FROM ({COVERAGE_GAPS_SQL}) g
UNION ALL
SELECT s.station_id, s.data_year, s.req_month, 'partial' AS reason FROM ({STALE_UNITS_SQL}) s
WHERE EXISTS (SELECT 1 FROM ({REQUEST_GRID_SQL}) g WHERE g.station_id = s.station_id
              AND g.data_year = s.data_year AND g.req_month = s.req_month)
"""
