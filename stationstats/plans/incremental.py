"""Bringing the keyed publication and its reports up to date from new fetches alone.

The state keeps, for every fetch unit, partial sums of its newest fetch.  New fetches replace
those of their units, and the monthly rows of the stations concerned are made anew from the
partial sums, never from old readings.  That passes a changed month on to its own delta and
to that of the next available year.  Other stations' rows are neither read nor written.

Published rows carry the version of the station's units that they were made from, so a run
that stopped on the way is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationstats.columns import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA_DDL, UNIT
from stationstats.operators import enrich, monthly
from stationstats.operators.changes import before_sql
from stationstats.operators.reports import reports_long, reports_long_sql, run_reports
from stationstats.plans.landing import Landing
from stationstats.sinks.files import read_or_empty, write_partitioned
from stationstats.streaming.rollup import PARTIALS_SCHEMA, rollup_from_partials, unit_month_partials

REPORTS_SCHEMA = "report string, station_name string, period string, value double"
# Figures that differ by no more than this are the same.
TOLERANCE = 1e-6
# Stations whose folders one task writes.
STATIONS_PER_TASK = 10


def published(spark, state_path: str) -> DataFrame:
    """The publication as last brought up to date."""
    return stored(spark, state_path).where("date_month is not null").select(*PUBLISHED_COLUMNS)


def stored(spark, state_path: str) -> DataFrame:
    """Published rows with their station and version; a station without any has one of nulls."""
    return read_or_empty(spark, f"{state_path}/published", f"{PUBLISHED_SCHEMA_DDL}, version bigint, station_id string")


def update_publication(readings: DataFrame, links: DataFrame, places: DataFrame, state_path: str) -> DataFrame:
    """Apply the fetches of ``readings`` that the state has no record of, update the
    publication and the five reports, and return the report figures that this ``added``,
    ``removed`` or ``changed``, with old and new values.

    A top-ten list may hold a name and month more than once; its most extreme value counts."""
    spark, state_path = readings.sparkSession, state_path.rstrip("/")
    landing = Landing(spark, f"{state_path}/units", StructType.fromDDL(PARTIALS_SCHEMA), reduce=unit_month_partials)
    landing.apply(readings, label="update")
    index = landing.index().checkpoint()
    versions = index.groupBy("station_id").agg(F.bit_xor(F.xxhash64(*UNIT, "fetch_id", "merge_id")).alias("version"))
    held = stored(spark, state_path).select("station_id", "version").distinct()
    changed = versions.join(held, ["station_id", "version"], "left_anti").checkpoint()
    if n_changed := changed.count():
        units = index.join(changed, "station_id", "left_semi")
        months = monthly.with_yoy_delta(rollup_from_partials(landing.rows(units)))
        rows = enrich.station_monthly_keyed(months, links, places, also=("station_id",))
        write_partitioned(changed.join(rows, "station_id", "left"), f"{state_path}/published", ["station_id"], n_changed // STATIONS_PER_TASK + 1)

    path = f"{state_path}/reports"
    old = read_or_empty(spark, path, REPORTS_SCHEMA).checkpoint()
    new = reports_long(run_reports(published(spark, state_path).checkpoint())).checkpoint()
    new.write.mode("overwrite").parquet(path)
    return report_changes(old, new)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures of two sets of reports that differ, or that only one of them has."""
    key = ["report", "station_name", "period"]

    def figures(rows: DataFrame, name: str) -> DataFrame:
        extreme = F.when(F.col("report") == "extreme_low_temps", F.min("value")).otherwise(F.max("value"))
        return rows.groupBy(*key).agg(extreme.alias(name), F.lit(True).alias(f"has_{name}"))

    both = figures(old, "old_value").join(figures(new, "new_value"), key, "full")
    change = (F.when(F.col("has_old_value").isNull(), "added").when(F.col("has_new_value").isNull(), "removed")
              .when(F.abs(F.col("new_value") - F.col("old_value")) > TOLERANCE, "changed"))
    return both.select(*key, change.alias("change"), "old_value", "new_value").where("change is not null")


def report_changes_sql(since: str) -> str:
    """DuckDB statement of what :func:`update_publication` returns for the fetches from
    ``since`` on: all reports of both sides in full, then compared."""
    whole = reports_long_sql(enrich.STATION_MONTHLY_KEYED_SQL)

    def figures(statement: str) -> str:
        return f"""SELECT report, station_name, period, CASE report WHEN 'extreme_low_temps' THEN min(value) ELSE max(value) END AS value
            FROM ({statement}) r GROUP BY report, station_name, period"""

    return f"""
SELECT report, station_name, period,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM ({figures(before_sql(whole, since))}) o FULL JOIN ({figures(whole)}) n USING (report, station_name, period)
WHERE o.value IS NULL OR n.value IS NULL OR abs(n.value - o.value) > {TOLERANCE}
"""
