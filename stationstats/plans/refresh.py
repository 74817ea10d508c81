"""The daily refresh: apply new fetches to the landing, gate, rebuild the keyed
publication and the reports.  Rerunning without new fetches changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.columns import PUBLISHED_SCHEMA_DDL
from stationstats.operators import coverage, enrich, monthly
from stationstats.operators import reports as rep
from stationstats.plans.analyse import report_orders
from stationstats.plans.landing import Landing, readings_schema
from stationstats.sinks.files import read_or_empty, reports_document, write_text_document
from stationstats.sources.places import place_dimension
from stationstats.sources.registry import station_links


def daily_refresh(spark: SparkSession, readings: DataFrame, fetch_log: DataFrame, registry: DataFrame,
                  places: DataFrame, state_path: str) -> DataFrame:
    """One refresh run over the state kept under ``state_path``.

    New fetches replace their units in the landing (``landing/``); the gate asks
    whether any expected unit has landed rows.  When it passes and the landing is not
    the one last published (or no publication exists yet), the keyed publication (``published/``)
    is rebuilt from all current rows, and the five reports (``reports/``) with it.
    When the gate fails, the existing publication is kept and the reports rerun on
    it.  Returns the publication after the run."""
    state_path = state_path.rstrip("/")
    landing = Landing(spark, f"{state_path}/landing", readings_schema(readings))
    landing.apply(readings, label="refresh")
    version = str(landing.versions().agg(F.bit_xor(F.xxhash64("station_id", "data_year", "version"))).first()[0])
    current = landing.rows()
    grid = coverage.request_grid(registry)
    gate = coverage.quality_gate(coverage.unit_coverage(grid, current, fetch_log)).first()
    published_path = f"{state_path}/published"
    published = read_or_empty(spark, published_path, PUBLISHED_SCHEMA_DDL)
    exists = bool(published.limit(1).count())
    # Recorded last, so that a stop on the way makes the next run publish again.
    marker = f"{state_path}/published_version"
    done = read_or_empty(spark, marker, "version string").where(F.col("version") == version).limit(1).count()
    if gate["proceed"] and not (done and exists):
        keyed = enrich.station_monthly_keyed(
            monthly.with_yoy_delta(monthly.monthly_rollup(monthly.normalise_observations(current))),
            station_links(registry), place_dimension(places))
        keyed.write.mode("overwrite").parquet(published_path)
        published = spark.read.schema(PUBLISHED_SCHEMA_DDL).parquet(published_path)
        write_text_document(reports_document(rep.run_reports(published), report_orders()), f"{state_path}/reports")
        spark.createDataFrame([(version,)], "version string").write.mode("overwrite").parquet(marker)
    elif not gate["proceed"] and exists:
        write_text_document(reports_document(rep.run_reports(published), report_orders()), f"{state_path}/reports")
    return published.select(*[F.col(c) for c in published.columns])
