"""The analysis job: load the published monthly table once, run the five reports,
write them as one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import reports as rep
from stationstats.operators.enrich import STATION_MONTHLY_KEYED_SQL
from stationstats.sinks.files import (
    describe_reports_document,
    load_table,
    reports_document,
    write_text_document,
)

TABLE_NAME = "weather_data"

def report_orders() -> dict[str, list]:
    """Order of each report's rows in the document."""
    return {
        "avg_temp_by_station_year": [F.col("station_name"), F.col("year")],
        "monthly_temp_variations": [F.col("station_name"), F.col("month")],
        "yoy_temp_change": [F.col("station_name"), F.col("month")],
        "extreme_high_temps": [-F.col("max_temperature"), F.col("station_name"), F.col("date_month")],
        "extreme_low_temps": [F.col("min_temperature"), F.col("station_name"), F.col("date_month")],
    }

REPORT_COLUMNS = {
    "avg_temp_by_station_year": ["station_name", "year", "avg_temperature"],
    "monthly_temp_variations": ["station_name", "month", "avg_daily_variation"],
    "yoy_temp_change": ["station_name", "month", "avg_yoy_change"],
    "extreme_high_temps": ["station_name", "date_month", "max_temperature"],
    "extreme_low_temps": ["station_name", "date_month", "min_temperature"],
}


def write_reports_json(reports: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the five reports as one JSON document keyed by report name and describe
    what was written: ``report, n_rows, columns``."""
    write_text_document(reports_document(reports, report_orders()), path)
    spark = next(iter(reports.values())).sparkSession
    return describe_reports_document(spark, path, list(reports), REPORT_COLUMNS)


def analyse(spark: SparkSession, csv_path: str, table_path: str, json_path: str,
            table: str = TABLE_NAME) -> DataFrame:
    """Load the published CSV folder into ``table`` (replacing it), run the five reports
    over that one table, write their JSON document, and return them as one long table
    ``report, station_name, period, value``.  A missing folder fails the job."""
    published = load_table(spark, csv_path, table, table_path)
    reports = rep.run_reports(published)
    write_text_document(reports_document(reports, report_orders()), json_path)
    return rep.reports_long(reports)


def reports_json_sql(table_sql: str = STATION_MONTHLY_KEYED_SQL) -> str:
    """DuckDB statement of what :func:`write_reports_json` describes, over ``table_sql``."""
    sqls = rep.report_sql(table_sql)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS n_rows, '{','.join(REPORT_COLUMNS[name])}' AS columns "
        f"FROM ({sqls[name]}) r" for name in rep.REPORT_NAMES)


REPORTS_JSON_SQL = reports_json_sql()
