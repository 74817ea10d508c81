"""The five analysis reports over the published monthly table.

All five read one table with the published columns.  Grouped reports round half
away from zero to two places on the exact decimal mean; the top-ten lists order by
temperature, then place name and month (binary text order) and keep ten rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.functions.numeric import duckdb_rounded_mean, rounded_mean

REPORT_NAMES = [
    "avg_temp_by_station_year",
    "monthly_temp_variations",
    "yoy_temp_change",
    "extreme_high_temps",
    "extreme_low_temps",
]

TOP_K = 10


def avg_temp_by_station_year(published: DataFrame) -> DataFrame:
    """Mean of monthly means per place name and year (``yyyy`` text).  Each published
    row counts once; months are not weighted by readings."""
    return (published.groupBy("station_name", F.substring("date_month", 1, 4).alias("year"))
            .agg(rounded_mean("temperature_celsius_avg").alias("avg_temperature")))


def monthly_temp_variations(published: DataFrame) -> DataFrame:
    """Mean of (monthly maximum - monthly minimum) per place name and calendar month
    (``01``..``12``).  Despite the name it is the mean monthly range, not a daily one."""
    return (published.groupBy("station_name", F.substring("date_month", 6, 2).alias("month"))
            .agg(rounded_mean(F.col("temperature_celsius_max") - F.col("temperature_celsius_min"))
                 .alias("avg_daily_variation")))


def yoy_temp_change(published: DataFrame) -> DataFrame:
    """Mean year-over-year change per place name and calendar month; rows without a
    delta are left out, so groups without any delta do not appear."""
    return (published.where(F.col("temperature_celsius_yoy_avg").isNotNull())
            .groupBy("station_name", F.substring("date_month", 6, 2).alias("month"))
            .agg(rounded_mean("temperature_celsius_yoy_avg").alias("avg_yoy_change")))


def extreme_high_temps(published: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the highest monthly maximum; ties by name, then month.
    Planned as a per-partition top-k and one merge of k rows per partition."""
    return (published
            .orderBy(F.col("temperature_celsius_max").desc(), "station_name", "date_month")
            .limit(k)
            .select("station_name", "date_month", F.col("temperature_celsius_max").alias("max_temperature")))


def extreme_low_temps(published: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the lowest monthly minimum; ties by name, then month."""
    return (published
            .orderBy(F.col("temperature_celsius_min").asc(), "station_name", "date_month")
            .limit(k)
            .select("station_name", "date_month", F.col("temperature_celsius_min").alias("min_temperature")))


def run_reports(published: DataFrame) -> dict[str, DataFrame]:
    """All five reports by name, over one published table."""
    return {
        "avg_temp_by_station_year": avg_temp_by_station_year(published),
        "monthly_temp_variations": monthly_temp_variations(published),
        "yoy_temp_change": yoy_temp_change(published),
        "extreme_high_temps": extreme_high_temps(published),
        "extreme_low_temps": extreme_low_temps(published),
    }


def reports_for_every_place(reports: dict[str, DataFrame], places: DataFrame) -> dict[str, DataFrame]:
    """The reports over a publication that pairs each of ``places`` with the same months,
    from the ``reports`` over those months at one place.  A report of one place has a row a
    year or month, or ten, so it is broadcast; ten months are enough for the ten highest
    or lowest of all pairs."""
    names = places.select("station_name")
    out = {}
    for name, report in reports.items():
        top = name.startswith("extreme")
        paired = (names if top else names.distinct()).crossJoin(F.broadcast(report.drop("station_name")))
        value = F.col(report.columns[-1])
        out[name] = paired.orderBy(value.desc() if name == "extreme_high_temps" else value.asc(), "station_name", "date_month"
                                   ).limit(TOP_K) if top else paired
    return out


def reports_long(reports: dict[str, DataFrame]) -> DataFrame:
    """The five reports as one table ``report, station_name, period, value``; period is
    the year, month or ``date_month`` text of each report row."""
    shapes = {
        "avg_temp_by_station_year": ("year", "avg_temperature"),
        "monthly_temp_variations": ("month", "avg_daily_variation"),
        "yoy_temp_change": ("month", "avg_yoy_change"),
        "extreme_high_temps": ("date_month", "max_temperature"),
        "extreme_low_temps": ("date_month", "min_temperature"),
    }
    parts = [
        reports[name].select(F.lit(name).alias("report"), "station_name",
                             F.col(period).alias("period"), F.col(value).cast("double").alias("value"))
        for name, (period, value) in shapes.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_sql(table_sql: str) -> dict[str, str]:
    """DuckDB statements of the five reports over the published rows of ``table_sql``."""
    t = f"({table_sql}) pub"
    return {
        "avg_temp_by_station_year": f"""
            SELECT station_name, substr(date_month, 1, 4) AS year,
                   {duckdb_rounded_mean('temperature_celsius_avg')} AS avg_temperature
            FROM {t} GROUP BY 1, 2""",
        "monthly_temp_variations": f"""
            SELECT station_name, substr(date_month, 6, 2) AS month,
                   {duckdb_rounded_mean('(temperature_celsius_max - temperature_celsius_min)')} AS avg_daily_variation
            FROM {t} GROUP BY 1, 2""",
        "yoy_temp_change": f"""
            SELECT station_name, substr(date_month, 6, 2) AS month,
                   {duckdb_rounded_mean('temperature_celsius_yoy_avg')} AS avg_yoy_change
            FROM {t} WHERE temperature_celsius_yoy_avg IS NOT NULL GROUP BY 1, 2""",
        "extreme_high_temps": f"""
            SELECT station_name, date_month, temperature_celsius_max AS max_temperature
            FROM {t} ORDER BY temperature_celsius_max DESC, station_name COLLATE "binary", date_month LIMIT {TOP_K}""",
        "extreme_low_temps": f"""
            SELECT station_name, date_month, temperature_celsius_min AS min_temperature
            FROM {t} ORDER BY temperature_celsius_min ASC, station_name COLLATE "binary", date_month LIMIT {TOP_K}""",
    }


def reports_long_sql(table_sql: str) -> str:
    """DuckDB statement of :func:`reports_long` over the rows of ``table_sql``."""
    shapes = {
        "avg_temp_by_station_year": ("year", "avg_temperature"),
        "monthly_temp_variations": ("month", "avg_daily_variation"),
        "yoy_temp_change": ("month", "avg_yoy_change"),
        "extreme_high_temps": ("date_month", "max_temperature"),
        "extreme_low_temps": ("date_month", "min_temperature"),
    }
    sqls = report_sql(table_sql)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, station_name, {period} AS period, CAST({value} AS DOUBLE) AS value "
        f"FROM ({sqls[name]})"
        for name, (period, value) in shapes.items())
