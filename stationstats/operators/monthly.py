"""Observations, monthly statistics and year-over-year changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.columns import MONTHLY_COLUMNS
from stationstats.operators.current import CURRENT_ROWS_SQL


def normalise_observations(current: DataFrame) -> DataFrame:
    """Canonical observations: ``station_id, data_year, obs_ts, temp_c`` of current rows
    that have a time and a usable temperature (neither null nor NaN).  Nothing is
    merged or rounded; repeated rows stay."""
    return (current
            .where(F.col("obs_ts").isNotNull() & F.col("temp_c").isNotNull() & ~F.isnan("temp_c"))
            .select("station_id", "data_year", "obs_ts", "temp_c"))


def monthly_rollup(observations: DataFrame, time_col: str = "obs_ts", value_col: str = "temp_c") -> DataFrame:
    """Mean, minimum and maximum per station and calendar month of the reading time.

    The requested unit plays no part, so hours that spill into the next month count
    there.  Every repeated reading counts.  ``date_month`` is ``yyyy-MM``.  Values are
    not rounded.  Partial aggregation runs before the shuffle, so a hot station costs
    one partial row per month and map task.
    """
    t = F.col(time_col)
    return (observations
            .groupBy("station_id", F.year(t).alias("year"), F.month(t).alias("month"))
            .agg(F.avg(value_col).alias("temperature_celsius_avg"),
                 F.min(value_col).alias("temperature_celsius_min"),
                 F.max(value_col).alias("temperature_celsius_max"))
            .withColumn("date_month", F.format_string("%04d-%02d", "year", "month"))
            .select(*MONTHLY_COLUMNS))


def with_yoy_delta(monthly: DataFrame) -> DataFrame:
    """Adds ``temperature_celsius_yoy_avg``: this month's mean minus the mean of the
    same station and calendar month in the previous *available* year, however many
    years lie between; null for the earliest year.  The window runs over monthly
    rows, at most one per year in each (station, month) partition."""
    w = Window.partitionBy("station_id", "month").orderBy("year")
    return monthly.withColumn(
        "temperature_celsius_yoy_avg",
        F.col("temperature_celsius_avg") - F.lag("temperature_celsius_avg").over(w))


def yoy_gap_deltas(monthly: DataFrame) -> DataFrame:
    """Year-over-year deltas taken across skipped years: the previous row of the same
    station and calendar month is older than the year before."""
    w = Window.partitionBy("station_id", "month").orderBy("year")
    return (monthly
            .withColumn("prev_year", F.lag("year").over(w))
            .withColumn("temperature_celsius_yoy_avg",
                        F.col("temperature_celsius_avg") - F.lag("temperature_celsius_avg").over(w))
            .where(F.col("prev_year") < F.col("year") - 1)
            .select("station_id", "year", "month", "prev_year",
                    (F.col("year") - F.col("prev_year")).alias("gap_years"),
                    "temperature_celsius_yoy_avg"))


def monthly_climatology(monthly: DataFrame) -> DataFrame:
    """Long-term statistics per station and calendar month across its years: number of
    years, unweighted mean of the monthly means, lowest minimum and highest maximum."""
    return (monthly.groupBy("station_id", "month")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.avg("temperature_celsius_avg").alias("clim_avg"),
                 F.min("temperature_celsius_min").alias("clim_min"),
                 F.max("temperature_celsius_max").alias("clim_max")))


def temperature_trend(monthly: DataFrame) -> DataFrame:
    """Warming or cooling per station, in degrees per decade, with the seasons taken out.

    Each monthly mean counts as its difference from the station's mean of that calendar
    month; the trend is the slope of the least-squares line through these differences.
    Missing months are not filled; fewer than two months have no trend."""
    season = Window.partitionBy("station_id", "month")
    anomaly = F.col("temperature_celsius_avg") - F.avg("temperature_celsius_avg").over(season)
    # Years from 2000 on keep the sums small; the slope is the same.
    time = F.col("year") - 2000 + (F.col("month") - 1) / 12
    return (monthly.select("station_id", "date_month", anomaly.alias("_y"), time.alias("_x"))
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_months"), F.min("date_month").alias("first_month"),
                 F.max("date_month").alias("last_month"), F.regr_slope("_y", "_x").alias("_slope"))
            .select("station_id", "n_months", "first_month", "last_month",
                    F.when(F.col("n_months") > 1, 10 * F.col("_slope")).alias("trend_per_decade")))


def daily_summary(observations: DataFrame) -> DataFrame:
    """Daily statistics per station and calendar day of the reading time, the shape of
    the feed's daily form: hours with a usable reading, mean, minimum and maximum."""
    return (observations
            .groupBy("station_id", F.to_date("obs_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("temp_c").alias("mean_temp_c"),
                 F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c")))


def station_year_extremes(observations: DataFrame) -> DataFrame:
    """Per station and calendar year of the reading time: usable hours, the highest
    and lowest temperature, and the earliest hour each was reached.  One partially
    aggregated pass; ``min_by`` over (value, time) picks the earliest of tied hours."""
    t = F.col("temp_c")
    return (observations
            .groupBy("station_id", F.year("obs_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.max(t).alias("max_temp_c"),
                 F.min_by("obs_ts", F.struct(-t, F.col("obs_ts"))).alias("max_at"),
                 F.min(t).alias("min_temp_c"),
                 F.min_by("obs_ts", F.struct(t, F.col("obs_ts"))).alias("min_at")))


MONTHLY_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT station_id, CAST(year(obs_ts) AS INT) AS year, CAST(month(obs_ts) AS INT) AS month,
       avg(temp_c) AS temperature_celsius_avg, min(temp_c) AS temperature_celsius_min,
       max(temp_c) AS temperature_celsius_max,
       strftime(min(obs_ts), '%Y-%m') AS date_month
FROM cur
WHERE obs_ts IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c)
GROUP BY station_id, year(obs_ts), month(obs_ts)
"""

YOY_DELTA_SQL = f"""
WITH m AS ({MONTHLY_ROLLUP_SQL})
SELECT *, temperature_celsius_avg - lag(temperature_celsius_avg)
          OVER (PARTITION BY station_id, month ORDER BY year) AS temperature_celsius_yoy_avg
FROM m
"""

YOY_GAP_DELTAS_SQL = f"""
WITH d AS (
  SELECT *, lag(year) OVER (PARTITION BY station_id, month ORDER BY year) AS prev_year
  FROM ({YOY_DELTA_SQL}) y)
SELECT station_id, year, month, prev_year, year - prev_year AS gap_years, temperature_celsius_yoy_avg
FROM d WHERE prev_year < year - 1
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT station_id, month, count(*) AS n_years, avg(temperature_celsius_avg) AS clim_avg,
       min(temperature_celsius_min) AS clim_min, max(temperature_celsius_max) AS clim_max
FROM ({MONTHLY_ROLLUP_SQL}) m GROUP BY station_id, month
"""

TEMPERATURE_TREND_SQL = f"""
SELECT m.station_id, count(*) AS n_months, min(m.date_month) AS first_month, max(m.date_month) AS last_month,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(m.temperature_celsius_avg - c.clim_avg, m.year - 2000 + (m.month - 1) / 12.0) END
         AS trend_per_decade
FROM ({MONTHLY_ROLLUP_SQL}) m JOIN ({MONTHLY_CLIMATOLOGY_SQL}) c ON c.station_id = m.station_id AND c.month = m.month
GROUP BY m.station_id
"""

NORMALISE_OBSERVATIONS_SQL = f"""
SELECT station_id, data_year, obs_ts, temp_c FROM ({CURRENT_ROWS_SQL}) c
WHERE obs_ts IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c)
"""

DAILY_SUMMARY_SQL = f"""
SELECT station_id, CAST(obs_ts AS DATE) AS day, count(*) AS n_hours, avg(temp_c) AS mean_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM ({NORMALISE_OBSERVATIONS_SQL}) o GROUP BY station_id, CAST(obs_ts AS DATE)
"""

STATION_YEAR_EXTREMES_SQL = f"""
SELECT station_id, CAST(year(obs_ts) AS INT) AS year, count(*) AS n_hours,
       max(temp_c) AS max_temp_c, arg_min(obs_ts, (-temp_c, obs_ts)) AS max_at,
       min(temp_c) AS min_temp_c, arg_min(obs_ts, (temp_c, obs_ts)) AS min_at
FROM ({NORMALISE_OBSERVATIONS_SQL}) o GROUP BY station_id, year(obs_ts)
"""
