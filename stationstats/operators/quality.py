"""Data-quality profile of current rows per ingest unit (station, data year).

A quality record holds the unit's record count, its null counts per column, the
calendar days missing inside its observed span and its number of three-sigma
outliers.  The plan reads current rows twice: once for one aggregate per unit
(counts, nulls and the sigma band), and once joined to the band, grouped by unit
and day, which gives both outliers and the observed days.  Everything after that
runs on per-unit or per-day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.columns import INGEST_UNIT, READINGS_COLUMNS
from stationstats.functions.numeric import is_missing, valid_or_null
from stationstats.operators.current import CURRENT_ROWS_SQL
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import checkpoint_dir

SIGMA = 3.0

# Ingest units above this count are joined back with a shuffle instead of a broadcast.
MAX_BROADCAST_UNITS = 2_000_000


def _null_test(name: str):
    return is_missing(name) if name == "temp_c" else F.col(name).isNull()


def unit_profile(current: DataFrame, columns: list[str] | None = None, sigma: float = SIGMA) -> DataFrame:
    """One row per ingest unit: ``record_count``, ``null_<column>`` counts, and the
    band ``n_values, mean_temp, sd_temp, lower_bound, upper_bound`` over temperatures
    that are neither null nor NaN.  A single partially aggregated pass."""
    columns = columns if columns is not None else [c for c in READINGS_COLUMNS if c in current.columns]
    value = valid_or_null("temp_c")
    aggs = [F.count(F.lit(1)).alias("record_count")]
    aggs += [F.count_if(_null_test(c)).alias(f"null_{c}") for c in columns]
    aggs += [F.count(value).alias("n_values"), F.avg(value).alias("mean_temp"),
             F.stddev_samp(value).alias("sd_temp")]
    return (current.groupBy(*INGEST_UNIT).agg(*aggs)
            .withColumn("lower_bound", F.col("mean_temp") - sigma * F.col("sd_temp"))
            .withColumn("upper_bound", F.col("mean_temp") + sigma * F.col("sd_temp")))


def unit_record_counts(current: DataFrame) -> DataFrame:
    """Rows per ingest unit, null readings and repeated rows included."""
    return current.groupBy(*INGEST_UNIT).agg(F.count(F.lit(1)).alias("record_count"))


def null_profile(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``station_id, data_year, column_name, null_count`` for every column with nulls
    in the unit; a NaN temperature counts as null."""
    columns = columns if columns is not None else [c for c in READINGS_COLUMNS if c in current.columns]
    keys = [F.col(k).alias(f"_{k}") for k in INGEST_UNIT]
    wide = current.groupBy(*keys).agg(*[F.count_if(_null_test(c)).alias(c) for c in columns])
    return (wide.unpivot([f"_{k}" for k in INGEST_UNIT], columns, "column_name", "null_count")
            .where(F.col("null_count") > 0)
            .select(*[F.col(f"_{k}").alias(k) for k in INGEST_UNIT], "column_name", "null_count"))


def null_count_map(columns: list[str]) -> Column:
    """The ``null_<column>`` counts of :func:`unit_profile` as a map holding only counts
    above zero."""
    entries = [part for c in columns for part in (F.lit(c), F.col(f"null_{c}"))]
    return F.map_filter(F.create_map(*entries), lambda k, v: v > 0)


def sigma_bounds(current: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Mean and sample standard deviation of each unit's usable temperatures and the
    band mean +/- 3 sd.  Null mean without values; null sd and band below two values."""
    return unit_profile(current, columns=[], sigma=sigma).select(
        *INGEST_UNIT, "n_values", "mean_temp", "sd_temp", "lower_bound", "upper_bound")


def outside_band(temp: str = "temp_c"):
    """Strictly outside the band.  A zero deviation means every value equals the mean,
    so nothing lies outside, whatever rounding the mean carries."""
    t = F.col(temp)
    return (~is_missing(t) & (F.col("sd_temp") > 0)
            & ((t < F.col("lower_bound")) | (t > F.col("upper_bound"))))


def with_band(current: DataFrame, bounds: DataFrame, max_broadcast_units: int = MAX_BROADCAST_UNITS) -> DataFrame:
    """Current rows with their unit's band columns; the band table (one row per unit)
    is broadcast after a size check."""
    band = bounds.select(*INGEST_UNIT, "sd_temp", "lower_bound", "upper_bound")
    return current.join(broadcast_if_bounded(band, max_broadcast_units), INGEST_UNIT, "left")


def outlier_counts(current: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Readings strictly outside their unit's band, per unit; 0 for units whose band is
    null or of zero width.  Outliers are counted, never removed."""
    bounds = bounds if bounds is not None else sigma_bounds(current)
    return (with_band(current, bounds).groupBy(*INGEST_UNIT)
            .agg(F.count_if(outside_band()).alias("temperature_outliers")))


def out_of_band_readings(current: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The readings behind :func:`outlier_counts`, with the band they broke."""
    bounds = bounds if bounds is not None else sigma_bounds(current)
    return (with_band(current, bounds).where(outside_band())
            .select(*INGEST_UNIT, "fetch_id", "obs_ts", "temp_c", "lower_bound", "upper_bound"))


def observed_days(current: DataFrame) -> DataFrame:
    """Distinct ``station_id, data_year, day`` of current rows with a time; a day whose
    readings are all null still counts."""
    return (current.where(F.col("obs_ts").isNotNull())
            .select(*INGEST_UNIT, F.to_date("obs_ts").alias("day")).distinct())


def observed_span(current: DataFrame) -> DataFrame:
    """First and last observed day and the number of distinct observed days per unit."""
    return (observed_days(current).groupBy(*INGEST_UNIT)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days")))


def missing_day_runs_from_days(days: DataFrame) -> DataFrame:
    """Runs of consecutive missing days between observed days of the same unit.  Each
    observed day looks at the next one; a gap of more than one day is a run."""
    w = Window.partitionBy(*INGEST_UNIT).orderBy("day")
    return (days.withColumn("_next", F.lead("day").over(w))
            .where(F.datediff("_next", "day") > 1)
            .select(*INGEST_UNIT,
                    F.date_add("day", 1).alias("run_start"),
                    F.date_sub("_next", 1).alias("run_end"))
            .withColumn("n_days", (F.datediff("run_end", "run_start") + 1).cast("int")))


def missing_day_runs(current: DataFrame) -> DataFrame:
    """Outages: runs of calendar days without any row inside each unit's observed span."""
    return missing_day_runs_from_days(observed_days(current))


def missing_days_from_runs(runs: DataFrame) -> DataFrame:
    return runs.select(*INGEST_UNIT, F.explode(F.sequence("run_start", "run_end")).alias("missing_date"))


def missing_days(current: DataFrame) -> DataFrame:
    """Calendar days without any row between each unit's first and last observed day.
    Gaps before the first or after the last observed day are not reported."""
    return missing_days_from_runs(missing_day_runs(current))


def quality_report(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One quality record per ingest unit with current rows: ``station_id, year,
    record_count, null_counts, missing_dates, temperature_outliers``.  Empty maps and
    arrays, and zero outliers, are the defaults."""
    columns = columns if columns is not None else [c for c in READINGS_COLUMNS if c in current.columns]
    checkpoint_dir(current.sparkSession)
    # One row a unit, written once: the band is needed before the outliers can be counted.
    profile = unit_profile(current, columns).checkpoint()
    by_day = (with_band(current, profile)
              .groupBy(*INGEST_UNIT, F.to_date("obs_ts").alias("day"))
              .agg(F.count_if(outside_band()).alias("_outliers")))
    days = by_day.groupBy(*INGEST_UNIT).agg(
        F.sum("_outliers").alias("temperature_outliers"), F.collect_list("day").alias("_days"))
    span = F.sequence(F.array_min("_days"), F.array_max("_days"))
    return (profile.join(days, INGEST_UNIT)
            .select("station_id", F.col("data_year").alias("year"), "record_count", null_count_map(columns).alias("null_counts"),
                    F.coalesce(F.array_except(span, "_days"), F.array().cast("array<date>")).alias("missing_dates"),
                    "temperature_outliers"))


def station_month_quality(current: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Completeness, null readings and outliers per station and calendar month of the
    reading time.  Outliers use the band of each row's own ingest unit;
    completeness is distinct hours over the hours of that month."""
    bounds = bounds if bounds is not None else sigma_bounds(current)
    timed = current.where(F.col("obs_ts").isNotNull())
    out = (with_band(timed, bounds)
           .groupBy("station_id", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(is_missing("temp_c")).alias("n_null_temp"),
                F.count_if(outside_band()).alias("n_outliers"),
                F.count_distinct("obs_ts").alias("n_hours")))
    hours = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))) * 24
    return out.withColumn("completeness", F.col("n_hours") / hours)


def approx_distinct_days(current: DataFrame) -> DataFrame:
    """Distinct observed days per unit.  A unit has little more than a year of days, so the
    exact count costs a partial aggregate of that size and no sketch is needed."""
    return (current.where(F.col("obs_ts").isNotNull()).groupBy(*INGEST_UNIT)
            .agg(F.count_distinct(F.to_date("obs_ts")).alias("approx_days")))


# DuckDB statements of the quality outputs, over the same tables.
_CUR = f"({CURRENT_ROWS_SQL}) cur"

UNIT_RECORD_COUNTS_SQL = f"SELECT station_id, data_year, count(*) AS record_count FROM {_CUR} GROUP BY ALL"

SIGMA_BOUNDS_SQL = f"""
SELECT station_id, data_year, n_values, mean_temp, sd_temp,
       mean_temp - 3 * sd_temp AS lower_bound, mean_temp + 3 * sd_temp AS upper_bound
FROM (SELECT station_id, data_year,
             count(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS n_values,
             avg(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS mean_temp,
             stddev_samp(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS sd_temp
      FROM {_CUR} GROUP BY ALL) s
"""

_BANDED = f"""
(SELECT c.*, b.lower_bound, b.upper_bound,
        (c.temp_c IS NOT NULL AND NOT isnan(c.temp_c) AND b.sd_temp > 0
         AND (c.temp_c < b.lower_bound OR c.temp_c > b.upper_bound)) AS is_out
 FROM ({CURRENT_ROWS_SQL}) c JOIN ({SIGMA_BOUNDS_SQL}) b USING (station_id, data_year)) banded
"""

OUTLIER_COUNTS_SQL = f"""
SELECT station_id, data_year, count(*) FILTER (WHERE is_out) AS temperature_outliers FROM {_BANDED} GROUP BY ALL
"""

OUT_OF_BAND_READINGS_SQL = f"""
SELECT station_id, data_year, fetch_id, obs_ts, temp_c, lower_bound, upper_bound FROM {_BANDED} WHERE is_out
"""

OBSERVED_SPAN_SQL = f"""
SELECT station_id, data_year, min(CAST(obs_ts AS DATE)) AS first_day, max(CAST(obs_ts AS DATE)) AS last_day,
       count(DISTINCT CAST(obs_ts AS DATE)) AS n_days
FROM {_CUR} WHERE obs_ts IS NOT NULL GROUP BY ALL
"""

MISSING_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT station_id, data_year, CAST(obs_ts AS DATE) AS d FROM {_CUR} WHERE obs_ts IS NOT NULL),
span AS (SELECT station_id, data_year, min(d) AS lo, max(d) AS hi FROM days GROUP BY ALL),
cal AS (SELECT station_id, data_year, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT station_id, data_year, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM days WHERE days.station_id = cal.station_id
                  AND days.data_year = cal.data_year AND days.d = cal.missing_date)
"""

MISSING_DAY_RUNS_SQL = f"""
WITH m AS ({MISSING_DAYS_SQL}),
g AS (SELECT *, missing_date - CAST(row_number() OVER (PARTITION BY station_id, data_year ORDER BY missing_date) AS INT) AS grp FROM m)
SELECT station_id, data_year, min(missing_date) AS run_start, max(missing_date) AS run_end,
       CAST(count(*) AS INT) AS n_days
FROM g GROUP BY station_id, data_year, grp
"""

NULL_PROFILE_SQL = f"""
SELECT station_id, data_year, column_name, null_count FROM (
  UNPIVOT (SELECT station_id, data_year,
                  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(temp_c)' if c == 'temp_c' else ''}) AS {c}" for c in READINGS_COLUMNS)}
           FROM {_CUR} GROUP BY station_id, data_year)
  ON COLUMNS(* EXCLUDE (station_id, data_year)) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

STATION_MONTH_QUALITY_SQL = f"""
SELECT station_id, CAST(year(obs_ts) AS INT) AS year, CAST(month(obs_ts) AS INT) AS month,
       count(*) AS n_rows, count(*) FILTER (WHERE temp_c IS NULL OR isnan(temp_c)) AS n_null_temp,
       count(*) FILTER (WHERE is_out) AS n_outliers, count(DISTINCT obs_ts) AS n_hours,
       count(DISTINCT obs_ts) / (day(last_day(min(obs_ts))) * 24.0) AS completeness
FROM {_BANDED} WHERE obs_ts IS NOT NULL GROUP BY station_id, year(obs_ts), month(obs_ts)
"""

# The quality records as read back from their JSON output, one row per unit.
QUALITY_REPORT_JSON_SQL = f"""
SELECT 'station_' || c.station_id || '_' || CAST(c.data_year AS VARCHAR) AS unit, c.station_id,
       c.data_year AS year, c.record_count,
       CAST(coalesce(n.k, 0) AS INT) AS n_null_columns, CAST(coalesce(m.k, 0) AS INT) AS n_missing_dates,
       o.temperature_outliers
FROM ({UNIT_RECORD_COUNTS_SQL}) c
LEFT JOIN (SELECT station_id, data_year, count(*) AS k FROM ({NULL_PROFILE_SQL}) np GROUP BY ALL) n
  USING (station_id, data_year)
LEFT JOIN (SELECT station_id, data_year, count(*) AS k FROM ({MISSING_DAYS_SQL}) md GROUP BY ALL) m
  USING (station_id, data_year)
JOIN ({OUTLIER_COUNTS_SQL}) o USING (station_id, data_year)
"""

QUALITY_REPORT_SQL = f"""
WITH np AS ({NULL_PROFILE_SQL}), md AS ({MISSING_DAYS_SQL}),
nm AS (SELECT station_id, data_year, map_from_entries(list((column_name, null_count))) AS null_counts
       FROM np GROUP BY ALL),
ml AS (SELECT station_id, data_year, list(missing_date ORDER BY missing_date) AS missing_dates
       FROM md GROUP BY ALL)
SELECT c.station_id, c.data_year AS year, c.record_count,
       coalesce(nm.null_counts, CAST(MAP {{}} AS MAP(VARCHAR, BIGINT))) AS null_counts,
       coalesce(ml.missing_dates, CAST([] AS DATE[])) AS missing_dates,
       o.temperature_outliers
FROM ({UNIT_RECORD_COUNTS_SQL}) c
LEFT JOIN nm USING (station_id, data_year) LEFT JOIN ml USING (station_id, data_year)
JOIN ({OUTLIER_COUNTS_SQL}) o USING (station_id, data_year)
"""
