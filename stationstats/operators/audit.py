"""Audits of the landing log: repeated rows, conflicting and revised values, spill-over
hours, load spread per station and weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stationstats.columns import UNIT
from stationstats.functions.numeric import is_missing, valid_or_null
from stationstats.functions.text import collapse_ws
from stationstats.operators.current import CURRENT_ROWS_SQL
from stationstats.operators.joins import broadcast_if_bounded, global_rank

# Candidate row hashes above this count are joined back with a shuffle.
MAX_BROADCAST_CANDIDATES = 2_000_000
# Readings that one task compares, which bounds its memory however long the log is.
REVISED_ROWS_PER_TASK = 500_000


def _row_hash(df: DataFrame):
    """64-bit hash of a whole row.  Floating columns get ``+ 0.0`` so that -0.0 and 0.0,
    which compare equal, hash alike; NaN hashes alike already."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = c + F.lit(0.0)
        parts.append(c)
    return F.xxhash64(*parts)


def exact_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Rows repeated identically anywhere in the log (nulls equal nulls, NaN equals NaN),
    with their number of copies.

    Two steps keep the shuffle narrow: count (fetch, row hash) pairs, which moves two
    longs per row; then group whole rows only for fetches holding a repeated hash.
    Hash collisions are resolved by the exact second grouping."""
    hashed = readings.withColumn("_h", _row_hash(readings))
    repeated = (hashed.groupBy("fetch_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("fetch_id", "_h"))
    candidates = hashed.join(broadcast_if_bounded(repeated, MAX_BROADCAST_CANDIDATES), ["fetch_id", "_h"], "left_semi")
    return (candidates.drop("_h").groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1)
            .select("fetch_id", "station_id", "obs_ts", "temp_c", "n_copies"))


def conflicting_readings(current: DataFrame) -> DataFrame:
    """Station hours whose current rows carry two or more distinct temperatures; null
    and NaN together count as one value, "missing".  Grouped by station and hour
    across units, so hours spilling into a neighbouring month meet their twins."""
    value = valid_or_null("temp_c")
    return (current.where(F.col("obs_ts").isNotNull())
            .groupBy("station_id", "obs_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct(value) + F.max(F.when(is_missing("temp_c"), 1).otherwise(0)))
                 .cast("bigint").alias("n_values"),
                 F.min(value).alias("min_temp"), F.max(value).alias("max_temp"))
            .where(F.col("n_values") >= 2))


def reading_revisions(readings: DataFrame) -> DataFrame:
    """Values revised between successive fetches of a unit, hour by hour.

    Fetches of a unit are numbered by (fetched_at, fetch_id) in a small per-fetch
    table.  Rows are moved once, to the partition of their unit and hour; there they are
    reduced to one summary per fetch, over which the window runs.  An hour qualifies when both the fetch and
    the one just before it hold exactly one distinct usable temperature there, and the
    two differ."""
    fetches = (readings.groupBy(*UNIT, "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
               .withColumn("_seq", F.row_number().over(
                   Window.partitionBy(*UNIT).orderBy("fetched_at", "fetch_id"))))
    fetch_seq = broadcast_if_bounded(fetches.select(*UNIT, "fetch_id", "_seq"))
    value, tasks = valid_or_null("temp_c"), readings.count() // REVISED_ROWS_PER_TASK + 1
    hours = (readings.where(F.col("obs_ts").isNotNull()).select(*UNIT, "obs_ts", "fetch_id", "temp_c")
             .repartition(tasks, *UNIT, "obs_ts").groupBy(*UNIT, "obs_ts", "fetch_id")
             .agg(F.count(value).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
             .join(fetch_seq, [*UNIT, "fetch_id"]))
    single = (F.col("_n") > 0) & (F.col("_lo") == F.col("_hi"))
    w = Window.partitionBy(*UNIT, "obs_ts").orderBy("_seq")
    return (hours
            .withColumn("_single", single)
            .withColumn("_prev_seq", F.lag("_seq").over(w))
            .withColumn("_prev_single", F.lag("_single").over(w))
            .withColumn("prev_fetch_id", F.lag("fetch_id").over(w))
            .withColumn("prev_temp", F.lag("_lo").over(w))
            .where((F.col("_prev_seq") == F.col("_seq") - 1) & F.col("_single") & F.col("_prev_single")
                   & (F.col("prev_temp") != F.col("_lo")))
            .select(*UNIT, "obs_ts", "prev_fetch_id", "fetch_id", "prev_temp", F.col("_lo").alias("temp_c")))


def spillover_rows(current: DataFrame) -> DataFrame:
    """Per unit, the current rows whose reading time falls outside the requested month,
    including hours that cross into the next year."""
    y, m = F.year("obs_ts"), F.month("obs_ts")
    return (current.where(F.col("obs_ts").isNotNull() & ((y != F.col("data_year")) | (m != F.col("req_month"))))
            .groupBy(*UNIT)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("obs_ts").alias("first_ts"),
                 F.max("obs_ts").alias("last_ts"),
                 F.max(y != F.col("data_year")).alias("crosses_year")))


def station_row_share(current: DataFrame) -> DataFrame:
    """How current rows spread over stations: rows, share of all rows, distinct units,
    and rank by rows (ties by station id).  The total is a one-row aggregate and the
    rank a distributed sort, so no step gathers all stations in one task."""
    per_station = (current.groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct("data_year", "req_month").alias("n_units")))
    total = current.agg(F.count(F.lit(1)).alias("_total"))
    shared = (per_station.crossJoin(F.broadcast(total))
              .withColumn("share", F.col("n_rows") / F.col("_total")).drop("_total"))
    return global_rank(shared, [F.col("n_rows").desc(), F.col("station_id").asc()]).select(
        "station_id", "n_rows", "share", "n_units", "rank")


def weather_condition_hours(current: DataFrame) -> DataFrame:
    """Reading hours per station, calendar month and weather condition.  A weather value
    is split at commas; each condition is trimmed, inner white space collapsed and
    compared in lower case; empty conditions are skipped and a row counts once per
    condition it carries.  Equal values of a month are counted first and split once."""
    conditions = F.array_distinct(F.filter(
        F.transform(F.split("weather", ","), lambda c: F.lower(collapse_ws(c))),
        lambda c: c != ""))
    return (current.where(F.col("obs_ts").isNotNull() & F.col("weather").isNotNull())
            .groupBy("station_id", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"), "weather")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("station_id", "year", "month", "n", F.explode(conditions).alias("condition"))
            .groupBy("station_id", "year", "month", "condition")
            .agg(F.sum("n").alias("n_hours")))


_CUR = f"({CURRENT_ROWS_SQL}) cur"

CONFLICTING_READINGS_SQL = f"""
SELECT station_id, obs_ts, count(*) AS n_rows,
       count(DISTINCT CASE WHEN NOT isnan(temp_c) THEN temp_c END)
         + max(CASE WHEN temp_c IS NULL OR isnan(temp_c) THEN 1 ELSE 0 END) AS n_values,
       min(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS min_temp,
       max(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS max_temp
FROM {_CUR} WHERE obs_ts IS NOT NULL GROUP BY ALL HAVING n_values >= 2
"""

SPILLOVER_ROWS_SQL = f"""
SELECT station_id, data_year, req_month, count(*) AS n_rows, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts,
       bool_or(year(obs_ts) <> data_year) AS crosses_year
FROM {_CUR} WHERE obs_ts IS NOT NULL AND (year(obs_ts) <> data_year OR month(obs_ts) <> req_month) GROUP BY ALL
"""

STATION_ROW_SHARE_SQL = f"""
SELECT station_id, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT (data_year, req_month)) AS n_units,
       CAST(row_number() OVER (ORDER BY count(*) DESC, station_id) AS INT) AS rank
FROM {_CUR} GROUP BY station_id
"""

WEATHER_CONDITION_HOURS_SQL = f"""
WITH c AS (
  SELECT station_id, CAST(year(obs_ts) AS INT) AS year, CAST(month(obs_ts) AS INT) AS month,
         list_distinct(list_filter(list_transform(string_split(weather, ','),
             lambda x: lower(regexp_replace(trim(x, ' \t\n\r\f' || chr(11)), '\\s+', ' ', 'g'))), lambda x: x <> '')) AS conds
  FROM {_CUR} WHERE obs_ts IS NOT NULL AND weather IS NOT NULL)
SELECT station_id, year, month, cond AS condition, count(*) AS n_hours
FROM (SELECT station_id, year, month, unnest(conds) AS cond FROM c) GROUP BY ALL
"""

EXACT_DUPLICATE_READINGS_SQL = """
SELECT fetch_id, station_id, obs_ts, temp_c, n_copies FROM (
  SELECT *, count(*) AS n_copies FROM readings GROUP BY ALL) WHERE n_copies > 1
"""

READING_REVISIONS_SQL = """
WITH f0 AS (SELECT station_id, data_year, req_month, fetch_id, max(fetched_at) AS fetched_at
            FROM readings GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY station_id, data_year, req_month
                                   ORDER BY fetched_at, fetch_id) AS seq FROM f0),
h AS (SELECT station_id, data_year, req_month, fetch_id, obs_ts,
             count(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS n,
             min(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS lo,
             max(CASE WHEN NOT isnan(temp_c) THEN temp_c END) AS hi
      FROM readings WHERE obs_ts IS NOT NULL GROUP BY ALL),
s AS (SELECT h.*, f.seq FROM h JOIN f USING (station_id, data_year, req_month, fetch_id) WHERE n > 0 AND lo = hi)
SELECT cur.station_id, cur.data_year, cur.req_month, cur.obs_ts, prev.fetch_id AS prev_fetch_id, cur.fetch_id,
       prev.lo AS prev_temp, cur.lo AS temp_c
FROM s cur JOIN s prev ON prev.station_id = cur.station_id AND prev.data_year = cur.data_year
  AND prev.req_month = cur.req_month AND prev.obs_ts = cur.obs_ts AND prev.seq = cur.seq - 1
WHERE prev.lo <> cur.lo
"""
