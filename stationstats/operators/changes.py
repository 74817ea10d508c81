"""What arrived or differs: statistics changed by new fetches, and two landing routes compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.columns import UNIT
from stationstats.functions.numeric import is_missing
from stationstats.operators.current import MAX_BROADCAST_UNITS
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.operators.monthly import MONTHLY_ROLLUP_SQL, normalise_observations

# Means, minima and maxima that differ by no more than this are the same.
TOLERANCE = 1e-8


def publication_changes(readings: DataFrame, since: str) -> DataFrame:
    """Monthly statistics that the fetches made at or after ``since`` (text of an instant,
    such as ``2024-01-01T00:00:00Z``) added, changed or removed, with old and new values.

    Each unit's latest fetch is chosen with and without the new fetches.  Both choices are
    marked on the rows, so that one pass over the log gives the statistics of both sides."""
    early = F.col("fetched_at") < F.lit(since).cast("timestamp")
    fetch = F.struct("fetched_at", "fetch_id")
    chosen = (readings.groupBy(*UNIT).agg(F.max(fetch).alias("_new"), F.max(F.when(early, fetch)).alias("_old"))
              .select(*UNIT, F.col("_new.fetch_id").alias("_new"), F.col("_old.fetch_id").alias("_old")))
    rows = readings.join(broadcast_if_bounded(chosen, MAX_BROADCAST_UNITS), UNIT)
    sides = {"old": early & (F.col("fetch_id") == F.col("_old")), "new": F.col("fetch_id") == F.col("_new")}
    usable = F.col("obs_ts").isNotNull() & ~is_missing("temp_c")
    stats = {"avg": F.avg, "min": F.min, "max": F.max}
    months = (rows.where(usable & (sides["old"] | sides["new"]))
              .groupBy("station_id", F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"))
              .agg(*(f(F.when(on, F.col("temp_c"))).alias(f"{side}_{name}")
                     for side, on in sides.items() for name, f in stats.items())))
    differs = F.lit(False)
    for name in stats:
        differs = differs | (F.abs(F.col(f"new_{name}") - F.col(f"old_{name}")) > TOLERANCE)
    change = (F.when(F.col("old_avg").isNull(), "added").when(F.col("new_avg").isNull(), "removed")
              .when(differs, "changed"))
    return (months.withColumn("change", change).where(F.col("change").isNotNull())
            .select("station_id", "year", "month", "change", *(f"{side}_{name}" for side in sides for name in stats)))


def smallest_gap(left: Column, right: Column) -> Column:
    """Smallest difference between a number of ``left`` and one of ``right``, two arrays;
    null if either is empty."""
    return F.array_min(F.transform(left, lambda x: F.array_min(F.transform(
        right, lambda y: F.when(x == y, 0.0).otherwise(F.abs(x - y))))))


def source_reconciliation(feed_observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Hours of each station and year that only feed files or only typed ``readings`` (current
    rows) have, that agree, or that differ, and the greatest difference.

    An hour may carry several temperatures on a route: it agrees if one occurs on both, else
    its difference is the smallest between the routes."""
    files = normalise_observations(feed_observations)
    typed = normalise_observations(readings)
    both = files.withColumn("_files", F.lit(True)).unionByName(typed.withColumn("_files", F.lit(False)))
    # One hour has few distinct temperatures, however often its rows are repeated.
    temp = F.col("temp_c")
    hours = both.groupBy(F.col("station_id").cast("string").alias("station_id"), "obs_ts").agg(
        F.collect_set(F.when(F.col("_files"), temp)).alias("_f"), F.collect_set(F.when(~F.col("_files"), temp)).alias("_r"))
    hours = hours.select("station_id", F.year("obs_ts").alias("year"), (F.size("_r") == 0).alias("_files_only"),
                         (F.size("_f") == 0).alias("_readings_only"), smallest_gap(F.col("_f"), F.col("_r")).alias("_gap"))
    return hours.groupBy("station_id", "year").agg(
        F.count_if("_files_only").alias("n_files_only"), F.count_if("_readings_only").alias("n_readings_only"),
        F.count_if(F.col("_gap") == 0).alias("n_same"), F.count_if(F.col("_gap") > 0).alias("n_different"),
        F.max(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("max_difference"))


def before_sql(statement: str, since: str) -> str:
    """A DuckDB ``statement`` over the readings that were fetched before ``since``."""
    return statement.replace("FROM readings ", f"FROM (SELECT * FROM readings WHERE fetched_at < TIMESTAMPTZ '{since}') ")


def publication_changes_sql(since: str) -> str:
    """DuckDB statement of :func:`publication_changes`: both sides in full, then compared."""
    earlier = before_sql(MONTHLY_ROLLUP_SQL, since)
    values = ", ".join(f"{side[0]}.temperature_celsius_{s} AS {side}_{s}" for side in ("old", "new") for s in ("avg", "min", "max"))
    same = " AND ".join(f"abs(n.temperature_celsius_{s} - o.temperature_celsius_{s}) <= {TOLERANCE}" for s in ("avg", "min", "max"))
    return f"""
SELECT station_id, year, month,
       CASE WHEN o.date_month IS NULL THEN 'added' WHEN n.date_month IS NULL THEN 'removed' ELSE 'changed' END AS change, {values}
FROM ({earlier}) o FULL JOIN ({MONTHLY_ROLLUP_SQL}) n USING (station_id, year, month)
WHERE o.date_month IS NULL OR n.date_month IS NULL OR NOT ({same})
"""
