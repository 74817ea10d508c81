"""Whole series of a station: sudden shifts of its level, and estimates for missing hours."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.operators.joins import broadcast_if_bounded
from stationstats.operators.monthly import MONTHLY_CLIMATOLOGY_SQL, MONTHLY_ROLLUP_SQL

# Months that either side of a shift has at least.
MIN_MONTHS = 12
# Sums of squares below this come from rounding: the series is constant.
CONSTANT = 1e-12
# Known hours on each side of a gap that its estimates rest on.
NEAR = 3


def level_shifts(monthly: DataFrame) -> DataFrame:
    """The month in which each station's level most likely jumped, as after a move.

    The monthly means, seasons taken out, are cut once into an earlier and a later part of
    at least ``MIN_MONTHS`` months each, where the squared deviations from the means of both
    parts are least; of equal cuts the earliest counts.  ``shift`` is the later mean minus the
    earlier one, and ``explained`` the share of all squared deviations that the cut removes,
    null if there are none.  Stations with too few months have only ``n_months``.

    Windows run over monthly rows, a few hundred a station."""
    season = Window.partitionBy("station_id", "month")
    station = Window.partitionBy("station_id")
    order = station.orderBy("year", "month")
    points = monthly.select("station_id", "year", "month", "date_month", (
        F.col("temperature_celsius_avg") - F.avg("temperature_celsius_avg").over(season)).alias("y"))
    points = points.select(
        "station_id", F.lead("date_month").over(order).alias("shift_month"), F.row_number().over(order).alias("k"),
        F.sum("y").over(order).alias("early"), F.count("y").over(station).alias("n"), F.sum("y").over(station).alias("total"),
        F.sum(F.col("y") * F.col("y")).over(station).alias("squares"))
    k, late, n_late = F.col("k"), F.col("total") - F.col("early"), F.col("n") - F.col("k")
    overall = F.col("total") * F.col("total") / F.col("n")
    gain = F.col("early") * F.col("early") / k + late * late / n_late - overall
    around = F.col("squares") - overall
    explained = F.when(around > CONSTANT, gain / around)
    allowed = (k >= MIN_MONTHS) & (n_late >= MIN_MONTHS)
    # Rounded, so that cuts which are equal but for rounding are ties.
    rank = F.when(allowed, F.struct(F.round(gain, 9), -k))
    cut = F.when(allowed, F.struct("shift_month", (late / n_late - F.col("early") / k).alias("shift"), explained.alias("explained")))
    return points.groupBy("station_id").agg(F.count("*").alias("n_months"), F.max_by(cut, rank).alias("cut")).select("station_id", "n_months", "cut.*")


def median(values: Column) -> Column:
    """The middle of an array's values, or the mean of its two middle ones."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def fill_missing_hours(observations: DataFrame) -> DataFrame:
    """Every hour without a usable reading between the first and the last one of a station's
    month, with ``gap_hours``, the length of its gap, and an estimate of the temperature.

    The estimate follows the daily wave that the station has in that month of the year, where
    all hours of the day are known.  It is shifted to the level of the nearest
    readings: for a single hour the median of those on both sides, so that no spike is carried
    on, and in a longer gap from the median of one side to that of the other.  Readings within
    an hour count as their mean.  Windows run over the hours of one station and month."""
    known = (observations.groupBy("station_id", F.date_trunc("hour", "obs_ts").cast("timestamp_ntz").alias("hour"))
             .agg(F.avg("temp_c").alias("temp")).withColumns({"year": F.year("hour"), "month": F.month("hour")}))

    def angle(hour: Column) -> Column:
        return F.hour(hour) * (math.pi / 12)

    usual = known.groupBy("station_id", "month", angle(F.col("hour")).alias("angle")).agg(F.avg("temp").alias("usual"))
    whole_day = F.count("*") == 24
    waves = usual.groupBy("station_id", "month").agg(*(
        F.when(whole_day, 2 * F.avg(F.col("usual") * f("angle"))).otherwise(0.0).alias(name) for name, f in (("cosine", F.cos), ("sine", F.sin))))

    def wave(hour: str) -> Column:
        return F.col("cosine") * F.cos(angle(F.col(hour))) + F.col("sine") * F.sin(angle(F.col(hour)))

    month = Window.partitionBy("station_id", "year", "month").orderBy("hour")
    number = F.timestamp_diff("HOUR", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("hour"))
    levels = known.join(broadcast_if_bounded(waves), ["station_id", "month"]).withColumns({"number": number, "level": F.col("temp") - wave("hour")})
    gap = F.lead("number").over(month) - F.col("number") - 1
    missing = (levels.withColumns({"gap_hours": gap, "before": F.collect_list("level").over(month.rowsBetween(1 - NEAR, 0)),
                                   "after": F.collect_list("level").over(month.rowsBetween(1, NEAR))})
               .where("gap_hours > 0").withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), "gap_hours"))))
    before, after = median(F.col("before")), median(F.col("after"))
    level = F.when(F.col("gap_hours") == 1, median(F.concat("before", "after"))).otherwise(before + (after - before) * F.col("step") / (F.col("gap_hours") + 1))
    return (missing.withColumn("obs_ts", F.col("hour") + F.make_dt_interval(hours=F.col("step").cast("int")))
            .select("station_id", "obs_ts", "gap_hours", (level + wave("obs_ts")).alias("temp_c")))


# Every cut of every station is tried in full.
LEVEL_SHIFTS_SQL = f"""
WITH p AS (
  SELECT m.station_id, m.date_month, m.temperature_celsius_avg - c.clim_avg AS y,
         row_number() OVER (PARTITION BY m.station_id ORDER BY m.date_month) AS k
  FROM ({MONTHLY_ROLLUP_SQL}) m JOIN ({MONTHLY_CLIMATOLOGY_SQL}) c ON c.station_id = m.station_id AND c.month = m.month),
s AS (SELECT station_id, count(*) AS n_months, var_pop(y) * count(*) AS around FROM p GROUP BY station_id),
cuts AS (
  SELECT a.station_id, a.k, a.date_month, avg(b.y) FILTER (b.k >= a.k) - avg(b.y) FILTER (b.k < a.k) AS shift,
         var_pop(b.y) FILTER (b.k >= a.k) * count(*) FILTER (b.k >= a.k) + var_pop(b.y) FILTER (b.k < a.k) * count(*) FILTER (b.k < a.k) AS left_over
  FROM p a JOIN p b ON b.station_id = a.station_id
  GROUP BY a.station_id, a.k, a.date_month HAVING count(*) FILTER (b.k >= a.k) >= {MIN_MONTHS} AND count(*) FILTER (b.k < a.k) >= {MIN_MONTHS}),
best AS (SELECT station_id, arg_min(struct_pack(date_month, shift, left_over), (round(left_over, 9), k)) AS cut FROM cuts GROUP BY station_id)
SELECT s.station_id, s.n_months, cut.date_month AS shift_month, cut.shift AS shift,
       CASE WHEN around > {CONSTANT} THEN 1 - cut.left_over / around END AS explained
FROM s LEFT JOIN best ON best.station_id = s.station_id
"""
