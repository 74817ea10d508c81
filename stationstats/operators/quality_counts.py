"""Quality records from counts that add up.

A reading enters a quality record only by its unit, its day, its temperature and which
of its columns are null.  So readings are first counted per fetch unit, calendar month
and temperature, with the observed days of the month as bits of a number.  Counts of
separate sets of rows can simply be put together: a record is the same whether its rows
were counted at once or month by month as they arrived, and a month that is fetched
again takes the place of its old counts without any other month being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.columns import INGEST_UNIT, READINGS_COLUMNS, UNIT
from stationstats.functions.numeric import is_missing, valid_or_null
from stationstats.operators.quality import SIGMA, null_count_map

COUNTS_SCHEMA = ("station_id string, data_year int, req_month int, fetch_id bigint, obs_month date, temperature double, "
                 "days int, n_rows bigint, " + ", ".join(f"null_{c} bigint" for c in READINGS_COLUMNS))


def quality_counts(rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` per fetch, month of the reading time and usable temperature, with
    null counts per column.  Bit 0 of ``days`` stands for the first of the month.  Rows
    without a time or a temperature are counted under null."""
    nulls = [F.count_if(is_missing(c) if c == "temp_c" else F.col(c).isNull()).alias(f"null_{c}") for c in READINGS_COLUMNS]
    return (rows.groupBy(*UNIT, "fetch_id", F.trunc("obs_ts", "month").alias("obs_month"), valid_or_null("temp_c").alias("temperature"))
            .agg(F.bit_or(F.expr("shiftleft(1, day(obs_ts) - 1)")).alias("days"), F.count(F.lit(1)).alias("n_rows"), *nulls))


def days_of(month: Column) -> Column:
    """The dates whose bits are set in a month's ``days``."""
    dates = F.sequence(month["obs_month"], F.last_day(month["obs_month"]))
    return F.filter(dates, lambda d: F.getbit(month["days"], F.dayofmonth(d) - 1) == 1)


def quality_from_counts(counts: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """One quality record per station and data year, as
    :func:`stationstats.operators.quality.quality_report` gives it for the counted rows.

    A unit's distinct temperatures are held together, a few thousand numbers a year however
    often its rows repeat.  They are moved once: both steps group within the same partitions.
    """
    nulls = [f"null_{c}" for c in READINGS_COLUMNS]
    usable = F.col("temperature").isNotNull()
    months = counts.repartition(*INGEST_UNIT).groupBy(*INGEST_UNIT, "obs_month").agg(
        F.bit_or("days").alias("days"), F.sum("n_rows").alias("n_rows"), *[F.sum(c).alias(c) for c in nulls],
        F.sum(F.when(usable, F.col("n_rows"))).alias("n_values"), F.sum(F.col("temperature") * F.col("n_rows")).alias("total"),
        F.collect_list(F.when(usable, F.struct("temperature", "n_rows"))).alias("values"))
    units = months.groupBy(*INGEST_UNIT).agg(
        F.sum("n_rows").alias("record_count"), *[F.sum(c).alias(c) for c in nulls], F.sum("n_values").alias("n_values"),
        (F.sum("total") / F.sum("n_values")).alias("mean"), F.flatten(F.collect_list("values")).alias("values"),
        F.collect_list(F.when(F.col("obs_month").isNotNull(), F.struct("obs_month", "days"))).alias("months"))

    def distance(value: Column) -> Column:
        return F.abs(value["temperature"] - F.col("mean"))

    squares = F.aggregate("values", F.lit(0.0), lambda sum_, v: sum_ + distance(v) * distance(v) * v["n_rows"])
    # Null for a single value, which has no deviation and so no outliers.
    units = units.withColumn("band", sigma * F.sqrt(F.when(F.col("n_values") > 1, squares / (F.col("n_values") - 1))))
    outliers = F.aggregate("values", F.lit(0).cast("long"), lambda n, v: n + F.when(distance(v) > F.col("band"), v["n_rows"]).otherwise(0))
    units = units.withColumn("observed", F.flatten(F.transform("months", days_of)))
    span = F.sequence(F.array_min("observed"), F.array_max("observed"))
    return units.select(
        "station_id", F.col("data_year").alias("year"), "record_count", null_count_map(READINGS_COLUMNS).alias("null_counts"),
        F.coalesce(F.array_except(span, "observed"), F.array().cast("array<date>")).alias("missing_dates"),
        outliers.alias("temperature_outliers"))
