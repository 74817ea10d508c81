"""Current rows: for every fetch unit, only the rows of its latest fetch.

The landing log holds every fetch of a unit (station, data year, requested month).
A unit's latest fetch is the one with the greatest ``fetched_at``, ties going to the
greatest ``fetch_id``.  Rows of earlier fetches are superseded as a whole, even for
hours the latest fetch lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.columns import UNIT
from stationstats.operators.joins import broadcast_if_bounded

# Units above this count are joined back with a shuffle instead of a broadcast.
MAX_BROADCAST_UNITS = 2_000_000


def latest_fetches(readings: DataFrame) -> DataFrame:
    """One row per unit: ``station_id, data_year, req_month, fetched_at, fetch_id`` of
    its latest fetch.  A narrow scan and a partial aggregate; the shuffle carries one
    row per unit and map task."""
    return (readings.groupBy(*UNIT)
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_latest"))
            .select(*UNIT, "_latest.fetched_at", "_latest.fetch_id"))


def current_rows(readings: DataFrame, max_broadcast_units: int = MAX_BROADCAST_UNITS) -> DataFrame:
    """Every readings row of each unit's latest fetch, all columns unchanged, repeated
    rows kept.  The latest-fetch keys are semi-joined back: broadcast while the number
    of units is within bounds, so the log itself is never shuffled."""
    keys = latest_fetches(readings).select(*UNIT, "fetch_id")
    keys = broadcast_if_bounded(keys, max_broadcast_units)
    return readings.join(keys, [*UNIT, "fetch_id"], "left_semi")


# DuckDB statement of the current rows, used as a common table by the SQL checks.
CURRENT_ROWS_SQL = """
SELECT r.* FROM readings r
JOIN (SELECT station_id, data_year, req_month,
             arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
      FROM readings GROUP BY station_id, data_year, req_month) l
USING (station_id, data_year, req_month, fetch_id)
"""
