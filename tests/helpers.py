"""Builders for small readings tables used across the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

READINGS_DDL = (
    "station_id string, data_year int, req_month int, fetch_id bigint, fetched_at timestamp, "
    "obs_ts timestamp_ntz, year int, month int, day int, time_lst string, temp_c double, temp_flag string, "
    "dew_point_c double, rel_hum_pct int, precip_mm double, wind_dir_10s_deg int, wind_spd_kmh int, "
    "visibility_km double, stn_press_kpa double, hmdx int, wind_chill int, weather string")

COLUMNS = [part.strip().split(" ")[0] for part in READINGS_DDL.split(",")]

UTC = dt.timezone.utc


def reading(station_id, obs, temp, fetch_id=1, fetched=None, data_year=None, req_month=None, **extra):
    """One readings row; ``obs`` is ``yyyy-MM-dd HH:mm`` text or None."""
    ts = dt.datetime.strptime(obs, "%Y-%m-%d %H:%M") if obs else None
    row = dict.fromkeys(COLUMNS)
    row.update(
        station_id=station_id,
        data_year=data_year if data_year is not None else (ts.year if ts else 2023),
        req_month=req_month if req_month is not None else (ts.month if ts else 1),
        fetch_id=fetch_id,
        fetched_at=fetched or dt.datetime(2030, 1, 1, tzinfo=UTC),
        obs_ts=ts, year=ts.year if ts else None, month=ts.month if ts else None, day=ts.day if ts else None,
        time_lst=ts.strftime("%H:%M") if ts else None, temp_c=temp)
    row.update(extra)
    return row


def readings_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], READINGS_DDL)


def same_rows(a, b, digits: int = 9) -> bool:
    """Multiset equality of collected rows, floats compared to ``digits`` places."""
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits) + 0.0
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(UTC).replace(tzinfo=None)
        return v

    def key(row):
        return tuple((x is None, str(x)) for x in row)

    left = sorted((tuple(norm(v) for v in r) for r in a), key=key)
    right = sorted((tuple(norm(v) for v in r) for r in b), key=key)
    return left == right
