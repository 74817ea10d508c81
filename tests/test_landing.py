import datetime as dt

from helpers import reading, readings_df, same_rows

from stationstats.operators.current import current_rows
import pytest


def at(days):
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)


def log(spark):
    rows = [reading("007", "2023-01-01 00:00", 1.0, fetch_id=1, fetched=at(1)),
            reading("007", "2023-01-01 01:00", 1.5, fetch_id=1, fetched=at(1)),
            reading("007", "2023-01-01 00:00", 2.0, fetch_id=2, fetched=at(400)),
            reading("007", "2023-02-01 00:00", 3.0, fetch_id=3, fetched=at(2), req_month=2),
            reading("9", "2024-01-01 00:00", 4.0, fetch_id=4, fetched=at(500), data_year=2024),
            reading("9", "2024-01-01 00:00", 4.0, fetch_id=4, fetched=at(500), data_year=2024)]
    return readings_df(spark, rows)


def test_new_files_are_seen_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "log")
    full = log(spark)
    full.where("fetch_id <> 2").write.parquet(path)
    before = current_rows(spark.read.parquet(path)).collect()
    full.where("fetch_id = 2").write.mode("append").parquet(path)
    after = current_rows(spark.read.parquet(path)).collect()
    assert not same_rows(before, after) and same_rows(after, current_rows(full).collect())


def files_of(path, side):
    return [f for f in (path / side / "rows").rglob("*.parquet")]
