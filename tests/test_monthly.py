import math

from helpers import reading, readings_df

from stationstats.operators import monthly
from stationstats.operators.current import current_rows


def rollup(spark, rows):
    return monthly.monthly_rollup(monthly.normalise_observations(current_rows(readings_df(spark, rows))))


def test_monthly_rollup_means_min_max(spark):
    rows = [reading("12345", "2023-01-01 00:00", 5.2), reading("12345", "2023-01-02 00:00", 4.8),
            reading("12345", "2023-02-01 00:00", 6.1, req_month=1), reading("12345", "2023-02-02 00:00", 5.9,
                                                                              req_month=1)]
    got = {(r.month): r for r in rollup(spark, rows).collect()}
    assert set(got) == {1, 2}
    assert math.isclose(got[1].temperature_celsius_avg, 5.0)
    assert (got[1].temperature_celsius_min, got[1].temperature_celsius_max) == (4.8, 5.2)
    assert math.isclose(got[2].temperature_celsius_avg, 6.0)
    assert got[2].date_month == "2023-02"


def test_null_nan_and_timeless_rows_drop_out(spark):
    rows = [reading("1", "2023-03-01 00:00", None), reading("1", "2023-03-01 01:00", float("nan")),
            reading("1", None, 9.0, req_month=3), reading("1", "2023-04-01 00:00", 2.0, req_month=3)]
    got = rollup(spark, rows).collect()
    assert [(r.month, r.temperature_celsius_avg) for r in got] == [(4, 2.0)]


def test_repeated_rows_all_count(spark):
    rows = [reading("1", "2023-05-01 00:00", 1.0), reading("1", "2023-05-01 00:00", 1.0),
            reading("1", "2023-05-01 01:00", 4.0)]
    assert rollup(spark, rows).first().temperature_celsius_avg == 2.0


def test_yoy_delta_previous_row_and_gaps(spark):
    df = spark.createDataFrame(
        [("12345", 2022, 1, 4.0), ("12345", 2023, 1, 5.0), ("12345", 2022, 2, 5.0), ("12345", 2023, 2, 6.0),
         ("9", 2021, 1, 4.0), ("9", 2023, 1, 7.0)],
        "station_id string, year int, month int, temperature_celsius_avg double")
    got = {(r.station_id, r.year, r.month): r.temperature_celsius_yoy_avg for r in monthly.with_yoy_delta(df).collect()}
    assert got[("12345", 2022, 1)] is None and got[("12345", 2022, 2)] is None
    assert math.isclose(got[("12345", 2023, 1)], 1.0) and math.isclose(got[("12345", 2023, 2)], 1.0)
    assert got[("9", 2021, 1)] is None and math.isclose(got[("9", 2023, 1)], 3.0)
    gaps = monthly.yoy_gap_deltas(df).collect()
    assert [(r.station_id, r.year, r.prev_year, r.gap_years) for r in gaps] == [("9", 2023, 2021, 2)]


def test_latest_fetch_replaces_unit_whole(spark):
    import datetime as dt
    early = dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)
    late = dt.datetime(2023, 2, 10, tzinfo=dt.timezone.utc)
    rows = [reading("1", "2023-01-01 00:00", 1.0, fetch_id=10, fetched=early),
            reading("1", "2023-01-01 01:00", 2.0, fetch_id=10, fetched=early),
            reading("1", "2023-01-01 00:00", 3.0, fetch_id=11, fetched=late),
            reading("1", "2023-01-01 00:00", 3.0, fetch_id=11, fetched=late),
            # a tie on fetched_at goes to the greater fetch id
            reading("2", "2023-01-01 00:00", 7.0, fetch_id=20, fetched=late),
            reading("2", "2023-01-01 00:00", 8.0, fetch_id=21, fetched=late)]
    got = sorted((r.station_id, r.fetch_id, r.temp_c) for r in current_rows(readings_df(spark, rows)).collect())
    assert got == [("1", 11, 3.0), ("1", 11, 3.0), ("2", 21, 8.0)]
