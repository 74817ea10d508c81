import datetime as dt
import math
import random

from stationstats.operators import monthly, series
from stationstats.plans import queries as q

OBSERVATIONS = "station_id string, data_year int, obs_ts timestamp_ntz, temp_c double"


def hourly(station, start, temps):
    first = dt.datetime.fromisoformat(start)
    return [(station, first.year, first + dt.timedelta(hours=i), t) for i, t in enumerate(temps) if t is not None]


def test_gaps_are_filled_and_known_hours_left_alone(spark):
    rows = hourly("007", "2023-01-31 20:00", [1.0, None, None, 4.0, 9.0, None, 9.0]) + hourly("8", "2023-01-01 00:00", [5.0])
    rows += [("007", 2023, dt.datetime(2023, 1, 31, 20, 30), 1.0)]
    out = series.fill_missing_hours(spark.createDataFrame(rows, OBSERVATIONS)).collect()
    # The hours on both sides of a gap are as usual, so a straight line or the usual course it is.
    assert sorted((r.station_id, r.obs_ts, r.gap_hours, round(r.temp_c, 6)) for r in out) == [
        ("007", dt.datetime(2023, 1, 31, 21), 2, 2.0), ("007", dt.datetime(2023, 1, 31, 22), 2, 3.0), ("007", dt.datetime(2023, 2, 1, 1), 1, 9.0)]


def test_removed_hours_are_estimated_far_better_than_by_the_usual_temperature(spark, data_dir):
    known = {}
    for r in q.normalise_observations(spark, f"{data_dir}/sf0.001").collect():
        known.setdefault((r.station_id, r.obs_ts.replace(minute=0, second=0)), []).append(r.temp_c)
    known = {hour: sum(t) / len(t) for hour, t in known.items()}
    removed = set(random.Random(5).sample(sorted(known), len(known) // 20))
    left = [(s, t.year, t, temp) for (s, t), temp in known.items() if (s, t) not in removed]
    usual = {}
    for s, _, t, temp in left:
        usual.setdefault((s, t.month, t.hour), []).append(temp)
    errors, plain = [], []
    for r in series.fill_missing_hours(spark.createDataFrame(left, OBSERVATIONS)).collect():
        assert math.isfinite(r.temp_c) and ((r.station_id, r.obs_ts) not in known or (r.station_id, r.obs_ts) in removed)
        same = usual.get((r.station_id, r.obs_ts.month, r.obs_ts.hour))
        if (r.station_id, r.obs_ts) in removed and same:
            truth = known[r.station_id, r.obs_ts]
            errors.append(abs(r.temp_c - truth))
            plain.append(abs(sum(same) / len(same) - truth))
    assert len(errors) > 0.8 * len(removed)
    assert sum(errors) <= 0.4 * sum(plain)


def test_the_month_of_a_jump_is_found(spark):
    def station(name, years, temp):
        return [(name, y, m, f"{y}-{m:02d}", temp(y, m)) for y in range(2018, 2018 + years) for m in range(1, 13)]

    rows = station("moved", 4, lambda y, m: 10.0 * math.sin(m) + (3.0 if (y, m) >= (2020, 5) else 0.0))
    rows += station("same", 3, lambda y, m: 0.1) + station("short", 1, lambda y, m: float(m))
    months = spark.createDataFrame(rows, "station_id string, year int, month int, date_month string, temperature_celsius_avg double")
    out = {r.station_id: r for r in series.level_shifts(months).collect()}
    assert (out["moved"].n_months, out["moved"].shift_month) == (48, "2020-05")
    assert 2.0 < out["moved"].shift < 3.0 and 0.5 < out["moved"].explained <= 1
    assert (out["same"].shift_month, round(out["same"].shift, 9), out["same"].explained) == ("2019-01", 0.0, None)
    assert tuple(out["short"]) == ("short", 12, None, None, None)
    assert series.level_shifts(months.limit(0)).collect() == []


def test_a_constant_offset_changes_no_shift(spark, data_dir):
    observations = q.normalise_observations(spark, f"{data_dir}/sf0.001")

    def shifts(rows):
        return {(r.station_id, r.shift_month, r.shift and round(r.shift, 6)) for r in series.level_shifts(monthly.monthly_rollup(rows)).collect()}

    assert shifts(observations) == shifts(observations.withColumn("temp_c", observations.temp_c + 40))
