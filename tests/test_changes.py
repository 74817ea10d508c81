"""Changed statistics, compared routes, trends, mappings and gazetteer files, worked by hand."""

import datetime as dt

import pytest

from helpers import UTC, reading, readings_df

from stationstats.operators import changes, monthly
from stationstats.plans import queries as q
from stationstats.sources import places, registry


def test_changes_compare_both_choices_of_fetches(spark):
    early, late = dt.datetime(2023, 6, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows = readings_df(spark, [
        reading("1", "2023-01-01 00:00", 1.0, 1, early), reading("1", "2023-01-01 00:00", 2.0, 2, late),
        # The newer fetch of February has no temperature left; March is new, April as before.
        reading("1", "2023-02-01 00:00", 3.0, 3, early), reading("1", "2023-02-01 00:00", None, 4, late),
        reading("1", "2023-03-01 00:00", 4.0, 5, late), reading("1", "2023-04-01 00:00", 5.0, 6, early),
        reading("1", "2023-04-01 00:00", 5.0, 7, late), reading("1", "2023-05-01 00:00", None, 8, late)])
    out = changes.publication_changes(rows, "2024-01-01T00:00:00Z").collect()
    assert {r.month: (r.change, r.old_avg, r.new_avg) for r in out} == {
        1: ("changed", 1.0, 2.0), 2: ("removed", 3.0, None), 3: ("added", None, 4.0)}


def test_routes_agree_if_one_temperature_is_on_both(spark):
    hours = [dt.datetime(2023, 1, 1, h) for h in range(5)]
    schema = "station_id string, data_year int, obs_ts timestamp_ntz, temp_c double"
    files = spark.createDataFrame([("01", 2023, hours[0], 1.0), ("01", 2023, hours[1], 1.0), ("01", 2023, hours[1], 2.0),
                                   ("01", 2023, hours[2], 1.0), ("01", 2023, hours[2], 5.0), ("01", 2023, hours[4], None)], schema)
    typed = spark.createDataFrame([("01", 2023, hours[1], 2.0), ("01", 2023, hours[1], 9.0), ("01", 2023, hours[2], 3.5),
                                   ("01", 2023, hours[3], 0.0), ("01", 2023, hours[3], 0.0), ("01", 2023, hours[4], float("nan"))], schema)
    assert [tuple(r) for r in changes.source_reconciliation(files, typed).collect()] == [("01", 2023, 1, 1, 1, 1, 1.5)]


def test_every_hour_of_both_routes_is_counted(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = q.source_reconciliation(spark, root).selectExpr("sum(n_files_only + n_readings_only + n_same + n_different)").first()[0]
    usable = "obs_ts is not null and temp_c is not null and not isnan(temp_c)"
    hours = [df.where(usable).select("station_id", "obs_ts") for df in (q.feed_observations(spark, root), q.current(spark, root))]
    assert counts == hours[0].union(hours[1]).distinct().count()


def test_trend_leaves_the_seasons_out(spark):
    rows = [("1", y, m, 10.0 * m + 0.5 * (y - 2010), f"{y}-{m:02d}") for y in range(2010, 2020) for m in (1, 7)] + [("2", 2020, 1, 3.0, "2020-01")]
    table = spark.createDataFrame(rows, "station_id string, year int, month int, temperature_celsius_avg double, date_month string")
    out = {r.station_id: r for r in monthly.temperature_trend(table).collect()}
    assert (out["1"].n_months, out["1"].first_month, out["1"].last_month) == (20, "2010-01", "2019-07")
    # The half-year between both months of a year carries no warming, so the slope is a little lower.
    assert out["1"].trend_per_decade == pytest.approx(5.0, abs=0.05) and out["2"].trend_per_decade is None


def test_mapping_prefers_the_registry_then_the_files(spark):
    when = dt.datetime(2020, 1, 1)
    stations = spark.createDataFrame([("1", when, " A ", 2020, None), ("2", when, "X", 2020, None), ("3", when, " ", 2020, None)],
                                     "station_id string, registered_at timestamp, climate_id string, first_year int, last_year int")
    files = spark.createDataFrame([("1", "B"), ("2", "B"), ("4", None)], "station_id string, feed_climate_id string")
    known = spark.createDataFrame([("A",), ("B",), ("B",)], "climate_id string")
    assert sorted(tuple(r) for r in registry.station_mapping(stations, files, known).collect()) == [
        ("1", "A", "B", "A", "registry", False), ("2", "X", "B", "B", "feed", False), ("3", None, None, None, "none", None),
        ("4", None, None, None, "none", None)]


def test_gazetteer_file_keeps_text_and_names_missing_columns(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text('map, id ,name,feature.id,latitude,longitude,more\n,007," Sault, ""Ste"" ",CITY,1.5,-2,x\n', encoding="utf-8")
    bad.write_text("id,name,feature_id,longitude\n1,a,b,2\n")
    rows = places.place_dimension(places.read_gazetteer_file(spark, str(good))).collect()
    assert [tuple(r) for r in rows] == [("007", ' Sault, "Ste" ', "CITY", 1.5, -2.0, None)]
    with pytest.raises(places.MissingColumnError, match="feature.id"):
        places.read_gazetteer_file(spark, str(bad))
