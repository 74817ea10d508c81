import datetime as dt
from pathlib import Path

import pytest
from helpers import reading, readings_df, same_rows
from pyspark.sql import DataFrameWriter

from stationstats.operators import enrich, monthly
from stationstats.operators.current import current_rows
from stationstats.plans import incremental
from stationstats.sinks.files import write_partitioned

PLACES = "climate_id string, station_name string, feature_id string, latitude double, longitude double, map string"


def at(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def log(spark):
    rows = [reading(s, f"{year}-01-0{day} 00:00", t + year - 2020, fetch_id=10 * year + int(s), fetched=at(1))
            for s, t in (("1", 1.0), ("2", 5.0)) for year in (2020, 2022, 2023) for day in (1, 2)]
    # A new fetch of 2020 changes that month and the delta of 2022; one of 2023 leaves nothing usable.
    rows += [reading("1", "2020-01-01 00:00", 9.0, fetch_id=90001, fetched=at(5)), reading("1", "2023-01-01 00:00", None, fetch_id=90002, fetched=at(5))]
    return readings_df(spark, rows)


def sides(spark):
    return (spark.createDataFrame([("1", "A"), ("2", "B")], "station_id string, link string"),
            spark.createDataFrame([("A", "Aa", None, 1.0, 1.0, None), ("B", "Bb", None, 1.0, 1.0, None)], PLACES))


def rebuilt(readings, links, places):
    months = monthly.monthly_rollup(monthly.normalise_observations(current_rows(readings)))
    return enrich.station_monthly_keyed(monthly.with_yoy_delta(months), links, places).collect()


def test_update_equals_a_rebuild_and_leaves_other_stations(spark, tmp_path):
    readings, (links, places) = log(spark), sides(spark)
    incremental.update_publication(readings.where("fetch_id < 90000"), links, places, str(tmp_path))
    files = set(Path(tmp_path, "published", "station_id=2").glob("*.parquet"))
    changes = incremental.update_publication(readings, links, places, str(tmp_path)).collect()
    assert same_rows(incremental.published(spark, str(tmp_path)).collect(), rebuilt(readings, links, places))
    assert files and files == set(Path(tmp_path, "published", "station_id=2").glob("*.parquet"))
    assert {r.station_name for r in changes} == {"Aa"}
    means = {r.period: (r.change, r.old_value, r.new_value) for r in changes if r.report == "avg_temp_by_station_year"}
    assert means == {"2020": ("changed", 1.0, 9.0), "2023": ("removed", 4.0, None)}
    assert incremental.update_publication(readings, links, places, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stop", ["published", "reports"])
def test_the_next_run_completes_a_stopped_one(spark, tmp_path, monkeypatch, stop):
    readings, (links, places), write = log(spark), sides(spark), DataFrameWriter.parquet
    incremental.update_publication(readings.where("fetch_id < 90000"), links, places, str(tmp_path))

    def stops(self, path, *args, **kwargs):
        if path.endswith(stop):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    with pytest.raises(RuntimeError):
        incremental.update_publication(readings, links, places, str(tmp_path))
    monkeypatch.undo()
    assert incremental.update_publication(readings, links, places, str(tmp_path)).count()
    assert same_rows(incremental.published(spark, str(tmp_path)).collect(), rebuilt(readings, links, places))


def test_stations_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("cast(id AS string) AS station_id", "id AS n").coalesce(1)
    write_partitioned(rows, str(tmp_path), ["station_id"], tasks=4)
    parts = {f.name.split("-")[1] for f in tmp_path.rglob("part-*")}
    assert len(parts) == 4 and spark.read.parquet(str(tmp_path)).count() == 40
