from helpers import reading, readings_df

from stationstats.plans import station_tables


def test_stored_tables_are_joined_and_grouped_without_a_shuffle(spark, tmp_path):
    rows = [reading(f"{s:03d}", f"{y}-0{m}-01 00:00", float(s + y - 2020 + m)) for s in range(30) for y in (2020, 2022) for m in (1, 2)]
    links = spark.createDataFrame([(f"{s:03d}", f"c{s}") for s in range(20)], "station_id string, link string")
    places = spark.createDataFrame([(f"c{s}", f"Place {s}", "f", 50.0, -100.0, "m") for s in range(25)],
                                   "climate_id string, station_name string, feature_id string, latitude double, longitude double, map string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for _ in range(2):  # storing again replaces the rows
            station_tables.store_station_tables(readings_df(spark, rows), links, places, str(tmp_path), buckets=4)
        out = station_tables.monthly_from_station_tables(spark)
        got = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(got) == 20 * 4
    assert {r.temperature_celsius_yoy_avg for r in got if r.date_month == "2022-01"} == {2.0}
