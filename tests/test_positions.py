import math
import random

from stationstats.sources.positions import complete_mapping, nearest_places

PLACES = "climate_id string, latitude double, longitude double"


def km(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_places_equal_brute_force(spark):
    rnd = random.Random(6)
    places = [(f"P{i:03d}", rnd.gauss(50, 6), rnd.gauss(-100, 9)) for i in range(300)]
    places += [("none", None, -90.0), ("pole", 89.9, 170.0), ("east", 10.0, 179.9), ("A001", *places[7][1:]), places[7]]
    stations = [(str(i), rnd.gauss(50, 8), rnd.gauss(-100, 12)) for i in range(60)]
    stations += [("pole", 90.0, -10.0), ("west", 10.0, -179.9), ("far", -70.0, 60.0), ("on", *places[7][1:])]
    out = nearest_places(spark.createDataFrame(stations, "station_id string, latitude double, longitude double"), spark.createDataFrame(places, PLACES))
    got = {r.station_id: (r.nearest_id, r.nearest_km) for r in out.collect()}
    for name, *at in stations:
        distance, nearest = min((round(km(at, p[1:]), 6), p[0]) for p in places if p[1] is not None)
        assert got[name][0] == nearest and abs(got[name][1] - distance) < 1e-5, name
    assert got["west"][0] == "east" and got["on"][0] == "A001" and len(got) == len(stations)


def test_position_stands_in_for_a_missing_id(spark):
    mapping = spark.createDataFrame([("1", "A", "registry"), ("2", None, "none"), ("3", None, "none")], "station_id string, climate_id string, source string")
    at = spark.createDataFrame([("1", 50.0, 8.0), ("2", 50.0, 8.0)], "station_id string, latitude double, longitude double")
    places = spark.createDataFrame([("B", 50.0, 8.0)], PLACES)
    out = complete_mapping(mapping, at, places).collect()
    assert sorted((r.station_id, r.nearest_id, r.climate_id, r.source) for r in out) == [
        ("1", "B", "A", "registry"), ("2", "B", "B", "position"), ("3", None, None, "none")]
    assert {r.source for r in complete_mapping(mapping, at, places.limit(0)).collect()} == {"registry", "none"}
