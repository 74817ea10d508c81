"""Plan shapes that matter at scale."""

from pyspark.sql import functions as F

from stationstats.columns import PLACE_COLUMNS
from stationstats.operators import enrich
from stationstats.plans import queries as q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ten_is_a_bounded_top_k(spark, data_dir):
    df = q.extreme_high_temps(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


def test_pushdown_and_pruning_reach_the_scan(spark, data_dir):
    df = q.file_name_lineage(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "body" not in text


def test_no_python_in_the_main_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for fn in (q.station_monthly_keyed, q.quality_report, q.feed_observations, q.reading_revisions):
        text = plan(fn(spark, root))
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_place_joins_broadcast_the_dimension(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    cross = q.station_monthly_cross(spark, root)
    cross.count()
    assert "BroadcastNestedLoopJoin" in plan(cross)
    keyed = q.station_monthly_keyed(spark, root)
    keyed.count()
    text = plan(keyed)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_shuffle_fallback_gives_the_same_rows(spark, data_dir):
    from helpers import same_rows

    from stationstats.operators import enrich, monthly
    from stationstats.operators.current import current_rows
    from stationstats.sources.tables import read_table

    root = f"{data_dir}/odd"
    readings = read_table(spark, root, "readings")
    small = current_rows(readings, max_broadcast_units=0)
    assert same_rows(small.collect(), current_rows(readings).collect())
    rolled = monthly.with_yoy_delta(monthly.monthly_rollup(monthly.normalise_observations(current_rows(readings))))
    links, places = q.links(spark, root), q.places(spark, root)
    assert same_rows(enrich.station_monthly_keyed(rolled, links, places, max_broadcast_places=0).collect(),
                     enrich.station_monthly_keyed(rolled, links, places).collect())
    assert same_rows(enrich.station_monthly_cross(rolled, places, max_broadcast_places=0).collect(),
                     enrich.station_monthly_cross(rolled, places).collect())


def test_pairs_with_places_are_dealt_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(enrich, "PAIRS_PER_TASK", 100)
    months = spark.range(40).selectExpr("'1' AS station_id", "cast(id AS string) AS date_month", *(
        f"1.0D AS temperature_celsius_{c}" for c in ("avg", "min", "max", "yoy_avg"))).coalesce(1)
    places = spark.range(20).selectExpr(*(f"cast(id AS string) AS {c}" for c in PLACE_COLUMNS))
    sizes = enrich.station_monthly_cross(months, places).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 800 and max(r["count"] for r in sizes) <= 200
