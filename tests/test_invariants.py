"""Laws that hold on the real tables whatever the data."""

from helpers import same_rows

from stationstats.plans import queries as q


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    fns = (q.monthly_rollup, q.quality_report, q.reading_revisions, q.station_row_share)
    before = {fn.__name__: fn(spark, root).collect() for fn in fns}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for fn in fns:
            assert same_rows(fn(spark, root).collect(), before[fn.__name__])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_mean_lies_between_min_and_max(spark, data_dir):
    for r in q.monthly_rollup(spark, f"{data_dir}/sf0.01").collect():
        assert r.temperature_celsius_min - 1e-9 <= r.temperature_celsius_avg <= r.temperature_celsius_max + 1e-9


def test_observed_plus_missing_days_is_the_span(spark, data_dir):
    root = f"{data_dir}/odd"
    missing = {}
    for r in q.missing_days(spark, root).collect():
        missing[(r.station_id, r.data_year)] = missing.get((r.station_id, r.data_year), 0) + 1
    for r in q.observed_span(spark, root).collect():
        span = (r.last_day - r.first_day).days + 1
        assert r.n_days + missing.get((r.station_id, r.data_year), 0) == span


def test_cross_publication_is_months_times_places(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert q.station_monthly_cross(spark, root).count() == \
        q.yoy_delta(spark, root).count() * q.place_dimension(spark, root).count()
