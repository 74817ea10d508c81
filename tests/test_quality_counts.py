import datetime as dt

from helpers import reading, readings_df, same_rows
from pyspark.sql import functions as F

from stationstats.operators.quality import quality_report
from stationstats.operators.quality_counts import quality_counts, quality_from_counts
from stationstats.plans import queries as q


def test_records_equal_the_report_however_rows_are_split(spark, data_dir):
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        rows = q.current(spark, root)
        want = quality_report(rows).collect()
        assert same_rows(quality_from_counts(quality_counts(rows)).collect(), want)
        first = F.pmod(F.xxhash64("obs_ts", "temp_c", "req_month"), F.lit(2)) == 0
        halves = quality_counts(rows.where(first)).unionByName(quality_counts(rows.where(~first)))
        assert same_rows(quality_from_counts(halves).collect(), want)


def test_units_with_few_values(spark):
    rows = [reading("none", None, None), reading("one", "2023-01-31 05:00", 1.5), reading("nan", "2023-02-01 00:00", float("nan"))]
    rows += [reading("constant", f"2023-03-{d:02d} 00:00", 0.1) for d in range(1, 31)]
    rows += [reading("outlier", f"2023-{m:02d}-28 00:00", 100.0 if m == 12 else 5.0) for m in range(1, 13)]
    rows = readings_df(spark, rows)
    got = {r.station_id: r for r in quality_from_counts(quality_counts(rows)).collect()}
    assert {k: r.temperature_outliers for k, r in got.items()} == {"none": 0, "one": 0, "nan": 0, "constant": 0, "outlier": 1}
    assert got["none"].missing_dates == [] and got["none"].null_counts["obs_ts"] == 1 and got["nan"].null_counts["temp_c"] == 1
    assert len(got["outlier"].missing_dates) == (dt.date(2023, 12, 28) - dt.date(2023, 1, 28)).days + 1 - 12
    assert quality_from_counts(quality_counts(rows.limit(0))).collect() == []
