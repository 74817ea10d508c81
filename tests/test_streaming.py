"""Streams end equal to the batch results, whatever the batch cut, and survive restarts."""

import datetime as dt

import pytest
from helpers import reading, readings_df, same_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stationstats.operators import monthly, quality
from stationstats.operators.current import current_rows
from stationstats.sources import feed
from stationstats.sources.tables import read_table
from stationstats.streaming import feed as feed_stream
from stationstats.streaming import quality as quality_stream
from stationstats.streaming import rollup, upsert, windows


def at(days):
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)


def small_log(spark):
    rows = []
    for fetch, day in ((1, 3), (2, 20), (3, 40)):
        for h in range(0, 48, 5):
            temp = 1.0 + fetch + h / 10 if h != 10 else None
            rows.append(reading("1", f"2023-01-{1 + h // 24:02d} {h % 24:02d}:00", temp, fetch_id=fetch, fetched=at(day)))
    rows.append(reading("1", "2023-02-01 02:00", 9.0, fetch_id=3, fetched=at(40)))
    rows += [reading("2", "2023-03-01 00:00", 5.0, fetch_id=7, fetched=at(70), req_month=3),
             reading("2", "2023-03-01 00:00", 5.0, fetch_id=7, fetched=at(70), req_month=3),
             reading("2", "2023-03-01 00:00", None, fetch_id=8, fetched=at(71), req_month=3)]
    return readings_df(spark, rows)


def stage(df, time_col, path, newest_first=False):
    """Write one file per distinct day of ``time_col``; optionally newest first."""
    tagged = df.withColumn("_k", F.to_date(time_col))
    keys = sorted((r["_k"] for r in tagged.select("_k").distinct().collect()), reverse=newest_first)
    for k in keys:
        tagged.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(path)


def test_upsert_rollup_and_quality_equal_batch(spark, tmp_path):
    log = small_log(spark)
    for order in (False, True):
        base = tmp_path / f"run-{order}"
        stage(log, "fetched_at", str(base / "in"), newest_first=order)
        got = upsert.stream_latest_fetch_upsert(spark, str(base / "in"), log.schema, str(base / "land"),
                                                str(base / "ck1"))
        assert same_rows(got.collect(), current_rows(log).collect())
        got = rollup.stream_monthly_rollup(spark, str(base / "in"), log.schema, str(base / "roll"),
                                           str(base / "ck2"))
        expected = monthly.monthly_rollup(monthly.normalise_observations(current_rows(log)))
        assert same_rows(got.collect(), expected.collect())
        got = quality_stream.stream_quality_report(spark, str(base / "in"), log.schema, str(base / "q"),
                                                   str(base / "ck3"))
        assert same_rows(got.collect(), quality.quality_report(current_rows(log)).collect())


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    log = small_log(spark)
    first = log.where(F.col("fetched_at") < at(30))
    stage(first, "fetched_at", str(tmp_path / "in"))
    upsert.stream_latest_fetch_upsert(spark, str(tmp_path / "in"), log.schema, str(tmp_path / "land"),
                                      str(tmp_path / "ck"))
    stage(log.where(F.col("fetched_at") >= at(30)), "fetched_at", str(tmp_path / "in"))
    got = upsert.stream_latest_fetch_upsert(spark, str(tmp_path / "in"), log.schema, str(tmp_path / "land"),
                                            str(tmp_path / "ck"))
    assert same_rows(got.collect(), current_rows(log).collect())


def test_feed_stream_equals_batch_parse(spark, tmp_path, data_dir):
    files = read_table(spark, f"{data_dir}/odd", "feed_files")
    stage(files, "landed_at", str(tmp_path / "in"))
    got = feed_stream.stream_feed_ingest(spark, str(tmp_path / "in"), str(tmp_path / "store"),
                                         str(tmp_path / "ck"), max_files=3)
    parsed = feed.parse_feed_files(feed.current_feed_files(files))
    assert same_rows(got.collect(), feed.feed_observations(parsed).collect())
    store = feed_stream.FeedStore(spark, str(tmp_path / "store"))
    assert same_rows(store.quarantine().collect(), feed.rejected_feed_files(parsed).collect())


@pytest.mark.parametrize("stop", ["lines", "versions"])
def test_a_stop_during_feed_ingest_loses_nothing(spark, tmp_path, data_dir, monkeypatch, stop):
    files = read_table(spark, f"{data_dir}/odd", "feed_files")
    early = files.where("file_id % 2 = 0")
    store, write = feed_stream.FeedStore(spark, str(tmp_path / "store")), DataFrameWriter.parquet
    store.apply(early)

    def stops(self, path, *args, **kwargs):
        if path.endswith(stop):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    with pytest.raises(RuntimeError):
        store.apply(files)
    monkeypatch.undo()

    def batch(rows):
        return feed.feed_observations(feed.parse_feed_files(feed.current_feed_files(rows))).collect()

    assert same_rows(store.observations().collect(), batch(early))
    store.apply(files)
    assert same_rows(store.observations().collect(), batch(files))


def test_watermark_drops_late_rows(spark, tmp_path):
    early = [reading("1", "2023-01-10 00:00", 1.0, fetch_id=1, fetched=at(10)),
             reading("1", "2023-01-10 00:30", 3.0, fetch_id=1, fetched=at(10))]
    later = [reading("1", "2023-01-20 00:00", 5.0, fetch_id=2, fetched=at(20)),
             reading("1", "2023-01-21 00:00", 6.0, fetch_id=4, fetched=at(25))]
    # Landed after the stream has moved on by more than the delay; Spark drops rows
    # older than the watermark of the previous micro-batch.
    late = [reading("1", "2023-01-10 00:45", 100.0, fetch_id=3, fetched=at(30))]
    log = readings_df(spark, early + later + late)
    stage(log, "fetched_at", str(tmp_path / "in"))
    out = windows.stream_hourly_watermark(spark, str(tmp_path / "in"), log.schema, str(tmp_path / "out"),
                                          str(tmp_path / "ck"), window="1 hour", delay="1 day")
    rows = out.collect()
    assert [(r.n_rows, r.avg_temp) for r in rows if r.window_start.day == 10] == [(2, 2.0)]


def test_event_time_keeps_the_wall_clock_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Toronto has no 02:30 on this day.
    times = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2023-03-12 02:30:15.25', 1678588215250000), "
                      "(TIMESTAMP_NTZ'1969-12-31 23:00:00', -3600000000), (NULL, NULL) AS t(obs_ts, expected)")
    out = times.select("expected", F.unix_micros(windows.event_time()).alias("got"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        assert all(r.got == r.expected for r in out.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Taking a time apart field by field costs more than all other work on a reading.
    assert "make_timestamp" not in str(windows.event_time())
