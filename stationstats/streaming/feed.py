"""Continuous ingest of feed files as they land.

The store only grows, so that a stop at any moment loses nothing.  For each batch the lines
of new file versions are appended first, marked with the merge they came from, and then an
entry for each version, naming that merge.  Readers take the newest entry of each file name
and the lines of the merge it names; lines of a merge that stopped in between are never
named, and the next run brings them again.  Entries of rejected versions have a reason and
no lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import checkpoint_dir
from stationstats.sinks.files import read_or_empty
from stationstats.sources import feed
from stationstats.streaming.upsert import read_arrivals, run_until_caught_up

LINES_SCHEMA = (
    "file_name string, line_no int, station_id string, data_year int, obs_ts timestamp_ntz, time_header string, "
    "temp_c double, mean_temp_c double, merge_id string")
VERSIONS_SCHEMA = "file_name string, file_id bigint, landed_at timestamp, reason string, merge_id string"


class FeedStore:
    """Feed lines kept under ``path``: ``lines/`` and ``versions/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        checkpoint_dir(spark)

    def current(self) -> DataFrame:
        """The newest version of each file name seen so far."""
        entries = read_or_empty(self.spark, f"{self.path}/versions", VERSIONS_SCHEMA)
        newest = F.max(F.struct("landed_at", "file_id", "merge_id", "reason")).alias("held")
        return entries.groupBy("file_name").agg(newest).select("file_name", "held.*")

    def observations(self) -> DataFrame:
        named = self.current().where("reason is null").select("file_name", "merge_id")
        lines = read_or_empty(self.spark, f"{self.path}/lines", LINES_SCHEMA)
        return lines.join(broadcast_if_bounded(named), ["file_name", "merge_id"], "left_semi").drop("merge_id")

    def quarantine(self) -> DataFrame:
        """``file_name, file_id, reason`` of current versions that are rejected."""
        return self.current().where("reason is not null").select("file_name", "file_id", "reason")

    def apply(self, batch: DataFrame) -> None:
        """Take in every file whose newest version in ``batch`` is newer than the one held:
        its rows become the new version's, or none when it is rejected."""
        offered = feed.current_feed_files(batch.where(feed.is_scanned_name(F.col("file_name"))))
        held = self.current().select("file_name", F.struct("landed_at", "file_id").alias("_held"))
        newer = (offered.join(held, "file_name", "left")
                 .where(F.col("_held").isNull() | (F.struct("landed_at", "file_id") > F.col("_held")))
                 .drop("_held"))
        parsed = feed.parse_feed_files(newer).drop("body").checkpoint()
        if parsed.isEmpty():
            return
        merge_id = F.lit(uuid.uuid4().hex).alias("merge_id")
        feed.feed_observations(parsed).select("*", merge_id).write.mode("append").parquet(f"{self.path}/lines")
        parsed.select("file_name", "file_id", "landed_at", "reason", merge_id).write.mode("append").parquet(f"{self.path}/versions")


FEED_FILES_SCHEMA = "file_id bigint, request_id bigint, file_name string, landed_at timestamp, body string"


def stream_feed_ingest(spark: SparkSession, source_path: str, store_path: str, checkpoint_path: str,
                       max_files: int = 1) -> DataFrame:
    """Ingest arriving feed files: a newer version of a name replaces the older one's
    rows; a rejected version contributes none and is quarantined with its reason.
    Returns the observation rows once the stream has caught up."""
    store = FeedStore(spark, store_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch)

    run_until_caught_up(read_arrivals(spark, source_path, FEED_FILES_SCHEMA, max_files), merge, checkpoint_path)
    return store.observations()
