"""Strict parsing of feed time text into local-standard timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of feed time text: yyyy-MM-dd HH:mm, or yyyy-MM-dd for midnight.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2})?$"


def parse_feed_time(text: Column) -> Column:
    """timestamp_ntz from ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd``; null when the text
    has another shape or names no real calendar time.  Times are local standard
    time and are never shifted by a zone."""
    # The pattern fixes the place of every part, so one match is enough.
    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6), part(9), F.coalesce(part(12), F.lit(0)), F.coalesce(part(15), F.lit(0)), F.lit(0))
    return F.when(text.rlike(FEED_TIME_PATTERN), parsed)


def is_bad_time(text: Column) -> Column:
    """True for non-empty time text that :func:`parse_feed_time` cannot read."""
    return text.isNotNull() & parse_feed_time(text).isNull()
