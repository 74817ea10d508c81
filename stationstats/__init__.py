"""stationstats: weather-station readings analytics on Spark.

Ingest per-station feed files and a landing log of hourly readings, keep the
latest fetch of every unit, profile data quality, roll readings up to monthly
statistics with year-over-year changes, enrich them with gazetteer places and
report yearly means, monthly ranges and extremes.  Every operator is a
``DataFrame -> DataFrame`` function, so jobs are single lazy Spark plans.
"""

__version__ = "0.1.0"
