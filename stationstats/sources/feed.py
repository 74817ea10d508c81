"""Feed files: raw CSV bodies of landed responses, parsed on the executors.

Each landed file is one row holding its whole body (bounded in size).  Parsing
stays inside that row: the body is split into lines, blank lines are dropped, the
first line is the file's own header, and data lines are split into fields by a
quote-aware pattern.  Reject checks and per-file profiles are array expressions
over those lines, so no file is ever shuffled or sent through Python.

Only the newest version of every file name is current (greatest ``landed_at``,
then ``file_id``), and only names matching ``station_*.csv`` are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions.plan import compute_once
from stationstats.functions.names import is_scanned_name, name_parts, name_station, name_year, name_year_text
from stationstats.functions.text import csv_field_value, csv_raw_fields, is_blank, is_empty_field
from stationstats.functions.timeparse import is_bad_time, parse_feed_time
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import checkpoint_dir

# Header names the feed uses for the reading time and the temperature, in order of
# preference: hourly files carry the first of each pair, daily files the second.
TIME_HEADERS = ["Date/Time (LST)", "Date/Time"]
MEASURE_HEADERS = ["Temp (°C)", "Mean Temp (°C)"]
CLIMATE_ID_HEADER = "Climate ID"
WEATHER_HEADER = "Weather"

# Reject reasons, in the order they are checked.
REJECT_REASONS = ["bad_name", "empty", "long_row", "bad_date"]

MAX_BROADCAST_FILES = 5_000_000


class NoFeedFilesError(ValueError):
    """No feed file matches the raw scan, or every matching file is rejected."""


def read_feed_folder(spark, path: str) -> DataFrame:
    """Landed CSV files in a folder, one row per file, in the shape of the feed-file
    table: ``file_id`` (a hash of the full path), ``request_id`` (null),
    ``file_name``, ``landed_at`` (the file's modification time) and ``body`` (the
    whole text).  Each file is read whole by one task; files are bounded in size."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"))


def current_feed_files(feed_files: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """The newest version of every file name; older versions are superseded."""
    newest = (feed_files.groupBy("file_name")
              .agg(F.max(F.struct("landed_at", "file_id")).alias("_v"))
              .select(F.col("_v.file_id").alias("file_id")))
    current = feed_files.join(broadcast_if_bounded(newest, max_broadcast_files), "file_id", "left_semi")
    return spread_over_cores(current)


def spread_over_cores(files: DataFrame) -> DataFrame:
    """Parsing is CPU-bound per file, so an input read as fewer splits than the cluster
    has cores (a small table in one Parquet row group) is spread over all cores by
    file id.  Inputs with enough splits keep their layout and are not shuffled."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_id")
    return files


def _first_present(header: Column, names: list[str]) -> tuple[Column, Column]:
    """(1-based index, name) of the first of ``names`` present in ``header``; (0, null)
    when none is."""
    idx, name = F.lit(0), F.lit(None).cast("string")
    for candidate in reversed(names):
        present = F.array_contains(header, candidate)
        idx = F.when(present, F.array_position(header, candidate).cast("int")).otherwise(idx)
        name = F.when(present, F.lit(candidate)).otherwise(name)
    return idx, name


def field_value(row: Column, idx: Column) -> Column:
    """Value of the field at 1-based ``idx`` of a raw row; null when absent or empty."""
    return F.when(idx > 0, csv_field_value(F.try_element_at(row, idx)))


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Adds the parsed layout of every body.

    ``header`` holds the trimmed names of the first non-blank line (after a leading
    byte-order mark), ``rows`` the raw fields of every later non-blank line (CRLF
    counts as LF), ``time_idx``/``time_header`` the time column, ``measure_idx`` and
    ``temp_idx``/``mean_idx`` the temperature columns, and ``reason`` the first reject
    reason or null.  ``scanned`` tells whether the raw scan sees the name.  Each
    stage is computed once per file and later stages see it as plain columns."""
    text = F.regexp_replace("body", "^\uFEFF", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: ~is_blank(line))
    staged = compute_once(files, {"_lines": lines, "_empty": F.col("body").rlike(r"^[\s\uFEFF]*$")})
    header = F.transform(csv_raw_fields(F.col("_lines")[0]), lambda f: F.coalesce(csv_field_value(f), F.lit("")))
    data_lines = F.when(F.size("_lines") > 1, F.slice("_lines", 2, F.size("_lines") - 1)) \
        .otherwise(F.array().cast("array<string>"))
    staged = compute_once(staged, {
        "header": F.when(F.size("_lines") > 0, header).otherwise(F.array().cast("array<string>")),
        "rows": F.transform(data_lines, csv_raw_fields),
    }).drop("_lines")
    time_idx, time_header = _first_present(F.col("header"), TIME_HEADERS)
    measure_idx, _ = _first_present(F.col("header"), MEASURE_HEADERS)
    name = F.col("file_name")
    staged = compute_once(staged, {
        "time_idx": time_idx, "time_header": time_header, "measure_idx": measure_idx,
        "temp_idx": F.array_position("header", MEASURE_HEADERS[0]).cast("int"),
        "mean_idx": F.array_position("header", MEASURE_HEADERS[1]).cast("int"),
        "scanned": is_scanned_name(name),
        "station_id": name_station(name),
        "data_year": name_year(name),
    })
    bad_name = (F.size(name_parts(name)) < 3) | ~F.coalesce(name_year_text(name).rlike(r"^[0-9]+$"), F.lit(False))
    long_row = F.exists("rows", lambda r: F.size(r) > F.size("header"))
    times = F.transform("rows", lambda r: field_value(r, F.col("time_idx")))
    bad_date = (F.col("time_idx") > 0) & F.exists(times, is_bad_time)
    reason = (F.when(bad_name, "bad_name").when(F.col("_empty"), "empty")
              .when(long_row, "long_row").when(bad_date, "bad_date"))
    return compute_once(staged, {"reason": F.when(F.col("scanned"), reason)}).drop("_empty")


def parse_current_files(feed_files: DataFrame) -> DataFrame:
    """The newest version of every file, parsed once: the layouts are written to the shared
    checkpoint folder, so that jobs may read them several times.  Only rejected files keep
    their ``body``."""
    checkpoint_dir(feed_files.sparkSession)
    parsed = parse_feed_files(current_feed_files(feed_files))
    return parsed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))).checkpoint()


def accepted_files(parsed: DataFrame) -> DataFrame:
    """Parsed current files the raw scan loads: scanned names that are not rejected."""
    return parsed.where(F.col("scanned") & F.col("reason").isNull())


def check_inputs(parsed: DataFrame) -> None:
    """Fail when no current file matches the raw scan or every matching one is rejected."""
    row = parsed.agg(F.count_if("scanned").alias("n"),
                     F.count_if(F.col("scanned") & F.col("reason").isNull()).alias("ok")).first()
    if not row["n"]:
        raise NoFeedFilesError("no raw data files match station_*.csv")
    if not row["ok"]:
        raise NoFeedFilesError("no valid data files were processed")


def rejected_feed_files(parsed: DataFrame) -> DataFrame:
    """``file_name, file_id, reason`` of scanned current files that are quarantined whole."""
    return parsed.where(F.col("scanned") & F.col("reason").isNotNull()).select("file_name", "file_id", "reason")


def feed_lines(parsed: DataFrame) -> DataFrame:
    """One typed row per data line of the accepted files: the columns of
    :func:`feed_observations`, ``measure_header``, the name of the file's temperature column,
    ``weather``, the text on the weather, and ``empty_fields``, the header names whose field is
    empty or missing on the line."""
    # Null for later uses of a name, whose fields do not count.
    first = F.transform("header", lambda h, i: F.when(F.array_position("header", h) == i + 1, h))
    files = compute_once(accepted_files(parsed), {
        "_names": first, "_weather": F.array_position("header", WEATHER_HEADER).cast("int")})
    lines = files.select(
        "file_name", "station_id", "data_year", "time_idx", "time_header", "temp_idx", "mean_idx", "_names", "_weather",
        F.posexplode("rows").alias("_pos", "_row"))
    # Each field is looked up once, then read once, and parsed after that; filters on the
    # parsed values must not repeat the parsing.
    places = {"_time": "time_idx", "_temp": "temp_idx", "_mean": "mean_idx", "_sky": "_weather"}
    lines = compute_once(lines, {name: F.when(F.col(at) > 0, F.try_element_at("_row", F.col(at))) for name, at in places.items()})
    lines = compute_once(lines, {f"{name}_value": csv_field_value(F.col(name)) for name in places})
    lines = compute_once(lines, {
        "obs_ts": parse_feed_time(F.col("_time_value")), "temp_c": F.col("_temp_value").try_cast("double"),
        "mean_temp_c": F.col("_mean_value").try_cast("double")})
    measure = F.when(F.col("temp_idx") > 0, MEASURE_HEADERS[0]).when(F.col("mean_idx") > 0, MEASURE_HEADERS[1])
    empty = F.array_compact(F.zip_with("_names", "_row", lambda h, raw: F.when(is_empty_field(raw), h)))
    return lines.select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "station_id", "data_year", "obs_ts", "time_header",
        "temp_c", "mean_temp_c", measure.alias("measure_header"), F.col("_sky_value").alias("weather"), empty.alias("empty_fields"))


def feed_observations(parsed: DataFrame) -> DataFrame:
    """One typed row per data line of the accepted files: ``file_name, line_no,
    station_id, data_year, obs_ts, time_header, temp_c, mean_temp_c``.  Fields are
    looked up by each file's own header, so reordered columns read correctly; a
    short row gets nulls for its missing fields."""
    return feed_lines(parsed).drop("measure_header", "weather", "empty_fields")


def distinct_names(header: Column) -> Column:
    """``header`` with ``.1``, ``.2`` and so on after the second and later uses of a name."""
    def name(h: Column, i: Column) -> Column:
        before = F.size(F.filter(F.slice(header, F.lit(1), i), lambda other: other == h))
        return F.when(before > 0, F.concat_ws(".", h, before)).otherwise(h)

    return F.transform(header, name)


def with_field_names(parsed: DataFrame) -> DataFrame:
    """The accepted files with ``names``, their header with no name twice."""
    files = accepted_files(parsed)
    # A name made unique may itself be taken; a second turn settles that.
    for _ in range(2):
        files = compute_once(files, {"_names": distinct_names(F.col("header"))}).drop("header").withColumnRenamed("_names", "header")
    return files.withColumnRenamed("header", "names")


def feed_fields(parsed: DataFrame) -> DataFrame:
    """One row per data line of the accepted files with every field that its file has:
    ``file_name, line_no, station_id, data_year`` and ``fields``, a map from header name to
    the value as text, null where it is empty or missing."""
    lines = with_field_names(parsed).select("file_name", "station_id", "data_year", "names", F.posexplode("rows").alias("_pos", "_row"))
    values = F.transform("names", lambda name, i: field_value(F.col("_row"), i + 1))
    return lines.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "station_id", "data_year",
                        F.map_from_arrays("names", values).alias("fields"))


def feed_climate_ids(parsed: DataFrame) -> DataFrame:
    """``station_id, feed_climate_id`` of every station with data lines in accepted files:
    the non-empty ``Climate ID`` that most of its lines show, of equally frequent ones the
    least, or null."""
    value = field_value(F.col("_row"), F.array_position("header", CLIMATE_ID_HEADER).cast("int"))
    lines = accepted_files(parsed).select("station_id", "header", F.explode("rows").alias("_row"))
    counts = lines.select("station_id", value.alias("id")).groupBy("station_id", "id").agg(F.count("id").alias("n"))
    # Least of (-lines, id); the null id counts no line and comes last.
    best = F.min(F.struct((-F.col("n")).alias("n"), "id"))
    return counts.groupBy("station_id").agg(best.alias("_b")).select("station_id", F.col("_b.id").alias("feed_climate_id"))


def feed_header_signatures(parsed: DataFrame) -> DataFrame:
    """Distinct header layouts of the accepted files: the names joined by ``|`` in file
    order, how many files use it, its width, whether it has the LST time column, and
    the temperature column it provides."""
    files = accepted_files(parsed)
    measure = F.when(F.array_contains("header", MEASURE_HEADERS[0]), MEASURE_HEADERS[0]) \
        .when(F.array_contains("header", MEASURE_HEADERS[1]), MEASURE_HEADERS[1])
    return (files.select(F.concat_ws("|", "header").alias("signature"),
                         F.size("header").cast("int").alias("n_columns"),
                         F.array_contains("header", TIME_HEADERS[0]).alias("has_lst"),
                         measure.alias("measure"))
            .groupBy("signature", "n_columns", "has_lst", "measure")
            .agg(F.count(F.lit(1)).alias("n_files"))
            .select("signature", "n_files", "n_columns", "has_lst", "measure"))


def file_name_lineage(feed_files: DataFrame) -> DataFrame:
    """Station and year lineage of every landed file version, and whether the raw scan
    would pick the name up.  Reads only ids and names, never bodies."""
    name = F.col("file_name")
    return feed_files.select("file_id", "file_name", name_station(name).alias("station_id"),
                             name_year(name).alias("data_year"), is_scanned_name(name).alias("scanned"))


def file_quality(parsed: DataFrame) -> DataFrame:
    """One quality record per accepted file with data lines, profiled against the file's
    own header: ``file_name, unit, station_id, year, record_count, null_counts,
    missing_dates, temperature_outliers``.

    Null counts cover every header name (first occurrence of repeated names); missing
    dates are the days between the first and last date of the time column without a
    line; outliers are measure values strictly outside mean +/- 3 sample sd of the
    file's values, 0 below two values."""
    files = accepted_files(parsed).where(F.size("rows") > 0)
    names = F.array_distinct("header")
    null_counts = F.map_filter(
        F.map_from_arrays(names, F.transform(names, lambda h: F.size(F.filter(
            "rows", lambda r: field_value(r, F.array_position("header", h).cast("int")).isNull())).cast("bigint"))),
        lambda k, v: v > 0)
    dates = F.array_distinct(F.filter(
        F.transform("rows", lambda r: F.to_date(parse_feed_time(field_value(r, F.col("time_idx"))))),
        lambda d: d.isNotNull()))
    missing = F.when(F.size("_dates") > 0, F.array_sort(F.array_except(
        F.sequence(F.array_min("_dates"), F.array_max("_dates")), F.col("_dates")))) \
        .otherwise(F.array().cast("array<date>"))
    values = F.filter(F.transform("rows", lambda r: field_value(r, F.col("measure_idx")).try_cast("double")),
                      lambda v: v.isNotNull() & ~F.isnan(v))
    n = F.size("_values")
    mean = F.aggregate("_values", F.lit(0.0), lambda acc, x: acc + x) / n
    out = compute_once(
        files.select("file_name", "station_id", "data_year", "rows", "header", "time_idx", "measure_idx"),
        {"_dates": dates, "_values": values, "_null_counts": null_counts})
    out = compute_once(out, {"_mean": F.when(n > 0, mean)})
    out = compute_once(out, {"_sd": F.when(n > 1, F.sqrt(F.aggregate(
        "_values", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))) / (n - 1)))})
    lo, hi = F.col("_mean") - 3 * F.col("_sd"), F.col("_mean") + 3 * F.col("_sd")
    outliers = F.when((n > 1) & (F.col("_sd") > 0),
                      F.size(F.filter("_values", lambda v: (v < lo) | (v > hi)))).otherwise(F.lit(0))
    return out.select(
        "file_name",
        F.concat(F.lit("station_"), "station_id", F.lit("_"), F.col("data_year").cast("string")).alias("unit"),
        "station_id", F.col("data_year").alias("year"),
        F.size("rows").cast("bigint").alias("record_count"),
        F.col("_null_counts").alias("null_counts"),
        missing.alias("missing_dates"),
        outliers.cast("bigint").alias("temperature_outliers"))


FILE_NAME_LINEAGE_SQL = """
SELECT file_id, file_name,
       string_split(replace(file_name, '.csv', ''), '_')[2] AS station_id,
       CASE WHEN regexp_full_match(string_split(replace(file_name, '.csv', ''), '_')[3], '[0-9]+')
            THEN TRY_CAST(string_split(replace(file_name, '.csv', ''), '_')[3] AS INT) END AS data_year,
       starts_with(file_name, 'station_') AND ends_with(file_name, '.csv') AS scanned
FROM feed_files
"""
