"""Feed-file parsing, checked on made-up bodies and against Python's csv module."""

import csv
import datetime as dt
import re

import duckdb

from stationstats.sources import feed

FEED_DDL = "file_id bigint, request_id bigint, file_name string, landed_at timestamp, body string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

HOURLY = "Date/Time (LST),Temp (°C),Weather\n2023-01-01 00:00,5.2,\"Rain,Fog\"\n2023-01-01 01:00,4.8,\n"
REORDERED = "Weather,Temp (°C),Date/Time (LST)\nClear,6.0,2023-01-02 00:00\n"
DAILY = "Date/Time,Mean Temp (°C)\n2023-01-03,1.5\n"
# The short hourly form: indented, a blank first line and a white-space last line.
SHORT_FORM = "\n    Date/Time,Time,Temp (°C)\n    2023-01-01 00:00,00:00,5.2\n    2023-01-01 01:00,01:00,4.8\n   \n"


def files_df(spark, files):
    rows = [(i, i, name, T0 + dt.timedelta(hours=i), body) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, FEED_DDL)


def parse(spark, files):
    return feed.parse_feed_files(feed.current_feed_files(files_df(spark, files)))


def test_headers_resolve_per_file(spark):
    parsed = parse(spark, [("station_1_2023.csv", HOURLY), ("station_2_2023.csv", REORDERED),
                           ("station_3_2023.csv", DAILY)])
    obs = {(r.file_name, r.line_no): r for r in feed.feed_observations(parsed).collect()}
    assert obs[("station_1_2023.csv", 1)].temp_c == 5.2
    assert obs[("station_2_2023.csv", 1)].temp_c == 6.0
    assert obs[("station_2_2023.csv", 1)].obs_ts == dt.datetime(2023, 1, 2)
    daily = obs[("station_3_2023.csv", 1)]
    assert (daily.temp_c, daily.mean_temp_c, daily.time_header) == (None, 1.5, "Date/Time")
    assert daily.obs_ts == dt.datetime(2023, 1, 3)


def test_short_form_blank_lines_and_indent(spark):
    obs = feed.feed_observations(parse(spark, [("station_12345_2023.csv", SHORT_FORM)])).collect()
    assert [(r.line_no, r.temp_c, r.station_id, r.data_year) for r in sorted(obs, key=lambda r: r.line_no)] == [
        (1, 5.2, "12345", 2023), (2, 4.8, "12345", 2023)]


def test_reject_reasons_and_short_rows(spark):
    files = [
        ("station_1_2023.csv", "Date/Time,Temp (°C),Weather\n2023-01-01 00:00,1.0\n"),
        ("station_2_2023.csv", "Date/Time,Temp (°C)\n2023-01-01 00:00,1.0\n2023-01-01 01:00,2.0,extra\n"),
        ("station_3_2023.csv", "\ufeff  \r\n"),
        ("station_4.csv", HOURLY),
        ("station_5_2023.csv", "Date/Time,Temp (°C)\n2023-02-30 00:00,1.0\n"),
        ("station_6_2023.csv", "Date/Time,Temp (°C)\n"),
        ("Station_7_2023.CSV", HOURLY),
    ]
    parsed = parse(spark, files)
    rejected = {r.file_name: r.reason for r in feed.rejected_feed_files(parsed).collect()}
    assert rejected == {"station_2_2023.csv": "long_row", "station_3_2023.csv": "empty",
                        "station_4.csv": "bad_name", "station_5_2023.csv": "bad_date"}
    obs = feed.feed_observations(parsed).collect()
    assert [(r.file_name, r.temp_c) for r in obs] == [("station_1_2023.csv", 1.0)]


def test_only_newest_version_counts(spark):
    files = [("station_1_2023.csv", HOURLY), ("station_1_2023.csv", DAILY)]
    obs = feed.feed_observations(parse(spark, files)).collect()
    assert [(r.mean_temp_c, r.temp_c) for r in obs] == [(1.5, None)]


def test_header_signatures_keep_order(spark):
    parsed = parse(spark, [("station_1_2023.csv", HOURLY), ("station_2_2023.csv", REORDERED),
                           ("station_9_2023.csv", HOURLY)])
    sigs = {r.signature: (r.n_files, r.n_columns, r.has_lst, r.measure)
            for r in feed.feed_header_signatures(parsed).collect()}
    assert sigs == {"Date/Time (LST)|Temp (°C)|Weather": (2, 3, True, "Temp (°C)"),
                    "Weather|Temp (°C)|Date/Time (LST)": (1, 3, True, "Temp (°C)")}


def test_file_quality_against_own_header(spark):
    body = "Date/Time,Temp (°C),Weather\n2023-01-01 00:00,5.0,\n2023-01-03 00:00,,Snow\n"
    got = feed.file_quality(parse(spark, [("station_1_2023.csv", body)])).first()
    assert got.unit == "station_1_2023" and got.record_count == 2
    assert got.null_counts == {"Temp (°C)": 1, "Weather": 1}
    assert got.missing_dates == [dt.date(2023, 1, 2)]
    assert got.temperature_outliers == 0


TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}))?$")


def brute_force(root):
    """Parse the current feed files with Python's csv module, file by file."""
    current = {}
    for fid, name, landed, body in duckdb.connect().sql(
            f"SELECT file_id, file_name, landed_at, body FROM '{root}/feed_files.parquet'").fetchall():
        if name not in current or (landed, fid) > current[name][:2]:
            current[name] = (landed, fid, body)

    def when(text):
        m = TIME.match(text or "")
        if not m:
            return None
        y, mo, d, h, mi = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0))
        except ValueError:
            return None

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    rejected, rows = {}, []
    for name, (_, _, body) in current.items():
        if not (name.startswith("station_") and name.endswith(".csv")):
            continue
        parts = name.replace(".csv", "").split("_")
        if len(parts) < 3 or not re.fullmatch(r"[0-9]+", parts[2]):
            rejected[name] = "bad_name"
            continue
        if re.fullmatch("[\\s\ufeff]*", body):
            rejected[name] = "empty"
            continue
        text = body[1:] if body.startswith("\ufeff") else body
        lines = [line for line in re.split(r"\r?\n", text) if line.strip()]
        header = [h.strip() for h in next(csv.reader([lines[0]], skipinitialspace=True))]
        data = [next(csv.reader([line], skipinitialspace=True)) for line in lines[1:]]
        if any(len(r) > len(header) for r in data):
            rejected[name] = "long_row"
            continue
        tcol = next((c for c in feed.TIME_HEADERS if c in header), None)

        def value(r, col):
            if col not in header or header.index(col) >= len(r):
                return None
            return r[header.index(col)].strip() or None
        if tcol and any(value(r, tcol) is not None and when(value(r, tcol)) is None for r in data):
            rejected[name] = "bad_date"
            continue
        for i, r in enumerate(data, 1):
            rows.append((name, i, parts[1], int(parts[2]), when(value(r, tcol)) if tcol else None, tcol,
                         number(value(r, "Temp (°C)")), number(value(r, "Mean Temp (°C)"))))
    return rejected, rows


def test_matches_python_csv_parse(spark, data_dir):
    from stationstats.plans import queries as q
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        rejected, rows = brute_force(root)
        assert {r.file_name: r.reason for r in q.rejected_feed_files(spark, root).collect()} == rejected
        got = sorted(tuple(r) for r in q.feed_observations(spark, root).collect())
        assert got == sorted(rows)


def test_folder_of_landed_files_reads_like_the_table(spark, tmp_path):
    files = [("station_1_2023.csv", HOURLY), ("station_2_2023.csv", REORDERED), ("station_3_2023.csv", DAILY),
             ("station_12345_2023.csv", SHORT_FORM), ("notes.txt", "not a feed file\n")]
    for name, body in files:
        (tmp_path / name).write_text(body, encoding="utf-8")
    from_folder = feed.parse_feed_files(feed.current_feed_files(feed.read_feed_folder(spark, str(tmp_path))))
    from_table = parse(spark, files)
    assert sorted(tuple(r) for r in feed.feed_observations(from_folder).collect()) == \
        sorted(tuple(r) for r in feed.feed_observations(from_table).collect())


def test_file_quality_matches_python(spark, data_dir):
    import statistics
    root = f"{data_dir}/sf0.01"
    parsed = feed.parse_feed_files(feed.current_feed_files(spark.read.parquet(f"{root}/feed_files.parquet")))
    got = {r.file_name: r for r in feed.file_quality(parsed).collect()}
    accepted = {r.file_name: r.body for r in feed.accepted_files(parsed).select("file_name", "body").collect()}
    expected = {}
    for name, body in accepted.items():
        text = body[1:] if body.startswith("\ufeff") else body
        lines = [line for line in re.split(r"\r?\n", text) if line.strip()]
        header = [h.strip() for h in next(csv.reader([lines[0]], skipinitialspace=True))]
        data = [next(csv.reader([line], skipinitialspace=True)) for line in lines[1:]]
        if not data:
            continue

        def value(r, col):
            i = header.index(col)
            return r[i].strip() or None if i < len(r) else None
        nulls = {h: sum(value(r, h) is None for r in data) for h in dict.fromkeys(header)}
        tcol = next((c for c in feed.TIME_HEADERS if c in header), None)
        days = {dt.date.fromisoformat(value(r, tcol)[:10]) for r in data if tcol and value(r, tcol)}
        span = [min(days) + dt.timedelta(days=i) for i in range((max(days) - min(days)).days + 1)] if days else []
        mcol = next((c for c in feed.MEASURE_HEADERS if c in header), None)
        vals = [float(value(r, mcol)) for r in data if mcol and value(r, mcol) is not None]
        out = 0
        if len(vals) > 1 and statistics.stdev(vals) > 0:
            m, sd = statistics.fmean(vals), statistics.stdev(vals)
            out = sum(v < m - 3 * sd or v > m + 3 * sd for v in vals)
        expected[name] = (len(data), {k: v for k, v in nulls.items() if v}, [d for d in span if d not in days], out)
    assert {k: (r.record_count, dict(r.null_counts), r.missing_dates, r.temperature_outliers)
            for k, r in got.items()} == expected


def test_fields_of_a_line_are_looked_up_once(spark):
    parsed = parse(spark, [("station_1_2023.csv", 'Date/Time,Temp (°C),Note,Note,Weather\n2023-01-01 05:30, ,"",x,Fog\n2023-01-02,1.5,y\n')])
    lines = feed.feed_lines(parsed)
    assert [(r.obs_ts, r.temp_c, r.weather, r.empty_fields) for r in lines.orderBy("line_no").collect()] == [
        (dt.datetime(2023, 1, 1, 5, 30), None, "Fog", ["Temp (°C)", "Note"]), (dt.datetime(2023, 1, 2), 1.5, None, ["Weather"])]
    assert lines._jdf.queryExecution().analyzed().toString().count("element_at(_row") == 4
