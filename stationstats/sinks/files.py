"""File sinks: published CSV, partitioned landing, quality and report JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from stationstats.columns import PUBLISHED_SCHEMA_DDL
from stationstats.functions.names import unit_key

# CSV options that round-trip text exactly: doubled quotes, no trimming, quoted line
# breaks, and empty fields for nulls.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "",
    "encoding": "UTF-8", "mode": "FAILFAST",
}

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with one header line per file, replacing the folder."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def typed_by_values(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``df`` with its text columns, or those of ``names``, as ``bigint`` where all values are
    whole numbers and as ``double`` where all are decimal ones.  Columns without values stay
    text.  One pass over the rows finds all types."""
    fields = [(i, f.name) for i, f in enumerate(df.schema) if f.dataType == StringType() and (names is None or f.name in names)]
    if not fields:
        return df
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    found = plain.agg(*(F.struct(
        F.count(f"c{i}").alias("n"), F.count_if(F.col(f"c{i}").rlike(WHOLE) & F.col(f"c{i}").try_cast("bigint").isNotNull()).alias("whole"),
        F.count_if(F.col(f"c{i}").rlike(DECIMAL)).alias("decimal")).alias(f"c{i}") for i, _ in fields)).first()
    types = {name: "bigint" if n == whole else "double" for name, (n, whole, decimal) in found.asDict().items() if n and decimal == n}
    return plain.select(*(F.col(c).cast(types[c]).alias(name) if c in types else F.col(c).alias(name)
                          for c, name in zip(plain.columns, df.columns)))


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with a header.  Published columns are typed as published, any
    others by their values.  Fails when the folder is missing."""
    types = dict(part.strip().split(" ", 1) for part in PUBLISHED_SCHEMA_DDL.split(","))
    names = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    schema = StructType([StructField(name, StructType.fromDDL(f"c {types.get(name, 'string')}")["c"].dataType) for name in names])
    others = [name for name in names if name not in types]
    rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return typed_by_values(rows, others) if others else rows


def load_table(spark: SparkSession, csv_path: str, table: str, table_path: str) -> DataFrame:
    """Create or replace the SQL table ``table`` from a CSV folder with any columns, stored at
    ``table_path``.  Loading again replaces the rows, so they are never doubled."""
    return replace_table(read_published_csv(spark, csv_path), table, table_path)


def replace_table(rows: DataFrame, table: str, table_path: str) -> DataFrame:
    """Create or replace the SQL table ``table`` with ``rows``, stored at ``table_path``."""
    rows.write.mode("overwrite").option("path", table_path).saveAsTable(table)
    return rows.sparkSession.table(table)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], tasks: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions that
    appear in ``df``; all other partitions stay in place.  Rows are brought together by
    partition first, large ones over several tasks, so that few files are written.  Many small
    partitions take longer by their number than by their size; ``tasks`` then share them."""
    gathered = df.repartition(tasks, *partition_cols) if tasks else df.hint("rebalance", *map(F.col, partition_cols))
    (gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty one when absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows that the optimizer knows to be empty, so that joins with it cost
    nothing."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


QUALITY_JSON_SCHEMA = (
    "unit string, station_id string, year int, record_count bigint, "
    "null_counts map<string,bigint>, missing_dates array<string>, temperature_outliers bigint")


def write_quality_json(report: DataFrame, path: str) -> None:
    """One JSON record per unit, keyed ``station_<id>_<year>``; missing dates as ISO
    text; empty maps and arrays written as ``{}`` and ``[]``; replaces earlier output."""
    out = report.select(
        unit_key(F.col("station_id"), F.col("year")).alias("unit"), "station_id", "year", "record_count",
        "null_counts", F.transform("missing_dates", lambda d: F.date_format(d, "yyyy-MM-dd")).alias("missing_dates"),
        "temperature_outliers")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_quality_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUALITY_JSON_SCHEMA).json(path)


def reports_document(reports: dict[str, DataFrame], orders: dict[str, list]) -> DataFrame:
    """One row, one column ``doc``: a JSON object keyed by report name, each value the
    report's rows as objects, in the report's order.  Nulls are written, not omitted.

    Report rows are aggregated results (bounded by places x periods, or ten rows),
    so gathering each report into one array is the output format, not a data-sized
    collect."""
    parts = []
    for name, df in reports.items():
        keys = orders[name]
        sortable = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*df.columns).alias("_row"))
        parts.append(df.agg(F.array_sort(F.collect_list(sortable)).alias("_a"))
                     .select(F.transform("_a", lambda x: x["_row"]).alias(name)))
    doc = parts[0]
    for part in parts[1:]:
        doc = doc.crossJoin(part)
    return doc.select(F.to_json(F.struct(*reports.keys()), {"ignoreNullFields": "false"}).alias("doc"))


def write_text_document(doc: DataFrame, path: str) -> None:
    """Write a one-row ``doc`` column as a single text file folder, replacing it."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def describe_reports_document(spark: SparkSession, path: str, names: list[str],
                              columns: dict[str, list[str]]) -> DataFrame:
    """Read a reports document back: per report its name, array length and column names
    in document order (the report's own columns when its array is empty)."""
    doc = spark.read.text(path).select(F.col("value").alias("doc"))
    rows = [doc.select(F.lit(n).alias("report"),
                       F.json_array_length(F.get_json_object("doc", f"$.{n}")).cast("bigint").alias("n_rows"),
                       F.coalesce(F.array_join(F.json_object_keys(F.get_json_object("doc", f"$.{n}[0]")), ","),
                                  F.lit(",".join(columns[n]))).alias("columns"))
            for n in names]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

