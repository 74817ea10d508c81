"""Run the jobs from the command line or with spark-submit.

    python -m stationstats extract   --feed FEED --out OUT
    python -m stationstats transform --feed FEED --places PLACES --out OUT
    python -m stationstats scripted  --feed FEED --places PLACES --out OUT [--stations ..] [--years ..]
    python -m stationstats analyse   --csv CSV --out OUT
    python -m stationstats refresh   --tables ROOT --state STATE
    python -m stationstats fetch     --registry REGISTRY --out OUT [--places PLACES]

FEED is a folder of landed ``station_<id>_<year>.csv`` files, or a feed-file Parquet
table when it ends in ``.parquet``; PLACES is the gazetteer as Parquet or CSV;
REGISTRY is the station registry as Parquet.  ``fetch`` asks the live feed for every unit that
the registry expects, and with PLACES goes on to the publication and its reports.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationstats.operators.coverage import request_grid
from stationstats.plans import analyse, extract, fetch, refresh, scripted, transform
from stationstats.session import build_session
from stationstats.sources.feed import read_feed_folder
from stationstats.sources.places import place_dimension, read_gazetteer_file
from stationstats.sources.registry import station_links
from stationstats.sources.tables import read_table


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_feed_folder(spark, path)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_gazetteer_file(spark, path)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stationstats")
    sub = p.add_subparsers(dest="job", required=True)
    e = sub.add_parser("extract", help="land accepted feed files and write per-file quality records")
    e.add_argument("--feed", required=True)
    e.add_argument("--out", required=True)
    for name in ("transform", "scripted"):
        t = sub.add_parser(name, help="publish monthly statistics crossed with the gazetteer as CSV")
        t.add_argument("--feed", required=True)
        t.add_argument("--places", required=True)
        t.add_argument("--out", required=True)
        if name == "scripted":
            t.add_argument("--stations", nargs="*")
            t.add_argument("--years", nargs="*", type=int)
    a = sub.add_parser("analyse", help="load the published CSV and write the five reports")
    a.add_argument("--csv", required=True)
    a.add_argument("--out", required=True)
    r = sub.add_parser("refresh", help="apply new fetches, gate, rebuild publication and reports")
    r.add_argument("--tables", required=True)
    r.add_argument("--state", required=True)
    f = sub.add_parser("fetch", help="fetch all expected units from the live feed, land and profile them")
    f.add_argument("--registry", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--places", help="also publish with these places and write the reports")
    p.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    return p


def main(argv: list[str] | None = None) -> DataFrame:
    args = parser().parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.job == "extract":
        out = args.out.rstrip("/")
        result = extract.extract_and_profile(read_feed(spark, args.feed), f"{out}/raw", f"{out}/quality", f"{out}/rejected")
    elif args.job == "transform":
        result = transform.transform(read_feed(spark, args.feed), read_places(spark, args.places), args.out)
    elif args.job == "scripted":
        result = scripted.scripted_run(read_feed(spark, args.feed), read_places(spark, args.places), args.out,
                                       args.stations, args.years)
    elif args.job == "analyse":
        out = args.out.rstrip("/")
        result = analyse.analyse(spark, args.csv, f"{out}/table", f"{out}/reports")
    elif args.job == "fetch":
        registry = spark.read.parquet(args.registry)
        if args.places:
            places = place_dimension(read_places(spark, args.places))
            result = fetch.feed_to_reports(request_grid(registry), station_links(registry), places, args.out)
        else:
            result = fetch.fetch_and_profile(request_grid(registry), args.out)
    else:
        tables = args.tables
        result = refresh.daily_refresh(
            spark, read_table(spark, tables, "readings"), read_table(spark, tables, "fetch_log"),
            read_table(spark, tables, "station_registry"), read_table(spark, tables, "places"), args.state)
    print(f"{args.job}: {result.count()} rows")
    return result


if __name__ == "__main__":
    main()
