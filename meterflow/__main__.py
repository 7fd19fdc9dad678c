"""Command line: ``python -m meterflow <job> ...`` (or through ``spark-submit``).

Jobs:
  trip-etl   --landing ROOT --output ROOT --year Y --month M [--overwrite static|dynamic]
  backfill   --landing ROOT --output ROOT
  text-feed  --lines PARQUET --output ROOT --year Y --month M
  mart       --trips PARQUET | --landing ROOT, --table-path PATH
  catalog    --table NAME --path PROCESSED_ROOT
"""

from __future__ import annotations

import argparse
import json
import logging
import sys


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meterflow", description="Taxi trip pipelines on Spark.")
    jobs = p.add_subparsers(dest="job", required=True)

    etl = jobs.add_parser("trip-etl", help="enrich one landing period into the processed table")
    etl.add_argument("--landing", required=True)
    etl.add_argument("--output", required=True)
    etl.add_argument("--year", type=int, required=True)
    etl.add_argument("--month", type=int, required=True)
    etl.add_argument("--overwrite", choices=["dynamic", "static"], default="dynamic")
    etl.add_argument("--local-tz", default="America/New_York")

    back = jobs.add_parser("backfill", help="re-enrich every landing period, replacing the processed table")
    back.add_argument("--landing", required=True)
    back.add_argument("--output", required=True)

    feed = jobs.add_parser("text-feed", help="enrich one period of the raw text feed")
    feed.add_argument("--lines", required=True, help="Parquet dataset of landing lines")
    feed.add_argument("--output", required=True)
    feed.add_argument("--year", type=int, required=True)
    feed.add_argument("--month", type=int, required=True)

    mart = jobs.add_parser("mart", help="publish the staging view and store the daily revenue table")
    source = mart.add_mutually_exclusive_group(required=True)
    source.add_argument("--trips", help="Parquet dataset of landed trip rows")
    source.add_argument("--landing", help="landing root with CSV files")
    mart.add_argument("--table-path", required=True)

    table = jobs.add_parser("catalog", help="bring the catalog table of the processed folder up to date")
    table.add_argument("--table", required=True)
    table.add_argument("--path", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    from pyspark.sql import SparkSession

    from meterflow.plans import revenue_mart, text_feed, trip_etl
    from meterflow.schemas import PARTITION_SCHEMA
    from meterflow.sources import catalog, csv

    spark = SparkSession.builder.appName(f"meterflow-{args.job}").getOrCreate()
    if args.job == "trip-etl":
        report = trip_etl.run_trip_etl(
            spark, args.landing, args.output, args.year, args.month, local_tz=args.local_tz, overwrite=args.overwrite
        )
        print(json.dumps(report.__dict__))
    elif args.job == "backfill":
        print(json.dumps({"rows": trip_etl.run_backfill(spark, args.landing, args.output).count()}))
    elif args.job == "text-feed":
        print(json.dumps(text_feed.run_text_feed_etl(spark, spark.read.parquet(args.lines), args.year, args.month, args.output)))
    elif args.job == "mart":
        trips = spark.read.parquet(args.trips) if args.trips else csv.read_landed(spark, args.landing)
        print(json.dumps({"days": revenue_mart.build_revenue_mart(spark, trips, args.table_path).count()}))
    elif args.job == "catalog":
        catalog.refresh_table(spark, args.table, args.path, PARTITION_SCHEMA)
    return 0


if __name__ == "__main__":
    sys.exit(main())
