"""Jobs over the raw CSV text feed (one row per physical line of each landing file)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import session
from meterflow.operators import quality
from meterflow.operators.enrich import enrich_trips
from meterflow.plans.trip_etl import in_period, parsed_once, side_path, write_trips
from meterflow.schemas import ENRICHED_SCHEMA, RAW_COLUMNS
from meterflow.sources import fs, textfeed
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

PARSED_COLUMNS = ["file_path", "line_no", *RAW_COLUMNS, "is_corrupt"]
TEXT_FEED_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("is_corrupt", T.BooleanType(), True)])


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def landing_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw trip rows of the text feed, bound by header name, corrupt lines flagged."""
    return textfeed.parse_lines(landing_lines(spark, data_dir)).select(*PARSED_COLUMNS)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text-feed file and required raw name: present, and its header position."""
    return textfeed.required_columns(landing_lines(spark, data_dir))


def corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-feed lines that fail to parse, with the reason; they stay in the parsed data."""
    corrupt = quality.corrupt_lines(textfeed.parse_lines(landing_lines(spark, data_dir)))
    log.warning("corrupt lines in the text feed: %d", corrupt.count())
    return corrupt


def period_lines(lines: DataFrame, year: int, month: int, root: str = "landing/") -> DataFrame:
    """Lines of files in the folder ``{root}YYYY/MM/``.

    ``file_path`` holds object paths relative to the bucket. A plain prefix filter
    is pushed into the Parquet scan, where row-group statistics on ``file_path``
    let it skip other periods.
    """
    prefix = f"{root}{int(year):04d}/{int(month):02d}/"
    return lines.where(F.col("file_path").startswith(prefix))


def run_text_feed_etl(spark: SparkSession, lines: DataFrame, year: int, month: int, output_root: str) -> dict:
    """Enrich one period of the text feed into partitioned Parquet.

    Files whose header lacks a required name are reported (with the names) and
    skipped; blank lines are skipped; corrupt lines stay, flagged ``is_corrupt``.
    The period is parsed once into a staging table, which
    then feeds three writes: in-period rows replace their dates in
    ``output_root``, NULL and out-of-period pickups go to the period's side
    folder, and the corrupt lines themselves, as stored, go to
    ``_corrupt_lines/period=YYYY-MM``. Returns the report.
    """
    session.prepare(spark)
    root = output_root.rstrip("/")
    tag = f"period={int(year):04d}-{int(month):02d}"
    lines = period_lines(lines, year, month)
    rejected = textfeed.rejected_files(lines).collect()
    for r in rejected:
        log.error("rejected %s: missing required columns %s", r["file_path"], list(r["missing_columns"]))

    corrupt_path = f"{root}/_corrupt_lines/{tag}"
    side = side_path(output_root, year, month)
    with parsed_once(spark, textfeed.parse_lines(lines), "text-feed") as parsed:
        m = parsed.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_corrupt").alias("corrupt")).first()
        quality.corrupt_lines(parsed).write.mode("overwrite").parquet(corrupt_path)
        inside = in_period(year, month)
        enrich_trips(parsed.where(~inside), keep=["is_corrupt"]).write.mode("overwrite").parquet(side)
        write_trips(parsed.where(inside), output_root, "dynamic", keep=["is_corrupt"])
    log.warning("text feed %04d-%02d: %d lines parsed, %d corrupt", year, month, m["rows"], m["corrupt"])
    return {
        "rejected": {r["file_path"]: list(r["missing_columns"]) for r in rejected},
        "rows": int(m["rows"]),
        "corrupt": int(m["corrupt"]),
        "output_root": output_root,
        "side_path": side,
        "corrupt_path": corrupt_path,
    }


def read_text_feed_output(spark: SparkSession, report: dict, year: int, month: int) -> DataFrame:
    cols = TEXT_FEED_SCHEMA.fieldNames()
    main = spark.read.schema(TEXT_FEED_SCHEMA).parquet(report["output_root"]).select(*cols)
    main = main.where((F.col("year") == year) & (F.col("month") == month))
    if fs.exists(spark, report["side_path"]):
        main = main.unionByName(spark.read.schema(TEXT_FEED_SCHEMA).parquet(report["side_path"]).select(*cols))
    return main


def text_feed_etl(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Monthly enrichment of the text feed; returns the rows written for the period."""
    out = session.run_dir(spark, "text_feed_processed")
    report = run_text_feed_etl(spark, landing_lines(spark, data_dir), year, month, out)
    return read_text_feed_output(spark, report, year, month)
