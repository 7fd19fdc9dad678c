"""Monthly trip enrichment: landing CSV of one period in, partitioned Parquet out.

Plan shape (one parse of the period's CSV):

* the CSV, bound by header name, is parsed into a staging table, which all later steps read
  and which the run removes when it ends or fails;
* one aggregate over it gives the input metrics and the dates to write;
* rows whose pickup is NULL or outside the period go to the period's side folder;
* the others are range-partitioned as raw rows, by pickup and then by their values, so that a
  very busy date is split over several tasks; then they are enriched, sorted and written,
  replacing only their dates.

What was written is counted again from the files, and a run that lost rows fails.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import session
from meterflow.functions import trips as fx
from meterflow.operators.enrich import enrich_trips
from meterflow.schemas import ENRICHED_SCHEMA, ORIGIN_COLUMN, RAW_COLUMNS
from meterflow.sources import csv, fs, parquet

log = logging.getLogger(__name__)

SIDE_FOLDER = "_out_of_period"
CORRUPT_SHOWN = 20


@dataclass
class EtlReport:
    """What one run read and wrote; ``dates`` is None if it replaced the whole output."""

    period: str
    rows_in: int = 0
    rows_corrupt: int = 0
    null_counts: dict = field(default_factory=dict)
    nan_counts: dict = field(default_factory=dict)
    rows_written: int = 0
    rows_side: int = 0
    output_root: str = ""
    side_path: str = ""
    dates: list[str] | None = None

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """The report as one row: period, row counts, then ``null_<column>`` and ``<column>_nan``."""
        values = {"period": self.period, "rows_in": self.rows_in, "rows_written": self.rows_written, "rows_side": self.rows_side}
        values.update({f"null_{c}": n for c, n in self.null_counts.items()})
        values.update(self.nan_counts)
        fields = [T.StructField("period", T.StringType(), False)] + [
            T.StructField(k, T.LongType(), False) for k in values if k != "period"
        ]
        return spark.createDataFrame([tuple(values.values())], T.StructType(fields))


def side_path(output_root: str, year: int, month: int, side_root: str | None = None) -> str:
    """Folder holding a period's NULL-pickup and out-of-period rows (hidden from table reads)."""
    base = (side_root or f"{output_root.rstrip('/')}/{SIDE_FOLDER}").rstrip("/")
    return f"{base}/period={int(year):04d}-{int(month):02d}"


def input_metrics(raw: DataFrame) -> list:
    """Row count, NULL count per raw column and NaN count per double column."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in RAW_COLUMNS]
    exprs += [
        F.count_if(F.isnan(c)).alias(f"nan:{c}")
        for c in RAW_COLUMNS
        if isinstance(raw.schema[c].dataType, (T.DoubleType, T.FloatType))
    ]
    return exprs


def in_period(year: int, month: int, pickup: str = "pickup_datetime"):
    start = fx.month_start(F.lit(int(year)), F.lit(int(month)))
    end = fx.next_month_start(F.lit(int(year)), F.lit(int(month)))
    p = F.col(pickup)
    return F.coalesce((p >= start) & (p < end), F.lit(False))


@contextmanager
def parsed_once(spark: SparkSession, rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """``rows`` stored for the length of a run, so that several steps read them without parsing again."""
    staging = session.run_dir(spark, label)
    try:
        rows.write.parquet(staging)
        yield spark.read.schema(rows.schema).parquet(staging)
    finally:
        fs.remove_own(spark, staging)


def write_trips(
    raw: DataFrame, output_root: str, overwrite: str, local_tz: str = fx.LOCAL_TIME_ZONE, keep: list[str] | None = None
) -> None:
    """Enrich raw rows into the partitioned table; only the raw columns are shuffled."""
    rows = raw.select(*RAW_COLUMNS, *(keep or []))
    spread = rows.repartitionByRange(session.partitions_for(rows), "pickup_datetime", F.xxhash64(*rows.columns))
    parquet.write_ranges(enrich_trips(spread, local_tz, keep), output_root, overwrite)


def run_trip_etl(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    year: int,
    month: int,
    local_tz: str = fx.LOCAL_TIME_ZONE,
    side_root: str | None = None,
    overwrite: str = "dynamic",
) -> EtlReport:
    """Enrich one landing period into the processed table.

    Reads ``{landing_root}/YYYY/MM/`` bound by header name (a missing required
    column fails the run, listing the names), writes rows whose pickup lies in the
    period under ``year=/month=/date=`` replacing only those dates, and writes the
    other rows (NULL or out-of-period pickups) to the period's side folder, so a
    stray row can never replace a date of another month.

    ``overwrite='static'`` instead replaces the whole output root with this
    period's rows, every row in the partition of its own pickup date and no side
    folder: only for a root that holds nothing but this period.
    """
    if year is None or month is None:
        raise ValueError("the landing period (year, month) is required")
    if overwrite not in parquet.OVERWRITE_MODES:
        raise ValueError(f"overwrite must be one of {parquet.OVERWRITE_MODES}")
    session.prepare(spark)
    report = EtlReport(
        period=f"{int(year):04d}-{int(month):02d}",
        output_root=output_root,
        side_path=side_path(output_root, year, month, side_root),
    )
    with parsed_once(spark, csv.read_period(spark, landing_root, year, month), "trip-etl") as rows:
        _describe_input(rows, year, month, report)
        if overwrite == "static":
            report.dates = None
            write_trips(rows, output_root, overwrite, local_tz)
        else:
            inside = in_period(year, month)
            enrich_trips(rows.where(~inside), local_tz).write.mode("overwrite").parquet(report.side_path)
            write_trips(rows.where(inside), output_root, overwrite, local_tz)
            if report.dates:
                parquet.empty_other_keys(spark, output_root, int(year), int(month), report.dates)
    _count_output(spark, report)
    return report


def _describe_input(rows: DataFrame, year: int, month: int, report: EtlReport) -> None:
    """Fill in what the run read, and log the first corrupt lines."""
    dates = F.collect_set(F.when(in_period(year, month), F.date_format("pickup_datetime", fx.DATE_FORMAT)))
    m = rows.agg(*input_metrics(rows), F.count(csv.CORRUPT_COLUMN).alias("corrupt"), dates.alias("dates")).first().asDict()
    report.rows_in, report.rows_corrupt, report.dates = m["rows"], m["corrupt"], sorted(m["dates"])
    report.null_counts = {c: m[f"null:{c}"] for c in RAW_COLUMNS}
    report.nan_counts = {f"{k.removeprefix('nan:')}_nan": n for k, n in m.items() if k.startswith("nan:")}
    log.info("period %s: %d rows, NULLs %s, NaNs %s", report.period, report.rows_in, report.null_counts, report.nan_counts)
    if report.rows_corrupt:
        corrupt = rows.where(F.col(csv.CORRUPT_COLUMN).isNotNull()).select("source_file", csv.CORRUPT_COLUMN)
        log.warning("period %s: %d corrupt lines, such as %s", report.period, report.rows_corrupt,
                    [tuple(r) for r in corrupt.take(CORRUPT_SHOWN)])


def _count_output(spark: SparkSession, report: EtlReport) -> None:
    """Fill in what the run wrote, as counted in its files; fail if that is not what it read."""
    report.rows_written = _written(spark, report).count()
    if report.dates is not None:
        report.rows_side = parquet.read_processed(spark, report.side_path).count()
    log.info("period %s: %d rows written, %d to the side folder", report.period, report.rows_written, report.rows_side)
    if report.rows_in != report.rows_written + report.rows_side:
        raise RuntimeError(
            f"period {report.period}: {report.rows_in} rows read, but {report.rows_written} are in the table "
            f"and {report.rows_side} in the side folder"
        )


def _written(spark: SparkSession, report: EtlReport) -> DataFrame:
    if report.dates == []:  # nothing was written, and there may be no table yet
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    table = parquet.read_processed(spark, report.output_root)
    return table if report.dates is None else table.where(F.col("date").isin(report.dates))


def read_run_output(spark: SparkSession, report: EtlReport) -> DataFrame:
    """The rows one run wrote: its dates in the processed table plus its side folder."""
    main = _written(spark, report)
    return main if report.dates is None else main.unionByName(parquet.read_processed(spark, report.side_path))


def stored_rows_by_period(spark: SparkSession, output_root: str) -> DataFrame:
    """``year``, ``month`` and ``rows`` that the monthly runs stored for each landing period.

    Rows of the table belong to the period of their pickup, rows in a side folder to the
    period that the folder names, also after they were merged into the table.
    """
    table = parquet.read_stored(spark, output_root).where(F.col(ORIGIN_COLUMN).isNull()).select("year", "month")
    side = spark.read.schema("trip_id string, period string").parquet(f"{output_root.rstrip('/')}/{SIDE_FOLDER}")
    period = F.split("period", "-")
    aside = side.select(period[0].cast("int").alias("year"), period[1].cast("int").alias("month"))
    return table.unionByName(aside).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def run_backfill(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    local_tz: str = fx.LOCAL_TIME_ZONE,
) -> DataFrame:
    """Re-enrich every landing period and replace the whole processed root.

    Every row goes to the partition of its own pickup date (stray years included,
    NULL pickups to the default partition); a static overwrite removes all output
    of earlier runs. Returns the table as written.
    """
    session.prepare(spark)
    landed = csv.read_by_header(spark, fs.list_files(spark, landing_root)).select(*RAW_COLUMNS)
    with parsed_once(spark, landed, "backfill") as rows:
        write_trips(rows, output_root, "static", local_tz)
    return parquet.read_processed(spark, output_root)
