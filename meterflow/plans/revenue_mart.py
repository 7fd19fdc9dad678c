"""The staging view and the daily revenue mart, published by name, and their upkeep."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.operators import quality, revenue
from meterflow.plans.trip_etl import parsed_once
from meterflow.sources import catalog, textfeed
from meterflow.schemas import DAILY_REVENUE_SCHEMA

STAGING_VIEW = "stg_trips"
MART_TABLE = "mart_daily_revenue"
CSV_STAGING_VIEW = "stg_csv_trips"
CSV_MART_TABLE = "mart_csv_daily_revenue"

log = logging.getLogger(__name__)


def build_revenue_mart(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    view: str = STAGING_VIEW,
    table: str = MART_TABLE,
) -> DataFrame:
    """Publish the strict staging view over ``raw``, then store the daily mart built on it.

    The mart reads the staging view by name, so the dependency is explicit and the
    view is inlined by the optimizer. The table is fully replaced on each run and
    lives at ``table_path``; a staged value that fails its type conversion fails the
    build. Returns the stored table, read by name.
    """
    session.prepare(spark)
    catalog.publish_view(revenue.staging_cast(raw, strict=True), view)
    mart = revenue.daily_revenue(spark.table(view))
    catalog.publish_table(mart, table, table_path)
    return spark.table(table)


def build_mart_from_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
    view: str = CSV_STAGING_VIEW,
    table: str = CSV_MART_TABLE,
) -> DataFrame:
    """The staging view and the daily revenue table straight from landed CSV text.

    ``lines`` is the text feed, one row per physical line. Corrupt lines go to
    ``quarantine_path`` and do not count; files whose header lacks a required name are logged
    and give no rows. With ``strict``, one corrupt line fails the build before the stored table
    is touched. The view reads headers and lines on each use, so it also shows files that landed
    after the build; the build itself parses the text once.
    """
    session.prepare(spark)
    for r in textfeed.rejected_files(lines).toLocalIterator():
        log.error("rejected %s: missing required columns %s", r["file_path"], list(r["missing_columns"]))
    parsed = textfeed.parse_lines(lines)
    with parsed_once(spark, parsed, "mart-lines") as rows:
        quality.corrupt_lines(rows).write.mode("overwrite").parquet(quarantine_path)
        if corrupt := rows.where("is_corrupt").count():
            if strict:
                raise ValueError(f"{corrupt} corrupt lines, see {quarantine_path}")
            log.warning("%d corrupt lines in %s", corrupt, quarantine_path)
        readable = rows.where(~F.col("is_corrupt"))
        catalog.publish_table(revenue.daily_revenue(revenue.staging_cast(readable, strict=True)), table, table_path)
    current = textfeed.parse_lines(lines, store_headers=False).where(~F.col("is_corrupt"))
    catalog.publish_view(revenue.staging_cast(current, strict=True), view)
    return spark.table(table)


def query_models(spark: SparkSession, sql: str) -> DataFrame:
    """Run ad-hoc SQL over the published models by name."""
    session.prepare(spark)
    return spark.sql(sql)


def write_mart_by_day(mart: DataFrame, path: str) -> None:
    """Store a daily table partitioned by ``pickup_day``, replacing only the days given."""
    (
        mart.repartition("pickup_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_day")
        .parquet(path)
    )


def read_mart_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned daily table with its declared types."""
    return spark.read.schema(DAILY_REVENUE_SCHEMA).parquet(path).select(*DAILY_REVENUE_SCHEMA.fieldNames())


def upsert_daily_revenue(spark: SparkSession, all_rows: DataFrame, new_rows: DataFrame, path: str) -> DataFrame:
    """Recompute the days touched by ``new_rows`` over ``all_rows`` and upsert them.

    Touched days (NULL included) are found from the new rows alone. All rows are first
    reduced to one row a day, and only those meet the touched days, so no trip is
    shuffled. A dynamic partition overwrite leaves all other days as they are.
    """
    session.prepare(spark)
    day = F.col("pickup_datetime").cast("date")
    touched = new_rows.select(day.alias("pickup_day")).distinct()
    daily = revenue.daily_revenue(revenue.staging_cast(all_rows, strict=True))
    refreshed = daily.join(touched, daily["pickup_day"].eqNullSafe(touched["pickup_day"]), "left_semi")
    write_mart_by_day(refreshed, path)
    return read_mart_by_day(spark, path)


def initial_daily_revenue(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Build the day-partitioned daily table from scratch (the whole folder replaced)."""
    mart = revenue.daily_revenue(revenue.staging_cast(rows, strict=True))
    mart.repartition("pickup_day").write.mode("overwrite").partitionBy("pickup_day").parquet(path)
    return read_mart_by_day(spark, path)


# ---------------------------------------------------------------- jobs over the given tables

DEFAULT_CUTOFF = "2024-10-01 00:00:00"


def _trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.sources.tables import read_table

    return read_table(spark, data_dir, "trip_records")


def _landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterflow.sources.tables import read_table

    return read_table(spark, data_dir, "landing_files")


def revenue_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``stg_trips`` over all landed rows and store ``mart_daily_revenue`` on it."""
    path = session.run_dir(spark, "mart_daily_revenue")
    mart = build_revenue_mart(spark, _trip_records(spark, data_dir), path)
    return mart.orderBy(F.asc_nulls_last("pickup_day"))


REVENUE_MART_BUILD_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_day, count(*)::BIGINT AS total_trips,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
       avg(passenger_count) AS avg_passengers
FROM trip_records GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def revenue_mart_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue table over all readable lines of the landed CSV text."""
    from meterflow.sources.tables import read_table

    root = session.run_dir(spark, "mart_from_csv")
    lines = read_table(spark, data_dir, "landing_lines")
    mart = build_mart_from_lines(spark, lines, f"{root}/daily", f"{root}/quarantine")
    return mart.orderBy(F.asc_nulls_last("pickup_day"))


def sql_over_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, then read the daily mart by name with plain SQL."""
    revenue_mart_build(spark, data_dir)
    return query_models(spark, f"SELECT * FROM {MART_TABLE}")


SQL_OVER_MODELS_SQL = REVENUE_MART_BUILD_SQL


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the daily mart, computed on read; nothing is stored or published."""
    session.prepare(spark)
    return revenue.daily_revenue(revenue.staging_cast(_trip_records(spark, data_dir), strict=True))


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue days of the daily mart."""
    return revenue.top_revenue_days(_daily(spark, data_dir))


TOP_REVENUE_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, pickup_day)::INTEGER AS rank, pickup_day, total_revenue,
       total_trips
FROM ({REVENUE_MART_BUILD_SQL})
WHERE pickup_day IS NOT NULL AND total_revenue IS NOT NULL AND NOT isnan(total_revenue)
ORDER BY total_revenue DESC, pickup_day LIMIT 10
"""


def revenue_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day trips and revenue for each day of the daily mart."""
    return revenue.rolling_revenue(_daily(spark, data_dir), 7)


REVENUE_ROLLING_7DAY_SQL = f"""
SELECT pickup_day,
       sum(total_trips) OVER w::BIGINT AS trips_7d,
       sum(total_revenue) OVER w AS revenue_7d
FROM ({REVENUE_MART_BUILD_SQL}) WHERE pickup_day IS NOT NULL
WINDOW w AS (ORDER BY pickup_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def revenue_mart_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Incremental refresh of the daily table.

    The stored table starts as the mart over rows of files landed before
    ``cutoff``; one refresh then recomputes every day touched by files landed at or
    after it, over all rows, and upserts those days only.
    """
    session.prepare(spark)
    rows = _trip_records(spark, data_dir).join(
        _landing_files(spark, data_dir).select("file_path", "landed_at"), "file_path", "left"
    )
    earlier = F.coalesce(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    path = session.run_dir(spark, "daily_revenue_by_day")
    initial_daily_revenue(spark, rows.where(earlier), path)
    return upsert_daily_revenue(spark, rows, rows.where(~earlier), path)


REVENUE_MART_UPSERT_SQL = REVENUE_MART_BUILD_SQL
