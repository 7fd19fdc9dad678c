"""Every state that the daily revenue table has had, so that a figure reported earlier can be found again.

Stored are sums for each landing file and day, never changed once written. A day's version at some
time is the running total of the files landed until then, so reading closes a version where the next one
starts, and a file that is listed late still takes its place by the time it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import session
from meterflow.functions import trips as fx
from meterflow.schemas import DAILY_REVENUE_SCHEMA
from meterflow.sources import fs
from meterflow.sources.tables import read_table

SUMS = (
    "file_path string, landed_at timestamp_ntz, pickup_day date, trips bigint, revenue double, revenues bigint, "
    "distance double, distances bigint, passengers bigint, passenger_counts bigint"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The sums of all runs that finished."""
    runs = [run for run in fs.list_dirs(spark, path) if fs.exists(spark, f"{run}/_SUCCESS")]
    return spark.read.schema(SUMS).parquet(*runs) if runs else spark.createDataFrame([], SUMS)


def extend_history(spark: SparkSession, trips: DataFrame, landing_files: DataFrame, path: str) -> int:
    """Add the files that landed since the last run; returns how many had rows.

    ``trips`` has the raw columns and ``file_path``; files that ``landing_files`` doesn't list, or without a
    landing time, wait. Trips are summed up within each task before the shuffle. With no new files nothing is
    written, and what a run that died has left is ignored.
    """
    session.prepare(spark)
    known = _stored(spark, path).select("file_path").distinct()
    new = landing_files.where("landed_at IS NOT NULL").select("file_path", "landed_at").join(known, "file_path", "left_anti")
    day = fx.pickup_day("pickup_datetime").alias("pickup_day")
    rows = trips.select("file_path", day, "total_amount", "trip_distance", "passenger_count").join(new, "file_path")
    sums = rows.groupBy("file_path", "landed_at", "pickup_day").agg(
        F.count("*").alias("trips"),
        *[f(c).alias(name) for c, names in (
            ("total_amount", ("revenue", "revenues")), ("trip_distance", ("distance", "distances")), ("passenger_count", ("passengers", "passenger_counts")),
        ) for f, name in zip((F.sum, F.count), names, strict=True)],
    )
    if sums.isEmpty():
        return 0
    run = f"{path.rstrip('/')}/{session.run_dir(spark, 'run').rsplit('/', 1)[1]}"
    sums.write.parquet(run)
    return spark.read.schema(SUMS).parquet(run).select("file_path").distinct().count()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of every day: the daily revenue columns, ``valid_from`` and ``valid_to`` (NULL for the latest).

    Files that landed at the same instant make one version. A window holds one row for each landing
    that touched a day, however many trips that was.
    """
    landed = _stored(spark, path).groupBy("pickup_day", F.col("landed_at").alias("valid_from")).agg(
        *[F.sum(c).alias(c) for c in ("trips", "revenue", "revenues", "distance", "distances", "passengers", "passenger_counts")]
    )
    versions = Window.partitionBy("pickup_day").orderBy("valid_from")
    until = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str):
        return F.sum(name).over(until)

    return landed.select(
        "pickup_day", "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
        total("trips").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        F.try_divide(total("distance"), total("distances")).alias("avg_distance"),
        F.try_divide(total("passengers"), total("passenger_counts")).alias("avg_passengers"),
    )


def mart_as_of(history: DataFrame, time: str) -> DataFrame:
    """The daily revenue table as it stood at ``time`` (``yyyy-MM-dd HH:mm:ss``)."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*DAILY_REVENUE_SCHEMA.fieldNames())


def revenue_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily revenue table since the first file landed, taken in over two runs."""
    path = session.run_dir(spark, "mart_history")
    trips, files = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "landing_files")
    half = files.agg(F.median(F.unix_seconds(F.col("landed_at").cast("timestamp")))).first()[0]
    extend_history(spark, trips, files.where(F.unix_seconds(F.col("landed_at").cast("timestamp")) <= (half or 0)), path)
    extend_history(spark, trips, files, path)
    return read_history(spark, path)


REVENUE_MART_HISTORY_SQL = """
WITH rows AS (SELECT t.*, CAST(pickup_datetime AS DATE) AS pickup_day, f.landed_at FROM trip_records t JOIN landing_files f USING (file_path)
              WHERE f.landed_at IS NOT NULL),
versions AS (SELECT DISTINCT pickup_day, landed_at AS valid_from FROM rows)
SELECT v.pickup_day, v.valid_from, lead(v.valid_from) OVER (PARTITION BY v.pickup_day ORDER BY v.valid_from) AS valid_to,
       count(*)::BIGINT AS total_trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
       avg(passenger_count) AS avg_passengers
FROM versions v JOIN rows r ON r.pickup_day IS NOT DISTINCT FROM v.pickup_day AND r.landed_at <= v.valid_from
GROUP BY v.pickup_day, v.valid_from
"""
