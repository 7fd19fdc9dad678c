"""Recall of re-uploaded landing files from the daily revenue table, where they count trips twice.

The landed files stay as they are. Which of them no longer count is a table of its own, the recall list, with
the original of each; every later refresh of the daily table leaves those files out.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.operators.duplicates import retried_file_copies
from meterflow.plans import revenue_mart
from meterflow.sources import fs
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)

RECALLED = "file_path string, original_path string, rows bigint"


def read_recalled(spark: SparkSession, list_path: str) -> DataFrame:
    """Files that no longer count; none before the first recall."""
    return spark.read.schema(RECALLED).parquet(list_path) if fs.exists(spark, list_path) else spark.createDataFrame([], RECALLED)


def recall_retried_uploads(spark: SparkSession, trips: DataFrame, landing_files: DataFrame, mart_path: str, list_path: str) -> DataFrame:
    """Take re-uploads out of the daily revenue table at ``mart_path``; returns the table.

    A file is recalled if an earlier landed one has the same rows; files that ``landing_files``
    doesn't list are neither recalled nor originals. Only days that occur in newly recalled files are
    computed again, over all files that still count. The days are written before the recall list, so a
    run that dies in between is simply repeated; one that finds no new copies writes nothing.
    """
    session.prepare(spark)
    listed = trips.join(landing_files.select("file_path"), "file_path", "left_semi")
    earlier = read_recalled(spark, list_path)
    found = f"{session.run_dir(spark, 'recalled')}"
    retried_file_copies(listed, landing_files).join(earlier, "file_path", "left_anti").write.parquet(found)
    new = spark.read.schema(RECALLED).parquet(found)
    if not (count := new.count()):
        return revenue_mart.read_mart_by_day(spark, mart_path)
    dropped = earlier.select("file_path").union(new.select("file_path"))
    counted = trips.join(dropped, "file_path", "left_anti")
    mart = revenue_mart.upsert_daily_revenue(spark, counted, trips.join(new, "file_path", "left_semi"), mart_path)
    new.coalesce(1).write.mode("append").parquet(list_path)
    log.info("recalled %d re-uploaded files", count)
    return mart


def retried_upload_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue table over all landed rows, and then without those of re-uploaded files."""
    root = session.run_dir(spark, "recall")
    trips, files = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "landing_files")
    revenue_mart.initial_daily_revenue(spark, trips, f"{root}/daily")
    return recall_retried_uploads(spark, trips, files, f"{root}/daily", f"{root}/recalled")


RETRIED_UPLOAD_RECALL_SQL = """
WITH copies AS (
  SELECT file_path, landed_at, md5(string_agg(line, chr(10) ORDER BY line)) AS content
  FROM (SELECT t.file_path, f.landed_at, concat_ws('|', coalesce(vendor_id::VARCHAR, '-'), coalesce(pickup_datetime::VARCHAR, '-'),
          coalesce(dropoff_datetime::VARCHAR, '-'), coalesce(pickup_longitude::VARCHAR, '-'), coalesce(pickup_latitude::VARCHAR, '-'),
          coalesce(dropoff_longitude::VARCHAR, '-'), coalesce(dropoff_latitude::VARCHAR, '-'), coalesce(passenger_count::VARCHAR, '-'),
          coalesce(trip_distance::VARCHAR, '-'), coalesce(fare_amount::VARCHAR, '-'), coalesce(tip_amount::VARCHAR, '-'),
          coalesce(total_amount::VARCHAR, '-'), coalesce(airport_fee::VARCHAR, '-')) AS line
        FROM trip_records t JOIN landing_files f USING (file_path))
  GROUP BY ALL),
recalled AS (
  SELECT file_path FROM copies
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, file_path) > 1)
SELECT CAST(pickup_datetime AS DATE) AS pickup_day, count(*)::BIGINT AS total_trips,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers
FROM trip_records WHERE file_path NOT IN (SELECT file_path FROM recalled) GROUP BY 1
"""
