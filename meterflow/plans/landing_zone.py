"""Landing-zone jobs: write trip rows as landing CSV and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import session
from meterflow.sources import csv
from meterflow.sources.tables import read_table


def land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every trip row as header CSV under its ``landing/YYYY/MM`` folder, read them back.

    Values round-trip exactly: timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL as an
    empty field, NaN as ``NaN``; ``period`` names the folder each row came from.
    """
    root = session.run_dir(spark, "landing")
    csv.land_csv(read_table(spark, data_dir, "trip_records"), root)
    return csv.read_landed(spark, root)


LAND_CSV_SQL = """
SELECT pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
       dropoff_latitude, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       regexp_extract(file_path, 'landing/([0-9]{4}/[0-9]{2})/', 1) AS period
FROM trip_records
"""
