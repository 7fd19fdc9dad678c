"""The per-row rules of the enrichment, each applied to every landed row.

Each job returns the inputs a rule reads next to what it computes, over the whole
table, so a rule can be inspected or reused on its own. The ``*_SQL`` constants
state the same rows in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.functions import parsing as px
from meterflow.functions import trips as fx
from meterflow.operators import revenue
from meterflow.operators.enrich import enrich_trips
from meterflow.plans import reports as R
from meterflow.schemas import ENRICHED_COLUMNS, RAW_COLUMNS
from meterflow.sources import catalog, textfeed
from meterflow.sources.tables import read_table

P, D = "pickup_datetime", "dropoff_datetime"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def staging_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 raw columns with their staging types; a value that does not convert fails."""
    return revenue.staging_cast(_trips(spark, data_dir), strict=True)


STAGING_CAST_SQL = "SELECT " + ", ".join(RAW_COLUMNS) + " FROM trip_records"


def passenger_count_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts as int, fractions truncated, junk as NULL."""
    return _trips(spark, data_dir).select("file_path", fx.passenger_count("passenger_count").alias("passenger_count"))


PASSENGER_COUNT_CAST_SQL = "SELECT file_path, passenger_count FROM trip_records"


def coordinates_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pickup and each dropoff position lies in the city box."""
    return _trips(spark, data_dir).select(
        "file_path",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        fx.coordinates_in_bounds("pickup_latitude", "pickup_longitude").alias("pickup_in_bounds"),
        fx.coordinates_in_bounds("dropoff_latitude", "dropoff_longitude").alias("dropoff_in_bounds"),
    )


COORDINATES_IN_BOUNDS_SQL = f"""
SELECT file_path, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
       {R._coord_ok_sql('pickup_latitude', 'pickup_longitude')} AS pickup_in_bounds,
       {R._coord_ok_sql('dropoff_latitude', 'dropoff_longitude')} AS dropoff_in_bounds
FROM trip_records
"""


def trip_coordinates_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_valid_coordinates``: both positions in bounds, never NULL."""
    return _trips(spark, data_dir).select(
        "file_path",
        fx.trip_coordinates_valid("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude").alias(
            "is_valid_coordinates"
        ),
    )


TRIP_COORDINATES_VALID_SQL = f"SELECT file_path, {R._COORDS_OK_SQL} AS is_valid_coordinates FROM trip_records"


def amount_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausibility of each fare as stored and after rounding (the latter is ``is_valid_fare``)."""
    return _trips(spark, data_dir).select(
        "file_path",
        "fare_amount",
        fx.amount_valid("fare_amount").alias("fare_valid"),
        fx.amount_valid(fx.round2("fare_amount")).alias("is_valid_fare"),
    )


AMOUNT_VALID_SQL = f"""
SELECT file_path, fare_amount,
       coalesce(fare_amount BETWEEN 0 AND 10000 AND NOT isnan(fare_amount), false) AS fare_valid,
       {R._FARE_OK_SQL} AS is_valid_fare
FROM trip_records
"""


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 processed columns in their fixed order; raw times, distance and extras dropped."""
    return enrich_trips(_trips(spark, data_dir))


OUTPUT_PROJECTION_SQL = f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ({R.ENRICHED_TRIP_RECORDS_SQL})"


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff text of every text-feed line and the times parsed from it."""
    fields = textfeed.raw_fields(read_table(spark, data_dir, "landing_lines"))
    return fields.select(
        "file_path",
        "line_no",
        F.col(P).alias("pickup_text"),
        px.parse_timestamp(P).alias(P),
        F.col(D).alias("dropoff_text"),
        px.parse_timestamp(D).alias(D),
    )


def trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip id of every landed row."""
    return _trips(spark, data_dir).select("file_path", P, D, fx.trip_id(P, D).alias("trip_id"))


TRIP_ID_SQL = (
    f"SELECT file_path, {P}, {D}, CASE WHEN {P} IS NOT NULL AND {D} IS NOT NULL THEN {R._TRIP_ID_SQL} END AS trip_id "
    "FROM trip_records"
)


def time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_time_utc`` and ``dropoff_time_utc``: the raw times, unshifted."""
    return _trips(spark, data_dir).select(
        "file_path", F.col(P).try_cast("timestamp_ntz").alias("pickup_time_utc"), F.col(D).try_cast("timestamp_ntz").alias("dropoff_time_utc")
    )


TIME_UTC_SQL = f"SELECT file_path, {P} AS pickup_time_utc, {D} AS dropoff_time_utc FROM trip_records"


def time_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York wall times of pickup and dropoff as ``yyyy-MM-dd HH:mm:ss``."""
    return _trips(spark, data_dir).select(
        "file_path", P, fx.local_time(P).alias("pickup_time_local"), D, fx.local_time(D).alias("dropoff_time_local")
    )


TIME_LOCAL_SQL = f"""
SELECT file_path, {P},
       strftime(timezone('America/New_York', timezone('UTC', {P})), '%Y-%m-%d %H:%M:%S') AS pickup_time_local, {D},
       strftime(timezone('America/New_York', timezone('UTC', {D})), '%Y-%m-%d %H:%M:%S') AS dropoff_time_local
FROM trip_records
"""


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip minutes to 2 places, NULL outside 6 s to 1 day."""
    return _trips(spark, data_dir).select("file_path", P, D, fx.trip_duration_minutes(P, D).alias("trip_duration_minutes"))


TRIP_DURATION_SQL = f"SELECT file_path, {P}, {D}, {R._DURATION_SQL} AS trip_duration_minutes FROM trip_records"


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of pickup, 0 to 23."""
    return _trips(spark, data_dir).select("file_path", P, F.hour(P).alias("pickup_hour"))


PICKUP_HOUR_SQL = f"SELECT file_path, {P}, hour({P})::INTEGER AS pickup_hour FROM trip_records"


def pickup_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of pickup, Sunday = 1 to Saturday = 7."""
    return _trips(spark, data_dir).select("file_path", P, F.dayofweek(P).alias("pickup_day_of_week"))


PICKUP_DAY_OF_WEEK_SQL = f"SELECT file_path, {P}, (dayofweek({P}) + 1)::INTEGER AS pickup_day_of_week FROM trip_records"


def season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season of pickup."""
    return _trips(spark, data_dir).select("file_path", P, fx.season(P).alias("season"))


SEASON_SQL = f"""
SELECT file_path, {P},
       CASE WHEN month({P}) IN (12, 1, 2) THEN 'Winter' WHEN month({P}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({P}) IN (6, 7, 8) THEN 'Summer' WHEN month({P}) IN (9, 10, 11) THEN 'Fall' END AS season
FROM trip_records
"""


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition keys of each row: year, month and ``yyyy-MM-dd`` date of pickup."""
    return _trips(spark, data_dir).select(
        "file_path", P, F.year(P).alias("year"), F.month(P).alias("month"), F.date_format(P, fx.DATE_FORMAT).alias("date")
    )


PARTITION_KEYS_SQL = (
    f"SELECT file_path, {P}, year({P})::INTEGER AS year, month({P})::INTEGER AS month, "
    f"strftime({P}, '%Y-%m-%d') AS date FROM trip_records"
)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and money rounded to 2 places, half away from zero."""
    return _trips(spark, data_dir).select(
        "file_path",
        fx.round2("trip_distance").alias("trip_distance_miles"),
        fx.round2("fare_amount").alias("fare_amount"),
        fx.round2("tip_amount").alias("tip_amount"),
        fx.round2("total_amount").alias("total_amount"),
    )


ROUND_MEASURES_SQL = (
    f"SELECT file_path, {R._round2_sql('trip_distance')} AS trip_distance_miles, {R._round2_sql('fare_amount')} AS fare_amount, "
    f"{R._round2_sql('tip_amount')} AS tip_amount, {R._round2_sql('total_amount')} AS total_amount FROM trip_records"
)


def pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of each pickup."""
    return _trips(spark, data_dir).select("file_path", P, fx.pickup_day(P).alias("pickup_day"))


PICKUP_DAY_SQL = f"SELECT file_path, {P}, CAST({P} AS DATE) AS pickup_day FROM trip_records"


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily revenue aggregate over the staged rows, computed directly (not stored)."""
    return revenue.daily_revenue(revenue.staging_cast(_trips(spark, data_dir), strict=True))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips in ascending pickup order, NULL pickups first (a range-partitioned sort)."""
    return enrich_trips(_trips(spark, data_dir)).orderBy(F.asc_nulls_first("pickup_time_utc"))


SORT_BY_TIME_SQL = OUTPUT_PROJECTION_SQL


VIEW_NAME = "stg_trips_view"
TABLE_NAME = "daily_revenue_table"


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging query as a view and read it back by name."""
    catalog.publish_view(revenue.staging_cast(_trips(spark, data_dir), strict=True), VIEW_NAME)
    return spark.table(VIEW_NAME)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily aggregate as a table (replaced on each run) and read it back by name."""
    path = session.run_dir(spark, TABLE_NAME)
    catalog.publish_table(daily_revenue(spark, data_dir), TABLE_NAME, path)
    return spark.table(TABLE_NAME)
