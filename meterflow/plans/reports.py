"""Report jobs over the landed trip rows and the processed table.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import demand, duplicates, fleet, quality, revenue
from meterflow.operators.enrich import enrich_trips
from meterflow.schemas import TRIP_RECORD_COLUMNS, TRIP_VALUE_COLUMNS
from meterflow.sources.tables import read_table


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_trips")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


# DuckDB expressions shared by the statements below.
_DUR_SECONDS = "date_diff('second', pickup_datetime, dropoff_datetime)"
_DURATION_SQL = f"CASE WHEN {_DUR_SECONDS} BETWEEN 6 AND 86400 THEN round({_DUR_SECONDS} / 60.0, 2) END"
_TRIP_ID_SQL = (
    "'trip_' || substr(md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '_' || "
    "strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')), 1, 8)"
)


def _shortest_sql(x: str) -> str:
    """The shortest of 15, 16 or 17 significant digits that reads back as the same double."""
    return (
        f"CASE WHEN printf('%.15g', {x})::DOUBLE = {x} THEN printf('%.15g', {x}) "
        f"WHEN printf('%.16g', {x})::DOUBLE = {x} THEN printf('%.16g', {x}) ELSE printf('%.17g', {x}) END"
    )


def _round2_sql(x: str) -> str:
    """Half away from zero to 2 places on the shortest decimal form (huge values and NaN as DuckDB rounds them)."""
    return f"coalesce(round(try_cast(({_shortest_sql(x)}) AS DECIMAL(38,20)), 2)::DOUBLE, round({x}, 2))"


def _coord_ok_sql(lat: str, lon: str) -> str:
    return (
        f"coalesce({lat} BETWEEN 40.4 AND 41.0 AND {lon} BETWEEN -74.3 AND -73.7 "
        f"AND NOT isnan({lat}) AND NOT isnan({lon}), false)"
    )


_FARE_OK_SQL = f"coalesce({_round2_sql('fare_amount')} BETWEEN 0 AND 10000 AND NOT isnan(fare_amount), false)"
_COORDS_OK_SQL = (
    f"({_coord_ok_sql('pickup_latitude', 'pickup_longitude')} AND "
    f"{_coord_ok_sql('dropoff_latitude', 'dropoff_longitude')})"
)
_PERIOD_YEAR_SQL = "CAST(regexp_extract(file_path, '(^|/)landing/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER)"
_PERIOD_MONTH_SQL = "CAST(regexp_extract(file_path, '(^|/)landing/([0-9]{4})/([0-9]{2})/', 3) AS INTEGER)"
_OUT_OF_PERIOD_SQL = (
    f"(pickup_datetime IS NULL OR pickup_datetime < make_timestamp({_PERIOD_YEAR_SQL}, {_PERIOD_MONTH_SQL}, 1, 0, 0, 0) "
    f"OR pickup_datetime >= make_timestamp({_PERIOD_YEAR_SQL}, {_PERIOD_MONTH_SQL}, 1, 0, 0, 0) + INTERVAL 1 MONTH)"
)


# ---------------------------------------------------------------- processed table


def seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean duration and valid-fare share per season of the processed table."""
    return revenue.seasonal_summary(processed_trips(spark, data_dir))


SEASONAL_SUMMARY_SQL = """
SELECT season, count(*)::BIGINT AS trips, sum(total_amount) AS total_revenue,
       avg(trip_duration_minutes) AS avg_duration_minutes,
       count_if(is_valid_fare)::DOUBLE / count(*) AS valid_fare_share
FROM processed_trips GROUP BY season
"""


def validity_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, processed rows passing each validity check and all of them."""
    return revenue.validity_by_month(processed_trips(spark, data_dir))


VALIDITY_SUMMARY_BY_MONTH_SQL = """
SELECT year, month, count(*)::BIGINT AS rows,
       count_if(is_valid_coordinates)::BIGINT AS valid_coordinates,
       count_if(is_valid_fare)::BIGINT AS valid_fare,
       count_if(trip_duration_minutes IS NOT NULL)::BIGINT AS valid_duration,
       count_if(is_valid_coordinates AND is_valid_fare AND trip_duration_minutes IS NOT NULL)::BIGINT AS all_valid
FROM processed_trips GROUP BY year, month
"""


def daily_revenue_from_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue, distance, passengers and duration of the processed table."""
    return revenue.daily_from_enriched(processed_trips(spark, data_dir))


DAILY_REVENUE_FROM_ENRICHED_SQL = """
SELECT date, count(*)::BIGINT AS total_trips, sum(total_amount) AS total_revenue,
       avg(trip_distance_miles) AS avg_distance, avg(passenger_count) AS avg_passengers,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM processed_trips GROUP BY date
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue, tips and mean duration of the processed table."""
    return revenue.monthly_revenue(processed_trips(spark, data_dir))


MONTHLY_REVENUE_SQL = """
SELECT year, month, count(*)::BIGINT AS total_trips, sum(total_amount) AS total_revenue,
       sum(tip_amount) AS total_tips, avg(trip_duration_minutes) AS avg_duration_minutes
FROM processed_trips GROUP BY year, month
"""


def processed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table with rows appended twice by an earlier rerun collapsed."""
    return duplicates.distinct_rows(processed_trips(spark, data_dir))


PROCESSED_DEDUP_SQL = "SELECT DISTINCT * FROM processed_trips"


# ---------------------------------------------------------------- landed rows


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration by weekday and hour of pickup over all landed rows."""
    return demand.hourly_demand(trip_records(spark, data_dir))


HOURLY_DEMAND_SQL = f"""
SELECT (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
       hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*)::BIGINT AS trips, avg({_DURATION_SQL}) AS avg_duration_minutes
FROM trip_records GROUP BY 1, 2
"""


def top_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest pickup hours of each pickup day."""
    return demand.top_hours_per_day(trip_records(spark, data_dir))


TOP_HOURS_PER_DAY_SQL = """
SELECT pickup_day, rank, pickup_hour, trips FROM (
  SELECT pickup_day, pickup_hour, trips,
         row_number() OVER (PARTITION BY pickup_day ORDER BY trips DESC, pickup_hour)::INTEGER AS rank
  FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_day, hour(pickup_datetime)::INTEGER AS pickup_hour,
               count(*)::BIGINT AS trips
        FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def approx_distinct_trip_ids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trip ids per pickup day."""
    return demand.approx_distinct_trip_ids_daily(trip_records(spark, data_dir))


def duration_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 trip duration per pickup day."""
    return demand.duration_quantiles_daily(trip_records(spark, data_dir))


def fare_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile fare per pickup hour."""
    return demand.fare_quantiles_by_hour(trip_records(spark, data_dir))


def landing_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each landing object arrived after the end of its period."""
    return demand.landing_lag(landing_files(spark, data_dir))


LANDING_LAG_BY_FILE_SQL = f"""
SELECT file_path, feed, {_PERIOD_YEAR_SQL} AS year, {_PERIOD_MONTH_SQL} AS month, landed_at,
       date_diff('second', make_timestamp({_PERIOD_YEAR_SQL}, {_PERIOD_MONTH_SQL}, 1, 0, 0, 0) + INTERVAL 1 MONTH,
                 landed_at) / 3600.0 AS lag_hours
FROM landing_files
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per column of the landed rows, in one row."""
    return quality.null_counts(trip_records(spark, data_dir))


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count_if({c} IS NULL)::BIGINT AS {c}" for c in TRIP_RECORD_COLUMNS
) + " FROM trip_records"


def nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN count per int or double column of the landed rows, in one row."""
    return quality.nan_counts(trip_records(spark, data_dir))


NAN_COUNTS_SQL = "SELECT " + ", ".join(
    (f"0::BIGINT AS {c}_nan" if c in ("vendor_id", "passenger_count") else f"count_if(isnan({c}))::BIGINT AS {c}_nan")
    for c in TRIP_RECORD_COLUMNS
    if c not in ("file_path", "pickup_datetime", "dropoff_datetime")
) + " FROM trip_records"


def landing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, missing times, NaN cells and rows failing each check."""
    return quality.landing_quality_profile(trip_records(spark, data_dir))


LANDING_QUALITY_PROFILE_SQL = f"""
SELECT file_path, count(*)::BIGINT AS rows,
       count_if(pickup_datetime IS NULL)::BIGINT AS null_pickup,
       count_if(dropoff_datetime IS NULL)::BIGINT AS null_dropoff,
       sum(coalesce(isnan(pickup_longitude)::INT, 0) + coalesce(isnan(pickup_latitude)::INT, 0)
         + coalesce(isnan(dropoff_longitude)::INT, 0) + coalesce(isnan(dropoff_latitude)::INT, 0)
         + coalesce(isnan(trip_distance)::INT, 0) + coalesce(isnan(fare_amount)::INT, 0)
         + coalesce(isnan(tip_amount)::INT, 0) + coalesce(isnan(total_amount)::INT, 0)
         + coalesce(isnan(airport_fee)::INT, 0))::BIGINT AS nan_values,
       count_if(({_DURATION_SQL}) IS NULL)::BIGINT AS bad_duration,
       count_if(NOT {_COORDS_OK_SQL})::BIGINT AS bad_coordinates,
       count_if(NOT {_FARE_OK_SQL})::BIGINT AS bad_fare,
       count_if({_OUT_OF_PERIOD_SQL})::BIGINT AS out_of_period
FROM trip_records GROUP BY file_path
"""


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` landed rows in a repeatable total order.

    Pickup first, then every other column in table order, all ascending with NULL
    last (NaN sorts after numbers). ``orderBy`` + ``limit`` runs as a distributed
    top-k: each task keeps its best ``n`` rows.
    """
    trips = trip_records(spark, data_dir)
    order = ["pickup_datetime"] + [c for c in TRIP_RECORD_COLUMNS if c != "pickup_datetime"]
    return trips.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


PREVIEW_SQL = (
    "SELECT * FROM trip_records ORDER BY pickup_datetime ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TRIP_RECORD_COLUMNS if c != "pickup_datetime")
    + " LIMIT 5"
)


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose pickup is NULL or outside their folder's month, with the reason."""
    return quality.out_of_period_rows(trip_records(spark, data_dir))


OUT_OF_PERIOD_ROWS_SQL = f"""
SELECT file_path, {_PERIOD_YEAR_SQL} AS year, {_PERIOD_MONTH_SQL} AS month, pickup_datetime,
       CASE WHEN pickup_datetime IS NULL THEN 'null_pickup'
            WHEN pickup_datetime < make_timestamp({_PERIOD_YEAR_SQL}, {_PERIOD_MONTH_SQL}, 1, 0, 0, 0) THEN 'before'
            ELSE 'after' END AS reason
FROM trip_records WHERE {_OUT_OF_PERIOD_SQL}
"""


def invalid_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched landed rows failing a validity check, with which checks fail."""
    trips = trip_records(spark, data_dir)
    return demand.invalid_trip_report(enrich_trips(trips, keep=["file_path"]))


INVALID_TRIP_REPORT_SQL = f"""
SELECT file_path, pickup_datetime, dropoff_datetime,
       CASE WHEN pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL THEN {_TRIP_ID_SQL} END AS trip_id,
       NOT {_COORDS_OK_SQL} AS bad_coordinates, NOT {_FARE_OK_SQL} AS bad_fare,
       ({_DURATION_SQL}) IS NULL AS bad_duration
FROM trip_records
WHERE NOT {_COORDS_OK_SQL} OR NOT {_FARE_OK_SQL} OR ({_DURATION_SQL}) IS NULL
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows occurring more than once, with how often."""
    return duplicates.exact_duplicate_rows(trip_records(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT " + ", ".join(TRIP_RECORD_COLUMNS) + ", count(*)::BIGINT AS copies FROM trip_records GROUP BY ALL "
    "HAVING count(*) >= 2"
)


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated landed rows collapsed to one, attributed to the earliest-landed file."""
    return duplicates.deduplicate_trips(trip_records(spark, data_dir), landing_files(spark, data_dir))


_VALUE_COLS = [c for c in TRIP_RECORD_COLUMNS if c != "file_path"]
DEDUPLICATED_TRIPS_SQL = (
    "SELECT arg_min(t.file_path, (f.landed_at, t.file_path)) AS file_path, "
    + ", ".join(f"t.{c} AS {c}" for c in _VALUE_COLS)
    + " FROM trip_records t LEFT JOIN landing_files f USING (file_path) GROUP BY "
    + ", ".join(f"t.{c}" for c in _VALUE_COLS)
)


def retried_file_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose rows repeat those of an earlier file exactly."""
    return duplicates.retried_file_copies(trip_records(spark, data_dir), landing_files(spark, data_dir))


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids shared by trips with different pickup and dropoff times."""
    return duplicates.trip_id_collisions(trip_records(spark, data_dir))


TRIP_ID_COLLISIONS_SQL = f"""
SELECT trip_id, count(*)::BIGINT AS pairs, sum(n)::BIGINT AS rows FROM (
  SELECT {_TRIP_ID_SQL} AS trip_id, pickup_datetime, dropoff_datetime, count(*) AS n
  FROM trip_records WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY trip_id HAVING count(*) >= 2
"""


# The 23 processed columns computed from a raw trip row, in DuckDB SQL.
ENRICHED_COLUMNS_SQL = f"""
  CASE WHEN pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL THEN {_TRIP_ID_SQL} END AS trip_id,
  pickup_datetime AS pickup_time_utc,
  strftime(timezone('America/New_York', timezone('UTC', pickup_datetime)), '%Y-%m-%d %H:%M:%S') AS pickup_time_local,
  dropoff_datetime AS dropoff_time_utc,
  strftime(timezone('America/New_York', timezone('UTC', dropoff_datetime)), '%Y-%m-%d %H:%M:%S') AS dropoff_time_local,
  {_DURATION_SQL} AS trip_duration_minutes,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
  passenger_count,
  {_round2_sql('trip_distance')} AS trip_distance_miles,
  {_round2_sql('fare_amount')} AS fare_amount,
  {_round2_sql('tip_amount')} AS tip_amount,
  {_round2_sql('total_amount')} AS total_amount,
  hour(pickup_datetime)::INTEGER AS pickup_hour,
  (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
  CASE WHEN month(pickup_datetime) IN (12, 1, 2) THEN 'Winter' WHEN month(pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(pickup_datetime) IN (6, 7, 8) THEN 'Summer' WHEN month(pickup_datetime) IN (9, 10, 11) THEN 'Fall' END
    AS season,
  year(pickup_datetime)::INTEGER AS year,
  month(pickup_datetime)::INTEGER AS month,
  strftime(pickup_datetime, '%Y-%m-%d') AS date,
  {_COORDS_OK_SQL} AS is_valid_coordinates,
  {_FARE_OK_SQL} AS is_valid_fare
"""

# Every landed row enriched, with the landing object kept for filtering.
ENRICHED_TRIP_RECORDS_SQL = f"SELECT {ENRICHED_COLUMNS_SQL}, file_path FROM trip_records"


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows with the 23 processed columns (nothing filtered), plus ``file_path``."""
    return enrich_trips(trip_records(spark, data_dir), keep=["file_path"])


# ---------------------------------------------------------------- fleet


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way in every hour, at the peak and on average."""
    return fleet.trips_under_way(trip_records(spark, data_dir))


_DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {', '.join(TRIP_VALUE_COLUMNS)} FROM trip_records"

TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (
  SELECT pickup_datetime AS p, dropoff_datetime AS d FROM ({_DISTINCT_TRIPS_SQL}) WHERE {_DUR_SECONDS} BETWEEN 6 AND 86400),
hours AS (
  SELECT p, d, unnest(generate_series(date_trunc('hour', p), date_trunc('hour', d - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS h
  FROM trips),
instants AS (SELECT DISTINCT h, greatest(p, h) AS t FROM hours),
counts AS (SELECT h, t, count(*) AS n FROM instants JOIN trips ON p <= t AND t < d GROUP BY h, t),
peaks AS (SELECT h, max(n)::BIGINT AS peak_trips FROM counts GROUP BY h),
means AS (
  SELECT h, sum(date_diff('second', greatest(p, h), least(d, h + INTERVAL 1 HOUR))) / 3600.0::DOUBLE AS mean_trips
  FROM hours GROUP BY h)
SELECT h AS hour_start, peak_trips, mean_trips FROM peaks JOIN means USING (h)
"""


def route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a trip from one part of the city to another usually costs and how long it takes."""
    return fleet.route_fares(trip_records(spark, data_dir))


ROUTE_FARES_SQL = f"""
SELECT {_round2_sql('pickup_latitude')} AS pickup_latitude, {_round2_sql('pickup_longitude')} AS pickup_longitude,
       {_round2_sql('dropoff_latitude')} AS dropoff_latitude, {_round2_sql('dropoff_longitude')} AS dropoff_longitude,
       count(*)::BIGINT AS trips,
       list_sort(list({_round2_sql('fare_amount')}))[(count(*) + 1) // 2] AS median_fare,
       list_sort(list({_DURATION_SQL}))[(count(*) + 1) // 2] AS median_minutes
FROM ({_DISTINCT_TRIPS_SQL})
WHERE {_COORDS_OK_SQL} AND {_FARE_OK_SQL} AND {_DUR_SECONDS} BETWEEN 6 AND 86400
GROUP BY 1, 2, 3, 4
"""


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips of each day could have shared a taxi with another trip that started and ended nearby."""
    return fleet.shareable_trips(trip_records(spark, data_dir))


def _kilometres_sql(end: str) -> str:
    """Great-circle distance of the ``end`` points (pickup or dropoff) of trips ``a`` and ``b``."""
    return (
        f"2 * 6371 * asin(sqrt(pow(sin(radians(b.{end}_latitude - a.{end}_latitude) / 2), 2) + cos(radians(a.{end}_latitude)) "
        f"* cos(radians(b.{end}_latitude)) * pow(sin(radians(b.{end}_longitude - a.{end}_longitude) / 2), 2)))"
    )


SHARED_RIDE_POTENTIAL_SQL = f"""
WITH places AS (
  SELECT DISTINCT pickup_datetime AS t, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
  FROM trip_records WHERE pickup_datetime IS NOT NULL AND {_COORDS_OK_SQL}),
trips AS (SELECT *, row_number() OVER () AS n FROM places),
matched AS (
  SELECT DISTINCT a.n FROM trips a JOIN trips b ON b.t BETWEEN a.t - INTERVAL 5 MINUTE AND a.t + INTERVAL 5 MINUTE
  WHERE a.n <> b.n AND {_kilometres_sql('pickup')} <= 1 AND {_kilometres_sql('dropoff')} <= 1)
SELECT t::DATE AS pickup_day, count(*)::BIGINT AS trips, count(matched.n)::BIGINT AS shareable_trips
FROM trips LEFT JOIN matched USING (n) GROUP BY 1
"""
