"""Report jobs against their DuckDB statements, on the regular and the odd tables."""

import os

import pytest

from meterflow.plans import landing_zone, reports, revenue_mart, row_functions
from tests.compare import duck, same_rows

CASES = [
    (reports.seasonal_summary, reports.SEASONAL_SUMMARY_SQL),
    (reports.validity_summary_by_month, reports.VALIDITY_SUMMARY_BY_MONTH_SQL),
    (reports.daily_revenue_from_enriched, reports.DAILY_REVENUE_FROM_ENRICHED_SQL),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.processed_dedup, reports.PROCESSED_DEDUP_SQL),
    (reports.hourly_demand, reports.HOURLY_DEMAND_SQL),
    (reports.top_hours_per_day, reports.TOP_HOURS_PER_DAY_SQL),
    (reports.landing_lag_by_file, reports.LANDING_LAG_BY_FILE_SQL),
    (reports.null_counts, reports.NULL_COUNTS_SQL),
    (reports.nan_counts, reports.NAN_COUNTS_SQL),
    (reports.landing_quality_profile, reports.LANDING_QUALITY_PROFILE_SQL),
    (reports.out_of_period_rows, reports.OUT_OF_PERIOD_ROWS_SQL),
    (reports.invalid_trip_report, reports.INVALID_TRIP_REPORT_SQL),
    (reports.exact_duplicate_rows, reports.EXACT_DUPLICATE_ROWS_SQL),
    (reports.deduplicated_trips, reports.DEDUPLICATED_TRIPS_SQL),
    (reports.trip_id_collisions, reports.TRIP_ID_COLLISIONS_SQL),
    (reports.trips_under_way, reports.TRIPS_UNDER_WAY_SQL),
    (reports.route_fares, reports.ROUTE_FARES_SQL),
    (reports.shared_ride_potential, reports.SHARED_RIDE_POTENTIAL_SQL),
    (revenue_mart.revenue_mart_build, revenue_mart.REVENUE_MART_BUILD_SQL),
    (revenue_mart.sql_over_models, revenue_mart.SQL_OVER_MODELS_SQL),
    (revenue_mart.top_revenue_days, revenue_mart.TOP_REVENUE_DAYS_SQL),
    (revenue_mart.revenue_rolling_7day, revenue_mart.REVENUE_ROLLING_7DAY_SQL),
    (revenue_mart.revenue_mart_upsert, revenue_mart.REVENUE_MART_UPSERT_SQL),
    (landing_zone.land_csv, landing_zone.LAND_CSV_SQL),
    (row_functions.staging_cast, row_functions.STAGING_CAST_SQL),
    (row_functions.passenger_count_cast, row_functions.PASSENGER_COUNT_CAST_SQL),
    (row_functions.coordinates_in_bounds, row_functions.COORDINATES_IN_BOUNDS_SQL),
    (row_functions.trip_coordinates_valid, row_functions.TRIP_COORDINATES_VALID_SQL),
    (row_functions.amount_valid, row_functions.AMOUNT_VALID_SQL),
    (row_functions.output_projection, row_functions.OUTPUT_PROJECTION_SQL),
    (row_functions.trip_id, row_functions.TRIP_ID_SQL),
    (row_functions.time_utc, row_functions.TIME_UTC_SQL),
    (row_functions.time_local, row_functions.TIME_LOCAL_SQL),
    (row_functions.trip_duration, row_functions.TRIP_DURATION_SQL),
    (row_functions.pickup_hour, row_functions.PICKUP_HOUR_SQL),
    (row_functions.pickup_day_of_week, row_functions.PICKUP_DAY_OF_WEEK_SQL),
    (row_functions.season, row_functions.SEASON_SQL),
    (row_functions.partition_keys, row_functions.PARTITION_KEYS_SQL),
    (row_functions.round_measures, row_functions.ROUND_MEASURES_SQL),
    (row_functions.pickup_day, row_functions.PICKUP_DAY_SQL),
    (row_functions.daily_revenue, revenue_mart.REVENUE_MART_BUILD_SQL),
    (row_functions.materialize_view, row_functions.STAGING_CAST_SQL),
    (row_functions.materialize_table, revenue_mart.REVENUE_MART_BUILD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    ok, msg = same_rows(df.collect(), expected)
    assert ok, msg


def test_enrichment_matches_sql(spark, odd):
    df = reports.enriched_trips(spark, odd)
    cols, expected = duck(odd, reports.ENRICHED_TRIP_RECORDS_SQL)
    assert df.columns == cols
    ok, msg = same_rows(df.collect(), expected)
    assert ok, msg


def test_mart_is_ordered_by_day_nulls_last(spark, sf001):
    days = [r["pickup_day"] for r in revenue_mart.revenue_mart_build(spark, sf001).collect()]
    assert days[-1] is None and days[:-1] == sorted(days[:-1])


def test_preview_is_a_repeatable_total_order(spark, odd):
    first = [tuple(r) for r in reports.preview(spark, odd).collect()]
    cols, expected = duck(odd, reports.PREVIEW_SQL)
    ok, msg = same_rows(first, expected, ordered=True)
    assert ok, msg


def test_staging_is_strict(spark):
    from meterflow.operators.revenue import staging_cast

    bad = spark.createDataFrame([("2024-01-01 00:00:00", "x")], "pickup_datetime string, fare_amount string")
    for c in ["dropoff_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
              "passenger_count", "trip_distance", "tip_amount", "total_amount"]:
        bad = bad.withColumn(c, bad["fare_amount"].substr(1, 0))
    with pytest.raises(Exception):
        staging_cast(bad, strict=True).collect()
    lenient = staging_cast(bad, strict=False).first()
    assert lenient["fare_amount"] is None


def test_sort_by_time_orders_pickups_nulls_first(spark, odd):
    times = [r["pickup_time_utc"] for r in row_functions.sort_by_time(spark, odd).select("pickup_time_utc").collect()]
    nulls = [t for t in times if t is None]
    assert times[: len(nulls)] == nulls and times[len(nulls):] == sorted(t for t in times if t is not None)
