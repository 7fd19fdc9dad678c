"""Physical-plan properties the jobs rely on to scale: no Python in the data path,
pruned scans, partial hash aggregation, and no sort-based aggregation of raw rows."""

import re

import pytest

from meterflow.operators import revenue
from meterflow.plans import reports, revenue_mart, row_functions, text_feed
from meterflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan):
    """Distinct scan schemas (an adaptive plan prints its final and initial forms)."""
    return sorted(set(re.findall(r"ReadSchema: struct<([^>]*)>", plan)))


JOBS = [
    reports.seasonal_summary, reports.validity_summary_by_month, reports.daily_revenue_from_enriched,
    reports.monthly_revenue, reports.processed_dedup, reports.hourly_demand, reports.top_hours_per_day,
    reports.approx_distinct_trip_ids_daily, reports.duration_quantiles_daily, reports.fare_quantiles_by_hour,
    reports.landing_lag_by_file, reports.null_counts, reports.nan_counts,
    reports.landing_quality_profile, reports.preview, reports.out_of_period_rows, reports.invalid_trip_report,
    reports.exact_duplicate_rows, reports.deduplicated_trips, reports.retried_file_copies,
    reports.trip_id_collisions, text_feed.landing_lines_parse, text_feed.required_columns,
    row_functions.output_projection, row_functions.timestamp_parse,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_data_path(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_revenue_reads_only_its_columns(spark, sf001):
    mart = revenue.daily_revenue(revenue.staging_cast(read_table(spark, sf001, "trip_records")))
    schemas = read_schemas(executed(mart))
    assert len(schemas) == 1
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"pickup_datetime", "total_amount", "trip_distance", "passenger_count"}


def test_daily_revenue_aggregates_partially_before_the_shuffle(spark, sf001):
    mart = revenue.daily_revenue(revenue.staging_cast(read_table(spark, sf001, "trip_records")))
    plan = executed(mart)
    assert "partial_count" in plan and "partial_sum" in plan


@pytest.mark.parametrize("job", [reports.exact_duplicate_rows, reports.deduplicated_trips, reports.trip_id_collisions])
def test_row_grouping_uses_hash_aggregation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_top_revenue_days_is_a_distributed_top_k(spark, sf001):
    plan = executed(revenue_mart.top_revenue_days(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_preview_is_a_distributed_top_k(spark, sf001):
    plan = executed(reports.preview(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_hours_ranks_after_reducing_to_hour_counts(spark, sf001):
    plan = executed(reports.top_hours_per_day(spark, sf001))
    assert plan.index("Window") < plan.index("HashAggregate")


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = executed(reports.hourly_demand(spark, sf001))
    assert [set(c.split(":")[0] for c in s.split(",")) for s in read_schemas(plan)] == [{"pickup_datetime", "dropoff_datetime"}]
