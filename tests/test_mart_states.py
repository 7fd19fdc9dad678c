"""Recall of re-uploads, earlier states of the daily table, and its reconciliation with the landing zone."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators import quality
from meterflow.plans import mart_history, recall, revenue_mart
from meterflow.schemas import TRIP_VALUE_COLUMNS
from meterflow.sources.tables import read_table
from tests.compare import duck, same_rows

LISTING = "file_path string, landed_at timestamp_ntz"


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (recall.retried_upload_recall, recall.RETRIED_UPLOAD_RECALL_SQL),
        (mart_history.revenue_mart_history, mart_history.REVENUE_MART_HISTORY_SQL),
    ],
)
def test_queries_match_their_sql(spark, sf0001, data, query, sql):
    data_dir = sf0001.replace("sf0.001", data)
    found = query(spark, data_dir)
    columns, expected = duck(data_dir, sql)
    assert found.columns == columns and len(expected) > 100
    ok, message = same_rows(found.collect(), expected)
    assert ok, message


@pytest.fixture(scope="module")
def uploads(spark, sf0001):
    """Made-up landing files: a, its copy b, another one c, and d, a copy that isn't listed."""
    rows = read_table(spark, sf0001, "trip_records").select(*TRIP_VALUE_COLUMNS)
    a, c = rows.where("day(pickup_datetime) = 3"), rows.where("day(pickup_datetime) = 4 or pickup_datetime is null")
    parts = [part.withColumn("file_path", F.lit(name)) for name, part in (("a", a), ("b", a), ("c", c), ("d", a))]
    trips = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).cache()
    files = spark.createDataFrame([(n, dt.datetime(2024, 5, i)) for i, n in enumerate("abc", 1)], LISTING)
    return trips, files


def test_recall_touches_only_days_of_recalled_files_and_only_once(spark, uploads):
    trips, files = uploads
    root = fresh()
    revenue_mart.initial_daily_revenue(spark, trips, f"{root}/daily")
    before = set(glob.glob(f"{root}/daily/*/*.parquet"))
    mart = recall.recall_retried_uploads(spark, trips, files, f"{root}/daily", f"{root}/recalled")
    after = set(glob.glob(f"{root}/daily/*/*.parquet"))
    assert {f.split("pickup_day=")[1][8:10] for f in before ^ after} == {"03"}
    assert mart.agg(F.sum("total_trips")).first()[0] == trips.where("file_path <> 'b'").count()
    assert [tuple(r)[:2] for r in recall.read_recalled(spark, f"{root}/recalled").collect()] == [("b", "a")]
    recall.recall_retried_uploads(spark, trips, files, f"{root}/daily", f"{root}/recalled")
    assert set(glob.glob(f"{root}/daily/*/*.parquet")) == after


def test_history_gives_the_table_of_any_time(spark, uploads):
    trips, files = uploads
    path = fresh()
    assert mart_history.extend_history(spark, trips, files.where("file_path <> 'b'"), path) == 2
    assert mart_history.extend_history(spark, trips, files, path) == 1  # listed late
    stored = glob.glob(f"{path}/**", recursive=True)
    assert mart_history.extend_history(spark, trips, files, path) == 0 and glob.glob(f"{path}/**", recursive=True) == stored
    history = mart_history.read_history(spark, path)
    for day, landed in enumerate(["", "a", "ab", "abc"]):
        state = mart_history.mart_as_of(history, f"2024-05-0{day + 1} 12:00:00" if day else "2024-04-30 00:00:00")
        if day:
            state = mart_history.mart_as_of(history, f"2024-05-0{day} 12:00:00")
        expected = revenue_mart.revenue.daily_revenue(trips.where(F.col("file_path").isin(list(landed))))
        ok, message = same_rows(state.collect(), [tuple(r) for r in expected.collect()])
        assert ok, message


def test_reconciliation_counts_repeats(spark):
    nan = float("nan")
    expected = spark.createDataFrame([("a", 0.0), ("a", 0.0), ("a", 0.0), ("a", nan), (None, None), ("b", 1.0)], "day string, x double")
    stored = spark.createDataFrame([("a", -0.0), ("a", nan), ("a", 2.0), (None, None), ("c", 1.0)], "day string, x double")
    found = {r[0]: tuple(r)[1:] for r in quality.reconcile(expected, stored, "day", ["day", "x"]).collect()}
    assert found == {"a": (4, 3, 2, 1), None: (1, 1, 0, 0), "b": (1, 0, 1, 0), "c": (0, 1, 0, 1)}
