"""Looking up trips by id in the partitioned table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.sources import parquet
from meterflow.sources.tables import read_table


@pytest.fixture(scope="module")
def table(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed"
    trips = read_table(spark, odd, "processed_trips").where("date is null or date like '2024-01-%'")
    parquet.write_partitioned(trips, root, overwrite="static")
    return root


def scanned_rows(df):
    """Rows that the file scan of an executed plan gave to the filter after it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("filtered", [parquet.FILTERED_IDS, 3])
@pytest.mark.parametrize("size", [0, 1, 40])
def test_finds_all_rows_of_listed_ids(spark, table, monkeypatch, filtered, size):
    monkeypatch.setattr(parquet, "FILTERED_IDS", filtered)
    rows = parquet.read_processed(spark, table)
    ids = [r[0] for r in rows.where("trip_id is not null").select("trip_id").distinct().orderBy("trip_id").limit(size).collect()]
    listed = spark.createDataFrame([(i,) for i in [*ids, *ids[:1], None, "trip_none", "TRIP_00000000"]], "trip_id string")
    found, expected = parquet.find_trips(listed, table), rows.where(F.col("trip_id").isin(ids))
    assert found.columns == rows.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_files_without_a_listed_id_are_skipped(spark, table):
    rows = parquet.read_processed(spark, table)
    # Inside the range of ids of nearly every file, so that only their filters can tell.
    chosen = rows.where("trip_id > 'trip_8'").orderBy("trip_id").select("trip_id").limit(1)
    found = parquet.find_trips(chosen, table)
    assert 0 < scanned_rows(found) < rows.count() / 4
