"""Merging late rows: whatever ran before, every row with a pickup is in the table once."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich_trips
from meterflow.plans import late_rows, trip_etl
from meterflow.schemas import PARTITION_COLUMNS
from meterflow.sources import csv, parquet
from meterflow.sources.tables import read_table

PERIODS = [(2024, 2), (2024, 3), (2024, 4)]


@pytest.fixture(scope="module")
def trips(spark, odd):
    period = F.regexp_extract("file_path", "landing/([0-9]{4}/[0-9]{2})/", 1)
    return read_table(spark, odd, "trip_records").where(period.isin([f"{y}/{m:02d}" for y, m in PERIODS])).cache()


@pytest.fixture
def table(spark, trips):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv.land_csv(trips, f"{root}/landing")
    for year, month in PERIODS:
        trip_etl.run_trip_etl(spark, f"{root}/landing", f"{root}/processed", year, month)
    return f"{root}/processed"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files(root):
    return set(glob.glob(f"{root}/year=*/month=*/date=*/*.parquet"))


def test_merge_is_complete_and_repeatable(spark, trips, table):
    expected = enrich_trips(trips.where("pickup_datetime is not null"))
    before = files(table)
    dates = late_rows.merge_late_rows(spark, table)
    after = files(table)
    assert same(parquet.read_processed(spark, table), expected)
    assert {f.split("date=")[1][:10] for f in before ^ after} == set(dates) and before & after
    for f in after - before:
        times = pq.read_table(f, columns=["pickup_time_utc"]).column(0).to_pylist()
        assert times == sorted(times)
    assert late_rows.merge_late_rows(spark, table) == [] and files(table) == after

    trip_etl.run_trip_etl(spark, f"{os.path.dirname(table)}/landing", table, 2024, 3)
    assert not same(parquet.read_processed(spark, table), expected)
    late_rows.merge_late_rows(spark, table)
    assert same(parquet.read_processed(spark, table), expected)
    assert sum(r["rows"] for r in trip_etl.stored_rows_by_period(spark, table).collect()) == trips.count()


def test_rows_that_leave_the_side_folder_leave_the_table(spark, table):
    own = parquet.read_processed(spark, table)
    own.write.parquet(f"{table}-before")
    late_rows.merge_late_rows(spark, table)
    assert late_rows.merge_late_rows(spark, table, side_root=f"{table}/none") != []
    assert same(parquet.read_processed(spark, table), spark.read.parquet(f"{table}-before"))


def test_a_run_that_dies_in_the_swap_loses_nothing(spark, trips, table, monkeypatch):
    def die(rows, root):
        partitions = [parquet.partition_path(root, keys) for keys in rows.select(*PARTITION_COLUMNS).distinct().collect()]
        os.rename(next(path for path in partitions if os.path.exists(path)), f"{root}-lost")
        raise RuntimeError("the run died")

    with monkeypatch.context() as broken:
        broken.setattr(parquet, "_write_stored", die)
        with pytest.raises(RuntimeError):
            late_rows.merge_late_rows(spark, table)
    expected = enrich_trips(trips.where("pickup_datetime is not null"))
    assert parquet.read_processed(spark, table).count() < expected.count()
    for _ in range(2):
        late_rows.merge_late_rows(spark, table)
        assert same(parquet.read_processed(spark, table), expected)
