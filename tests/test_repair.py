"""Repairing stored trips: derived columns come back, rows stay, and a dead run can be repeated."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich_trips
from meterflow.plans import repair
from meterflow.sources import parquet
from meterflow.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files(root):
    return set(glob.glob(f"{root}/year=*/month=*/date=*/*.parquet"))


@pytest.fixture(scope="module")
def right(spark, odd):
    """Trips of some days as the enrichment gives them, with repeated rows and rows without a pickup."""
    trips = read_table(spark, odd, "trip_records")
    some = F.to_date("pickup_datetime").between("2024-03-01", "2024-03-06") | F.col("pickup_datetime").isNull()
    return enrich_trips(trips.where(some)).cache()


@pytest.fixture
def table(spark, right):
    """The trips with columns left empty up to March 4, and some of March 2 in partitions of other days."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed"
    early = F.coalesce(F.col("date") <= "2024-03-04", F.lit(False))
    strays = (F.col("date") == "2024-03-02") & (F.col("pickup_hour") < 12)
    worse = {
        "trip_duration_minutes": F.when(~early, F.col("trip_duration_minutes")),
        "season": F.when(~early, F.col("season")),
        "pickup_time_local": F.when(early, F.date_format("pickup_time_utc", "yyyy-MM-dd HH:mm:ss")).otherwise(F.col("pickup_time_local")),
        "date": F.when(strays & (F.col("pickup_hour") < 6), "2024-03-03").when(strays, "2023-01-01").otherwise(F.col("date")),
    }
    parquet.write_partitioned(right.withColumns(worse), root, overwrite="static")
    return root


def test_repair_restores_all_rows_and_rewrites_only_what_was_wrong(spark, right, table):
    before = files(table)
    assert not same(parquet.read_processed(spark, table), right)
    assert repair.repair_processed(spark, table) == 5
    after = files(table)
    assert same(parquet.read_processed(spark, table), right)
    assert {f.split("date=")[1][:10] for f in before & after} == {"2024-03-05", "2024-03-06", "__HIVE_DEF"}
    assert repair.repair_processed(spark, table) == 0 and files(table) == after


@pytest.mark.parametrize("written", [False, True])
def test_a_repair_that_dies_is_finished_by_the_next(spark, right, table, monkeypatch, written):
    """It dies before any partition is replaced, or when a single one was."""

    def die(rows, root):
        if written:
            parquet.write_ranges(rows.where("date = '2024-03-03'"), root, "dynamic")
        raise RuntimeError("the run died")

    with monkeypatch.context() as broken:
        broken.setattr(parquet, "write_partitioned", die)
        with pytest.raises(RuntimeError):
            repair.repair_processed(spark, table)
    assert not same(parquet.read_processed(spark, table), right)
    repair.repair_processed(spark, table)
    assert same(parquet.read_processed(spark, table), right)
    assert repair.repair_processed(spark, table) == 0


def test_what_another_run_wrote_since_is_kept(spark, right, table, monkeypatch):
    with monkeypatch.context() as broken:
        broken.setattr(parquet, "write_partitioned", lambda rows, root: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair.repair_processed(spark, table)
    newer = right.where("date = '2024-03-01'").limit(3)
    parquet.write_partitioned(newer, table)
    repair.repair_processed(spark, table)
    assert same(parquet.read_processed(spark, table), right.where("date is null or date <> '2024-03-01'").union(newer))
