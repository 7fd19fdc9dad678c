"""Compaction of a processed table with many small files."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from meterflow.plans import compaction
from meterflow.schemas import ENRICHED_COLUMNS, PARTITION_COLUMNS
from meterflow.sources import parquet
from meterflow.sources.tables import read_table


@pytest.mark.parametrize("target", [30_000, 10_000_000])
def test_small_files_are_merged_once(spark, odd, target):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed"
    trips = read_table(spark, odd, "processed_trips").where("date is null or date like '2024-01-0%' or date = '2023-10-14'")
    copies = trips.select("*", F.explode(F.sequence(F.lit(1), F.lit(80))).alias("copy"))  # with values that take room
    values = {c: F.xxhash64("copy", *trips.columns) / (i + 1) for i, c in enumerate(("fare_amount", "tip_amount", "total_amount"))}
    trips = copies.withColumns(values).drop("copy")
    trips.repartition(12).write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    trips.where("date is null or date = '2023-10-14'").repartition(9).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(root)
    expected = parquet.read_processed(spark, root).toPandas().sort_values(ENRICHED_COLUMNS, ignore_index=True)

    def files():
        return set(glob.glob(f"{root}/year=*/month=*/date=*/*.parquet"))

    before = files()
    report = compaction.compact(spark, root, target)
    after = files()
    assert (report.files_before, report.files_after) == (len(before), len(after)) and report.partitions
    folders = {os.path.dirname(f) for f in after}
    assert len(after) == len(folders) if target > 1_000_000 else len(after) > len(folders)
    for folder in folders:
        sizes = sorted(os.path.getsize(f) for f in after if os.path.dirname(f) == folder)
        assert len(sizes) == 1 or sizes[0] + sizes[1] > target
    spans = {}
    for f in after - before:
        times = [t for t in pq.ParquetFile(f).read(["pickup_time_utc"]).column(0).to_pylist() if t]
        assert times == sorted(times)
        spans.setdefault(os.path.dirname(f), []).extend([(times[0], times[-1])] if times else [])
    for of_date in map(sorted, spans.values()):
        assert all(a[1] <= b[0] for a, b in zip(of_date, of_date[1:]))
    found = parquet.read_processed(spark, root).toPandas().sort_values(ENRICHED_COLUMNS, ignore_index=True)
    assert found.equals(expected)
    assert compaction.compact(spark, root, target).partitions == 0 and files() == after


def test_small_files_are_set_aside_as_one_file_for_each_partition(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/processed"
    date = F.format_string("2024-01-%02d", F.col("id") % 5 + 1).alias("date")
    trips = spark.range(400).select(F.col("id").cast("string").alias("trip_id"), F.lit(2024).alias("year"), F.lit(1).alias("month"), date)
    trips.repartition(12).write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    aside = []

    def arrange(rows):
        aside.extend(rows.inputFiles())
        return rows

    parquet.replace_partitions(parquet.read_stored(spark, root), root, arrange)
    assert len(aside) == 5
    assert parquet.read_processed(spark, root).select("trip_id").distinct().count() == 400
