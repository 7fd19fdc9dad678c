"""Mend stored trips whose derived columns are missing or wrong, without the files they came from.

An earlier job left durations and seasons NULL and local times unshifted. The pickup and dropoff times,
positions and fare of a stored row are enough to derive these columns again, and with them the partition it
belongs to. Only partitions whose rows change are replaced.

A row can move from one partition to another, so a run that dies between the two must not leave it in neither. All
rows of a repair are therefore stored beside the table first, with a file that each partition held
before. The next repair finishes what was begun: it replaces the partitions that still hold
that file or have vanished, and leaves alone those that were replaced since.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.operators.enrich import enrichment_columns
from meterflow.plans.late_rows import changed_partitions
from meterflow.schemas import ENRICHED_COLUMNS, ORIGIN_COLUMN, PARTITION_COLUMNS, PARTITION_SCHEMA
from meterflow.sources import fs, parquet

#: Folder in the table, hidden from reads, with the rows of repairs.
REPAIRS = "_repairs"
#: Columns that the enrichment takes from the landed row as they are, up to rounding.
KEPT_COLUMNS = [
    "pickup_time_utc", "dropoff_time_utc", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    "passenger_count", "trip_distance_miles", "fare_amount", "tip_amount", "total_amount",
]
PLAN_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PARTITION_SCHEMA)}, old_file string, filled boolean"

log = logging.getLogger(__name__)


def derive_again(stored: DataFrame) -> DataFrame:
    """Stored trips with every derived column computed anew; all others stay as they are."""
    derived = dict(zip(ENRICHED_COLUMNS, enrichment_columns()))
    raw = stored.withColumns({"pickup_datetime": F.col("pickup_time_utc"), "dropoff_datetime": F.col("dropoff_time_utc")})
    return raw.select(*[c if c in KEPT_COLUMNS else derived[c] for c in ENRICHED_COLUMNS], ORIGIN_COLUMN)


def repair_processed(spark: SparkSession, root: str) -> int:
    """Mend the processed table under ``root``; returns the number of partitions that were replaced.

    Repeated rows are kept, and rows without a pickup go to the default partition. Repairing a
    table that is right changes no file. No other job may write to the table at the same time.
    """
    session.prepare(spark)
    unfinished = [run for run in fs.list_dirs(spark, f"{root.rstrip('/')}/{REPAIRS}") if _is(spark, run, "planned") and not _is(spark, run, "done")]
    finished = sum(_replace(spark, root, run) for run in unfinished)

    stored = parquet.read_stored(spark, root)
    changed = changed_partitions(derive_again(stored), stored).collect()
    if not changed:
        return finished
    run = f"{root.rstrip('/')}/{REPAIRS}/{session.run_dir(spark, 'repair').rsplit('/', 1)[1]}"
    _rows_of(stored, changed).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{run}/rows")
    plan = [(*keys, _a_file(spark, root, keys), fs.exists(spark, parquet.partition_path(f"{run}/rows", keys))) for keys in changed]
    spark.createDataFrame(plan, PLAN_SCHEMA).coalesce(1).write.parquet(f"{run}/plan")
    fs.mark(spark, f"{run}/_planned")
    replaced = _replace(spark, root, run)
    fs.remove_own(spark, f"{run}/rows")
    log.info("%d partitions repaired", replaced)
    return finished + replaced


def _is(spark: SparkSession, run: str, state: str) -> bool:
    return fs.exists(spark, f"{run}/_{state}")


def _rows_of(stored: DataFrame, partitions: list[Row]) -> DataFrame:
    """The mended rows that belong to ``partitions``.

    A row that moves changes the partition it leaves as well, so only ``partitions`` are read.
    """
    keys = stored.sparkSession.createDataFrame(partitions, PARTITION_SCHEMA)
    dates = [p["date"] for p in partitions]
    read = F.col("date").isin([d for d in dates if d is not None])
    mended = derive_again(stored.where(read | F.col("date").isNull() if None in dates else read))
    same = [mended[c].eqNullSafe(keys[c]) for c in PARTITION_COLUMNS]
    return mended.join(keys, same, "left_semi")


def _a_file(spark: SparkSession, root: str, keys: Row) -> str | None:
    """The name of a data file of a partition; a replaced partition has only files of other names."""
    files = fs.list_files(spark, parquet.partition_path(root, keys), recursive=False)
    return files[0].rsplit("/", 1)[1] if files else None


def _replace(spark: SparkSession, root: str, run: str) -> int:
    """Replace the partitions of a stored repair that nothing has replaced since it was planned."""
    plan = spark.read.schema(PLAN_SCHEMA).parquet(f"{run}/plan").collect()
    due = [p for p in plan if _a_file(spark, root, p) in (None, p["old_file"])]
    if filled := [parquet.partition_path(f"{run}/rows", p) for p in due if p["filled"]]:
        parquet.write_partitioned(parquet.read_stored(spark, f"{run}/rows", filled), root)
    parquet.empty_partitions(spark, root, [p for p in due if not p["filled"]])
    fs.mark(spark, f"{run}/_done")
    return len(due)
