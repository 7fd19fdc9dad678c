"""Late rows: trips that landed in another month's folder than that of their pickup.

The monthly job keeps them in a side folder for each period, so that a stray row never replaces a date of
another month. This job adds them to the dates they belong to. Each is stored with the period it landed in,
so a date always tells its late rows from its own. What a date should hold thus follows from the side
folders and its own rows alone, whatever ran before: the job can be repeated, and a monthly run that
replaces a date, late rows included, is made good by the next merge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import session
from meterflow.plans.trip_etl import SIDE_FOLDER
from meterflow.schemas import ENRICHED_SCHEMA, ORIGIN_COLUMN, PARTITION_COLUMNS, STORED_SCHEMA
from meterflow.sources import fs, parquet

log = logging.getLogger(__name__)


def side_rows(spark: SparkSession, side_root: str) -> DataFrame:
    """Rows with a pickup in the side folders of all periods, with the period they landed in."""
    schema = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField("period", T.StringType())])
    rows = spark.read.schema(schema).parquet(side_root).withColumnRenamed("period", ORIGIN_COLUMN)
    return rows.where(F.col("pickup_time_utc").isNotNull()).select(*STORED_SCHEMA.fieldNames())


def changed_partitions(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """Partition keys for which two tables differ, as multisets of rows.

    Rows are compared by sums of two hashes, those present taken off: one row for each
    partition is shuffled, not the trips.
    """
    columns = [F.col(c) for c in STORED_SCHEMA.fieldNames()]
    hashes = [F.xxhash64(*columns), F.xxhash64(F.lit("again"), *columns)]

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        values = [F.lit(sign).alias("n"), *[(h.cast("decimal(20,0)") * sign).alias(f"h{i}") for i, h in enumerate(hashes)]]
        return rows.select(*PARTITION_COLUMNS, *values)

    sums = signed(wanted, 1).union(signed(present, -1)).groupBy(*PARTITION_COLUMNS).agg(*[F.sum(c).alias(c) for c in ("n", "h0", "h1")])
    return sums.where("n <> 0 OR h0 <> 0 OR h1 <> 0").select(*PARTITION_COLUMNS)


def merge_late_rows(spark: SparkSession, output_root: str, side_root: str | None = None) -> list[str]:
    """Bring the processed table up to date with the side folders; returns the dates that were rewritten.

    Rows without a pickup stay in their side folder. Only dates whose late rows differ from
    those in the side folders are rewritten, sorted by pickup. A run that dies can be repeated:
    it neither loses nor doubles rows.
    """
    session.prepare(spark)
    parquet.restore_partitions(spark, output_root)
    side_root = side_root or f"{output_root.rstrip('/')}/{SIDE_FOLDER}"
    stored = parquet.read_stored(spark, output_root)
    late = side_rows(spark, side_root) if fs.exists(spark, side_root) else stored.limit(0)
    changed = changed_partitions(late, stored.where(F.col(ORIGIN_COLUMN).isNotNull())).collect()
    if not changed:
        return []
    dates = sorted({keys["date"] for keys in changed})
    chosen = F.col("date").isin(dates)
    wanted = stored.where(chosen & F.col(ORIGIN_COLUMN).isNull()).unionByName(late.where(chosen))
    tasks = session.partitions_for(wanted)

    def arrange(rows: DataFrame) -> DataFrame:
        spread = rows.repartitionByRange(tasks, "pickup_time_utc", F.xxhash64(*rows.columns))
        return spread.sortWithinPartitions(*PARTITION_COLUMNS, "pickup_time_utc")

    filled = {tuple(keys) for keys in wanted.select(*PARTITION_COLUMNS).distinct().collect()}
    parquet.replace_partitions(wanted, output_root, arrange)
    parquet.empty_partitions(spark, output_root, [keys for keys in changed if tuple(keys) not in filled])
    log.info("late rows merged into %d dates", len(dates))
    return dates
