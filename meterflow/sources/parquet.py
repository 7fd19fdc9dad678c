"""The processed trip table: date-partitioned Parquet, written sorted and read pruned."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, PARTITION_COLUMNS, STORED_SCHEMA
from meterflow.sources import fs

OVERWRITE_MODES = ("dynamic", "static")
NULL_KEY = "__HIVE_DEFAULT_PARTITION__"
#: Folder in the table, hidden from reads, with the rows of partitions that are being replaced.
SWAPS = "_swaps"

#: Each file says which trip ids it cannot hold. One id in 10,000 is wrongly taken to be in a file, so that
#: files are still skipped when hundreds of ids are looked up. Filters are as large as the ids of a file need.
ID_FILTERS = {
    "parquet.bloom.filter.enabled#trip_id": "true",
    "parquet.bloom.filter.fpp#trip_id": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}
#: As many ids are compared with the filters of the files; for longer lists, the column of ids is read first.
FILTERED_IDS = 500


def write_partitioned(df: DataFrame, root: str, overwrite: str = "dynamic", num_partitions: int | None = None) -> None:
    """Write enriched rows under ``year=/month=/date=`` folders, sorted by pickup in each date.

    ``overwrite='dynamic'`` replaces only the dates present in ``df`` and keeps every
    other partition; ``'static'`` replaces the whole root. Rows are range-partitioned
    on pickup time and then on their values, so one very large date, or very many rows
    without a pickup, are spread over several tasks. The task count follows the input size
    (``session.partitions_for``).
    """
    n = num_partitions or session.partitions_for(df)
    write_ranges(df.repartitionByRange(n, "pickup_time_utc", F.xxhash64(*df.columns)), root, overwrite)


def write_ranges(df: DataFrame, root: str, overwrite: str) -> None:
    """Write rows whose partitions are already ranges of pickup time; see ``write_partitioned``."""
    if overwrite not in OVERWRITE_MODES:
        raise ValueError(f"overwrite must be one of {OVERWRITE_MODES}")
    (
        df.sortWithinPartitions(*PARTITION_COLUMNS, "pickup_time_utc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .options(**ID_FILTERS)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def empty_other_keys(spark: SparkSession, root: str, year: int, month: int, dates: list[str]) -> None:
    """Empty the partitions of ``dates`` that lie under another year or month key.

    A dirty row can carry a date without its year or month. Its partition is a different
    folder, which an overwrite of ``year=/month=/date=`` leaves as it is.
    """
    old = read_processed(spark, root).where(F.col("date").isin(dates))
    own = F.col("year").eqNullSafe(year) & F.col("month").eqNullSafe(month)
    empty_partitions(spark, root, old.where(~own).select(*PARTITION_COLUMNS).distinct().collect())


def partition_path(root: str, keys: Row) -> str:
    folder = "/".join(f"{c}={NULL_KEY if keys[c] is None else keys[c]}" for c in PARTITION_COLUMNS)
    return f"{root.rstrip('/')}/{folder}"


def empty_partitions(spark: SparkSession, root: str, partitions: Iterable[Row]) -> None:
    """Overwrite partitions with no rows."""
    nothing = spark.createDataFrame([], ENRICHED_SCHEMA).drop(*PARTITION_COLUMNS)
    for keys in partitions:
        nothing.write.mode("overwrite").parquet(partition_path(root, keys))


def replace_partitions(rows: DataFrame, root: str, arrange: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the partitions that ``rows``, read from the same table, belong to, without ever losing them.

    An overwrite removes a partition before its new files take its place, and a run may die in between.
    So the rows are first stored beside the table, from where ``restore_partitions`` brings back what is
    missing. ``arrange`` deals the stored rows out to tasks, and so to files, and sorts them.
    """
    spark = rows.sparkSession
    swap = session.run_dir(spark, "swap").rsplit("/", 1)[1]
    stored = f"{root.rstrip('/')}/{SWAPS}/{swap}"
    gathered = rows.hint("rebalance", *PARTITION_COLUMNS)  # else each task that reads small files writes as many again
    gathered.write.partitionBy(*PARTITION_COLUMNS).parquet(stored)
    _write_stored(arrange(read_stored(spark, stored)), root)
    fs.remove_own(spark, stored)


def _write_stored(rows: DataFrame, root: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**ID_FILTERS)
    writer.partitionBy(*PARTITION_COLUMNS).parquet(root)


def restore_partitions(spark: SparkSession, root: str) -> None:
    """Bring back partitions that vanished because a run died while it replaced them.

    Partitions that are there are left alone: they hold either their old or their new rows, or
    what a later run wrote. No other job may write to the table at the same time.
    """
    for stored in fs.list_dirs(spark, f"{root.rstrip('/')}/{SWAPS}"):
        if not fs.exists(spark, f"{stored}/_SUCCESS") or fs.exists(spark, f"{stored}/_restored"):
            continue
        rows = read_stored(spark, stored)
        partitions = rows.select(*PARTITION_COLUMNS).distinct().collect()
        missing = [partition_path(stored, keys) for keys in partitions if not fs.exists(spark, partition_path(root, keys))]
        if missing:
            _write_stored(read_stored(spark, stored, missing), root)
        fs.mark(spark, f"{stored}/_restored")


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    """Read the processed table with its declared types, columns in output order.

    Declaring the schema keeps ``date`` a string and the keys integers (partition
    discovery would infer a date type), and ``__HIVE_DEFAULT_PARTITION__`` reads as NULL.
    """
    session.prepare(spark)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(root).select(*ENRICHED_COLUMNS)


def read_stored(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """The table, or some of its partition folders, with the landing period of rows that came late."""
    session.prepare(spark)
    return spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(*(folders or [root])).select(*STORED_SCHEMA.fieldNames())


def scan_date_range(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """Rows whose ``date`` partition lies in [first, last] (``yyyy-MM-dd``, inclusive).

    The predicate is on a partition column only, so it becomes a
    ``PartitionFilters`` entry: the scan opens just the folders in range. The
    year and month levels are not constrained, because a dirty row may carry a
    date whose year or month key is NULL.
    """
    df = read_processed(spark, root)
    return df.where(F.col("date").between(F.lit(first), F.lit(last)))


def find_trips(ids: DataFrame, root: str) -> DataFrame:
    """All rows of the table whose ``trip_id`` is among those of ``ids``, a list of any length.

    NULL ids match nothing, and an id listed twice gives its rows once. Up to ``FILTERED_IDS`` ids become
    pushed filters, by which the scan skips files without any of them. With more ids hardly a file would be
    skipped; then the id column alone tells which dates hold one, and only those are read in full.
    """
    spark = ids.sparkSession
    rows = read_processed(spark, root)
    wanted = ids.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    listed = [row["trip_id"] for row in wanted.take(FILTERED_IDS + 1)]
    if len(listed) > FILTERED_IDS:
        dates = [row["date"] for row in rows.join(wanted, "trip_id", "left_semi").select("date").distinct().collect()]
        held = F.col("date").isin([date for date in dates if date is not None])
        held = held | F.col("date").isNull() if None in dates else held
        return rows.where(held).join(wanted, "trip_id", "left_semi").select(*ENRICHED_COLUMNS)
    # Of longer lists only the smallest and largest value would be pushed to the scan.
    step = max(1, int(spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")))
    found = F.lit(False)
    for first in range(0, len(listed), step):
        found = found | F.col("trip_id").isin(listed[first : first + step])
    return rows.where(found)
