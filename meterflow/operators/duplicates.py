"""Repeated rows: exact duplicates, retried uploads, deduplication and id collisions.

Grouping keys are compared the way Spark groups values: NULL equals NULL and NaN
equals NaN. Every operator here is a hash aggregate with map-side combining, so a
row repeated millions of times (or one very large file) is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import session
from meterflow.functions import trips as fx
from meterflow.schemas import TRIP_RECORD_COLUMNS, TRIP_VALUE_COLUMNS


def exact_duplicate_rows(trips: DataFrame, columns: list[str] = TRIP_RECORD_COLUMNS) -> DataFrame:
    """Each distinct row occurring at least twice, with ``copies``."""
    return (
        trips.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def with_landed_at(trips: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Attach each row's file arrival time. The listing has one row per landing
    object; the planner broadcasts it when its measured size allows, and uses a
    shuffle join otherwise."""
    return trips.join(landing_files.select("file_path", "landed_at"), "file_path", "left")


def arrival_rank(landing_files: DataFrame) -> DataFrame:
    """A long per landing object that orders objects by (landed_at, file_path).

    The listing is range-sorted across tasks; ``monotonically_increasing_id``
    then increases in that order (partition index in the high bits), so no
    window over the whole listing is needed. The ranks are checkpointed to the
    shared checkpoint folder, so every later use (and any recomputation after a
    lost executor) sees the same numbers.
    """
    session.shared_dir(landing_files.sparkSession)
    return (
        landing_files.select("file_path", "landed_at")
        .orderBy(F.asc_nulls_last("landed_at"), "file_path")
        .select("file_path", F.monotonically_increasing_id().alias("_arrival"))
        .checkpoint(eager=True)
    )


def deduplicate_trips(trips: DataFrame, landing_files: DataFrame, columns: list[str] = TRIP_VALUE_COLUMNS) -> DataFrame:
    """One row per distinct combination of the value columns, attributed to the
    earliest-landed file holding it (ties: smaller path).

    Files are reduced to a sortable long first, so the grouping keeps a fixed-width
    ``min`` and runs as a hash aggregate with map-side combining; the winning rank
    is mapped back to its path at the end.
    """
    ranks = arrival_rank(landing_files)
    ranked = trips.join(ranks, "file_path", "left")
    first = ranked.groupBy(*columns).agg(F.min("_arrival").alias("_arrival"))
    return first.join(ranks, "_arrival", "left").select("file_path", *columns)


def file_fingerprints(trips: DataFrame, columns: list[str] = TRIP_VALUE_COLUMNS) -> DataFrame:
    """Per file: row count and two order-independent 64-bit hash sums of its rows.

    Equal multisets of rows always give equal fingerprints; sums are taken as
    decimals so they never overflow. Doubles hash with ``-0.0`` folded into
    ``0.0``, as grouping and joins compare them.
    """
    doubles = {f.name for f in trips.schema.fields if f.dataType.simpleString() in ("double", "float")}
    keyed = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in doubles else F.col(c) for c in columns]
    h1 = F.xxhash64(*keyed).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second-seed"), *keyed).cast("decimal(38,0)")
    return trips.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )


def retried_file_copies(trips: DataFrame, landing_files: DataFrame, columns: list[str] = TRIP_VALUE_COLUMNS) -> DataFrame:
    """Files whose rows equal, as a multiset, those of an earlier-landed file.

    Files are grouped by fingerprint; in each group the first-landed file (ties:
    smaller path) is the original. Each candidate copy is then checked exactly
    against its original, row by row with multiplicities, so a hash collision can
    never report a false copy. Work is linear in the rows: every copy is compared
    with one original, never all pairs.
    """
    fp = file_fingerprints(trips, columns).join(landing_files.select("file_path", "landed_at"), "file_path", "left")
    groups = fp.groupBy("rows", "h1", "h2").agg(
        F.min(F.struct("landed_at", "file_path")).alias("_orig"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") > 1)
    pairs = fp.join(groups, ["rows", "h1", "h2"]).select(
        "file_path", F.col("_orig.file_path").alias("original_path"), "rows"
    ).where(F.col("file_path") != F.col("original_path"))

    # Stored, so that the few candidates are joined by their real size before any row is grouped.
    path = session.run_dir(trips.sparkSession, "file_pairs")
    pairs.write.parquet(path)
    pairs = trips.sparkSession.read.schema(pairs.schema).parquet(path)
    involved = pairs.select("file_path").union(pairs.select("original_path")).distinct()

    counted = trips.join(involved, "file_path", "left_semi").groupBy("file_path", *columns).agg(F.count(F.lit(1)).alias("_n"))
    copy_side = counted.join(pairs.select("file_path"), "file_path", "left_semi").withColumnRenamed("file_path", "_copy")
    orig_side = counted.join(
        pairs.select(F.col("original_path").alias("file_path"), F.col("file_path").alias("_copy")), "file_path"
    ).drop("file_path")
    key = ["_copy", *columns, "_n"]
    a, b = copy_side.alias("a"), orig_side.alias("b")
    cond = None
    for c in key:
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = eq if cond is None else cond & eq
    diff = a.join(b, cond, "full").where(F.col("a._copy").isNull() | F.col("b._copy").isNull())
    bad = diff.select(F.coalesce(F.col("a._copy"), F.col("b._copy")).alias("file_path")).distinct()
    return pairs.join(bad, "file_path", "left_anti").select("file_path", "original_path", "rows")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared, NULL = NULL, NaN = NaN)."""
    return df.dropDuplicates()


def trip_id_collisions(trips: DataFrame) -> DataFrame:
    """Trip ids produced by two or more distinct (pickup, dropoff) pairs.

    Two-level aggregation: rows are first reduced per (id, pickup, dropoff), then
    per id, so repeated rows never inflate the shuffle.
    """
    ids = trips.select(
        fx.trip_id("pickup_datetime", "dropoff_datetime").alias("trip_id"), "pickup_datetime", "dropoff_datetime"
    ).where(F.col("trip_id").isNotNull())
    per_pair = ids.groupBy("trip_id", "pickup_datetime", "dropoff_datetime").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("pairs") >= 2)
    )
