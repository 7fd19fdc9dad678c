"""Merging the small files that frequent appends leave in the processed table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import session
from meterflow.schemas import PARTITION_COLUMNS, STORED_SCHEMA
from meterflow.sources import parquet

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024
#: Bytes of partitions that are rewritten together: as much is stored beside the table meanwhile.
BYTES_AT_ONCE = 1 << 40


@dataclass
class CompactionReport:
    """Data files in the table before and after, and how many partitions were rewritten."""

    files_before: int = 0
    files_after: int = 0
    partitions: int = 0


def partition_files(spark: SparkSession, root: str) -> DataFrame:
    """For each partition its number of ``files``, their ``bytes``, and the bytes of its two ``smallest``.

    Tasks list the files, by reading no column but the partition keys.
    """
    session.prepare(spark)
    rows = spark.read.schema(STORED_SCHEMA).parquet(root)
    files = rows.select(*PARTITION_COLUMNS, "_metadata.file_path", F.col("_metadata.file_size").alias("size")).distinct()
    rank = F.row_number().over(Window.partitionBy(*PARTITION_COLUMNS).orderBy("size"))
    return files.withColumn("rank", rank).groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum(F.when(F.col("rank") <= 2, F.col("size"))).alias("smallest")
    )


def _label() -> Column:
    """The keys of a row's partition as one text without NULLs."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(parquet.NULL_KEY)) for c in PARTITION_COLUMNS])


def _in_pieces(rows: DataFrame, partitions: list) -> DataFrame:
    """Deal each partition out to as many tasks as it is to have files, by ranges of pickup time.

    Rows are counted for each minute, so the ranges come from a small table. Rows without a
    pickup count as minutes before all others, by their values.
    """
    spark, planned, first = rows.sparkSession, [], 0
    for p in partitions:
        planned.append(("/".join(parquet.NULL_KEY if p[c] is None else str(p[c]) for c in PARTITION_COLUMNS), first, p["pieces"]))
        first += p["pieces"]
    plan = spark.createDataFrame(planned, "label string, first int, pieces int")
    minute = F.floor(F.unix_seconds(F.col("pickup_time_utc").cast("timestamp")) / 60)
    minute = F.coalesce(minute, F.pmod(F.xxhash64(*rows.columns), F.lit(1440)) - (1 << 40))
    labelled = rows.withColumns({"label": _label(), "minute": minute})
    counts = labelled.groupBy("label", "minute").agg(F.count("*").alias("n")).join(plan, "label")
    day = Window.partitionBy("label")
    before = F.sum("n").over(day.orderBy("minute")) - F.col("n")
    piece = F.floor(before * F.col("pieces") / F.sum("n").over(day)).cast("int") + F.col("first")
    dealt = labelled.join(counts.select("label", "minute", piece.alias("piece")), ["label", "minute"])
    ordered = dealt.repartitionById(first, F.col("piece")).sortWithinPartitions(*PARTITION_COLUMNS, "pickup_time_utc")
    return ordered.select(*rows.columns)


def compact(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
    """Merge small files until no partition holds two that together fit ``target_bytes``.

    Partitions without such files are not touched, so a second run rewrites nothing. Each rewritten
    partition is sorted by pickup, its files following each other in time. Merged rows can take fewer
    bytes than before, so the new files are looked at again. A run that dies can be repeated.
    """
    parquet.restore_partitions(spark, root)
    report, rewritten = CompactionReport(), set()
    while True:
        files = partition_files(spark, root).cache()
        report.files_after = files.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
        report.files_before = report.files_before or report.files_after
        pieces = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.floor(F.col("bytes") / target_bytes))).cast("int")
        small = files.where((F.col("files") > 1) & (F.col("smallest") <= target_bytes)).withColumn("pieces", pieces).collect()
        files.unpersist()
        if not small:
            report.partitions = len(rewritten)
            log.info("%s: %d files before, %d after", root, report.files_before, report.files_after)
            return report
        batch, size = [], 0
        for partition in sorted(small, key=lambda p: parquet.partition_path(root, p)):
            if batch and size + partition["bytes"] > BYTES_AT_ONCE:
                break  # the others are found again in the next round
            batch.append(partition)
            size += partition["bytes"]
        folders = [parquet.partition_path(root, p) for p in batch]
        rewritten.update(folders)
        parquet.replace_partitions(parquet.read_stored(spark, root, folders), root, lambda rows: _in_pieces(rows, batch))
