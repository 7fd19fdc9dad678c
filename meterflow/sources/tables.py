"""Access to the tabular inputs stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    session.prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
