"""Reading the corpus tables and storing intermediate ones where every executor reaches them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import session


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    What follows then starts from files instead of repeating the work, also after an
    executor is lost, and joins see the table's real size.
    """
    path = session.run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(documents: DataFrame, key: dict, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is in ``kept``, one for each key, all columns as they were.

    ``key`` gives an expression over ``documents`` for each column of ``kept``. Missing
    key values match missing ones. The row travels as one struct, so no column name clashes.
    """
    rows = documents.select(F.struct("*").alias("row"), whole_key(**key).alias("key"))
    wanted = kept.select(whole_key(**{name: F.col(name) for name in key}).alias("key"))
    return rows.join(wanted, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def whole_key(**columns: Column) -> Column:
    """Several key columns as one, in which missing values equal each other.

    Unlike a null-safe comparison, a plain join on it leaves the rows where grouping by it expects them.
    That takes equal types on both sides, so each column is declared as one that can be missing.
    """
    return F.struct(*[F.when(column.isNotNull(), column).alias(name) for name, column in columns.items()])
