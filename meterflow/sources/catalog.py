"""Publishing folders as catalog tables: registration, partition sync and schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterflow import session
from meterflow.sources import fs


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    partition_cols: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Register an external table over ``path``.

    A table of that name already over ``path`` is kept as it is; one over another
    folder is re-pointed (dropping an external table leaves its files in place).
    """
    session.prepare(spark)
    if spark.catalog.tableExists(table):
        if _same_path(table_location(spark, table), path):
            return
        spark.sql(f"DROP TABLE {table}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {table} ({_ddl_columns(schema)}) USING {fmt}{parts} LOCATION '{path}'")


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder a catalog table reads, or None for a view."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_path(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return a is not None and norm(a) == norm(b)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Add partitions found on disk and drop those whose folders vanished."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's registered partitions, one row each."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def add_new_columns(spark: SparkSession, table: str, schema: T.StructType) -> list[str]:
    """Add to the table definition every column of ``schema`` it lacks; returns their names."""
    have = {f.name for f in spark.table(table).schema.fields}
    new = [f for f in schema.fields if f.name not in have]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl_columns(T.StructType(new))})")
    return [f.name for f in new]


def refresh_table(spark: SparkSession, table: str, path: str, partitions: T.StructType) -> None:
    """Bring the catalog table of a partitioned Parquet folder up to date; safe to repeat.

    The table is created if it is missing, with the columns found in the files and the
    partition columns given. Columns and partitions that are new in the folder are added, and
    partitions that vanished are dropped. If the whole folder has vanished, the table keeps its
    definition and gets the property ``deprecated``.
    """
    session.prepare(spark)
    if not fs.exists(spark, path):
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('deprecated' = 'true')")
        return
    keys = partitions.fieldNames()
    found = spark.read.option("mergeSchema", "true").parquet(path).drop(*keys).schema
    columns = T.StructType(found.fields + partitions.fields)
    register_table(spark, table, path, columns, keys)
    add_new_columns(spark, table, columns)
    sync_partitions(spark, table)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('deprecated')")


def read_merged_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet files written under different schemas as one table.

    Columns missing from older files read as NULL; ``columns`` fixes the order.
    """
    session.prepare(spark)
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a query as a session view, recomputed on each read."""
    df.createOrReplaceTempView(name)


def publish_persistent_view(spark: SparkSession, name: str, sql: str) -> None:
    """Store a view definition in the catalog. It may read catalog tables and
    views only (not session views), and is recomputed on each read."""
    session.prepare(spark)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def publish_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Store a query result as a table, fully replaced on each run."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
