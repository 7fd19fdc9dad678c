"""Exact duplicates: texts that are the same but for the amount of white space.

Texts are grouped by digest and full content. Spark first merges equal texts within each
task; a text that makes up a large share of the table is then merged in several salted
groups, whose winners meet last, so no task gets a row from every other task. All others
are complete after one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import keep_rows, read, store

#: A text with at least this share of all rows is salted: at most 1,000 texts are.
HOT_SHARE = 0.001
SALTS = 64

KEY = ["digest", "length", "check"]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; empty if missing."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def content_key(content: Column) -> dict[str, Column]:
    """Columns that stand for a normalised text once equal contents have been grouped."""
    return {"digest": F.sha2(content, 256), "length": F.length(content), "check": F.xxhash64(content)}


def duplicate_rows(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` the row that stays in its place.

    Columns: ``doc_id``; ``keep_id``, the smallest doc_id with an equal text; ``group_size``,
    the rows with that text; ``kept``, true for exactly one row of each group, also where
    rows repeat their doc_id; ``text_sha256`` of the normalised text in UTF-8; ``length`` and
    ``check`` of it. Missing and empty texts are equal. A missing doc_id is kept only if the
    group has no other. An empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    contents = documents.select("doc_id", normalised(F.col("text")).alias("content"))
    contents = contents.select("doc_id", "content", *[c.alias(name) for name, c in content_key(F.col("content")).items()])
    keys = store(contents.drop("content"), "digests")
    least = max(2, int(keys.count() * HOT_SHARE))
    hot = keys.groupBy("digest").count().where(F.col("count") >= least).select("digest", F.lit(True).alias("hot"))
    salted = contents.join(F.broadcast(hot), "digest", "left").withColumn(
        "salt", F.when(F.col("hot"), F.spark_partition_id() % SALTS + 1).otherwise(0)
    )
    merged = salted.groupBy(*KEY, "content", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = (
        merged.withColumn("content", F.when(F.col("salt") > 0, F.col("content")))  # the others have met already
        .groupBy(*KEY, "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .drop("content")
    )
    rows = keys.groupBy("doc_id", *KEY).agg(F.count("*").alias("repeats"))
    return (
        rows.join(groups, KEY)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repeat"))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"), "length", "check",
        )
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, that with the smallest doc_id; all columns stay."""
    kept = duplicate_rows(documents).where("kept").withColumnRenamed("text_sha256", "digest")
    key = {"doc_id": F.col("doc_id"), **content_key(normalised(F.col("text")))}
    return keep_rows(documents, key, kept)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    found = duplicate_rows(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
