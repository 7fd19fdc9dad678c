"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, in the columns of ``documents``,
and returns those it keeps; the last returns token ids. ``data_dir`` has the ``labels`` for
the quality filter. Stages are written and read again, so a lost executor repeats no earlier
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, exact_dedup, mixing, quality, simhash
from meterflow.llm.tables import read, store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed by weight; a document that is taken more than once has more rows."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row that the mix took, as ``doc_id``, ``source``, ``n_tokens`` and ``ids``."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    ids = bpe.encode(spark, bpe.BytePairTokenizer(ranks), docs["text"])
    return docs.select("doc_id", "source", ids.alias("ids")).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the ``documents`` in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
