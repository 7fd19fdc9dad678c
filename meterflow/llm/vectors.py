"""Embedding vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vectors: DataFrame, scale: int, limit: int, *columns: Column) -> DataFrame:
    """``x``, which is ``floor(scale * c)`` for each component ``c`` of ``embedding``, after the given columns.

    Left out are vectors that are missing or empty, have a missing or non-finite component or one whose
    number would be ``limit`` or more in size, or have another length than most vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < limit / scale))
    found = vectors.where(sound & (F.size(vector) > 0))
    length = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is not None:
        found = found.where(F.size("embedding") == length["n"])
    return found.select(*columns, F.transform(vector, lambda c: F.floor(c * scale)).alias("x"))
