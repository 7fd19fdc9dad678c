"""Whitening of embeddings by principal components of an exact covariance.

Components become whole numbers. Each task cuts those of its distinct vectors into bit planes and packs
a plane's bits, one for each vector, into 64-bit words. The bits that two planes have in common, counted
and weighted by the planes' place values, add up to the exact cross-products of the dimensions. Only
these sums, one for each pair of dimensions, reach the driver. They are centred there as whole numbers,
so nothing cancels out in rounding, however far the data lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import read
from meterflow.llm.vectors import whole_numbers

#: Vectors whose planes are packed at once.
BLOCK = 8192
#: Components of this size or more have no place in the sums.
LIMIT = 1 << 40

WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


class Whitening(NamedTuple):
    """Fitted on ``n`` vectors with these ``sums``; ``axes`` has a column for each component, over its deviation."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column of whole numbers and of the products of each two, as Python integers."""
    rows, size = x.shape
    lowest = x.min(axis=0)
    shifted = (x - lowest).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((size, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[:, bit, : len(packed)] = packed.T
    words = planes.reshape(size * bits, -1).view(np.uint64)
    common = np.stack([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], dtype=exact)
    products = (common.reshape(size, bits, size, bits).astype(exact) * weights[:, None, None] * weights).sum(axis=(1, 3))
    products, lowest = products.astype(object), lowest.astype(object)
    sums = (np.diagonal(common).reshape(size, bits).astype(exact) * weights).sum(axis=1).astype(object)
    moved = np.outer(lowest, sums)
    return sums + rows * lowest, products + moved + moved.T + rows * np.outer(lowest, lowest)


def fit_whitening(numbers: DataFrame, components: int) -> Whitening | None:
    """Components of the distinct vectors ``x``, largest variance first; none without vectors.

    Components without variance can't be scaled to one and are left out.
    """

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                x = np.stack(batch["x"].iloc[start : start + BLOCK].to_list())
                here = cross_products(x)
                n, sums, products = n + len(x), sums + here[0], products + here[1]
        if n:
            first, second = np.triu_indices(len(sums))
            rows = [(-1, -1, n), *((-1, i, s) for i, s in enumerate(sums)), *zip(first, second, products[first, second], strict=True)]
            yield pd.DataFrame([(a, b, Decimal(int(total))) for a, b, total in rows], columns=["a", "b", "total"])

    parts = numbers.select("x").distinct().mapInPandas(scatter, "a int, b int, total decimal(38,0)")
    totals = {(row["a"], row["b"]): int(row["total"]) for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return None
    n = totals.pop((-1, -1))
    sums = [total for (a, _), total in sorted(totals.items()) if a < 0]
    covariance = np.zeros((len(sums), len(sums)))
    for (a, b), total in totals.items():
        if a >= 0:
            covariance[a, b] = covariance[b, a] = (n * total - sums[a] * sums[b]) / n**2
    values, vectors = np.linalg.eigh(covariance)
    largest = np.argsort(-values, kind="stable")[:components]
    largest = largest[values[largest] > values.max() * len(sums) * 16 * np.finfo(float).eps]
    axes = vectors[:, largest] / np.sqrt(values[largest])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(largest))).max(initial=0)
    return Whitening(n, sums, axes, values[largest] / (np.trace(covariance) or 1), float(error))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 0) -> DataFrame:
    """Each vector in at most ``components`` uncorrelated coordinates of variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; a component ``c`` counts as ``floor(scale * c) + shift``.
    Repeated vectors count once in the fit, on ``n`` vectors, but every row is returned, with a row for each
    component: ``component`` from 1 by falling variance, ``whitened``, ``explained`` (its share of the whole
    variance), ``deviation`` (squared distance from the mean, times ``n`` squared; NULL beyond 64 bits) and
    ``identity_error`` (how far the covariance of the whitened fit is from the identity). Vectors that are
    missing, have missing, non-finite or huge components or another length than most are left out, and so are
    components without variance: a table with fewer than two different vectors gives no rows.
    """
    numbers = whole_numbers(vectors, scale, LIMIT - abs(shift), "vec_id")
    numbers = numbers.withColumn("x", F.transform("x", lambda c: c + shift))
    fitted = fit_whitening(numbers, components)
    if fitted is None or not fitted.axes.size:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, count = fitted.n, fitted.axes.shape[1]
    mean = np.array([total / n for total in fitted.sums])
    sums = np.array([total % 2**64 for total in fitted.sums], np.uint64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start : start + BLOCK]
                x = np.stack(rows["x"].to_list())
                apart = x - mean
                # Arithmetic modulo 2**64 is exact wherever the result itself fits.
                deviation = ((x.astype(np.uint64) * np.uint64(n) - sums) ** 2).sum(axis=1, dtype=np.uint64)
                deviation = pd.array(deviation.astype(np.int64), "Int64")
                deviation[(apart**2).sum(axis=1) * float(n) ** 2 >= 2.0**62] = pd.NA
                yield pd.DataFrame(
                    {
                        "vec_id": rows["vec_id"].repeat(count).array,
                        "component": np.tile(np.arange(1, count + 1), len(rows)),
                        "n": n,
                        "deviation": deviation.repeat(count),
                        "whitened": (apart @ fitted.axes).ravel(),
                        "explained": np.tile(fitted.explained, len(rows)),
                        "identity_error": fitted.identity_error,
                    }
                )

    return numbers.mapInPandas(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the 16 directions that vary most, as input for search and clustering."""
    return whiten(read(spark, data_dir, "embeddings"), shift=1_000_000)
