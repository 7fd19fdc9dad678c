"""Nearest neighbours by inner product, found along shifted Hilbert curves and then completed.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, several times with
other projections and shifts. Spark range-partitions each order; a query is compared with the
vectors in the key windows around it, and the windows of all orders merge. This finds most
neighbours where the data have structure. Vectors without any, such as random ones, have
neighbours anywhere on a curve, so a second step makes the result exact: each query goes on to
those regions of the first order that, by their centre and radius, can still hold a nearer
vector than its worst so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import session
from meterflow.llm.tables import read, store

ORDERS = 3
#: Dimensions and bits for each of them in a curve's 60-bit key.
PROJECTED, BITS = 6, 10
#: Vectors compared at once: a key window is a block and the ones beside it.
BLOCK = 1024
#: Regions that queries choose from: their centres are sent to all tasks.
REGIONS = 1024

NEIGHBOURS = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of whole numbers below ``2**bits``.

    Works from the highest bit down, for all rows at once: where a coordinate's bit is set,
    the lower bits of the first are inverted, elsewhere they change places; the result is
    then read as a Gray code.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            inverted = (axis >> level) & 1 == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(inverted, lower, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def _order_keys(vectors: np.ndarray, order: int) -> np.ndarray:
    """Keys in one of the orders: a random projection of the directions, shifted, on a grid."""
    random = np.random.default_rng(order)
    axes = np.linalg.qr(random.normal(size=(max(PROJECTED, vectors.shape[1]), PROJECTED)))[0][: vectors.shape[1]]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = unit @ axes * np.sqrt(vectors.shape[1])  # about normal, whatever the dimension
    cells = (np.clip((spread + random.uniform(-0.5, 0.5, PROJECTED) + 4) / 8, 0, 1) * ((1 << BITS) - 1)).astype(np.int64)
    return hilbert_keys(cells, BITS)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _nearest(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Up to ``k`` different neighbours of each query among ``vectors``, none that scores below ``least``.

    The matrix product only selects. Scores are then summed the same way for every pair, so
    equal vectors tie exactly. Of rows that repeat an id only the nearest takes a place.
    """
    rough = queries @ vectors.T
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    rough[query_ids[:, None] == ids] = -np.inf
    by_id = np.argsort(ids, kind="stable")
    starts = np.unique(ids[by_id], return_index=True)[1]
    each = rough if len(starts) == len(ids) else np.maximum.reduceat(rough[:, by_id], starts, axis=1)
    bar = np.partition(each, -k, axis=1)[:, -k] if len(starts) > k else np.full(len(queries), -np.inf)
    row, column = np.nonzero((rough >= (np.maximum(bar, least) - slack)[:, None]) & (rough > -np.inf))
    score = (queries[row] * vectors[column]).sum(axis=1)
    if len(starts) < len(ids):
        same = np.lexsort((-score, ids[column], row))
        row, column, score = row[same], column[same], score[same]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (ids[column[1:]] != ids[column[:-1]])
        row, column, score = row[first], column[first], score[first]
    best = np.lexsort((ids[column], -score, row))
    row, column, score = row[best], column[best], score[best]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    chosen = place < k
    return pd.DataFrame({"query_id": query_ids[row[chosen]], "vec_id": ids[column[chosen]], "score": score[chosen]})


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different neighbours of each query, with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    different = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return different.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a task in blocks of ``BLOCK``."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK:
            rows = pd.concat(waiting, ignore_index=True)
            full = len(rows) // BLOCK * BLOCK
            yield from (rows[i : i + BLOCK] for i in range(0, full, BLOCK))
            waiting = [rows[full:]]
    if sum(map(len, waiting)):
        yield pd.concat(waiting, ignore_index=True)


def _search_windows(ordered: DataFrame, k: int) -> DataFrame:
    """Each query's nearest vectors in its own block and the ones before and after it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        earlier = None
        for block in _blocks(batches):
            here = block["vec_id"].to_numpy(), _matrix(block["vector"]), block["is_query"].to_numpy()
            for one, other in ((here, here), (here, earlier), (earlier, here)):
                if one is not None and other is not None and one[2].any():
                    asked = one[2]
                    yield _nearest(one[0][asked], one[1][asked], np.full(asked.sum(), -np.inf), *other[:2], k)
            earlier = here

    return ordered.mapInPandas(search, NEIGHBOURS)


def _packed(ordered: DataFrame) -> DataFrame:
    """The first order's blocks as single rows: ids, vectors, centre and greatest distance from it."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            for region, rows in block.groupby("region"):
                vectors = _matrix(rows["vector"])
                centre = vectors.mean(axis=0)
                radius = float(np.linalg.norm(vectors - centre, axis=1).max())
                ids = rows["vec_id"].to_numpy(np.int64)
                yield pd.DataFrame([(region, ids.tobytes(), vectors.tobytes(), centre.tolist(), radius)])

    return ordered.mapInPandas(pack, "region int, ids binary, vectors binary, centre array<double>, radius double")


def _region_bounds(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, a central point and a radius around it for each region; at most ``REGIONS`` rows."""
    points = blocks.groupBy("region").agg(F.min("centre").alias("point"))
    apart = F.zip_with("centre", "point", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))
    around = blocks.select("region", "centre", "radius").join(points, "region")
    rows = around.groupBy("region").agg(F.min("point").alias("point"), F.max(distance + F.col("radius")).alias("radius")).collect()
    return tuple(np.array([row[name] for row in rows]) for name in ("region", "point", "radius"))


def _complete(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """What the windows missed: neighbours at least as near as each query's ``least``.

    No vector of a region scores more than the query does with the region's point plus its own
    length times the radius. Regions below ``least`` by that are left out.
    """
    regions, points, radii = _region_bounds(blocks)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches):
            ids, vectors, least = rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"]), rows["least"].to_numpy()
            most = vectors @ points.T + np.linalg.norm(vectors, axis=1)[:, None] * radii
            for number, open_here in zip(regions, (most * (1 + 1e-9) + 1e-9 >= least[:, None]).T, strict=True):
                if open_here.any():
                    own = [x[open_here].tobytes() for x in (ids, vectors, least)]
                    yield pd.DataFrame([(number, *own)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked in batch.itertuples():
                query_ids, ids = np.frombuffer(asked.query_ids, np.int64), np.frombuffer(asked.ids, np.int64)
                queries, vectors = (np.frombuffer(x).reshape(n, -1) for x, n in ((asked.queries, len(query_ids)), (asked.vectors, len(ids))))
                yield _nearest(query_ids, queries, np.frombuffer(asked.least), ids, vectors, k)

    asked = queries.mapInPandas(ask, "region int, query_ids binary, queries binary, least binary")
    return asked.join(blocks.select("region", "ids", "vectors"), "region").mapInPandas(search, NEIGHBOURS)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, in double precision. Ties go to the smaller ``vec_id``; rows with
    the query's own id are no neighbours, and of rows that repeat an id the nearest counts;
    if there are fewer than ``k`` others, all are returned. Vectors that are missing, zero or
    have missing or non-finite components take no part, nor do those of another length than most.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    usable = usable.where(finite & F.exists("vector", lambda x: x != 0))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == common["n"]).groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for order in range(ORDERS if len(batch) else 0):
                yield batch.assign(order=order, key=_order_keys(_matrix(batch["vector"]), order))

    parts = min(REGIONS, max(session.partitions_for(vectors), common["count"] // (16 * BLOCK) + 1))
    columns = "vec_id bigint, vector array<double>, is_query boolean, order int, key bigint"
    ordered = usable.mapInPandas(keyed, columns).repartitionByRange(parts * ORDERS, "order", "key", "vec_id")
    ordered = store(ordered.sortWithinPartitions("order", "key", "vec_id").withColumn("region", F.spark_partition_id()), "curves")
    found = store(_best(_search_windows(ordered, k), k), "windows")
    worst = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
    first = ordered.where("order = 0")
    queries = first.where("is_query").join(worst, F.col("vec_id") == F.col("query_id"), "left")
    queries = queries.select("vec_id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("least"))
    packs = queries.count() // BLOCK + 1
    rest = _complete(queries.repartition(packs), store(_packed(first), "blocks"), k)
    best = _best(found.select("query_id", "vec_id", "score").union(rest), k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth one."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
