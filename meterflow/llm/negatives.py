"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are inner products of whole numbers. To spare most of them, every vector is stored as a few one-bit
codes: the vector is rotated and reduced to its signs, with the length of the vector along them (its
alignment), and what the code misses is rotated and coded again. Counting common bits of codes and anchor
estimates a score. What no code holds is known by its length alone, which by the Cauchy-Schwarz inequality
bounds how far the estimate can be off. Only rows whose interval can still reach a place are scored exactly,
so the result equals that of scoring all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import store
from meterflow.llm.vectors import whole_numbers

#: Bits to which a rotated anchor is rounded for each code in turn; later codes hold less of a vector.
PLANES = (8, 7, 7, 6, 5, 4)
#: Vectors in a stored block, and pairs that are estimated at once.
BLOCK, PAIRS = 1024, 1 << 16
#: Anchors that are sent to all tasks at once, about.
ANCHORS = 1 << 14
#: Components of this size or more are refused: products of vectors have to fit 64 bits.
LIMIT = 1 << 24

BLOCKS = "ids binary, labels binary, x binary, codes binary, aligned binary, missed binary"
FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"


def _rotations(size: int) -> list[np.ndarray]:
    """A fixed random rotation for each code."""
    random = np.random.default_rng(size)
    return [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in PLANES]


def _words(bits: np.ndarray) -> np.ndarray:
    """The last axis of an array of bits, packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    fill = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, fill)).view(np.uint64)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (vector, code, word), the vector's alignment with each, and the length that all of them miss."""
    rest, codes, aligned = x.astype(float), [], []
    for rotation in _rotations(x.shape[1]):
        turned = rest @ rotation
        signs = np.where(turned > 0, 1.0, -1.0) / np.sqrt(x.shape[1])
        along = (turned * signs).sum(axis=1)
        codes.append(_words(turned > 0))
        aligned.append(along)
        rest = rest - (along[:, None] * signs) @ rotation.T
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


class Anchors:
    """Anchors with the score windows in which each looks for rows, prepared for comparison with codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.labels, self.x, self.low, self.high = ids, labels, x, low, high
        self.length = np.linalg.norm(x.astype(float), axis=1)
        self.planes, self.step, self.rounding = [], [], []
        for rotation, bits in zip(_rotations(x.shape[1]), PLANES, strict=True):
            turned = x @ rotation
            middle = ((1 << bits) - 1) / 2
            step = np.maximum(np.abs(turned).max(axis=1), 1e-300) / middle
            levels = np.clip(np.rint(turned / step[:, None] + middle), 0, 2 * middle)
            self.rounding.append(np.linalg.norm(turned - (levels - middle) * step[:, None], axis=1))
            levels = levels.astype(np.int64)
            self.planes.append([_words((levels >> bit) & 1 == 1) for bit in reversed(range(bits))])
            self.step.append((step, middle, levels.sum(axis=1)))

    def intervals(self, some: slice, codes: np.ndarray, aligned: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each of some anchors can have with each coded vector."""
        size = self.x.shape[1]
        estimate = np.zeros((len(self.ids[some]), len(codes)))
        apart = np.outer(self.length[some], missed)
        for i, planes in enumerate(self.planes):
            common = np.zeros(estimate.shape, np.uint32)
            for plane in planes:
                common += common
                for word in range(codes.shape[2]):
                    common += np.bitwise_count(plane[some, word, None] & codes[:, i, word])
            step, middle, total = (of[some] if isinstance(of, np.ndarray) else of for of in self.step[i])
            ones = np.bitwise_count(codes[:, i]).sum(axis=1)
            product = 2.0 * common - total[:, None] - middle * (2.0 * ones - size)
            estimate += product * step[:, None] * (aligned[:, i] / np.sqrt(size))
            apart += np.outer(self.rounding[i][some], aligned[:, i])
        apart += 1e-9 * (1 + apart + np.abs(estimate))
        return estimate - apart, estimate + apart


def _places(low: np.ndarray, high: np.ndarray, fits: np.ndarray, window: tuple[np.ndarray, np.ndarray], bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that can be among an anchor's ``k`` best in its window, of which ``bar`` is known to be reached."""
    lowest, highest = (edge[:, None] for edge in window)
    fits = fits & (high >= lowest) & (low <= highest)
    if low.shape[1] >= k:
        sure = np.where(fits & (low >= lowest) & (high <= highest), low, -np.inf)
        bar = np.maximum(bar, np.partition(sure, -k, axis=1)[:, -k])
    return np.nonzero(fits & (high >= bar[:, None]))


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows in each window of each anchor."""
    found = found.sort_values(["anchor", "place", "score", "vec_id"], ascending=[True, True, False, True], ignore_index=True)
    return found[found.groupby(["anchor", "place"]).cumcount() < k]


def search(blocks: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same or of other labels in each window (``place``) of each anchor.

    An anchor's own id is left out. Each task returns its best; ``top`` merges them.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, places = anchors.low.shape
        best = pd.DataFrame({"anchor": [], "place": [], "vec_id": [], "score": []}, dtype=np.int64)
        bars = np.full((count, places), -np.inf)
        for batch in batches:
            for block in batch.itertuples():
                ids, labels = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
                x, aligned = np.frombuffer(block.x, np.int64).reshape(len(ids), -1), np.frombuffer(block.aligned).reshape(len(ids), -1)
                codes, missed = np.frombuffer(block.codes, np.uint64).reshape(*aligned.shape, -1), np.frombuffer(block.missed)
                found, at_once = [best], max(1, PAIRS // len(ids))
                for start in range(0, count, at_once):
                    some = slice(start, start + at_once)
                    low, high = anchors.intervals(some, codes, aligned, missed)
                    fits = ((anchors.labels[some, None] == labels) == same_label) & (anchors.ids[some, None] != ids)
                    for place in range(places):
                        row, column = _places(low, high, fits, (anchors.low[some, place], anchors.high[some, place]), bars[some, place], k)
                        for part in range(0, len(row), PAIRS):
                            a, b = row[part : part + PAIRS] + start, column[part : part + PAIRS]
                            score = (anchors.x[a] * x[b]).sum(axis=1)
                            inside = (score >= anchors.low[a, place]) & (score <= anchors.high[a, place])
                            a, b, score = a[inside], b[inside], score[inside]
                            found.append(pd.DataFrame({"anchor": a, "place": place, "vec_id": ids[b], "score": score}))
                best = _best(pd.concat(found), k)
                full = best.groupby(["anchor", "place"])["score"].agg(["size", "min"]).query("size == @k")["min"]
                bars[full.index.get_level_values(0), full.index.get_level_values(1)] = full
        yield best.assign(anchor_id=anchors.ids[best["anchor"]])[["anchor_id", "place", "vec_id", "score"]]

    return blocks.mapInPandas(scan, FOUND)


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows in each window over all tasks, with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def encoded_blocks(numbers: DataFrame) -> DataFrame:
    """The vectors of ``numbers`` with their codes, ``BLOCK`` of them in a row."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start : start + BLOCK]
                x = np.stack(rows["x"].to_list()).astype(np.int64)
                columns = [rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), x, *encode(x)]
                yield pd.DataFrame([[column.tobytes() for column in columns]], columns=BLOCKS.replace(" binary", "").split(", "))

    return numbers.select("vec_id", "label", "x").mapInPandas(pack, BLOCKS)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels within ``band``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a component ``c`` counts as ``floor(scale * c)``.
    ``band`` is in percent of the positive's score. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller id. An anchor with fewer
    positives or negatives gets all there are, and a positive without any negative has no row.

    Rows without an id or a label take no part, nor do vectors that are missing, have missing, non-finite or
    huge components or another length than most. Of rows that share an id, that with the smallest label and
    vector counts. Anchors are compared with all rows, in slices of about ``ANCHORS``, each sent to every task.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, scale, LIMIT, "vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.dropna(subset=["vec_id", "label"]).groupBy("vec_id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("row"))
    rows = store(rows.select("vec_id", "row.*"), "numbers")
    blocks = store(encoded_blocks(rows), "codes")
    anchors = rows.where("is_anchor")
    slices = anchors.count() // ANCHORS + 1
    mined = []
    for number in range(slices):
        here = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == number).toPandas()
        if here.empty:
            continue
        ids, labels = here["vec_id"].to_numpy(np.int64), here["label"].to_numpy(np.int64)
        x = np.stack(here["x"].to_list()).astype(np.int64)
        widest = np.full((len(ids), 1), np.iinfo(np.int64).max)
        near = top(search(blocks, Anchors(ids, labels, x, -widest, widest), True, positives), positives)
        near = store(near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        scores = near.toPandas()
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        at = pd.Index(ids).get_indexer(scores["anchor_id"]), scores["place"].to_numpy()
        low[at], high[at] = -(-band[0] * scores["positive_score"] // 100), band[1] * scores["positive_score"] // 100
        far = top(search(blocks, Anchors(ids, labels, x, low, high), False, negatives), negatives)
        mined.append(store(near.join(far, ["anchor_id", "place"]), "negatives"))
    if not mined:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    whole = mined[0]
    for part in mined[1:]:
        whole = whole.union(part)
    return whole.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
