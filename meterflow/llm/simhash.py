"""Near-duplicate texts: SimHash fingerprints that differ in at most two of 64 bits.

The search is a pigeonhole with unequal shares. Bits that tend to agree are put into the
same part of the fingerprint. If two fingerprints differ in at most two bits and the
thresholds of the parts add up to two less the number of parts plus one, then some part
differs in no more than its own threshold. Each fingerprint shares out its thresholds so
that it meets the fewest candidates, going by counts over all fingerprints.

Where even the best share would meet too many, as in a large group of near copies, the
fingerprint names the 65 values at most one bit away from it. Two fingerprints are within
two bits of each other exactly when they name a common value, so such a group is linked
without looking at its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import keep_rows, read, store

SHINGLE_WORDS = 3
PARTS = 3
#: Cells of the candidate count for each part: a table of fixed size, sent to all tasks.
CELLS = 1 << 20

_BITS = np.arange(64, dtype=np.uint64)
#: Shingles that are hashed before their bits are counted.
_BATCH = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words stand between ASCII white space, with A-Z in lower case; a text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0. A bit is set
    if more than half of the shingles' XXH64 hashes (seed 42) have it, counting repeats.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for start in range(0, total, _BATCH):
        part = words[start : start + _BATCH + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words)), strict=False) if total > 1 or len(part) == shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint (bigint) of each text."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _correlated_parts(distinct: DataFrame) -> list[list[int]]:
    """The 64 bits in ``PARTS`` groups of nearly equal size, correlated bits together."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((64, 64))
        for batch in batches:
            bits = ((batch["fingerprint"].to_numpy().view(np.uint64)[:, None] >> _BITS) & np.uint64(1)).astype(np.float32)
            signs = 2 * bits - 1
            together += signs.T @ signs
        yield pd.DataFrame({"cell": np.arange(4096), "n": together.ravel()})

    cells = distinct.mapInPandas(sums, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    agree = np.zeros(4096)
    for cell, n in cells:
        agree[cell] = abs(n)
    agree = agree.reshape(64, 64)
    np.fill_diagonal(agree, 0)
    free, parts = set(range(64)), []
    for k in range(PARTS):
        part: list[int] = []
        while free and len(part) < (64 + k) // PARTS:
            part.append(max(sorted(free), key=lambda bit: agree[bit, part].sum() if part else agree[bit].max()))
            free.remove(part[-1])
        parts.append(part)
    parts[-1] += sorted(free)
    return parts


def _values(numbers: np.ndarray, part: list[int]) -> np.ndarray:
    """The bits of a part, packed into one integer for each fingerprint."""
    out = np.zeros(len(numbers), np.int64)
    for k, bit in enumerate(part):
        out |= ((numbers >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << k
    return out


def _cells(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 20)) % CELLS


def _candidate_counts(distinct: DataFrame, parts: list[list[int]]) -> np.ndarray:
    """How many fingerprints fall into each cell of each part: never less than have the same value."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = batch["fingerprint"].to_numpy().view(np.uint64)
            for k, part in enumerate(parts):
                cell, n = np.unique(_cells(_values(numbers, part)), return_counts=True)
                yield pd.DataFrame({"cell": k * CELLS + cell, "n": n})

    rows = distinct.mapInPandas(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(PARTS * CELLS, np.int32)
    counts[rows["cell"].to_numpy()] = np.minimum(rows["n"].to_numpy(), 1 << 30)
    return counts.reshape(PARTS, CELLS)


def _shares(numbers: np.ndarray, parts: list[list[int]], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's cheapest thresholds (-1: part not searched) and their cost.

    Dynamic programme over the parts: ``best[s]`` is the least cost at which the thresholds
    so far add up to s. The cost of a threshold is its probes plus the candidates they meet.
    """
    best = {0: (np.zeros(len(numbers)), np.zeros((len(numbers), 0), np.int8))}
    for k, part in enumerate(parts):
        values = _values(numbers, part)
        exact = 1.0 + counts[k, _cells(values)]
        near = exact + sum(1.0 + counts[k, _cells(values ^ (1 << bit))] for bit in range(len(part)))
        following: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for so_far, (cost, chosen) in best.items():
            for threshold, more in ((-1, 0.0), (0, exact), (1, near)):
                new = cost + more, np.column_stack([chosen, np.full(len(numbers), threshold, np.int8)])
                old = following.get(so_far + threshold, new)
                better = new[0] < old[0]
                following[so_far + threshold] = (
                    np.where(better, new[0], old[0]), np.where(better[:, None], new[1], old[1]),
                )
        best = following
    return best[2 - PARTS + 1][1], best[2 - PARTS + 1][0]


def _probes(distinct: DataFrame, parts: list[list[int]], counts: np.ndarray) -> DataFrame:
    """Values under which each fingerprint looks for others: ``part``, ``value``, ``fingerprint``.

    Part ``PARTS`` marks values named by fingerprints for which that is cheaper than any search.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(counts)

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = np.concatenate([[0], np.uint64(1) << _BITS]).astype(np.uint64)
        for batch in batches:
            all_numbers = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(all_numbers), 4096):
                numbers = all_numbers[start : start + 4096]
                thresholds, cost = _shares(numbers, parts, shared.value)
                crowded = cost > len(flips) + PARTS
                found = [(PARTS, (numbers[crowded, None] ^ flips).view(np.int64), numbers[crowded])]
                for k, part in enumerate(parts):
                    values = _values(numbers, part)
                    changes = np.concatenate([[0], 1 << np.arange(len(part))])
                    for threshold, width in ((0, 1), (1, len(changes))):
                        chosen = (thresholds[:, k] == threshold) & ~crowded
                        found.append((k, values[chosen, None] ^ changes[:width], numbers[chosen]))
                for k, values, own in found:
                    yield pd.DataFrame(
                        {"part": k, "value": values.ravel(), "fingerprint": np.repeat(own.view(np.int64), values.shape[1])}
                    )

    return distinct.mapInPandas(probes, "part int, value bigint, fingerprint bigint")


def _indexed(distinct: DataFrame, parts: list[list[int]]) -> DataFrame:
    """Every fingerprint under its value in each part."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for k, part in enumerate(parts):
                yield pd.DataFrame({"part": k, "value": _values(own.view(np.uint64), part), "other": own})

    return distinct.mapInPandas(entries, "part int, value bigint, other bigint")


def near_links(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints within two bits of each other.

    ``distinct`` has each ``fingerprint`` once. In crowded places the pairs go through a
    value in the middle, so chains of them connect the same fingerprints as all pairs would.
    """
    parts = _correlated_parts(distinct)
    probes = store(_probes(distinct, parts, _candidate_counts(distinct, parts)), "probes")
    searched = (
        probes.where(F.col("part") < PARTS)
        .join(_indexed(distinct, parts), ["part", "value"])
        .where((F.col("fingerprint") != F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 2))
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    )
    named = (  # at most 65 fingerprints are within one bit of a value
        probes.where(F.col("part") == PARTS)
        .groupBy("value")
        .agg(F.collect_set("fingerprint").alias("all"))
        .where(F.size("all") > 1)
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    )
    return searched.union(named)


def _grouped(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``check`` of the text, ``fingerprint``, ``component_id`` and ``root``, the group's own fingerprint.

    Groups whose documents share an id have equal ``component_id``, but never equal roots.
    """
    points = documents.select("doc_id", F.xxhash64("text").alias("check"), fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    points = store(points, "points")
    distinct = store(points.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(near_links(distinct.select("fingerprint")))
    roots = linked.select(F.col("root").alias("node"), "root").distinct().union(linked)
    members = store(roots.join(distinct, roots["node"] == distinct["fingerprint"]).select("node", "root", "first_id"), "members")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = members.join(smallest, "root").select(F.col("node").alias("fingerprint"), "root", "component_id")
    classes = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return points.join(classes, "fingerprint").select("doc_id", "check", "fingerprint", "component_id", "root")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest doc_id that can be reached over links of two or fewer
    differing bits, the document's own included. Missing and empty texts have fingerprint 0
    and are linked like any other; repeated rows are returned as often as they come; an
    empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    return _grouped(documents, shingle_words).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; all columns stay.

    A missing doc_id is kept only if the group has no other. Different texts may share an id.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "check")).alias("first")
    kept = _grouped(documents, shingle_words).groupBy("root").agg(first).select("first.doc_id", "first.check")
    return keep_rows(documents, {"doc_id": F.col("doc_id"), "check": F.xxhash64("text")}, kept)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
