"""Hard negatives against scoring all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, place int"


def all_pairs(rows, every, positives=5, count=3):
    """``rows``: whole-number vector and label by id."""
    found = []
    for anchor, (x, label) in rows.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i, other) for i, (y, other) in rows.items() if i != anchor)
        for near, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -near <= 100 * -s[0] <= 95 * -near]
            found += [(anchor, positive, rank, i, -near, -far) for rank, (far, i, _) in enumerate(fitting[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 64, 70])
def test_intervals_hold_every_score(size):
    x = (np.random.default_rng(size).normal(size=(200, size)) * 100).astype(np.int64)
    x[0] = 0
    widest = np.zeros((200, 1), np.int64)
    low, high = negatives.Anchors(np.arange(200), np.arange(200), x, widest, widest).intervals(slice(0, 200), *negatives.encode(x))
    assert (low <= x @ x.T).all() and (x @ x.T <= high).all()
    assert size != 64 or (high - low).mean() < 0.3 * (np.linalg.norm(x, axis=1) ** 2).mean()


def test_negatives_equal_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = random.integers(-9, 10, (700, 8))  # small numbers, so many scores tie
    x[100:200] = x[100]  # a frequent vector
    labels = random.integers(0, 4, 700)
    table = [(i, (v / 256).tolist(), int(n), "x", 1) for i, (v, n) in enumerate(zip(x, labels, strict=True))]
    odd = [None, [], [None] + [0.1] * 7, [math.nan] + [0.1] * 7, [math.inf] + [0.1] * 7, [1e30] + [0.1] * 7, [1.0]]
    table += [(1000 + i, v, 1, "x", 1) for i, v in enumerate(odd)] + [(1100, [1.0] * 8, None, "x", 1), (None, [1.0] * 8, 1, "x", 1), table[20]]
    vectors = spark.createDataFrame(table, SCHEMA).repartition(5)
    expected = all_pairs({i: (v, int(n)) for i, (v, n) in enumerate(zip(x.tolist(), labels, strict=True))}, 20)
    assert len(expected) > 300
    assert sorted(map(tuple, negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == expected
    monkeypatch.setattr(negatives, "ANCHORS", 10)  # several slices
    assert sorted(map(tuple, negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == expected


def test_tables_without_negatives(spark):
    for rows in [], [(1, [1.0, 2.0], 3, "x", 1)], [(1, [1.0], 3, "x", 1), (2, [1.0], 3, "x", 1)]:
        assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
