"""Approximate and set-based reports against exact brute-force answers."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from meterflow.plans import reports


def trips_py(data_dir):
    import os

    return pq.read_table(os.path.join(data_dir, "trip_records.parquet")).to_pylist()


def duration(p, d):
    if p is None or d is None:
        return None
    s = (d - p).total_seconds()
    return round(s / 60.0, 2) if 6 <= s <= 86400 else None


def trip_id(p, d):
    import hashlib

    if p is None or d is None:
        return None
    text = f"{p:%Y-%m-%d %H:%M:%S}_{d:%Y-%m-%d %H:%M:%S}"
    return "trip_" + hashlib.md5(text.encode()).hexdigest()[:8]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = collections.defaultdict(set)
    for r in trips_py(sf001):
        t = trip_id(r["pickup_datetime"], r["dropoff_datetime"])
        if t is not None:
            exact[r["pickup_datetime"].date()].add(t)
    got = {r["pickup_day"]: r["distinct_trip_ids"] for r in reports.approx_distinct_trip_ids_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_duration_quantiles(spark, odd):
    per_day = collections.defaultdict(list)
    for r in trips_py(odd):
        d = duration(r["pickup_datetime"], r["dropoff_datetime"])
        if d is not None and r["pickup_datetime"] is not None:
            per_day[r["pickup_datetime"].date()].append(d)
    got = reports.duration_quantiles_daily(spark, odd).collect()
    assert {r["pickup_day"] for r in got} == set(per_day)
    for r in got:
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert within_rank(per_day[r["pickup_day"]], q, r[name]), (r, name)


def test_fare_quantiles(spark, odd):
    per_hour = collections.defaultdict(list)
    for r in trips_py(odd):
        f = r["fare_amount"]
        if r["pickup_datetime"] is not None and f is not None and not math.isnan(f):
            per_hour[r["pickup_datetime"].hour].append(f)
    got = reports.fare_quantiles_by_hour(spark, odd).collect()
    assert {r["pickup_hour"] for r in got} == set(per_hour)
    for r in got:
        assert within_rank(per_hour[r["pickup_hour"]], 0.5, r["p50"])
        assert within_rank(per_hour[r["pickup_hour"]], 0.95, r["p95"])


def key(r, cols):
    return tuple(("nan",) if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retried_file_copies_brute_force(spark, scale):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols = [c for c in pq.read_schema(os.path.join(data_dir, "trip_records.parquet")).names if c != "file_path"]
    content = collections.defaultdict(collections.Counter)
    for r in trips_py(data_dir):
        content[r["file_path"]][key(r, cols)] += 1
    landed = {r["file_path"]: r["landed_at"] for r in pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()}
    expected = {}
    files = sorted(content)
    for f in files:
        same = [g for g in files if content[g] == content[f]]
        orig = min(same, key=lambda g: (landed.get(g), g))
        if len(same) > 1 and orig != f:
            expected[f] = (orig, sum(content[f].values()))
    got = {r["file_path"]: (r["original_path"], r["rows"]) for r in reports.retried_file_copies(spark, data_dir).collect()}
    assert got == expected


def test_a_near_copy_is_not_a_copy(spark):
    from meterflow.operators.duplicates import retried_file_copies

    # Made-up rows: b.csv repeats a.csv exactly, c.csv differs in one multiplicity.
    rows = [("a.csv", 1.0), ("a.csv", 1.0), ("a.csv", 2.0), ("b.csv", 1.0), ("b.csv", 2.0), ("b.csv", 1.0),
            ("c.csv", 1.0), ("c.csv", 2.0), ("c.csv", 2.0), ("d.csv", float("nan")), ("e.csv", float("nan")),
            ("f.csv", 0.0), ("g.csv", -0.0)]
    trips = spark.createDataFrame(rows, "file_path string, v double")
    landed = spark.createDataFrame(
        [(f, __import__("datetime").datetime(2024, 1, i + 1)) for i, f in enumerate(["a.csv", "b.csv", "c.csv", "d.csv", "e.csv", "f.csv", "g.csv"])],
        "file_path string, landed_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in retried_file_copies(trips, landed, ["v"]).collect())
    assert got == [("b.csv", "a.csv", 3), ("e.csv", "d.csv", 1), ("g.csv", "f.csv", 1)]
