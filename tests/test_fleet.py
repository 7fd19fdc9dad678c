"""Trips that could share a taxi, against a comparison of all pairs."""

import datetime as dt
import math
import random

import pytest

from meterflow.operators import fleet

SCHEMA = "pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"


def kilometres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def all_pairs(rows, minutes, limit):
    inside = {r for r in rows if r[0] and all(x is not None and 40.4 <= x <= 41.0 for x in r[1::2]) and all(x is not None and -74.3 <= x <= -73.7 for x in r[2::2])}
    days = {}
    for a in inside:
        shares = any(
            a != b and abs(a[0] - b[0]) <= dt.timedelta(minutes=minutes) and kilometres(a[1:3], b[1:3]) <= limit and kilometres(a[3:], b[3:]) <= limit
            for b in inside
        )
        n, m = days.get(a[0].date(), (0, 0))
        days[a[0].date()] = (n + 1, m + shares)
    return days


@pytest.fixture(scope="module")
def rows():
    """Made-up trips around midnight: a crowded route, scattered ones, and odd rows."""
    draw = random.Random(5)
    start = dt.datetime(2024, 3, 1, 23, 30)
    trips = []
    for spread in [0.002] * 60 + [0.02] * 200 + [0.1] * 150:
        place = [round(middle + draw.uniform(-spread, spread), 4) for middle in (40.75, -73.98, 40.65, -73.8)]
        trips.append((start + dt.timedelta(seconds=draw.randrange(3600)), *place))
    one = (start, 40.95, -74.2, 40.45, -74.2)
    later = [(start + dt.timedelta(minutes=5, microseconds=n), *one[1:]) for n in (0, 1)]
    odd = [(None, *one[1:]), (start, math.nan, *one[2:]), (start, None, *one[2:]), (start, 10.0, *one[2:])]
    return [*trips, *trips[:50], one, one, *later, *odd]


@pytest.mark.parametrize("minutes, limit", [(5, 1), (1, 0.3), (20, 4)])
def test_shareable_trips_equal_all_pairs(spark, rows, minutes, limit):
    found = fleet.shareable_trips(spark.createDataFrame(rows, SCHEMA), minutes, limit).collect()
    assert {r["pickup_day"]: (r["trips"], r["shareable_trips"]) for r in found} == all_pairs(rows, minutes, limit)


def test_a_trip_never_shares_with_its_own_copies(spark, rows):
    copies = spark.createDataFrame(rows[:1] * 3, SCHEMA)
    assert [tuple(r)[1:] for r in fleet.shareable_trips(copies).collect()] == [(1, 0)]
    assert fleet.shareable_trips(copies.limit(0)).collect() == []
