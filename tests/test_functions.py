"""Scalar rules of the enrichment, checked as DataFrame expressions."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from meterflow.functions import parsing as px
from meterflow.functions import trips as fx


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


DURATION_CASES = [
    ("2024-06-30 23:59:57", "2024-07-01 00:00:02", None),  # 5 s
    ("2024-06-30 23:59:57", "2024-07-01 00:00:03", 0.1),  # 6 s, the least
    ("2024-02-28 12:00:00", "2024-02-29 12:00:00", 1440.0),  # a day, the most
    ("2024-02-28 12:00:00", "2024-02-29 12:00:01", None),
    ("2024-09-02 17:11:20", "2024-09-02 17:19:00", 7.67),
    ("2024-09-02 17:19:00", "2024-09-02 17:11:20", None),
    ("2024-09-02 17:11:20", "2024-09-02 17:11:20", None),
    ("2024-09-02 17:11:20", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("pickup,dropoff,expected", DURATION_CASES)
def test_duration_from_timestamps(spark, pickup, dropoff, expected):
    got = one(spark, [(ts(pickup), ts(dropoff))], "p timestamp_ntz, d timestamp_ntz", fx.trip_duration_minutes("p", "d"))
    assert got == [expected]


def test_duration_from_text_goes_through_the_strict_parser(spark):
    rows = [("2024-11-03 21:04:00", "2024-11-03 21:16:30"), ("soon", "2024-11-03 21:16:30"), ("2024-11-3 21:4:0", "2024-11-03 21:16:30")]
    got = one(spark, rows, "p string, d string", fx.trip_duration_minutes(px.parse_timestamp("p"), px.parse_timestamp("d")))
    assert got == [12.5, None, 12.5]


@pytest.mark.parametrize(
    "month,season",
    [(12, "Winter"), (1, "Winter"), (2, "Winter"), (3, "Spring"), (4, "Spring"), (5, "Spring"),
     (6, "Summer"), (7, "Summer"), (8, "Summer"), (9, "Fall"), (10, "Fall"), (11, "Fall")],
)
def test_season(spark, month, season):
    assert one(spark, [(dt.datetime(2024, month, 15, 12, 0),)], "p timestamp_ntz", fx.season("p")) == [season]


def test_season_null_and_junk(spark):
    got = one(spark, [(None,), ("invalid",)], "p string", fx.season(px.parse_timestamp("p")))
    assert got == [None, None]


def test_trip_id(spark):
    times = [("2024-05-19 06:07:08", "2024-05-19 06:20:00"), ("2024-05-19 06:07:08", "2024-05-19 06:20:01"), (None, "2024-05-19 06:20:00"), ("2024-05-19 06:07:08", None)]
    got = one(spark, [(ts(p), ts(d)) for p, d in times], "p timestamp_ntz, d timestamp_ntz", fx.trip_id("p", "d"))
    assert got == [f"trip_{hashlib.md5(f'{p}_{d}'.encode()).hexdigest()[:8]}" if p and d else None for p, d in times]


NAN = float("nan")
COORD_CASES = [
    *[(lat, lon, True) for lat in (40.4, 40.65, 41.0) for lon in (-74.3, -73.9, -73.7)],  # edges count
    *[(lat, -73.9, False) for lat in (40.3999, 41.0001, 0.0, -40.65, NAN, None)],
    *[(40.65, lon, False) for lon in (-74.3001, -73.6999, 0.0, 73.9, NAN, None)],
]


@pytest.mark.parametrize("lat,lon,expected", COORD_CASES)
def test_coordinates_in_bounds(spark, lat, lon, expected):
    assert one(spark, [(lat, lon)], "lat double, lon double", fx.coordinates_in_bounds("lat", "lon")) == [expected]


def test_coordinates_junk_text_is_false(spark):
    assert one(spark, [("invalid", "-73.98")], "lat string, lon string",
               fx.coordinates_in_bounds(F.col("lat").try_cast("double"), F.col("lon").try_cast("double"))) == [False]


@pytest.mark.parametrize(
    "amount,expected",
    [("0", True), ("-0.01", False), ("1e4", True), ("10000.01", False), ("7.3", True), ("NaN", False), ("3,50", False), (None, False)],
)
def test_amount_valid_on_text(spark, amount, expected):
    assert one(spark, [(amount,)], "a string", fx.amount_valid("a")) == [expected]


def test_amount_valid_on_doubles(spark):
    got = one(spark, [(12.5,), (-5.0,), (float("nan"),), (None,)], "a double", fx.amount_valid("a"))
    assert got == [True, False, False, False]


def test_fare_is_rounded_before_validation(spark):
    got = one(spark, [(-0.004,), (10000.004,), (-0.005,)], "a double", fx.amount_valid(fx.round2("a")))
    assert got == [True, True, False]


@pytest.mark.parametrize(
    "utc,local",
    [("2024-03-10 06:59:59", "2024-03-10 01:59:59"), ("2024-03-10 07:00:00", "2024-03-10 03:00:00"),
     ("2024-11-03 05:30:00", "2024-11-03 01:30:00"), ("2024-11-03 06:30:00", "2024-11-03 01:30:00"),
     ("2024-01-15 08:30:00", "2024-01-15 03:30:00")],
)
def test_local_time(spark, utc, local):
    assert one(spark, [(ts(utc),)], "t timestamp_ntz", fx.local_time("t")) == [local]


def test_local_time_in_utc_reproduces_the_input(spark):
    assert one(spark, [(ts("2024-01-15 08:30:00"),)], "t timestamp_ntz", fx.local_time("t", "UTC")) == ["2024-01-15 08:30:00"]


def test_local_time_looks_its_zone_up_once(spark):
    plan = spark.sql("SELECT id, timestamp_ntz'2024-01-15 08:30:00' + make_dt_interval(0, id) AS t FROM range(3)").select(fx.local_time("t"))
    assert "convert_timezone" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_round_half_away_from_zero_on_shortest_form(spark):
    got = one(spark, [(1.005,), (18.544999999999998,), (2.675,), (-2.675,), (float("nan"),), (None,)], "x double", fx.round2("x"))
    assert got[:4] == [1.01, 18.54, 2.68, -2.68]
    assert got[4] != got[4] and got[5] is None


@pytest.mark.parametrize(
    "text,expected",
    [("2024-01-15 08:30:00", ts("2024-01-15 08:30:00")), ("2024-3-5 7:04:09", ts("2024-03-05 07:04:09")),
     ("2024-03-05T07:04:09", None), ("2024-03-05 07:04:09.000", None), ("2024-03-05", None),
     ("2024-02-30 01:00:00", None), ("2024-03-05 24:00:00", None), ("2024-03-05 07:04:60", None),
     ("invalid", None), ("N/A", None), ("", None)],
)
def test_timestamp_parse(spark, text, expected):
    assert one(spark, [(text,)], "t string", px.parse_timestamp("t")) == [expected]


@pytest.mark.parametrize(
    "text,number,count",
    [("12.5", 12.5, 12), ("1e3", 1000.0, 1000), ("-1", -1.0, -1), ("1.7", 1.7, 1), ("2.0", 2.0, 2), ("-1.7", -1.7, -1),
     ("abc", None, None), ("1O.5", None, None), ("€12.50", None, None), ("null", None, None), ("two", None, None),
     (".5", 0.5, 0)],
)
def test_number_and_count_parse(spark, text, number, count):
    df = spark.createDataFrame([(text,)], "t string").select(px.parse_double("t"), px.parse_count("t"))
    assert tuple(df.first()) == (number, count)


def test_nan_parses_as_a_number_but_not_a_count(spark):
    n, c = spark.createDataFrame([("NaN",)], "t string").select(px.parse_double("t"), px.parse_count("t")).first()
    assert n != n and c is None


def test_passenger_count_truncates(spark):
    assert one(spark, [("2.0",), ("1.7",), ("two",), ("-1",)], "p string", fx.passenger_count("p")) == [2, 1, None, -1]


def test_period_of_path(spark):
    df = spark.createDataFrame([("landing/2024/03/a.csv",), ("s3://b/landing/2023/12/x.csv",), ("other/a.csv",)], "p string")
    got = [tuple(r) for r in df.select(*fx.period_of_path("p")).collect()]
    assert got == [(2024, 3), (2023, 12), (None, None)]


def test_text_that_ends_in_a_carriage_return_is_no_value(spark):
    assert one(spark, [("12.5\r",), ("12.5",)], "t string", px.parse_double("t")) == [None, 12.5]
