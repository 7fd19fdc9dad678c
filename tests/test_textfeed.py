"""The text-feed parse against a plain-Python reading of the same lines."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from meterflow.plans import text_feed
from meterflow.schemas import RAW_COLUMNS

TS = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
NUM = re.compile(r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$")


def py_ts(s):
    m = TS.match(s)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def py_num(s):
    return float(s) if NUM.match(s) else None


def py_count(s):
    v = py_num(s)
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    v = int(v)
    return v if -(2**31) <= v < 2**31 else None


def py_header(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return line.split(",")


def brute_force(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "landing_lines.parquet")).to_pylist()
    headers = {r["file_path"]: py_header(r["line"]) for r in rows if r["line_no"] == 1}
    out = {}
    for r in rows:
        h = headers.get(r["file_path"])
        if r["line_no"] == 1 or h is None or any(c not in h for c in RAW_COLUMNS):
            continue
        line = re.sub(r"[\r \t]+$", "", r["line"])
        if line == "":
            continue
        fields = line.split(",")
        values, bad = [], False
        for c in RAW_COLUMNS:
            i = h.index(c)
            text = fields[i].strip(" ") if i < len(fields) else ""
            if text == "":
                values.append(None)
                continue
            if c.endswith("datetime"):
                v = py_ts(text)
            elif c == "passenger_count":
                v = py_count(text)
            else:
                v = py_num(text)
            bad = bad or v is None
            values.append(v)
        corrupt = len(fields) != len(h) or bad
        reason = "fields" if len(fields) != len(h) else ("value" if bad else None)
        out[(r["file_path"], r["line_no"])] = (values, corrupt, reason, r["line"])
    return headers, out


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, expected = brute_force(data_dir)
    got = {(r["file_path"], r["line_no"]): r for r in text_feed.landing_lines_parse(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, (values, corrupt, _, _) in expected.items():
        row = got[key]
        assert all(same_value(row[c], v) for c, v in zip(RAW_COLUMNS, values)), (key, row, values)
        assert row["is_corrupt"] == corrupt, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrupt_records_match_plain_python(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, expected = brute_force(data_dir)
    want = sorted((k[0], k[1], v[3], v[2]) for k, v in expected.items() if v[1])
    got = sorted(tuple(r) for r in text_feed.corrupt_records(spark, data_dir).collect())
    assert got == want


def test_required_columns_match_plain_python(spark, sf001):
    headers, _ = brute_force(sf001)
    got = {(r["file_path"], r["column_name"]): (r["present"], r["position"]) for r in text_feed.required_columns(spark, sf001).collect()}
    assert len(got) == len(headers) * len(RAW_COLUMNS)
    for f, h in headers.items():
        for c in RAW_COLUMNS:
            assert got[(f, c)] == ((True, h.index(c) + 1) if c in h else (False, None))


def test_rejected_files_are_reported_with_missing_names(spark, sf001):
    from meterflow.sources import textfeed

    lines = text_feed.landing_lines(spark, sf001)
    rejected = {r["file_path"]: list(r["missing_columns"]) for r in textfeed.rejected_files(lines).collect()}
    headers, _ = brute_force(sf001)
    expected = {f: [c for c in RAW_COLUMNS if c not in h] for f, h in headers.items() if any(c not in h for c in RAW_COLUMNS)}
    assert rejected == expected
    assert expected, "the feed has files with broken headers"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_feed_etl_rows(spark, scale):
    from pyspark.sql import functions as F

    from meterflow.operators.enrich import enrich_trips

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = text_feed.text_feed_etl(spark, data_dir, 2024, 3)
    _, expected = brute_force(data_dir)
    assert out.count() == sum(1 for k in expected if k[0].startswith("landing/2024/03/"))
    assert len(out.columns) == 24 and out.columns[-1] == "is_corrupt"
    parsed = text_feed.landing_lines_parse(spark, data_dir).where(F.col("file_path").startswith("landing/2024/03/"))
    want = enrich_trips(parsed, keep=["is_corrupt"])
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_timestamp_parse_of_feed_fields(spark, odd):
    from meterflow.plans import row_functions

    for r in row_functions.timestamp_parse(spark, odd).collect():
        for text, value in [(r["pickup_text"], r["pickup_datetime"]), (r["dropoff_text"], r["dropoff_datetime"])]:
            assert value == (py_ts(text) if text is not None else None), r
