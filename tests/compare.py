"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trip_records", "landing_files", "landing_lines", "processed_trips"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a == ("nan",) or b == ("nan",):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if a == ("nan",) or b == ("nan",):
        return a == b
    return a == b


def same_rows(spark_rows, duck_rows, ordered=False):
    """True when both hold the same rows (as multisets unless ``ordered``)."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
