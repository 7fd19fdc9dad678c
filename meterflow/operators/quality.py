"""Data-quality reports. Each returns a DataFrame rather than logging, so a run can
store, assert on or alert from it. Counts for many columns come from one aggregate
(one scan, partial aggregation per task)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions import trips as fx


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of NULLs in each column, named like the column. NaN is not NULL."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def nan_columns(df: DataFrame) -> list[str]:
    """The double and int columns (not bigint) in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType))]


def nan_counts(df: DataFrame) -> DataFrame | None:
    """One row of NaN counts named ``{column}_nan`` over double and int columns.

    Returns None when the table has no such column. Int columns cannot hold NaN.
    """
    cols = nan_columns(df)
    if not cols:
        return None
    exprs = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.DoubleType):
            exprs.append(F.count_if(F.isnan(c)).cast("bigint").alias(f"{c}_nan"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias(f"{c}_nan"))
    return df.agg(*exprs)


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Lines the text-feed parse marks corrupt, with the line as stored and the reason."""
    return parsed.where(F.col("is_corrupt")).select(
        "file_path", "line_no", "line", F.col("corrupt_reason").alias("reason")
    )


def out_of_period_flags(file_path: str = "file_path", pickup: str = "pickup_datetime"):
    """(year, month, reason) for a landed row: reason is NULL when the pickup lies in the
    folder's month, else ``null_pickup``, ``before`` or ``after``."""
    year, month = fx.period_of_path(file_path)
    start, end = fx.month_start(year, month), fx.next_month_start(year, month)
    p = F.col(pickup)
    reason = (
        F.when(p.isNull(), F.lit("null_pickup"))
        .when(p < start, F.lit("before"))
        .when(p >= end, F.lit("after"))
    )
    return year, month, reason


def out_of_period_rows(trips: DataFrame) -> DataFrame:
    """Landed rows whose pickup is NULL or outside the month of their folder, with why."""
    year, month, reason = out_of_period_flags()
    return trips.select(
        "file_path", year.alias("year"), month.alias("month"), "pickup_datetime", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def landing_quality_profile(trips: DataFrame) -> DataFrame:
    """Per landed file: rows, missing times, NaN cells in double columns, rows failing
    each enrichment check and rows outside the folder's period. One scan, one aggregate."""
    doubles = [f.name for f in trips.schema.fields if isinstance(f.dataType, T.DoubleType)]
    _, _, reason = out_of_period_flags()
    coords_ok = fx.trip_coordinates_valid("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    flags = trips.select(
        "file_path",
        F.col("pickup_datetime").isNull().alias("null_pickup"),
        F.col("dropoff_datetime").isNull().alias("null_dropoff"),
        sum((F.isnan(c).cast("int") for c in doubles), F.lit(0)).alias("nan_values"),
        fx.trip_duration_minutes("pickup_datetime", "dropoff_datetime").isNull().alias("bad_duration"),
        (~coords_ok).alias("bad_coordinates"),
        (~fx.amount_valid(fx.round2("fare_amount"))).alias("bad_fare"),
        reason.isNotNull().alias("out_of_period"),
    )
    return flags.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_pickup").alias("null_pickup"),
        F.count_if("null_dropoff").alias("null_dropoff"),
        F.sum("nan_values").cast("bigint").alias("nan_values"),
        F.count_if("bad_duration").alias("bad_duration"),
        F.count_if("bad_coordinates").alias("bad_coordinates"),
        F.count_if("bad_fare").alias("bad_fare"),
        F.count_if("out_of_period").alias("out_of_period"),
    )


def row_count_audit(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows landed and rows stored per landing period.

    ``trips`` are the landed rows with their ``file_path``; ``stored`` has the ``rows`` that
    the monthly job stored for each ``year`` and ``month``. The job keeps every row, so a
    difference means that rows were lost or doubled on the way.
    """
    year, month = fx.period_of_path("file_path")
    files = trips.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    landed = files.groupBy(year.alias("year"), month.alias("month")).agg(F.sum("rows").alias("rows_in"))
    both = landed.join(stored.withColumnRenamed("rows", "rows_out"), ["year", "month"], "full")
    return both.select("year", "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_in", "rows_out")])


def reconcile(expected: DataFrame, stored: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """How far two tables agree as multisets of rows, for each value of the column ``by`` on either side.

    ``missing_rows`` are expected but not stored, ``extra_rows`` stored but not expected; a row expected
    three times and stored once is missing twice. Values compare as in grouping: NULL equals NULL, NaN
    equals NaN and -0.0 equals 0.0. Both sides are counted in one aggregation over their union, so
    repeated rows meet as one and no side is joined to the other.
    """
    sides = expected.select(*columns, F.lit(1).alias("expected"), F.lit(0).alias("stored")).union(
        stored.select(*columns, F.lit(0), F.lit(1))
    )
    rows = sides.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    short = F.col("expected") - F.col("stored")
    return rows.groupBy(by).agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(short, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-short, F.lit(0))).alias("extra_rows"),
    )
