"""Staging and revenue aggregates: the daily mart and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import trips as fx
from meterflow.schemas import RAW_COLUMNS, RAW_TYPES


def staging_cast(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The 11 raw columns cast to timestamp, double and int; extra columns dropped.

    ``strict=True`` fails the query on a value that does not convert, whatever the
    session's ANSI setting; ``strict=False`` turns such values into NULL.
    Fractional passenger counts are truncated.
    """
    cols = []
    for c in RAW_COLUMNS:
        t = RAW_TYPES[c]
        src = F.col(c)
        if t.simpleString() == "int":
            cast = src.try_cast("double").try_cast("int")
        else:
            cast = src.try_cast(t)
        if strict:
            message = F.concat(F.lit(f"cannot convert {c} value '"), src.cast("string"), F.lit(f"' to {t.simpleString()}"))
            cast = F.when(src.isNotNull() & cast.isNull(), F.raise_error(message).cast(t)).otherwise(cast)
        cols.append(cast.alias(c))
    return raw.select(*cols)


def daily_revenue(staged: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean distance and mean passengers.

    NULL pickups form one group; sums and means skip NULLs and turn NaN on any NaN;
    nothing is filtered or rounded. Ordered by day, NULL last. The aggregate runs as
    a partial (map-side) and a final hash aggregate, so a very busy day does not
    land whole in one task.
    """
    return (
        staged.groupBy(fx.pickup_day("pickup_datetime").alias("pickup_day"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("passenger_count").alias("avg_passengers"),
        )
        .orderBy(F.asc_nulls_last("pickup_day"))
    )


def top_revenue_days(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the highest revenue, ties to the earlier day, ranked 1..n.

    Days with NULL day or NULL/NaN revenue are left out. ``orderBy`` + ``limit``
    plans as a distributed top-k; only ``n`` rows are ranked at the end.
    """
    kept = mart.where(
        F.col("pickup_day").isNotNull() & F.col("total_revenue").isNotNull() & ~F.isnan("total_revenue")
    )
    order = [F.desc("total_revenue"), F.asc("pickup_day")]
    top = kept.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pickup_day",
        "total_revenue",
        "total_trips",
    )


def rolling_revenue(mart: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day trips and revenue for each day of the daily table.

    Each day's totals are fanned out to the ``days`` days they count toward and
    re-aggregated by target day, then kept only for days present in the table.
    This is a hash aggregate, so it spreads over all tasks instead of one
    unpartitioned window.
    """
    base = mart.where(F.col("pickup_day").isNotNull()).select("pickup_day", "total_trips", "total_revenue")
    fanned = base.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "total_trips", "total_revenue", "pickup_day"
    ).select(F.date_add("pickup_day", F.col("k")).alias("pickup_day"), "total_trips", "total_revenue")
    rolled = fanned.groupBy("pickup_day").agg(
        F.sum("total_trips").cast("bigint").alias("trips_7d"),
        F.sum("total_revenue").alias("revenue_7d"),
    )
    return rolled.join(base.select("pickup_day"), "pickup_day", "left_semi")


def daily_from_enriched(processed: DataFrame) -> DataFrame:
    """Per ``date`` of the processed table: trips, revenue, mean distance, passengers and duration."""
    return processed.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance_miles").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def monthly_revenue(processed: DataFrame) -> DataFrame:
    """Per (year, month) of the processed table: trips, revenue, tips and mean duration."""
    return processed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def seasonal_summary(processed: DataFrame) -> DataFrame:
    """Per season: trips, revenue, mean duration and the share of valid fares."""
    return processed.groupBy("season").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        (F.count_if(F.col("is_valid_fare")) / F.count(F.lit(1))).alias("valid_fare_share"),
    )


def validity_by_month(processed: DataFrame) -> DataFrame:
    """Per (year, month): rows passing each validity check and all of them."""
    coords = F.col("is_valid_coordinates")
    fare = F.col("is_valid_fare")
    dur = F.col("trip_duration_minutes").isNotNull()
    return processed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(coords).alias("valid_coordinates"),
        F.count_if(fare).alias("valid_fare"),
        F.count_if(dur).alias("valid_duration"),
        F.count_if(coords & fare & dur).alias("all_valid"),
    )
