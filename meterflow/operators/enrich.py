"""The trip enrichment: typed raw rows in, the 23-column processed trip table out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import trips as fx
from meterflow.schemas import ENRICHED_COLUMNS, RAW_COLUMNS


def enrichment_columns(local_tz: str = fx.LOCAL_TIME_ZONE) -> list:
    """The 23 output expressions over the 11 typed raw columns, in output order.

    Calendar parts and partition keys stay on the input (UTC) clock; only the two
    ``*_time_local`` strings are shown in ``local_tz``. The fare is rounded before it
    is validated, so -0.004 and 10000.004 count as valid fares.
    """
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    fare = fx.round2("fare_amount")
    return [
        fx.trip_id(p, d).alias("trip_id"),
        p.alias("pickup_time_utc"),
        fx.local_time(p, local_tz).alias("pickup_time_local"),
        d.alias("dropoff_time_utc"),
        fx.local_time(d, local_tz).alias("dropoff_time_local"),
        fx.trip_duration_minutes(p, d).alias("trip_duration_minutes"),
        F.col("pickup_latitude"),
        F.col("pickup_longitude"),
        F.col("dropoff_latitude"),
        F.col("dropoff_longitude"),
        fx.passenger_count("passenger_count").alias("passenger_count"),
        fx.round2("trip_distance").alias("trip_distance_miles"),
        fare.alias("fare_amount"),
        fx.round2("tip_amount").alias("tip_amount"),
        fx.round2("total_amount").alias("total_amount"),
        F.hour(p).alias("pickup_hour"),
        F.dayofweek(p).alias("pickup_day_of_week"),
        fx.season(p).alias("season"),
        F.year(p).alias("year"),
        F.month(p).alias("month"),
        F.date_format(p, fx.DATE_FORMAT).alias("date"),
        fx.trip_coordinates_valid(
            "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
        ).alias("is_valid_coordinates"),
        fx.amount_valid(fare).alias("is_valid_fare"),
    ]


def enrich_trips(raw: DataFrame, local_tz: str = fx.LOCAL_TIME_ZONE, keep: list[str] | None = None) -> DataFrame:
    """Derive the processed trip columns from the 11 typed raw columns.

    One output row per input row; nothing is filtered. ``keep`` names extra input
    columns (for example ``file_path``) to carry after the 23 columns.
    """
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    out = raw.select(*enrichment_columns(local_tz), *[F.col(c) for c in (keep or [])])
    return out


def validity_flags(enriched: DataFrame) -> DataFrame:
    """Add the three failure flags that the review reports use."""
    return enriched.withColumns(
        {
            "bad_coordinates": ~F.col("is_valid_coordinates"),
            "bad_fare": ~F.col("is_valid_fare"),
            "bad_duration": F.col("trip_duration_minutes").isNull(),
        }
    )


__all__ = ["enrich_trips", "enrichment_columns", "validity_flags", "ENRICHED_COLUMNS"]
