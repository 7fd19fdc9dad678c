"""What the fleet is doing: trips under way at once, trips that could share a taxi, and what trips between two parts of the city cost."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import trips as fx
from meterflow.operators.enrich import enrich_trips
from meterflow.schemas import TRIP_VALUE_COLUMNS

HOUR = 3600
EARTH_RADIUS_KM = 6371.0
#: Width of the cells in which trips are compared, as a multiple of how far apart two may be: above 2. Wider cells
#: hold more trips to compare, narrower ones put a trip into more cells.
WIDE_CELLS = 4
POSITION = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def _seconds(ts: str) -> Column:
    return F.unix_seconds(F.col(ts).cast("timestamp"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """For every clock hour with trips, the most that were under way at once and the mean over its seconds.

    A trip is under way from its pickup up to, but not including, its dropoff; times are whole seconds.
    Trips without a valid duration are left out, and repeated rows count once. Starts and ends are added
    up for each second before they are put in order, so an hour has at most 3,601 of them.
    """
    valid = fx.trip_duration_minutes("pickup_datetime", "dropoff_datetime").isNotNull()
    distinct = trips.where(valid).select(*TRIP_VALUE_COLUMNS).distinct()
    spans = distinct.select(_seconds("pickup_datetime").alias("start"), _seconds("dropoff_datetime").alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    in_hours = spans.withColumn("hour", F.explode(hours))
    begins = F.greatest(F.col("start") - F.col("hour") * HOUR, F.lit(0))
    ends = F.least(F.col("end") - F.col("hour") * HOUR, F.lit(HOUR))
    changes = F.array(
        F.struct(begins.alias("second"), F.lit(1).alias("change")), F.struct(ends.alias("second"), F.lit(-1).alias("change"))
    )
    changed = in_hours.select("hour", F.explode(changes).alias("c")).groupBy("hour", "c.second").agg(F.sum("c.change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return (
        changed.withColumn("under_way", so_far)
        .groupBy("hour")
        .agg(F.max("under_way").alias("peak_trips"), (-F.sum(F.col("change") * F.col("second")) / HOUR).alias("mean_trips"))
        .select(F.timestamp_seconds(F.col("hour") * HOUR).cast("timestamp_ntz").alias("hour_start"), "peak_trips", "mean_trips")
    )


def route_fares(trips: DataFrame) -> DataFrame:
    """Number of trips, median fare and median minutes from each area to each other one.

    An area is a position rounded to 2 places. Only valid trips count, and repeated rows count once. The
    median is the value at rank ceil(n / 2). Medians are taken from counts of different values, of which
    valid fares and durations have at most a million, however many trips a route has.
    """
    valid = F.col("is_valid_coordinates") & F.col("is_valid_fare") & F.col("trip_duration_minutes").isNotNull()
    distinct = enrich_trips(trips.select(*TRIP_VALUE_COLUMNS).distinct()).where(valid)
    area = [fx.round2(c).alias(c) for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")]
    return distinct.groupBy(*area).agg(
        F.count("*").alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount)").alias("median_fare"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_minutes)").alias("median_minutes"),
    )


def _kilometres(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Length of the great circle between two points given in degrees."""
    across, along = F.radians(latitude_b - latitude_a) / 2, F.radians(longitude_b - longitude_a) / 2
    chord = F.pow(F.sin(across), 2) + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * F.pow(F.sin(along), 2)
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def shareable_trips(trips: DataFrame, minutes: float = 5, kilometres: float = 1) -> DataFrame:
    """For every pickup day, its trips and how many of them could have shared a taxi with another trip.

    Two trips could if their pickup times are at most ``minutes`` apart and both their pickup and their dropoff
    points at most ``kilometres``; both limits are above 0. Trips without a pickup time or outside the city are left
    out, and rows with one pickup time and the same points are one trip.

    Trips are first counted in cells so small that any two in a cell could share. Only a trip alone in its cell
    is compared with others, and few such cells lie near any trip, so the comparisons grow with the
    trips, however crowded a place is.
    """
    when = F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    valid = F.col("pickup_datetime").isNotNull() & fx.trip_coordinates_valid(*POSITION)
    rows = trips.where(valid).select(fx.pickup_day("pickup_datetime").alias("pickup_day"), when.alias("time"), *POSITION)
    values = ["time", *POSITION]

    apart = int(minutes * 60_000_000)
    north = math.degrees(kilometres / EARTH_RADIUS_KM)
    # A degree of longitude is longest in the south of the city and shortest in its north.
    east = [north / math.cos(math.radians(latitude)) for latitude in (fx.LAT_MIN, fx.LAT_MAX)]
    within = [apart, *[0.999 * math.sqrt(0.5) * side for side in (north, east[0])] * 2]
    reach = [apart, *[1.001 * side for side in (north, east[1])] * 2]

    small = [F.floor(F.col(c) / size).alias(f"cell_{c}") for c, size in zip(values, within)]
    cells = rows.distinct().groupBy("pickup_day", *small).agg(F.count("*").alias("trips"), *[F.min(c).alias(c) for c in values])
    crowded = cells.select("pickup_day", "trips", F.when(F.col("trips") > 1, F.col("trips")).otherwise(0).alias("shareable_trips"))

    # Cells several times as wide as trips may be apart: whatever a trip could share with lies in one of at most
    # two, each way, and mostly in its own. A cell goes by one hash; trips of two cells that meet by it don't match.
    wide = [WIDE_CELLS * r for r in reach]
    near = cells.where("trips = 1").select(*[F.col(c).alias(f"own_{c}") for c in values])
    for c, r, width in zip(values, reach, wide):
        sides = F.array(*[F.floor((F.col(f"own_{c}") + side) / width) for side in (-r, r)])
        near = near.withColumn(f"wide_{c}", F.explode(F.array_distinct(sides)))
    near = near.select(F.xxhash64(*[f"wide_{c}" for c in values]).alias("cell"), *[f"own_{c}" for c in values])
    others = rows.select(F.xxhash64(*[F.floor(F.col(c) / width) for c, width in zip(values, wide)]).alias("cell"), *values)
    own = [F.col(f"own_{c}") for c in values]
    matches = (
        (F.abs(F.col("time") - own[0]) <= apart)
        & (_kilometres(own[1], own[2], *[F.col(c) for c in POSITION[:2]]) <= kilometres)
        & (_kilometres(own[3], own[4], *[F.col(c) for c in POSITION[2:]]) <= kilometres)
        & ~reduce(and_, [F.col(c) == o for c, o in zip(values, own)])
    )
    alone = near.join(others, (near["cell"] == others["cell"]) & matches, "left_semi").select(*own).distinct()
    day = fx.pickup_day(F.timestamp_micros("own_time").cast("timestamp_ntz")).alias("pickup_day")
    found = alone.select(day, F.lit(0).alias("trips"), F.lit(1).alias("shareable_trips"))
    return crowded.union(found).groupBy("pickup_day").agg(*[F.sum(c).alias(c) for c in ("trips", "shareable_trips")])
