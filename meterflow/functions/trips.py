"""Per-trip column expressions used by the enrichment job.

Every function returns a native Spark ``Column``; nothing here runs Python per
row, so whole-stage code generation covers the enrichment end to end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# New York City bounding box used to judge a position plausible (degrees).
LAT_MIN, LAT_MAX = 40.4, 41.0
LON_MIN, LON_MAX = -74.3, -73.7

# A fare (USD) is plausible between these bounds, inclusive.
AMOUNT_MIN, AMOUNT_MAX = 0.0, 10000.0

# Trip durations outside [6 s, 1 day] are treated as meter errors.
DURATION_MIN_SECONDS, DURATION_MAX_SECONDS = 6, 86400

LOCAL_TIME_ZONE = "America/New_York"

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "Winter": [12, 1, 2],
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Fall": [9, 10, 11],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_time(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text; NULL stays NULL."""
    return F.date_format(_col(ts), TIME_FORMAT)


def trip_id(pickup, dropoff) -> Column:
    """``trip_`` plus the first 8 hex digits of MD5 of ``{pickup}_{dropoff}``.

    NULL when either time is NULL (``concat`` propagates NULL, unlike
    ``concat_ws``). Only 32 bits of a hash of two times, so it is a label, not a key.
    """
    text = F.concat(format_time(pickup), F.lit("_"), format_time(dropoff))
    return F.concat(F.lit("trip_"), F.substring(F.md5(text), 1, 8))


def local_time(ts, tz: str = LOCAL_TIME_ZONE) -> Column:
    """The UTC wall time ``ts`` shown in zone ``tz`` as ``yyyy-MM-dd HH:mm:ss``."""
    # convert_timezone would look both zones up by name for every row.
    return format_time(F.from_utc_timestamp(_col(ts).cast("timestamp"), tz))


def duration_seconds(pickup, dropoff) -> Column:
    """Whole seconds from pickup to dropoff, on the wall clock."""
    return F.timestamp_diff("SECOND", _col(pickup), _col(dropoff))


def trip_duration_minutes(pickup, dropoff) -> Column:
    """Minutes to 2 places when the trip lasts 6 s to 1 day inclusive, else NULL."""
    secs = duration_seconds(pickup, dropoff)
    return F.when(
        secs.between(DURATION_MIN_SECONDS, DURATION_MAX_SECONDS),
        F.round(secs / F.lit(60.0), 2),
    )


def season(ts) -> Column:
    """Winter, Spring, Summer or Fall from the month of ``ts``; NULL for NULL."""
    m = F.month(_col(ts))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(m.isin(months), F.lit(name))
    return expr


def round2(c) -> Column:
    """Round half away from zero to 2 places on the shortest decimal form."""
    return F.round(_col(c), 2)


def coordinates_in_bounds(lat, lon, lat_bounds=(LAT_MIN, LAT_MAX), lon_bounds=(LON_MIN, LON_MAX)) -> Column:
    """True when the point lies in the box; NULL and NaN give false, never NULL."""
    lat, lon = _col(lat), _col(lon)
    inside = (
        lat.between(*lat_bounds)
        & lon.between(*lon_bounds)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )
    return F.coalesce(inside, F.lit(False))


def trip_coordinates_valid(p_lat, p_lon, d_lat, d_lon) -> Column:
    """Both pickup and dropoff positions are in bounds."""
    return coordinates_in_bounds(p_lat, p_lon) & coordinates_in_bounds(d_lat, d_lon)


def amount_valid(c, low: float = AMOUNT_MIN, high: float = AMOUNT_MAX) -> Column:
    """True when the value converts to a number in [low, high]; NULL, NaN and junk give false."""
    value = _col(c).try_cast("double")
    return F.coalesce(value.between(low, high) & ~F.isnan(value), F.lit(False))


def passenger_count(c) -> Column:
    """Passenger count as int, truncating fractions; junk gives NULL."""
    return _col(c).try_cast("double").try_cast("int")


def pickup_day(ts) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def period_of_path(path) -> tuple[Column, Column]:
    """(year, month) of a landing object path ``.../landing/YYYY/MM/<name>``."""
    p = _col(path)
    pattern = r"(^|/)landing/([0-9]{4})/([0-9]{2})/"
    year = F.regexp_extract(p, pattern, 2)
    month = F.regexp_extract(p, pattern, 3)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )


def month_start(year, month) -> Column:
    """First instant of a calendar month as a zoneless timestamp."""
    return F.make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(year, month) -> Column:
    """First instant of the month after (year, month)."""
    first = F.make_date(_col(year), _col(month), F.lit(1))
    return F.add_months(first, 1).cast("timestamp_ntz")
