"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The 11 columns a landed trip CSV must carry, in their standard header order.
RAW_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

RAW_TYPES = {
    "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(),
    "pickup_longitude": T.DoubleType(),
    "pickup_latitude": T.DoubleType(),
    "dropoff_longitude": T.DoubleType(),
    "dropoff_latitude": T.DoubleType(),
    "passenger_count": T.IntegerType(),
    "trip_distance": T.DoubleType(),
    "fare_amount": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "total_amount": T.DoubleType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in RAW_COLUMNS])

# Columns the source system adds beyond the 11 raw columns.
EXTRA_TYPES = {"vendor_id": T.IntegerType(), "airport_fee": T.DoubleType()}

# trip_records: one row per landed data line, with the landing object it came from.
TRIP_RECORD_COLUMNS = ["file_path", "vendor_id"] + RAW_COLUMNS + ["airport_fee"]

# The value columns of a landed row: everything except the landing object.
TRIP_VALUE_COLUMNS = [c for c in TRIP_RECORD_COLUMNS if c != "file_path"]

# Layout of the CSV files landed for streaming ingest: the 11 raw columns first,
# then the source's extra columns, so a positional reader of the 11 raw columns
# and a reader of all 13 agree.
LANDED_COLUMNS = RAW_COLUMNS + ["vendor_id", "airport_fee"]
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, RAW_TYPES.get(c) or EXTRA_TYPES[c], True) for c in LANDED_COLUMNS]
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), True),
        T.StructField("pickup_time_utc", T.TimestampNTZType(), True),
        T.StructField("pickup_time_local", T.StringType(), True),
        T.StructField("dropoff_time_utc", T.TimestampNTZType(), True),
        T.StructField("dropoff_time_local", T.StringType(), True),
        T.StructField("trip_duration_minutes", T.DoubleType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("trip_distance_miles", T.DoubleType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("pickup_hour", T.IntegerType(), True),
        T.StructField("pickup_day_of_week", T.IntegerType(), True),
        T.StructField("season", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("is_valid_coordinates", T.BooleanType(), True),
        T.StructField("is_valid_fare", T.BooleanType(), True),
    ]
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Stored with rows that came from another month's landing folder than that of their pickup: that period.
ORIGIN_COLUMN = "landing_period"
STORED_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField(ORIGIN_COLUMN, T.StringType(), True)])

# Partition layout of the processed table.
PARTITION_COLUMNS = ["year", "month", "date"]
PARTITION_SCHEMA = T.StructType([ENRICHED_SCHEMA[c] for c in PARTITION_COLUMNS])

DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_day", T.DateType(), True),
        T.StructField("total_trips", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_distance", T.DoubleType(), True),
        T.StructField("avg_passengers", T.DoubleType(), True),
    ]
)
