"""Declared schemas of the raw inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*spec: tuple[str, object]) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in spec]


# Raw trip records as landed in monthly files.
RAW_TRIP_SCHEMA = StructType(
    _fields(
        ("VendorID", LongType()),
        ("tpep_pickup_datetime", TimestampNTZType()),
        ("tpep_dropoff_datetime", TimestampNTZType()),
        ("passenger_count", DoubleType()),
        ("trip_distance", DoubleType()),
        ("RatecodeID", DoubleType()),
        ("store_and_fwd_flag", StringType()),
        ("PULocationID", LongType()),
        ("DOLocationID", LongType()),
        ("payment_type", LongType()),
        ("fare_amount", DoubleType()),
        ("extra", DoubleType()),
        ("mta_tax", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tolls_amount", DoubleType()),
        ("improvement_surcharge", DoubleType()),
        ("total_amount", DoubleType()),
        ("congestion_surcharge", DoubleType()),
        ("airport_fee", DoubleType()),
        ("source_file", StringType()),
    )
)

_CONDITION = StructType(
    _fields(("id", IntegerType()), ("main", StringType()), ("description", StringType()), ("icon", StringType()))
)

# One fetched weather document; ``weather`` is a list whose first element is the main condition.
WEATHER_DOC_SCHEMA = StructType(
    _fields(
        ("coord", StructType(_fields(("lon", DoubleType()), ("lat", DoubleType())))),
        ("weather", ArrayType(_CONDITION)),
        ("base", StringType()),
        (
            "main",
            StructType(
                _fields(
                    ("temp", DoubleType()),
                    ("feels_like", DoubleType()),
                    ("temp_min", DoubleType()),
                    ("temp_max", DoubleType()),
                    ("pressure", IntegerType()),
                    ("humidity", IntegerType()),
                )
            ),
        ),
        ("visibility", IntegerType()),
        ("wind", StructType(_fields(("speed", DoubleType()), ("deg", IntegerType()), ("gust", DoubleType())))),
        ("clouds", StructType(_fields(("all", IntegerType())))),
        ("dt", LongType()),
        (
            "sys",
            StructType(
                _fields(
                    ("type", IntegerType()),
                    ("id", IntegerType()),
                    ("country", StringType()),
                    ("sunrise", LongType()),
                    ("sunset", LongType()),
                )
            ),
        ),
        ("timezone", IntegerType()),
        ("id", IntegerType()),
        ("name", StringType()),
        ("cod", IntegerType()),
        ("simulated", BooleanType()),
        ("weather_category", StringType()),
        ("hour_of_day", IntegerType()),
        ("day_of_week", IntegerType()),
    )
)

# The same document with ``weather`` as a single object instead of a list.
WEATHER_DOC_OBJECT_SCHEMA = StructType(
    [StructField("weather", _CONDITION, True) if f.name == "weather" else f for f in WEATHER_DOC_SCHEMA.fields]
)

# Fetched documents as stored with their delivery metadata.
WEATHER_DOCS_TABLE_SCHEMA = StructType(
    _fields(("source_file", StringType()), ("run_id", LongType()), ("landed_at", TimestampNTZType()))
    + WEATHER_DOC_SCHEMA.fields
)

# One delivered weather file, body kept as text.
LANDING_SCHEMA = StructType(
    _fields(
        ("object_key", StringType()),
        ("landed_at", TimestampNTZType()),
        ("run_id", LongType()),
        ("body", StringType()),
    )
)

FACT_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "distance_km",
    "distance_bucket",
    "fare_amount",
    "tip_amount",
    "tip_percentage",
    "payment_type",
    "pickup_hour",
    "pickup_day_of_week",
    "passenger_count",
    "pickup_location_id",
    "dropoff_location_id",
]

FACT_SCHEMA = StructType(
    _fields(
        ("pickup_datetime", TimestampNTZType()),
        ("dropoff_datetime", TimestampNTZType()),
        ("trip_duration_minutes", DoubleType()),
        ("distance_km", DoubleType()),
        ("distance_bucket", StringType()),
        ("fare_amount", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tip_percentage", DoubleType()),
        ("payment_type", StringType()),
        ("pickup_hour", IntegerType()),
        ("pickup_day_of_week", IntegerType()),
        ("passenger_count", IntegerType()),
        ("pickup_location_id", IntegerType()),
        ("dropoff_location_id", IntegerType()),
    )
)

# Field descriptions carried as column comments when a table is conformed.
FACT_COMMENTS = {
    "pickup_datetime": "Meter on, wall-clock time",
    "dropoff_datetime": "Meter off, wall-clock time",
    "trip_duration_minutes": "Whole seconds between pickup and drop-off, in minutes",
    "distance_km": "Trip distance in kilometres",
    "distance_bucket": "0-2 km, 2-5 km or >5 km",
    "fare_amount": "Metered fare, USD",
    "tip_amount": "Tip, USD",
    "tip_percentage": "Tip as a percentage of the fare",
    "payment_type": "Payment method label",
    "pickup_hour": "Hour of pickup, 0-23",
    "pickup_day_of_week": "Weekday of pickup, 1 = Sunday",
    "passenger_count": "Riders keyed in by the driver",
    "pickup_location_id": "Pickup zone",
    "dropoff_location_id": "Drop-off zone",
}

WEATHER_COLUMNS = [
    "timestamp",
    "temperature",
    "humidity",
    "wind_speed",
    "weather_condition",
    "weather_description",
    "weather_category",
    "hour_of_day",
    "day_of_week",
]

DIM_WEATHER_SCHEMA = StructType(
    _fields(
        ("timestamp", TimestampNTZType()),
        ("temperature", DoubleType()),
        ("humidity", IntegerType()),
        ("wind_speed", DoubleType()),
        ("weather_condition", StringType()),
        ("weather_description", StringType()),
        ("weather_category", StringType()),
        ("hour_of_day", IntegerType()),
        ("day_of_week", IntegerType()),
    )
)

LOADED_WEATHER_SCHEMA = StructType([StructField("id", LongType(), True)] + DIM_WEATHER_SCHEMA.fields)

WEATHER_COMMENTS = {
    "timestamp": "Observation time, wall-clock",
    "temperature": "Degrees Celsius",
    "humidity": "Relative humidity, percent",
    "wind_speed": "Metres per second",
    "weather_condition": "Main condition",
    "weather_description": "Condition text",
    "weather_category": "Clear, Rainy, Snowy or Other",
    "hour_of_day": "Hour of the observation, 0-23",
    "day_of_week": "Weekday of the observation, 1 = Sunday",
}

ENRICHED_COLUMNS = FACT_COLUMNS + ["temperature", "humidity", "wind_speed", "weather_condition", "weather_category"]
