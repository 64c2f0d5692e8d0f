"""Small hand-built inputs in the raw table shapes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareweather.schemas import LANDING_SCHEMA, RAW_TRIP_SCHEMA

TRIP_DEFAULTS = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2022, 1, 3, 8, 0, 0),
    "tpep_dropoff_datetime": datetime(2022, 1, 3, 8, 20, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 48,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 24.3,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "source_file": "yellow_tripdata_2022-01.parquet",
}


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw trip rows; unspecified columns take ordinary values."""
    data = [tuple({**TRIP_DEFAULTS, **r}[f.name] for f in RAW_TRIP_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, RAW_TRIP_SCHEMA)


def landing(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landing rows of (object_key, landed_at, run_id, body)."""
    return spark.createDataFrame(rows, LANDING_SCHEMA)
