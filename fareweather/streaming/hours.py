"""Hourly trip figures beside the observed weather, while trip and weather files both keep arriving.

Each micro-batch of trips is reduced to partial sums per clock hour, and these are stored.
Reading adds them up and joins the ingested weather, so a late trip or reading
changes its hour however old that is, and neither stream waits for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from fareweather.config import TripRules
from fareweather.functions import hour_start
from fareweather.streaming.batches import compact_batches, read_batches, store_batch
from fareweather.streaming.trips import start_on_trip_files
from fareweather.streaming.weather import read_ingested, start_weather_ingest

PARTIAL_SUMS_SCHEMA = StructType([
    StructField("hour_start", TimestampNTZType(), True),
    StructField("trips", LongType(), True),
    StructField("minutes", DoubleType(), True),
    StructField("tip_percentages", DoubleType(), True),
    StructField("with_tip_percentage", LongType(), True),
])


def _added_up(sums: DataFrame) -> DataFrame:
    added = [F.sum(c).alias(c) for c in PARTIAL_SUMS_SCHEMA.fieldNames()[1:]]
    return sums.groupBy("hour_start").agg(*added)


def start_trip_hours(
    spark: SparkSession, source: str, target: str, checkpoint: str, rules: TripRules = TripRules(), **kwargs
) -> StreamingQuery:
    """Start summing up arriving trip files per clock hour into ``target``.

    Further arguments are those of ``start_on_trip_files``.
    """

    def take(fact: DataFrame, batch_id: int) -> None:
        sums = fact.groupBy(hour_start("pickup_datetime").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_duration_minutes").alias("minutes"),
            F.sum("tip_percentage").alias("tip_percentages"),
            F.count("tip_percentage").alias("with_tip_percentage"),
        )
        compact_batches(spark, target, PARTIAL_SUMS_SCHEMA, _added_up, batch_id)
        store_batch(sums, target, batch_id)

    return start_on_trip_files(spark, source, checkpoint, take, rules, **kwargs)


def run_trip_weather_hours(spark: SparkSession, trip_source: str, weather_source: str, root: str, **kwargs) -> None:
    """Take in every trip and weather file not yet handled, both streams at once, then stop.

    ``root`` holds the stored hours, the ingested weather and the progress of both streams.
    """
    running = [
        start_trip_hours(spark, trip_source, f"{root}/hours", f"{root}/progress/trips", **kwargs),
        start_weather_ingest(spark, weather_source, f"{root}/weather", f"{root}/quarantine", f"{root}/progress/weather"),
    ]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def read_trip_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """One row per clock hour with a trip: trips, mean duration and tip %, and the weather observed then."""
    hours = _added_up(read_batches(spark, f"{root}/hours", PARTIAL_SUMS_SCHEMA)).select(
        "hour_start",
        "trips",
        F.try_divide("minutes", "trips").alias("avg_duration"),
        F.try_divide("tip_percentages", "with_tip_percentage").alias("avg_tip_percentage"),
    )
    weather = read_ingested(spark, f"{root}/weather").select(
        F.col("timestamp").alias("hour_start"), "temperature", "wind_speed", "weather_category"
    )
    return hours.join(weather, "hour_start", "left")
