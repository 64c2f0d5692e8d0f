"""A cube of trip figures that is kept current while trip files arrive.

Each micro-batch adds its trips up per combination of the five dimensions and stores these sums.
They can be merged and added up again, so new trips, also late ones, change the figures without
any earlier trip being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from fareweather.operators.analyses import trip_weather_observed
from fareweather.operators.marts import UNKNOWN_CATEGORY
from fareweather.streaming.batches import COMPACT_AT, compact_batches, read_batches, store_batch
from fareweather.streaming.trips import start_on_trip_files

DIMENSIONS = {
    "pickup_month": DateType(), "pickup_day_of_week": IntegerType(), "pickup_hour": IntegerType(),
    "distance_bucket": StringType(), "weather_category": StringType(),
}
SUMS = {"trips": LongType(), "fare": DoubleType(), "tip": DoubleType(), "minutes": DoubleType(),
        "tip_percentages": DoubleType(), "with_tip_percentage": LongType()}
CUBE_SCHEMA = StructType([StructField(name, kind) for name, kind in {**DIMENSIONS, **SUMS}.items()])


def cube_sums(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Mergeable sums of trips per month, weekday, hour, distance bucket and weather observed in their hour."""
    rows = trip_weather_observed(fact, dim_weather).withColumns(
        {
            "pickup_month": F.trunc(F.col("pickup_datetime").cast("date"), "month"),
            "weather_category": F.coalesce("weather_category", F.lit(UNKNOWN_CATEGORY)),
        }
    )
    return rows.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip"),
        F.sum("trip_duration_minutes").alias("minutes"),
        F.sum("tip_percentage").alias("tip_percentages"),
        F.count("tip_percentage").alias("with_tip_percentage"),
    )


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in SUMS])


def start_trip_cube(
    spark: SparkSession, source: str, dim_weather: DataFrame, root: str, checkpoint: str, compact_at: int = COMPACT_AT, **kwargs
) -> StreamingQuery:
    """Start adding arriving trip files to the cube stored under ``root``.

    ``dim_weather`` should be a stored table, as each batch reads it. Further arguments are those
    of ``start_on_trip_files``.
    """

    def take(fact: DataFrame, batch_id: int) -> None:
        compact_batches(spark, root, CUBE_SCHEMA, _added_up, batch_id, at_least=compact_at)
        store_batch(cube_sums(fact, dim_weather), root, batch_id)

    return start_on_trip_files(spark, source, checkpoint, take, **kwargs)


def run_trip_cube(spark: SparkSession, source: str, dim_weather: DataFrame, root: str, checkpoint: str, **kwargs) -> None:
    """Add every trip file not yet handled, then stop."""
    query = start_trip_cube(spark, source, dim_weather, root, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_trip_cube(spark: SparkSession, root: str) -> DataFrame:
    """All 32 groupings of the five dimensions; a dimension that a row adds up over is NULL."""
    total = {c: F.sum(c) for c in SUMS}
    return (
        _added_up(read_batches(spark, root, CUBE_SCHEMA))
        .cube(*DIMENSIONS)
        .agg(
            total["trips"].alias("trips"),
            total["fare"].alias("total_fare"),
            total["tip"].alias("total_tip"),
            F.try_divide(total["minutes"], total["trips"]).alias("avg_duration"),
            F.try_divide(total["tip_percentages"], total["with_tip_percentage"]).alias("avg_tip_percentage"),
        )
        .filter("trips > 0")  # without any trip the grand total would be a row, too
    )
