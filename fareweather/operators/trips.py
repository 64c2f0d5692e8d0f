"""Raw trip records -> validated fact rows.

The chain is: drop rows without both times, derive duration, distance, bucket, tip share
and time slot, attach the payment label, project to the fact columns, keep valid rows.
All of it is row-local except the payment join, which broadcasts a six-row table, so a
fact load is a single map stage over the input files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.config import TripRules
from fareweather.functions import (
    day_of_week,
    distance_bucket,
    distance_km,
    hour_of_day,
    tip_percentage,
    trip_duration_minutes,
)
from fareweather.sources.trips import payment_lookup

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Reasons a raw trip fails validation, in the order they are tested.
REASON_MISSING_TIME = "missing_time"
REASON_DURATION = "duration_out_of_range"
REASON_DISTANCE = "distance_out_of_range"
REASON_FARE = "fare_out_of_range"
REASON_VALID = "valid"


def drop_null_timestamps(raw: DataFrame) -> DataFrame:
    """Keep trips with both a pickup and a drop-off time."""
    return raw.filter(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())


def derive_trip_fields(raw: DataFrame) -> DataFrame:
    """Add duration, distance in km, distance bucket, tip percentage, hour and weekday."""
    km = distance_km("trip_distance")
    return raw.withColumns(
        {
            "trip_duration_minutes": trip_duration_minutes(PICKUP, DROPOFF),
            "distance_km": km,
            "distance_bucket": distance_bucket(km),
            "tip_percentage": tip_percentage("tip_amount", "fare_amount"),
            "pickup_hour": hour_of_day(PICKUP),
            "pickup_day_of_week": day_of_week(PICKUP),
        }
    )


def join_payment_labels(df: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Left-join the payment label on the code; unknown or NULL codes get a NULL label.

    The lookup has six rows, so it is broadcast and the join never shuffles the trips.
    """
    lookup = lookup if lookup is not None else payment_lookup(df.sparkSession, view_name=None)
    return df.join(F.broadcast(lookup), df["payment_type"] == lookup["payment_type_id"], "left").drop(
        "payment_type_id"
    )


def fact_projection(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Select and rename to the 14 fact columns; the payment label replaces the code.

    ``keep`` names extra input columns to carry along in front (a row key, say).
    """
    return df.select(
        *(keep or []),
        F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        "trip_duration_minutes",
        "distance_km",
        "distance_bucket",
        "fare_amount",
        "tip_amount",
        "tip_percentage",
        F.col("payment_type_desc").alias("payment_type"),
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("pickup_day_of_week").cast("int").alias("pickup_day_of_week"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        F.col("PULocationID").try_cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").try_cast("int").alias("dropoff_location_id"),
    )


def _in_open(x: Column, low: float, high: float) -> Column:
    return (x > low) & (x < high)


def valid_trip_condition(
    rules: TripRules = TripRules(),
    minutes: str = "trip_duration_minutes",
    km: str = "distance_km",
    fare: str = "fare_amount",
) -> Column:
    """True for a valid trip; a NULL measure makes it NULL, which a filter drops.

    The cheap fare and distance tests come first so the duration arithmetic is skipped
    for rows they already reject.
    """
    return (
        (F.col(fare) >= rules.min_fare)
        & (F.col(fare) < rules.max_fare)
        & _in_open(F.col(km), rules.min_km, rules.max_km)
        & _in_open(F.col(minutes), rules.min_minutes, rules.max_minutes)
    )


def valid_trip_filter(fact: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Keep trips inside the duration, distance and fare bounds with a known time slot."""
    return fact.filter(
        valid_trip_condition(rules) & F.col("pickup_hour").isNotNull() & F.col("pickup_day_of_week").isNotNull()
    )


def invalid_reason(rules: TripRules = TripRules()) -> Column:
    """The first validation rule a derived raw trip fails, or 'valid'."""

    def fails(cond: Column) -> Column:
        return ~F.coalesce(cond, F.lit(False))

    return (
        F.when(F.col(PICKUP).isNull() | F.col(DROPOFF).isNull(), REASON_MISSING_TIME)
        .when(fails(_in_open(F.col("trip_duration_minutes"), rules.min_minutes, rules.max_minutes)), REASON_DURATION)
        .when(fails(_in_open(F.col("distance_km"), rules.min_km, rules.max_km)), REASON_DISTANCE)
        .when(
            fails((F.col("fare_amount") >= rules.min_fare) & (F.col("fare_amount") < rules.max_fare)), REASON_FARE
        )
        .otherwise(REASON_VALID)
    )


def fact_trips(
    raw: DataFrame, rules: TripRules = TripRules(), lookup: DataFrame | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Raw trip records -> validated fact rows (14 columns); repeated rows stay repeated.

    ``keep`` names raw columns to carry in front of the fact columns.

    The derived rows are observed (``rows_with_times`` under a ``fact_trips_*`` metric
    name) before validation. The observation point also keeps the validation filter
    above the derivations, so each row's duration is computed once instead of once per
    reference. Filters applied to the result cannot reach the file scan; apply date
    windows to the raw pickup time instead (``pickup_date_window(raw, ...,
    column="tpep_pickup_datetime")``), where they prune files and row groups.
    """
    keep = keep or []
    derived = (
        raw.transform(drop_null_timestamps)
        .transform(derive_trip_fields)
        .transform(lambda df: join_payment_labels(df, lookup))
        .transform(lambda df: fact_projection(df, keep))
        .observe(f"fact_trips_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows_with_times"))
    )
    # The projection already yields exactly the kept columns and the fact columns.
    return valid_trip_filter(derived, rules)
