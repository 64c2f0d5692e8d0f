"""Weekly weather profile, the enriched trip table and the two marts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.config import CustomerRules, SampleRules
from fareweather.functions import customer_category, round_money, stable
from fareweather.operators.sampling import earliest_per_stratum, earliest_per_stratum_refined, pickup_date_window, window_bin_bound
from fareweather.schemas import ENRICHED_COLUMNS

UNKNOWN_CATEGORY = "Unknown"


def weather_slot_profile(weather: DataFrame, slots_only: bool = True) -> DataFrame:
    """Mean weather per weekly slot (hour of day, day of week): at most 168 rows.

    Rows need a temperature, hour and weekday. Temperature, humidity and wind are
    averaged; condition and category are the smallest values by code point, taken
    independently, NULLs ignored. Repeated rows all count. With ``slots_only`` the
    profile keeps only real slots (hours 0-23, weekdays 1-7), which proves its size
    bound so it can be broadcast; no trip can match any other slot.
    """
    rows = weather.filter(
        F.col("temperature").isNotNull() & F.col("hour_of_day").isNotNull() & F.col("day_of_week").isNotNull()
    )
    if slots_only:
        rows = rows.filter(F.col("hour_of_day").between(0, 23) & F.col("day_of_week").between(1, 7))
    return rows.groupBy("hour_of_day", "day_of_week").agg(
        F.avg("temperature").alias("temperature"),
        F.avg("humidity").alias("humidity"),
        F.avg("wind_speed").alias("wind_speed"),
        F.min("weather_condition").alias("weather_condition"),
        F.min("weather_category").alias("weather_category"),
    )


def enrich_with_slot_weather(trips: DataFrame, profile: DataFrame) -> DataFrame:
    """Left-join each trip to its slot's profile; the row count is preserved.

    The profile is bounded at 168 rows, so it is broadcast and the trips never shuffle.
    """
    p = profile.withColumnsRenamed({"hour_of_day": "_p_hour", "day_of_week": "_p_dow"})
    joined = trips.join(
        F.broadcast(p),
        (trips["pickup_hour"] == p["_p_hour"]) & (trips["pickup_day_of_week"] == p["_p_dow"]),
        "left",
    )
    return joined.select(*ENRICHED_COLUMNS)


def sample_trips(fact: DataFrame, rules: SampleRules = SampleRules()) -> DataFrame:
    """Staged trips: the date window, then (when enabled) the earliest-trips sample."""
    windowed = pickup_date_window(fact, rules.window_start, rules.window_end)
    if not rules.enabled:
        return windowed
    if rules.refined:
        return earliest_per_stratum_refined(windowed, tiles=rules.tiles, keep=rules.keep)
    return earliest_per_stratum(
        windowed,
        tiles=rules.tiles,
        keep=rules.keep,
        bin_seconds=rules.bin_seconds,
        max_bins=window_bin_bound(rules.window_start, rules.window_end, rules.bin_seconds),
    )


def trip_enriched(fact: DataFrame, weather: DataFrame, rules: SampleRules = SampleRules()) -> DataFrame:
    """Staged trips with their weekly slot's average weather (14 + 5 columns)."""
    return enrich_with_slot_weather(sample_trips(fact, rules), weather_slot_profile(weather))


def trip_summary_per_hour(enriched: DataFrame, money_precision: int = 10) -> DataFrame:
    """Hourly mart per (pickup hour, weather category or 'Unknown').

    Averages and the sample standard deviation of the fare are rounded to 2 decimals,
    halves away from zero; the fare range is left unrounded. The standard deviation of
    a one-trip group is NULL.
    """
    rows = enriched.filter(
        F.col("pickup_hour").isNotNull()
        & F.col("trip_duration_minutes").isNotNull()
        & F.col("fare_amount").isNotNull()
    )
    agg = rows.groupBy(
        "pickup_hour", F.coalesce(F.col("weather_category"), F.lit(UNKNOWN_CATEGORY)).alias("weather_category")
    ).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration"),
        F.avg(F.coalesce(F.col("tip_percentage"), F.lit(0.0))).alias("avg_tip_percentage"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg(F.coalesce(F.col("distance_km"), F.lit(0.0))).alias("avg_distance"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        F.stddev_samp("fare_amount").alias("stddev_fare"),
    )
    money = ("avg_trip_duration", "avg_tip_percentage", "avg_fare_amount", "avg_distance", "stddev_fare")
    return agg.withColumns({c: round_money(c, money_precision) for c in money}).orderBy(
        F.col("pickup_hour").asc(), F.col("num_trips").desc(), F.col("weather_category").asc()
    ).select(
        "pickup_hour",
        "weather_category",
        "num_trips",
        "avg_trip_duration",
        "avg_tip_percentage",
        "avg_fare_amount",
        "avg_distance",
        "min_fare",
        "max_fare",
        "stddev_fare",
    )


def customer_trips(enriched: DataFrame) -> DataFrame:
    """Trips that count towards a customer: fare, tip and a positive passenger count."""
    return enriched.filter(
        F.col("fare_amount").isNotNull()
        & F.col("tip_amount").isNotNull()
        & F.col("passenger_count").isNotNull()
        & (F.col("passenger_count") > 0)
    )


def customer_stats(enriched: DataFrame) -> DataFrame:
    """Per (passenger count, pickup zone): trips, spend (fare + tip) and mean tip %, unrounded."""
    return (
        customer_trips(enriched)
        .groupBy("passenger_count", "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("num_trips"),
            F.sum(F.col("fare_amount") + F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_spent"),
            F.avg(F.coalesce(F.col("tip_percentage"), F.lit(0.0))).alias("avg_tip_percentage"),
        )
    )


def label_customers(stats: DataFrame, rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Rows of ``stats`` above the keep thresholds, with their ``customer_category``.

    Thresholds compare unrounded values, fixed at 8 decimals for repeatability.
    """
    kept = stats.filter(
        (F.col("num_trips") >= rules.keep_min_trips)
        & (stable("total_spent") >= F.lit(rules.keep_min_spent))
        & (stable("avg_tip_percentage") >= F.lit(rules.keep_min_tip_percentage))
    )
    return kept.withColumn(
        "customer_category",
        customer_category(
            "num_trips",
            "total_spent",
            "avg_tip_percentage",
            rules.high_min_trips,
            rules.high_min_spent,
            rules.high_min_tip_percentage,
        ),
    )


def high_value_customers(enriched: DataFrame, rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Customer mart: groups above the keep thresholds, labelled, then rounded and sorted.

    Spend and tip share are rounded to 2 decimals after labelling, and rows are sorted by
    rounded spend, descending.
    """
    labelled = label_customers(customer_stats(enriched), rules)
    return (
        labelled.withColumns(
            {
                "total_spent": round_money("total_spent", rules.money_precision),
                "avg_tip_percentage": round_money("avg_tip_percentage", rules.money_precision),
            }
        )
        .orderBy(F.col("total_spent").desc(), F.col("passenger_count").asc(), F.col("pickup_location_id").asc())
        .select(
            "passenger_count",
            "pickup_location_id",
            "num_trips",
            "total_spent",
            "avg_tip_percentage",
            "customer_category",
        )
    )
