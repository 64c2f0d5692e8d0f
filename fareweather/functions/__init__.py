"""Column expressions shared by the batch and streaming jobs."""

from fareweather.functions.money import customer_category, round_money, stable
from fareweather.functions.ratios import share
from fareweather.functions.time import (
    day_of_week,
    epoch_micros,
    epoch_seconds,
    epoch_seconds_to_timestamp,
    floor_to_unit,
    hour_of_day,
    hour_start,
    trip_duration_minutes,
)
from fareweather.functions.trips import distance_bucket, distance_km, tip_percentage
from fareweather.functions.weather import weather_category, weather_category_stormy

__all__ = [
    "customer_category",
    "day_of_week",
    "distance_bucket",
    "distance_km",
    "epoch_micros",
    "epoch_seconds",
    "epoch_seconds_to_timestamp",
    "floor_to_unit",
    "hour_of_day",
    "hour_start",
    "round_money",
    "share",
    "stable",
    "tip_percentage",
    "trip_duration_minutes",
    "weather_category",
    "weather_category_stormy",
]
