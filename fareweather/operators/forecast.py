"""Forecast of hourly trips per pickup zone, learned from past trips, the calendar and weather.

A zone's forecast for a clock hour is its mean number of trips in that weekly slot (weekday
and hour), drawn towards what the whole city's week suggests for a zone of its size, times a
factor for the hour's weather. Trips are counted once per zone and clock hour; everything
else runs on those counts, whose number is bounded by zones and hours, not by trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions import hour_start

SLOT = ("weekday", "hour")


@dataclass(frozen=True)
class ForecastRules:
    """Training and forecast spans (half-open, whole hours) and how strongly estimates are drawn in.

    ``slot_weight`` is the number of hours that the city's weekly shape counts for beside a
    zone's own slot; ``weather_weight`` the number of average hours without any weather effect
    that are added to those seen with each weather category.
    """

    train_start: str = "2022-01-01 00:00:00"
    train_end: str = "2023-10-01 00:00:00"
    end: str = "2024-01-01 00:00:00"
    slot_weight: float = 10.0
    weather_weight: float = 200.0


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _slot(ts: str) -> list[Column]:
    return [F.dayofweek(ts).alias(SLOT[0]), F.hour(ts).alias(SLOT[1])]


def _clock_hours(start: str, end: str) -> Column:
    """Every clock hour in ``[start, end)``, one row each."""
    return F.explode(F.sequence(_time(start), _time(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))


def _training_hours(spark: SparkSession, rules: ForecastRules) -> DataFrame:
    hours = spark.range(1).select(_clock_hours(rules.train_start, rules.train_end).alias("hour_start"))
    return hours.select("hour_start", *_slot("hour_start"))


def zone_demand_forecast(fact: DataFrame, dim_weather: DataFrame, rules: ForecastRules = ForecastRules()) -> DataFrame:
    """One row (pickup_location_id, hour_start, actual_trips, predicted_trips) per forecast hour and zone.

    Zones are those with a trip in the training span; trips without a zone belong to none.
    Trips of the forecast span count only in ``actual_trips``. Hours whose weather is unknown,
    or of a category never seen in training, are forecast from the calendar alone.
    """
    spark = fact.sparkSession
    pickup = F.col("pickup_datetime")
    hourly = (
        fact.filter((pickup >= _time(rules.train_start)) & (pickup < _time(rules.end)) & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", hour_start(pickup).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    past = hourly.filter(F.col("hour_start") < _time(rules.train_end))
    future = hourly.filter(F.col("hour_start") >= _time(rules.train_end))
    training = _training_hours(spark, rules)

    # The city's week: clock hours of each slot, and trips per such hour.
    city = past.groupBy("hour_start").agg(F.sum("trips").alias("trips"))
    week = (
        training.join(city, "hour_start", "left")
        .groupBy(*SLOT)
        .agg(F.count(F.lit(1)).alias("slot_hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("city_trips"))
        .withColumn("city_rate", F.col("city_trips") / F.col("slot_hours"))
        .withColumn("all_trips", F.sum("city_trips").over(Window.partitionBy(F.lit(0))))
    )

    weather = dim_weather.select(F.col("timestamp").alias("hour_start"), "weather_category")
    mean_rate = F.avg("city_rate")
    calm = F.lit(rules.weather_weight) * mean_rate
    factors = (
        training.join(weather, "hour_start")
        .join(F.broadcast(week), list(SLOT))
        .join(city, "hour_start", "left")
        .groupBy("weather_category")
        .agg(F.try_divide(F.coalesce(F.sum("trips"), F.lit(0)) + calm, F.sum("city_rate") + calm).alias("factor"))
    )
    outlook = weather.join(F.broadcast(factors), "weather_category").select("hour_start", "factor")

    slots = past.groupBy("pickup_location_id", *_slot("hour_start")).agg(F.sum("trips").alias("slot_trips"))
    sizes = past.groupBy("pickup_location_id").agg(F.sum("trips").alias("zone_trips"))
    wanted = sizes.select("*", _clock_hours(rules.train_end, rules.end).alias("hour_start")).select("*", *_slot("hour_start"))
    own, weight = F.coalesce("slot_trips", F.lit(0)), F.lit(rules.slot_weight)
    usual = F.col("zone_trips") / F.col("all_trips") * F.col("city_rate")
    return (
        wanted.join(F.broadcast(week), list(SLOT))
        .join(slots, ["pickup_location_id", *SLOT], "left")
        .join(outlook, "hour_start", "left")
        .join(future.withColumnRenamed("trips", "actual"), ["pickup_location_id", "hour_start"], "left")
        .select(
            "pickup_location_id",
            "hour_start",
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual_trips"),
            ((own + weight * usual) / (F.col("slot_hours") + weight) * F.coalesce("factor", F.lit(1.0))).alias("predicted_trips"),
        )
    )
