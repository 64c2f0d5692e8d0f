"""Gaps in the weather history, the latest reading known at a pickup, and what weather itself changes.

As in ``analyses``, trips are reduced to sums per clock hour before they meet the weather,
wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareweather.config import WeatherRules
from fareweather.functions import epoch_micros, epoch_seconds_to_timestamp, floor_to_unit, hour_start, share
from fareweather.operators.analyses import WEATHER_FIELDS
from fareweather.schemas import FACT_COLUMNS

CLEAR = "Clear"


def weather_outages(docs: DataFrame, fact: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Runs of clock hours without any reading: start, end, length and the trips that began in them.

    An outage is what lies between two hours that have readings, or between one and the end of
    the expected range. So only hours with readings are sorted, and their number is bounded by
    the range.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (rules.coverage_start, rules.coverage_end))
    hour = hour_start(epoch_seconds_to_timestamp("dt"))
    seen = docs.select(hour.alias("hour")).filter((F.col("hour") >= first) & (F.col("hour") < last)).distinct()
    edge = docs.sparkSession.range(1).select(F.timestamp_add("HOUR", F.lit(-1), first).alias("hour"))
    after = F.lead("hour", 1).over(Window.partitionBy(F.lit(0)).orderBy("hour"))
    begin = F.timestamp_add("HOUR", F.lit(1), F.col("hour"))
    gaps = seen.union(edge).select(begin.alias("outage_start"), F.coalesce(after, last).alias("outage_end"))
    gaps = gaps.filter("outage_start < outage_end").withColumn("missing_hours", floor_to_unit("outage_end", 3600) - floor_to_unit("outage_start", 3600))
    steps = F.transform(F.sequence(F.lit(0).cast("long"), F.col("missing_hours") - 1), lambda i: F.timestamp_add("HOUR", i, F.col("outage_start")))
    trips = fact.groupBy(hour_start("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = gaps.select("*", F.explode(steps).alias("hour")).join(trips, "hour", "left")
    return (
        hours.groupBy("outage_start", "outage_end", "missing_hours")
        .agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"))
        .orderBy("outage_start")
    )


def trip_weather_latest(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Every trip with the latest reading at or before its pickup, and that reading's age in minutes.

    Each clock hour with a trip gets the readings taken in it and the last one before it. So the
    trips need one join by hour, and only hours, not trips, are put in order. Trips before the
    first reading have no weather.
    """
    reading = F.struct(F.col("timestamp").alias("observed_at"), *WEATHER_FIELDS)
    of_hour = dim_weather.groupBy(hour_start("timestamp").alias("_hour")).agg(F.array_sort(F.collect_list(reading)).alias("_readings"))
    trips = fact.withColumn("_hour", hour_start("pickup_datetime"))
    hours = trips.select("_hour").distinct().join(of_hour, "_hour", "full")
    earlier = Window.partitionBy(F.lit(0)).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.withColumn("_before", F.last(F.try_element_at("_readings", F.lit(-1)), ignorenulls=True).over(earlier))
    found = trips.join(known, "_hour", "left")
    within = F.filter("_readings", lambda r: r.observed_at <= F.col("pickup_datetime"))
    found = found.withColumn("_latest", F.coalesce(F.try_element_at(within, F.lit(-1)), F.col("_before")))
    age = (epoch_micros("pickup_datetime") - epoch_micros("_latest.observed_at")) / F.lit(60_000_000.0)
    return found.select(
        *FACT_COLUMNS, "_latest.observed_at", age.alias("weather_age_minutes"), *[f"_latest.{c}" for c in WEATHER_FIELDS]
    )


def weather_effect_adjusted(fact: DataFrame, dim_weather: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Demand and duration per weather category beside those of clear weather at equal weekday and hour.

    Rain may fall mostly at night, when few people ride. So every hour is compared with the
    clear hours of its own weekly slot (direct standardisation): ``trips_per_hour`` with
    ``clear_trips_per_hour``, ``avg_duration`` with ``clear_duration``. Hours count by their
    earliest reading, also without trips; those of slots that were never clear are not compared.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (rules.coverage_start, rules.coverage_end))
    readings = dim_weather.filter((F.col("timestamp") >= first) & (F.col("timestamp") < last))
    earliest = F.min(F.struct("timestamp", "weather_category")).alias("first")
    hours = readings.groupBy(hour_start("timestamp").alias("hour")).agg(earliest).select("hour", "first.weather_category")
    sums = fact.groupBy(hour_start("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_duration_minutes").alias("minutes")
    )
    slot = {"day": F.dayofweek("hour"), "hour_of_day": F.hour("hour")}
    observed = hours.join(sums, "hour", "left").fillna(0, ["trips", "minutes"]).withColumns(slot)
    clear = observed.filter(F.col("weather_category") == CLEAR).groupBy("day", "hour_of_day")
    clear = clear.agg(share(F.sum("trips"), F.count(F.lit(1))).alias("level"), share(F.sum("minutes"), F.sum("trips")).alias("duration"))
    rows = observed.join(F.broadcast(clear), ["day", "hour_of_day"], "left")  # at most 168 slots
    compared, timed = F.col("level").isNotNull(), F.col("duration").isNotNull()
    timed_trips = F.sum(F.when(timed, F.col("trips")))
    return (
        rows.groupBy("weather_category")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(compared).alias("compared_hours"),
            share(F.sum(F.when(compared, F.col("trips"))), F.count_if(compared)).alias("trips_per_hour"),
            F.avg("level").alias("clear_trips_per_hour"),
            share(F.sum(F.when(timed, F.col("minutes"))), timed_trips).alias("avg_duration"),
            share(F.sum(F.col("duration") * F.col("trips")), timed_trips).alias("clear_duration"),
        )
        .orderBy("weather_category")
    )
