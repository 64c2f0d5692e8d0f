"""Estimates of how long a trip will take, from what is known at its pickup.

An estimate is the mean duration of all past trips times one factor for each of: whole
kilometres, pickup zone, drop-off zone, both zones together, weekly slot, passenger count and
weather. Factors are learned one after the other, each from what the ones before leave
unexplained, and drawn towards 1 where few trips speak for them. As all are above 0, so is
every estimate. Learned factors are a small table to be stored; its size is bounded by zones,
slots and kilometres, not by trips.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions import hour_start

MEAN = "mean"  # the row of the factor table that holds the mean duration in minutes


def _weights() -> dict[str, float]:
    return {"length": 1.0, "pickup": 300.0, "dropoff": 300.0, "route": 300.0, "slot": 300.0, "passengers": 300.0, "weather": 300.0}


@dataclass(frozen=True)
class DurationRules:
    """Factors in the order they are learned, each with the number of average trips that are added to those seen.

    ``default_minutes`` is the estimate of every trip if there were no past trips to learn from.
    """

    weights: dict[str, float] = field(default_factory=_weights)
    default_minutes: float = 15.0


def _known_at_pickup(trips: DataFrame, dim_weather: DataFrame, *kept: Column | str) -> DataFrame:
    """``kept`` columns of every trip, and the key of each factor as text; what is missing is a key of its own."""
    observed = dim_weather.select(F.col("timestamp").alias("observed_at"), "weather_category")
    keys = {
        "length": [F.floor("distance_km")],
        "pickup": [F.col("pickup_location_id")],
        "dropoff": [F.col("dropoff_location_id")],
        "route": [F.col("pickup_location_id"), F.col("dropoff_location_id")],
        "slot": [F.dayofweek("pickup_datetime"), F.hour("pickup_datetime")],
        "passengers": [F.col("passenger_count")],
        "weather": [F.col("weather_category")],
    }
    texts = [F.concat_ws("-", *(F.coalesce(c.cast("string"), F.lit("?")) for c in parts)).alias(name) for name, parts in keys.items()]
    return trips.join(observed, hour_start("pickup_datetime") == F.col("observed_at"), "left").select(*kept, *texts)


def _apply(df: DataFrame, factors: DataFrame, effect: str) -> DataFrame:
    """``df`` with its ``estimate`` multiplied by the factor of its key; an unseen key changes nothing."""
    own = factors.filter(F.col("effect") == effect).select(F.col("key").alias(effect), "factor")
    return df.join(own, effect, "left").withColumn("estimate", F.col("estimate") * F.coalesce("factor", F.lit(1.0))).drop("factor")


def learn_durations(trips: DataFrame, dim_weather: DataFrame, rules: DurationRules = DurationRules()) -> DataFrame:
    """Factor table (effect, key, factor) learned from past fact trips; empty if there are none.

    Trips are first added up per combination of keys, so that the seven passes run on sums.
    """
    minutes = F.col("trip_duration_minutes").alias("minutes")
    cells = (
        _known_at_pickup(trips, dim_weather, minutes)
        .groupBy(*rules.weights)
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("minutes").alias("minutes"))
        .checkpoint()
    )
    mean = cells.agg((F.try_divide(F.sum("minutes"), F.sum("trips"))).alias("mean")).first()["mean"]
    overall = cells.sparkSession.range(1).select(F.lit(MEAN).alias("effect"), F.lit("").alias("key"), F.lit(mean).cast("double").alias("factor"))
    learned = overall.filter("factor IS NOT NULL")
    estimated = cells.withColumn("estimate", F.lit(mean).cast("double"))
    for effect, weight in rules.weights.items():
        usual = F.lit(weight * (mean or 0.0))
        seen, expected = F.sum("minutes") + usual, F.sum(F.col("estimate") * F.col("trips")) + usual
        factors = estimated.groupBy(F.col(effect).alias("key")).agg((seen / expected).alias("factor"))
        factors = factors.select(F.lit(effect).alias("effect"), "key", "factor").checkpoint()
        estimated = _apply(estimated, factors, effect)
        learned = learned.unionByName(factors)
    return learned


def estimate_durations(trips: DataFrame, dim_weather: DataFrame, factors: DataFrame, rules: DurationRules = DurationRules()) -> DataFrame:
    """Every fact trip with its estimated duration; repeated trips stay repeated.

    Only ``actual_minutes`` comes from the trip's own duration. Trips without weather,
    zones or passenger count are estimated from the rest.
    """
    mean = factors.filter(F.col("effect") == MEAN).agg(F.max("factor")).first()[0]
    kept = ("pickup_datetime", "pickup_location_id", "dropoff_location_id", "distance_km")
    actual = F.col("trip_duration_minutes").alias("actual_minutes")
    estimated = _known_at_pickup(trips, dim_weather, *kept, actual).withColumn("estimate", F.lit(mean or rules.default_minutes))
    for effect in rules.weights:
        estimated = _apply(estimated, factors, effect)
    return estimated.select(*kept, "actual_minutes", F.col("estimate").alias("predicted_minutes"))
