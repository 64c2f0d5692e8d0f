"""Trip duration estimates: what they learn, rows without some facts, and their error against means per kilometre."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fareweather.operators.durations import DurationRules, estimate_durations, learn_durations
from fareweather.plans import queries as q

TRIPS = (
    "pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, distance_km double,"
    " passenger_count int, trip_duration_minutes double"
)
WEATHER = "timestamp timestamp_ntz, weather_category string"
START = datetime(2023, 1, 2)


def test_factors_of_length_zone_and_weather_are_found(spark):
    # Made-up trips: 4 minutes a started kilometre, half as much again from zone 2, twice as much in rain.
    def minutes(km, zone, rain):
        return 4.0 * (km + 1) * (1.5 if zone == 2 else 1.0) * (2.0 if rain else 1.0)

    hours = [START + timedelta(hours=h) for h in range(14 * 24)]
    rainy = {h for i, h in enumerate(hours) if i // 24 >= 7}
    rows = [(h, zone, 9, km + 0.5, 1, minutes(km, zone, h in rainy)) for h in hours for zone in (1, 2) for km in (0, 3)]
    dim = spark.createDataFrame([(h, "Rainy" if h in rainy else "Clear") for h in hours] + [(START + timedelta(minutes=7), "Other")], WEATHER)
    rules = DurationRules({"length": 0.0, "pickup": 0.0, "weather": 0.0})
    factors = learn_durations(spark.createDataFrame(rows, TRIPS), dim, rules)
    new = [(h, zone, 9, km + 0.2, 1, 1.0) for h in (hours[5], hours[-5]) for zone in (1, 2) for km in (0, 3)]
    got = estimate_durations(spark.createDataFrame(new * 2, TRIPS), dim, factors, rules).collect()
    assert len(got) == 16
    for r in got:
        expected = minutes(int(r["distance_km"]), r["pickup_location_id"], r["pickup_datetime"] in rainy)
        assert r["predicted_minutes"] == pytest.approx(expected) and r["actual_minutes"] == 1.0


def test_trips_lacking_facts_and_tables_lacking_trips(spark):
    dim = spark.createDataFrame([(START, None)], WEATHER)
    past = spark.createDataFrame([(START, 1, 2, 1.0, 1, 10.0), (START, None, None, 50.0, None, 20.0)], TRIPS)
    new = spark.createDataFrame([(START, None, None, 1.0, None, 5.0), (START + timedelta(days=9), 7, 7, 99.0, 3, 5.0)], TRIPS)
    for trips in (past, past.limit(0)):
        factors = learn_durations(trips, dim)
        assert all(r["predicted_minutes"] > 0 for r in estimate_durations(new, dim, factors).collect())
    assert factors.count() == 0 and {r["predicted_minutes"] for r in estimate_durations(new, dim, factors).collect()} == {15.0}
    assert estimate_durations(new.limit(0), dim, factors).count() == 0


def test_estimates_are_no_worse_than_means_per_kilometre(spark, sf001):
    found = q.trip_duration_forecast(spark, sf001).withColumn("km", F.floor("distance_km"))
    trips = q.fact(spark, sf001)
    past = trips.filter("pickup_datetime >= '2022-01-01' AND pickup_datetime < '2023-10-01'")
    means = past.groupBy(F.floor("distance_km").alias("km")).agg(F.avg("trip_duration_minutes").alias("mean"))
    plain = F.coalesce("mean", F.lit(past.agg(F.avg("trip_duration_minutes")).first()[0]))
    errors = [F.sqrt(F.avg((F.col("actual_minutes") - p) ** 2)) for p in (F.col("predicted_minutes"), plain)]
    own, other, rows, least = found.join(means, "km", "left").agg(*errors, F.count("predicted_minutes"), F.min("predicted_minutes")).first()
    assert own <= 1.02 * other and least > 0
    assert rows == trips.filter("pickup_datetime >= '2023-10-01' AND pickup_datetime < '2024-01-01'").count()
