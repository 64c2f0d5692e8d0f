"""The demand forecast: rows it returns, and its error on held-out hours against plain slot means."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fareweather.operators.forecast import ForecastRules, zone_demand_forecast
from fareweather.plans import queries as q

FACT = "pickup_datetime timestamp_ntz, pickup_location_id int"
WEATHER = "timestamp timestamp_ntz, weather_category string"


def test_every_hour_of_known_zones_is_forecast_from_past_trips_and_weather(spark):
    start = datetime(2022, 1, 3)
    rules = ForecastRules("2022-01-03 00:00:00", "2022-01-31 00:00:00", "2022-02-01 00:00:00", slot_weight=0.0, weather_weight=0.0)
    rainy = {start + timedelta(hours=h) for h in range(29 * 24) if h // 24 % 2}
    # Made-up trips: zone 1 has two per dry hour and six per rainy one; zone 2 appears too late to be known.
    past = [(start + timedelta(hours=h, minutes=5), 1) for h in range(28 * 24)]
    trips = [t for t in past for _ in range(6 if t[0].replace(minute=0) in rainy else 2)]
    late = [(datetime(2022, 1, 31, 7, 1), 1), (datetime(2022, 1, 31, 7, 1), 2), (datetime(2022, 1, 5), None)]
    hours = [start + timedelta(hours=h) for h in range(29 * 24 - 12)]
    weather = [(h, "Rainy" if h in rainy else "Clear") for h in hours] + [(hours[0] + timedelta(minutes=7), "Other")]
    fact, dim = spark.createDataFrame(trips + late, FACT), spark.createDataFrame(weather, WEATHER)
    rows = {r["hour_start"]: r for r in zone_demand_forecast(fact, dim, rules).collect()}
    assert len(rows) == 24 and {r["pickup_location_id"] for r in rows.values()} == {1}
    assert [h.hour for h, r in rows.items() if r["actual_trips"]] == [7]
    assert abs(rows[datetime(2022, 1, 31, 3)]["predicted_trips"] - 2) < 1e-6
    assert abs(rows[datetime(2022, 1, 31, 20)]["predicted_trips"] - 4) < 1e-6
    assert zone_demand_forecast(fact.limit(0), dim, rules).count() == 0


def test_forecast_is_no_worse_than_slot_means(spark, sf001):
    found = q.zone_demand_forecast(spark, sf001)
    past = q.fact(spark, sf001).filter("pickup_datetime >= '2022-01-01' AND pickup_datetime < '2023-10-01'")
    slot = [F.dayofweek("t").alias("d"), F.hour("t").alias("h")]
    hours = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'2022-01-01', TIMESTAMP_NTZ'2023-09-30 23:00:00', INTERVAL 1 HOUR)) t")
    hours = hours.groupBy(*slot).agg(F.count("*").alias("hours"))
    seen = past.withColumn("t", F.col("pickup_datetime")).groupBy("pickup_location_id", *slot).agg(F.count("*").alias("n"))
    plain = F.coalesce("n", F.lit(0)) / F.col("hours")
    both = found.withColumn("t", F.col("hour_start")).select("*", *slot).join(hours, ["d", "h"])
    both = both.join(seen, ["pickup_location_id", "d", "h"], "left")
    errors = [F.sqrt(F.avg((F.col("actual_trips") - p) ** 2)) for p in (F.col("predicted_trips"), plain)]
    own, other, rows, least = both.agg(*errors, F.count("*"), F.min("predicted_trips")).first()
    assert own <= 1.02 * other and least >= 0
    assert rows == 2208 * past.select("pickup_location_id").distinct().count()
