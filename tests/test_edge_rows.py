"""Bounds, NULL rules and quirks of the trip and mart operators on hand-built rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fareweather.config import CustomerRules
from fareweather.functions import (
    customer_category,
    day_of_week,
    distance_bucket,
    round_money,
    tip_percentage,
    trip_duration_minutes,
    weather_category,
    weather_category_stormy,
)
from fareweather.operators.marts import (
    enrich_with_slot_weather,
    high_value_customers,
    trip_summary_per_hour,
    weather_slot_profile,
)
from fareweather.operators.trips import fact_trips, invalid_reason, derive_trip_fields
from tests.builders import trips


def test_duration_cuts_each_end_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(datetime(2022, 1, 1, 0, 0, 0, 900000), datetime(2022, 1, 1, 0, 0, 1, 100000))], "p timestamp_ntz, d timestamp_ntz"
    )
    assert df.select(trip_duration_minutes("p", "d")).first()[0] == pytest.approx(1 / 60)


def test_duration_ignores_session_time_zone(spark):
    # 01:00 -> 03:00 on the day clocks jump in New York is two wall-clock hours.
    df = spark.createDataFrame([(datetime(2022, 3, 13, 1), datetime(2022, 3, 13, 3))], "p timestamp_ntz, d timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(trip_duration_minutes("p", "d")).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_distance_bucket_bounds(spark):
    df = spark.createDataFrame([(2.0,), (2.0001,), (5.0,), (5.0001,), (None,)], StructType([StructField("km", DoubleType())]))
    assert [r[0] for r in df.select(distance_bucket("km")).collect()] == ["0-2 km", "2-5 km", "2-5 km", ">5 km", ">5 km"]


def test_tip_percentage_rules(spark):
    df = spark.createDataFrame([(10.0, 2.0), (0.0, 2.0), (None, 2.0), (10.0, None)], "fare double, tip double")
    assert [r[0] for r in df.select(tip_percentage("tip", "fare")).collect()] == [20.0, 0.0, 0.0, None]


def test_weekday_counts_sunday_as_one(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 7, 12),)], "t timestamp_ntz")
    assert df.select(day_of_week("t")).first()[0] == 1


def test_validation_bounds(spark):
    base = datetime(2022, 1, 3, 8, 0, 0)
    rows = [
        {"tpep_dropoff_datetime": base},  # 0 minutes
        {"tpep_dropoff_datetime": datetime(2022, 1, 3, 13, 0, 0)},  # 300 minutes
        {"trip_distance": 0.0},
        {"trip_distance": 100 * 0.621371},  # 100 km
        {"fare_amount": -0.01},
        {"fare_amount": 500.0},
        {"fare_amount": None},
        {"fare_amount": 0.0},  # kept
        {"tpep_pickup_datetime": None},
    ]
    raw = trips(spark, rows)
    kept = fact_trips(raw).collect()
    assert len(kept) == 1 and kept[0]["fare_amount"] == 0.0 and kept[0]["tip_percentage"] == 0.0
    reasons = [r[0] for r in derive_trip_fields(raw).select(invalid_reason()).collect()]
    assert reasons == [
        "duration_out_of_range",
        "duration_out_of_range",
        "distance_out_of_range",
        "distance_out_of_range",
        "fare_out_of_range",
        "fare_out_of_range",
        "fare_out_of_range",
        "valid",
        "missing_time",
    ]


def test_payment_labels(spark):
    raw = trips(spark, [{"payment_type": 5}, {"payment_type": 0}, {"payment_type": None}, {"payment_type": 1}])
    assert [r["payment_type"] for r in fact_trips(raw).collect()] == ["Unknown", None, None, "Credit card"]


def test_repeated_raw_rows_stay_repeated(spark):
    raw = trips(spark, [{}, {}, {}])
    assert fact_trips(raw).count() == 3


def test_category_mappings(spark):
    df = spark.createDataFrame([("Thunderstorm",), ("Drizzle",), ("Snow",), ("rain",), (None,), (" Clear",)], "c string")
    assert [r[0] for r in df.select(weather_category("c")).collect()] == ["Rainy", "Rainy", "Snowy", "Other", "Other", "Other"]
    assert [r[0] for r in df.select(weather_category_stormy("c")).collect()] == ["Stormy", "Other", "Other", "Other", "Other", "Other"]


def test_money_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (10.075,), (-1.005,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [
        Decimal("1.01"),
        Decimal("10.08"),
        Decimal("-1.01"),
        Decimal("2.68"),
    ]


def test_slot_profile_takes_independent_minima(spark):
    weather = spark.createDataFrame(
        [
            (datetime(2022, 1, 3, 8), 1.0, 50, 2.0, "Mist", "mist", "Other", 8, 2),
            (datetime(2022, 1, 10, 8), 3.0, 70, 4.0, "Drizzle", "drizzle", "Rainy", 8, 2),
            (datetime(2022, 1, 17, 8), None, 90, 9.0, "Clear", "clear", "Clear", 8, 2),  # no temperature: left out
            (datetime(2022, 1, 17, 8), 5.0, 90, 9.0, "Clear", "clear", "Clear", 99, 2),  # not a real slot
        ],
        "timestamp timestamp_ntz, temperature double, humidity int, wind_speed double, weather_condition string,"
        " weather_description string, weather_category string, hour_of_day int, day_of_week int",
    )
    rows = weather_slot_profile(weather).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["weather_condition"], r["weather_category"], r["temperature"], r["humidity"]) == ("Drizzle", "Other", 2.0, 60.0)


def test_lone_trip_without_weather_is_kept_as_unknown(spark):
    fact = fact_trips(trips(spark, [{}]))
    empty_profile = spark.createDataFrame(
        [], "hour_of_day int, day_of_week int, temperature double, humidity double, wind_speed double,"
        " weather_condition string, weather_category string"
    )
    enriched = enrich_with_slot_weather(fact, empty_profile)
    assert enriched.count() == 1
    row = trip_summary_per_hour(enriched).first()
    assert row["weather_category"] == "Unknown" and row["num_trips"] == 1 and row["stddev_fare"] is None


def _enriched_rows(spark, fares_tips, passengers=1, zone=7):
    rows = [{"fare_amount": f, "tip_amount": t, "passenger_count": float(passengers), "PULocationID": zone} for f, t in fares_tips]
    fact = fact_trips(trips(spark, rows))
    return fact.select(
        "*",
        F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("double").alias("humidity"),
        F.lit(None).cast("double").alias("wind_speed"),
        F.lit(None).cast("string").alias("weather_condition"),
        F.lit(None).cast("string").alias("weather_category"),
    )


def test_customer_threshold_uses_unrounded_spend(spark):
    # Two trips spending 49.996 in total with a 10% tip: below 50 although it rounds to 50.00.
    enriched = _enriched_rows(spark, [(22.725, 2.2725), (22.725, 2.2735)])
    assert high_value_customers(enriched).count() == 0


def test_customer_labels(spark):
    five = _enriched_rows(spark, [(20.0 / 1.12, 20.0 / 1.12 * 0.12)] * 5, zone=1)
    four = _enriched_rows(spark, [(25.0, 3.0)] * 4, zone=2)
    out = {r["pickup_location_id"]: r for r in high_value_customers(five.unionByName(four)).collect()}
    assert out[1]["customer_category"] == "High Value Customer"
    assert out[1]["total_spent"] == Decimal("100.00") and out[1]["avg_tip_percentage"] == Decimal("12.00")
    assert out[2]["customer_category"] == "Regular Customer"


def test_customer_category_thresholds(spark):
    df = spark.createDataFrame([(5, 100.0, 12.0), (4, 1000.0, 50.0), (5, 99.99, 12.0), (5, 100.0, 11.99)], "n long, s double, t double")
    assert [r[0] for r in df.select(customer_category("n", "s", "t")).collect()] == [
        "High Value Customer",
        "Regular Customer",
        "Regular Customer",
        "Regular Customer",
    ]


def test_null_zone_is_its_own_group(spark):
    a = _enriched_rows(spark, [(40.0, 6.0)] * 2, zone=None)
    b = _enriched_rows(spark, [(40.0, 6.0)] * 2, zone=3)
    rows = high_value_customers(a.unionByName(b), CustomerRules()).collect()
    assert sorted([r["pickup_location_id"] for r in rows], key=lambda z: (z is not None, z)) == [None, 3]


def test_money_too_large_for_its_precision_is_an_error_that_names_the_setting(spark):
    df = spark.createDataFrame([(123456789.0,)], "x double")
    with pytest.raises(Exception, match="money_precision"):
        df.select(round_money("x")).collect()
    assert df.select(round_money("x", 12)).first()[0] == Decimal("123456789.00")


def test_meter_total_reconciliation(spark):
    from fareweather.operators.quality import fare_total_mismatches

    base = {"fare_amount": 10.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0,
            "improvement_surcharge": 0.3, "congestion_surcharge": 2.5, "airport_fee": 0.0}
    raw = trips(spark, [
        {**base, "total_amount": 15.8},  # exact
        {**base, "total_amount": 15.81},  # one cent off
        {**base, "total_amount": 18.3},  # further off
        {**base, "congestion_surcharge": None, "airport_fee": None, "total_amount": 13.3},  # missing charges are 0
        {**base, "total_amount": None},  # not checked
    ])
    r = fare_total_mismatches(raw).first()
    assert (r["rows"], r["with_total"], r["exact"], r["off_by_one_cent"], r["larger_mismatch"], r["max_diff_cents"]) == (
        5, 4, 2, 1, 1, 250,
    )


def test_share_is_null_for_a_zero_or_missing_whole(spark):
    from fareweather.functions import share

    df = spark.createDataFrame([(1, 4), (3, 0), (2, None)], "part long, whole long")
    assert [r[0] for r in df.select(share(F.col("part"), F.col("whole"))).collect()] == [0.25, None, None]
