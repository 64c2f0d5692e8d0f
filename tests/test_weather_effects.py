"""Outages, latest readings, checks, the cube and intervals on small built tables (all rows are made up)."""

import logging
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareweather.operators import uncertainty
from fareweather.operators.checks import warehouse_checks, warn_on_failures
from fareweather.operators.trips import fact_trips
from fareweather.operators.weather_effects import trip_weather_latest, weather_outages
from fareweather.plans import queries as q
from fareweather.streaming import read_trip_cube, run_trip_cube
from tests.builders import trips

START = datetime(2022, 1, 1)


def _fact(spark, pickups, **other):
    return fact_trips(trips(spark, [{"tpep_pickup_datetime": p, "tpep_dropoff_datetime": p + timedelta(minutes=9), **other} for p in pickups]))


def test_outages_reach_the_ends_of_the_range(spark):
    seconds = int((START - datetime(1970, 1, 1)).total_seconds())
    hours = [2, 3, 3, 7, 17_518, -1, 17_520]  # the last two lie outside
    docs = spark.createDataFrame([(seconds + 3600 * h + 1799,) for h in hours] + [(None,)], "dt long")
    fact = _fact(spark, [START, START + timedelta(hours=4), START + timedelta(hours=6, minutes=59), START + timedelta(hours=7)])
    got = [(r["outage_start"], r["missing_hours"], r["trips"]) for r in weather_outages(docs, fact).collect()]
    at = [START + timedelta(hours=h) for h in (0, 4, 8, 17_519)]
    assert got == [(at[0], 2, 1), (at[1], 3, 2), (at[2], 17_510, 0), (at[3], 1, 0)]
    whole = weather_outages(docs.filter("dt IS NULL"), fact).first()
    assert (whole["outage_end"], whole["missing_hours"], whole["trips"]) == (datetime(2024, 1, 1), 17_520, 4)


def test_latest_reading_counts_from_its_very_moment(spark):
    at = [START + timedelta(minutes=m) for m in (10, 50, 300)]
    weather = spark.createDataFrame([(t, float(i), i, 1.0, None, "Clear") for i, t in enumerate(at)],
                                    "timestamp timestamp_ntz, temperature double, humidity int, wind_speed double, weather_condition string, weather_category string")
    pickups = [START + timedelta(minutes=m) for m in (9, 10, 49.5, 50, 200, 301, 90_000)]
    got = {r["pickup_datetime"]: (r["humidity"], r["weather_age_minutes"]) for r in trip_weather_latest(_fact(spark, pickups), weather).collect()}
    assert [got[p] for p in pickups] == [(None, None), (0, 0.0), (0, 39.5), (1, 0.0), (1, 150.0), (2, 1.0), (2, 89_700.0)]


def test_quantiles_of_spans_stay_within_their_error(spark, sf001):
    found = q.duration_quantiles_by_span(spark, sf001).toPandas()
    fact = q.fact(spark, sf001).select(F.trunc("pickup_datetime", "month").alias("m"), "trip_duration_minutes").toPandas()
    assert len(found) == 300
    for row in found.itertuples():
        minutes = np.sort(fact.loc[(fact["m"] >= row.from_month) & (fact["m"] <= row.to_month), "trip_duration_minutes"].to_numpy())
        assert row.trips == len(minutes)
        for name, share in uncertainty.QUANTILES.items():
            value = getattr(row, name)
            assert value in minutes
            assert np.searchsorted(minutes, value) <= (share + 0.005) * len(minutes) + 1
            assert np.searchsorted(minutes, value, "right") >= (share - 0.005) * len(minutes) - 1


def test_spans_without_trips_have_no_quantiles(spark):
    sketches = uncertainty.monthly_duration_sketches(_fact(spark, [datetime(2022, 2, 5)]), "2022-01-01", "2022-03-01")
    rows = uncertainty.duration_quantiles_by_span(sketches, "2022-01-01", "2022-03-01").collect()
    assert [(r["trips"], r["p50"]) for r in rows] == [(0, None), (1, 9.0), (1, 9.0), (1, 9.0), (1, 9.0), (0, None)]
    assert (rows[0]["from_month"], rows[2]["to_month"]) == (date(2022, 1, 1), date(2022, 3, 1))


def test_tip_intervals_fit_resampled_means(spark, sf001):
    fact = q.fact(spark, sf001)
    rows = {r["distance_bucket"]: r for r in uncertainty.tip_difference_intervals(fact).collect()}
    tips = fact.filter("tip_percentage IS NOT NULL").select("distance_bucket", "tip_percentage").toPandas()
    groups, rng = {k: g["tip_percentage"].to_numpy() for k, g in tips.groupby("distance_bucket")}, np.random.default_rng(1)
    means = {k: np.array([rng.choice(g, len(g)).mean() for _ in range(1500)]) for k, g in groups.items()}
    for bucket, row in rows.items():
        assert row["trips"] == len(groups[bucket]) and row["avg_tip_percentage"] == pytest.approx(groups[bucket].mean())
        checked = [(means[bucket], "tip")] if bucket == "0-2 km" else [(means[bucket], "tip"), (means[bucket] - means["0-2 km"], "difference")]
        for drawn, name in checked:
            assert 0.008 < (drawn < row[f"{name}_low"]).mean() < 0.055 and 0.008 < (drawn > row[f"{name}_high"]).mean() < 0.055
    assert [rows["0-2 km"][c] for c in ("difference", "difference_low", "difference_high")] == [0, 0, 0]
    without = uncertainty.tip_difference_intervals(fact.filter("distance_bucket <> '0-2 km'")).collect()
    assert len(without) == 2 and all(r["difference"] is None and r["difference_low"] is None for r in without)


def test_faulty_tables_are_reported(spark, caplog):
    fact = _fact(spark, [START, START + timedelta(hours=1)])
    weather = spark.createDataFrame([(START, None, "clear", 0, 7), (START, 1.0, None, 0, 7), (None, 1.0, "Clear", None, 7)],
                                    "timestamp timestamp_ntz, temperature double, weather_category string, hour_of_day int, day_of_week int")
    marts = {
        "trip_summary_per_hour": spark.createDataFrame([(1, None), (1, None), (1, "Clear")], "pickup_hour int, weather_category string"),
        "high_value_customers": spark.createDataFrame([], "passenger_count int, pickup_location_id int"),
    }
    with caplog.at_level(logging.WARNING):
        rows = warn_on_failures(warehouse_checks({"fact_taxi_trips": fact, "dim_weather": weather, "trip_enriched": weather, **marts})).collect()
    assert len(rows) == 18
    failed = {(r["table_name"], r["column_name"], r["test"]): r["failing_rows"] for r in rows if not r["passed"]}
    assert failed == {
        ("dim_weather", "timestamp", "not_null"): 1, ("dim_weather", "temperature", "not_null"): 1, ("dim_weather", "hour_of_day", "not_null"): 1,
        ("trip_enriched", "temperature", "not_null"): 1, ("dim_weather", "weather_category", "accepted_values"): 1,
        ("trip_enriched", "weather_category", "accepted_values"): 1, ("dim_weather", "timestamp", "unique"): 2,
        ("trip_summary_per_hour", "pickup_hour, weather_category", "unique"): 2,
        ("fact_taxi_trips", "pickup_hour, pickup_day_of_week", "relationships"): 1,
    }
    assert len(caplog.records) == len(failed)


def test_cube_follows_late_files_and_keeps_its_totals(spark, sf0001, scratch):
    raw, weather = q.raw_trips(spark, sf0001), q.dim_weather(spark, sf0001).checkpoint()
    for i in range(4):  # files arrive out of order, and each run begins anew
        raw.filter(F.abs(F.xxhash64("source_file")) % 4 == i).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_trip_cube(spark, f"{scratch}/in", weather, f"{scratch}/cube", f"{scratch}/ck", compact_at=2)
    raw.coalesce(1).write.parquet(f"{scratch}/once")
    run_trip_cube(spark, f"{scratch}/once", weather, f"{scratch}/cube1", f"{scratch}/ck1")
    keys = ["pickup_month", "pickup_day_of_week", "pickup_hour", "distance_bucket", "weather_category"]
    parts = read_trip_cube(spark, f"{scratch}/cube")
    got, expected = (
        df.toPandas().astype({k: str for k in keys}).set_index(keys).sort_index() for df in (parts, read_trip_cube(spark, f"{scratch}/cube1"))
    )
    assert got.index.equals(expected.index) and (got["trips"] == expected["trips"]).all()
    assert np.allclose(got.astype(float), expected.astype(float), rtol=1e-11, equal_nan=True)
    inside = F.concat(*[F.col(c).isNull().cast("string") for c in parts.columns[:5]])
    totals = parts.groupBy(inside).agg(F.sum("trips").alias("n")).select("n").distinct().collect()
    assert [r["n"] for r in totals] == [q.fact(spark, sf0001).count()]
