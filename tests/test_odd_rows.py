"""Queries without expected-result SQL, run on the tables with NULLs, repeats and repeated keys."""

import math

from pyspark.sql import functions as F

from fareweather.plans import queries as q


def test_bernoulli_sample_on_odd_rows(spark, odd_dir):
    raw = q.raw_trips(spark, odd_dir)
    n = raw.count()
    got = q.bernoulli_sample(spark, odd_dir)
    k = got.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 5
    assert got.exceptAll(raw).count() == 0
    assert got.columns == raw.columns


def test_quantiles_on_odd_rows(spark, odd_dir):
    rows = q.duration_quantiles_approx(spark, odd_dir).collect()
    fact_hours = {r[0]: r[1] for r in q.fact_taxi_trips(spark, odd_dir).groupBy("pickup_hour").count().collect()}
    assert {r["pickup_hour"]: r["trips"] for r in rows} == fact_hours
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in rows)


def test_enriched_rows_keep_one_row_per_sampled_trip(spark, odd_dir):
    enriched = q.trip_enriched(spark, odd_dir)
    assert enriched.filter(F.col("pickup_datetime") < F.lit("2022-01-01").cast("timestamp_ntz")).count() == 0
    assert enriched.count() == q.enrichment_coverage(spark, odd_dir).first()["kept_trips"]
