"""Invariants: joins keep row counts, marts add up to their input, partitioning changes nothing."""

from pyspark.sql import functions as F

from fareweather.config import SampleRules
from fareweather.operators import analyses, marts
from fareweather.operators.sampling import pickup_date_window
from fareweather.operators.trips import fact_trips
from fareweather.plans import queries as q


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_enrichment_and_observed_weather_joins_keep_row_counts(spark, sf001):
    fact = q.fact_taxi_trips(spark, sf001)
    rules = SampleRules()
    windowed = pickup_date_window(fact, rules.window_start, rules.window_end)
    assert q.trip_enriched_unsampled(spark, sf001).count() == windowed.count()
    assert q.trip_weather_observed(spark, sf001).count() == fact.count()


def test_marts_add_up_to_their_filtered_input(spark, sf001):
    enriched = q.trip_enriched(spark, sf001)
    summary_input = enriched.filter(
        F.col("pickup_hour").isNotNull() & F.col("trip_duration_minutes").isNotNull() & F.col("fare_amount").isNotNull()
    )
    summary = q.trip_summary_per_hour(spark, sf001)
    assert summary.agg(F.sum("num_trips")).first()[0] == summary_input.count()
    stats = q.customer_stats(spark, sf001)
    assert stats.agg(F.sum("num_trips")).first()[0] == marts.customer_trips(enriched).count()
    by_weather = q.behaviour_by_weather(spark, sf001)
    assert by_weather.agg(F.sum("trips")).first()[0] == q.fact_taxi_trips(spark, sf001).count()


def test_partitioning_does_not_change_results(spark, sf001):
    raw = q.raw_trips(spark, sf001)
    weather = q.loaded_weather(spark, sf001)
    one = marts.trip_summary_per_hour(marts.trip_enriched(fact_trips(raw.coalesce(1)), weather))
    many = marts.trip_summary_per_hour(marts.trip_enriched(fact_trips(raw.repartition(13)), weather.repartition(5)))
    assert _rows(one) == _rows(many)
    hv1 = marts.high_value_customers(marts.trip_enriched(fact_trips(raw.repartition(3)), weather))
    hv2 = marts.high_value_customers(marts.trip_enriched(fact_trips(raw.repartition(11)), weather))
    assert _rows(hv1) == _rows(hv2)
    tips1 = analyses.tips_by_weather(fact_trips(raw.repartition(2)), q.dim(spark, sf001))
    tips2 = analyses.tips_by_weather(fact_trips(raw.repartition(9)), q.dim(spark, sf001))
    t1 = {r["weather_category"]: r for r in tips1.collect()}
    t2 = {r["weather_category"]: r for r in tips2.collect()}
    assert t1.keys() == t2.keys()
    for k in t1:
        assert t1[k]["trips"] == t2[k]["trips"]
        assert abs(t1[k]["avg_tip_percentage"] - t2[k]["avg_tip_percentage"]) < 1e-9


def test_fingerprint_duplicate_counts_match_exact_ones(spark, odd_dir):
    from fareweather.operators.quality import duplicate_trip_rows

    raw = q.raw_trips(spark, odd_dir)
    assert _rows(duplicate_trip_rows(raw, exact=False)) == _rows(duplicate_trip_rows(raw))


def test_fingerprint_tells_apart_nulls_in_different_columns(spark):
    from fareweather.operators.quality import duplicate_trip_rows
    from tests.builders import trips

    raw = trips(spark, [{"congestion_surcharge": 2.5, "airport_fee": None}, {"congestion_surcharge": None, "airport_fee": 2.5}])
    row = duplicate_trip_rows(raw, exact=False).first()
    assert (row["rows"], row["distinct_rows"], row["repeat_groups"]) == (2, 2, 0)


def test_copies_are_counted_where_equal_rows_meet(spark):
    from fareweather.operators.quality import count_copies, duplicate_trip_rows
    from tests.builders import trips

    raw = trips(spark, [{"fare_amount": float(i % 40)} for i in range(100)])
    plan = duplicate_trip_rows(raw)._jdf.queryExecution().executedPlan().toString()
    as_read = plan[plan.rindex("Exchange") :]
    assert "HashAggregate" not in as_read  # else a task holds every different row that it reads

    values = [(None, 1.0), (1.0, None), (0.0, 2.0), (-0.0, 2.0), (float("nan"), 3.0), (float("nan"), 3.0)] + [(7.0, 7.0)] * 500
    rows = spark.createDataFrame(values, "a double, b double").repartition(5)
    expected = sorted(map(str, rows.groupBy("a", "b").count().collect()))
    for crowded in (100, 1_000_000):
        found = count_copies(rows, task_rows=50, crowded=crowded)
        assert sorted(map(str, found.withColumnRenamed("_copies", "count").collect())) == expected
