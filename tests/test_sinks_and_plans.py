"""Writers (replace, append, empty input) and the shape of the physical plans."""

from pyspark.sql import functions as F
from fareweather.plans import queries as q
from fareweather.sources import append_table, materialize_view, read_stored, replace_table
from tests.builders import trips


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_replace_twice_equals_once_and_empty_input_keeps_table(spark, scratch):
    df = trips(spark, [{}, {"fare_amount": 5.0}])
    path = f"{scratch}/t"
    assert replace_table(df, path)
    assert replace_table(df, path)
    assert read_stored(spark, path).count() == 2
    assert not replace_table(df.filter(F.lit(False)), path)
    assert read_stored(spark, path).count() == 2
    assert append_table(df, path) and read_stored(spark, path).count() == 4
    assert not append_table(df.limit(0), path)


def test_view_is_lazy(spark):
    df = materialize_view(spark.range(3), "three_rows")
    assert spark.table("three_rows").count() == 3 and df.count() == 3


def test_fact_plan_broadcasts_lookup_and_pushes_filters(spark, sf001):
    plan = _plan(q.fact_taxi_trips(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in plan or (
        "IsNotNull(tpep_pickup_datetime)" in plan
    )
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_enriched_plan_prunes_columns_and_broadcasts_small_sides(spark, sf001):
    df = q.trip_enriched(spark, sf001)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2022-01-01T00:00)" in plan
    # Only the columns the fact rows need are read from the trip files.
    assert "store_and_fwd_flag" not in plan and "airport_fee" not in plan
    assert "Python" not in plan


def test_weather_analyses_aggregate_before_joining(spark, sf001):
    plan = _plan(q.behaviour_by_weather(spark, sf001))
    join_at = plan.find("Join")
    assert join_at > 0
    # The trips reach the join only through a partial aggregate.
    assert "HashAggregate" in plan[join_at:]


def test_no_query_uses_python_udfs(spark, sf001):
    for name in ("trip_summary_per_hour", "high_value_customers", "weather_drift_load", "dim_weather", "bernoulli_sample"):
        assert "Python" not in _plan(getattr(q, name)(spark, sf001)), name


def test_bounded_sides_broadcast_by_hint_only(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched = _plan(q.trip_enriched(spark, sf001))
        # Payment lookup (twice: histogram and rows), histogram and slot profile.
        assert enriched.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in enriched
        observed = _plan(q.trip_weather_observed(spark, sf001))
        # The weather dimension has no proven bound: without size-based broadcasting it is
        # a sort-merge join.
        assert "SortMergeJoin" in observed
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_jdbc_writer_rejects_unknown_mode(spark):
    import pytest

    from fareweather.sources import write_jdbc

    with pytest.raises(ValueError):
        write_jdbc(spark.range(1), "jdbc:none", "t", mode="upsert")


def _trip_scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [VendorID")


def test_marts_analyses_read_the_trips_no_more_often_than_needed(spark, sf0001):
    assert _trip_scans(q.enrichment_coverage(spark, sf0001)) == 1
    assert _trip_scans(q.premium_customer_hours(spark, sf0001)) == 2
