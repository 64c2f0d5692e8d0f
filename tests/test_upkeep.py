"""Late files, failed writes, odd bodies and reruns. All rows are made up for the tests."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareweather.operators.analyses import top_pickup_zones
from fareweather.operators.weather import normalise_inferred, parse_landing, weather_versions
from fareweather.plans import queries as q
from fareweather.sources import append_new_keys, read_stored, read_trips, replace_table
from fareweather.streaming import grown_dimension, read_ingested, read_sink_appended, read_streamed_trips, run_trip_stream, run_weather_ingest, run_weather_sink
from tests.builders import landing

T0 = 1675443600  # 2023-02-03 17:00:00 UTC


def _body(dt, condition="Rain", temp=1.5):
    return f'{{"dt": {dt}, "main": {{"temp": {temp}, "humidity": 50}}, "weather": [{{"main": "{condition}", "description": "x"}}]}}'


def _land(df, folder, days_back=0):
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        then = time.time() - days_back * 86_400
        os.utime(f"{folder}/{name}", (then, then))


def test_streams_read_files_dated_long_before_those_already_read(spark, sf0001, scratch):
    trips = q.raw_trips(spark, sf0001).limit(100)
    _land(trips, f"{scratch}/trips")
    run_trip_stream(spark, f"{scratch}/trips", f"{scratch}/fact", f"{scratch}/ck1")
    first = read_streamed_trips(spark, f"{scratch}/fact").count()
    _land(trips, f"{scratch}/trips", days_back=30)
    run_trip_stream(spark, f"{scratch}/trips", f"{scratch}/fact", f"{scratch}/ck1")
    assert read_streamed_trips(spark, f"{scratch}/fact").count() == 2 * first > 0

    src, dim = f"{scratch}/landing", q.loaded_weather(spark, sf0001).limit(0)
    for days, dt in ((0, T0), (30, T0 + 3600)):
        _land(landing(spark, [(f"k{dt}", datetime(2024, 4, 1), 1, _body(dt))]), src, days)
        run_weather_ingest(spark, src, f"{scratch}/w", f"{scratch}/bad", f"{scratch}/ck2")
        run_weather_sink(spark, src, dim, f"{scratch}/appended", f"{scratch}/ck3")
    assert read_ingested(spark, f"{scratch}/w").count() == 2
    assert read_sink_appended(spark, f"{scratch}/appended").count() == 2


def test_merged_dimension_is_the_same_for_any_batch_split(spark, sf0001, scratch):
    same_moment = datetime(2024, 4, 1)
    rows = [("b", same_moment, 1, _body(T0, "Clear")), ("a", same_moment, 1, _body(T0, "Rain")), ("c", same_moment, 1, _body(T0 + 3600))]
    dim = q.loaded_weather(spark, sf0001).filter(F.col("timestamp") != datetime(2023, 2, 3, 17))
    found = []
    for name, chunks in (("one", [rows]), ("three", [[r] for r in rows])):
        for chunk in chunks:
            _land(landing(spark, chunk), f"{scratch}/{name}")
            run_weather_sink(spark, f"{scratch}/{name}", dim, f"{scratch}/{name}-out", f"{scratch}/{name}-ck")
        grown = grown_dimension(spark, dim, f"{scratch}/{name}-out")
        assert grown.select("id").distinct().count() == grown.count() > dim.count()
        found.append(sorted(map(tuple, read_sink_appended(spark, f"{scratch}/{name}-out", with_id=True).collect())))
    assert found[0] == found[1]
    assert "Rain" in [r[5] for r in found[0]]


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    assert replace_table(spark.range(100), path)
    fails = spark.range(1000).select(F.when(F.col("id") == 900, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(fails, path)
    assert read_stored(spark, path).count() == 100
    assert replace_table(read_stored(spark, path).limit(7), path)  # a table may be replaced from itself
    assert read_stored(spark, path).count() == 7


def test_appending_to_a_table_without_the_key_is_an_error(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    with pytest.raises(Exception, match="other"):
        append_new_keys(spark.range(3).withColumnRenamed("id", "other"), f"{scratch}/t", ["other"])
    assert spark.read.parquet(f"{scratch}/t").count() == 3


@pytest.mark.parametrize("body", [_body(T0) + ',"x":2', _body(T0) + ",1]", _body(T0) + "," + _body(T0), _body(T0) + "}", _body(T0) + _body(T0), _body(T0) + " oops", _body(T0)[:-1], _body(9 * 10**18), "[1]", "", "{}"])
def test_bodies_that_are_not_one_object_with_a_time_are_set_aside(spark, body):
    got = parse_landing(landing(spark, [("k", datetime(2024, 4, 1), 1, body)])).first()
    assert not got["_loadable"] and got["reason"]


def test_inferred_load_keeps_missing_values_missing(spark):
    rows = ['{"dt": 1675443600, "main": {"temp": null}, "weather": [{"main": null}]}', '{"dt": 1675447200, "main": {"temp": 2.5}, "weather": [{"main": "Snow"}]}']
    df = spark.read.json(spark.sparkContext.parallelize(rows))
    got = [tuple(r)[1:7] for r in normalise_inferred(df).orderBy("timestamp").collect()]
    assert got == [(None, 0, 0.0, None, "Unknown", "Other"), (2.5, 0, 0.0, "Snow", "Unknown", "Snowy")]


def test_largest_spend_wins_the_zone_ranking(spark):
    rows = [(1, z, 1, spend, 20.0, "Regular Customer") for z, spend in ((1, 99_000_000.0), (1, 99_000_001.0), (2, 500.0))]
    df = spark.createDataFrame(rows, "passenger_count int, pickup_location_id int, num_trips long, total_spent double, avg_tip_percentage double, customer_category string")
    top = top_pickup_zones(df.withColumn("total_spent", F.col("total_spent").cast("decimal(18,2)"))).first()
    assert (top["pickup_location_id"], float(top["total_spent"])) == (1, 198_000_001.0)


def test_months_with_different_number_types_are_read_together(spark, sf0001, scratch):
    trips = q.raw_trips(spark, sf0001).limit(20)
    trips.write.parquet(f"{scratch}/a")
    trips.withColumn("passenger_count", F.col("passenger_count").cast("int")).drop("airport_fee").write.parquet(f"{scratch}/b")
    got = read_trips(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert got.count() == 40 and got.schema["passenger_count"].dataType.simpleString() == "double"


def test_versions_follow_changes_only(spark):
    rows = [("k", datetime(2024, 4, d), 1, _body(T0, c)) for d, c in ((1, "Rain"), (2, "Rain"), (3, "Snow"), (4, "Rain"))]
    got = weather_versions(landing(spark, rows)).orderBy("valid_from").collect()
    assert [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in got] == [(1, 3, False), (3, 4, False), (4, None, True)]
