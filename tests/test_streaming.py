"""Streams over arriving files: restarts, repeated deliveries and late repeats (made-up bodies)."""

import json
from datetime import datetime

from fareweather.operators.trips import fact_trips
from fareweather.operators.weather import weather_from_landing
from fareweather.plans import queries as q
from fareweather.streaming import (
    read_ingested,
    read_quarantine,
    read_sink_appended,
    read_streamed_trips,
    read_trip_weather_hours,
    run_trip_stream,
    run_trip_weather_hours,
    run_weather_ingest,
    run_weather_sink,
)
from tests.builders import landing

T0 = 1675443600  # 2023-02-03 17:00:00 UTC


def _body(dt, cond):
    return json.dumps({"weather": [{"main": cond, "description": cond.lower()}], "main": {"temp": 1.0, "humidity": 50},
                       "wind": {"speed": 2.0}, "dt": dt})


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_trip_stream_equals_batch_load_across_restarts(spark, sf0001, scratch):
    raw = q.raw_trips(spark, sf0001)
    src = f"{scratch}/trips"
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    first, rest = files[:10], files[10:]
    raw.filter(raw.source_file.isin(first)).write.partitionBy("source_file").parquet(f"{scratch}/staged")
    for f in first:
        spark.read.parquet(f"{scratch}/staged/source_file={f}").write.mode("append").parquet(src)
    out, ck = f"{scratch}/fact", f"{scratch}/ck"
    run_trip_stream(spark, src, out, ck, max_files_per_trigger=2)
    # More months arrive; the restarted stream picks up only the new files.
    raw.filter(raw.source_file.isin(rest)).drop("source_file").write.mode("append").parquet(src)
    run_trip_stream(spark, src, out, ck)
    run_trip_stream(spark, src, out, ck)
    expected = fact_trips(raw)
    assert _rows(read_streamed_trips(spark, out)) == _rows(expected)


def test_weather_ingest_keeps_first_landed_across_runs(spark, scratch):
    rows = [
        ("k1", datetime(2024, 4, 1, 0, 0, 1), 1, _body(T0, "Rain")),
        ("k2", datetime(2024, 4, 1, 0, 0, 2), 1, _body(T0 + 3600, "Clear")),
        ("k3", datetime(2024, 4, 1, 0, 0, 3), 1, ""),
        ("k4", datetime(2024, 4, 1, 0, 0, 4), 2, _body(T0, "Snow")),  # later repeat of T0: loses
        ("k5", datetime(2024, 4, 1, 0, 0, 5), 2, _body(T0 + 7200, "Mist")),
    ]
    src = f"{scratch}/landing"
    target, quarantine, ck = f"{scratch}/weather", f"{scratch}/quarantine", f"{scratch}/ck"
    landing(spark, rows[:2]).coalesce(1).write.mode("append").parquet(src)
    run_weather_ingest(spark, src, target, quarantine, ck, max_files_per_trigger=1)
    for chunk in (rows[2:4], rows[4:], rows[:2]):  # the last chunk delivers two files again
        landing(spark, chunk).coalesce(1).write.mode("append").parquet(src)
        run_weather_ingest(spark, src, target, quarantine, ck, max_files_per_trigger=1)
    run_weather_ingest(spark, src, target, quarantine, ck)
    got = read_ingested(spark, target)
    assert _rows(got) == _rows(weather_from_landing(landing(spark, rows)))
    conditions = {r["timestamp"]: r["weather_condition"] for r in got.collect()}
    assert conditions[datetime(2023, 2, 3, 17)] == "Rain"
    bad = read_quarantine(spark, quarantine).collect()
    assert [r["object_key"] for r in bad] == ["k3"]


def test_weather_ingest_resolves_out_of_order_batches(spark, scratch):
    early = ("a", datetime(2024, 4, 1, 0, 0, 1), 1, _body(T0, "Rain"))
    late = ("b", datetime(2024, 4, 1, 0, 0, 9), 1, _body(T0, "Clear"))
    src = f"{scratch}/landing"
    target, quarantine, ck = f"{scratch}/weather", f"{scratch}/quarantine", f"{scratch}/ck"
    landing(spark, [late]).write.mode("append").parquet(src)
    run_weather_ingest(spark, src, target, quarantine, ck)
    landing(spark, [early]).write.mode("append").parquet(src)
    run_weather_ingest(spark, src, target, quarantine, ck)
    assert [r["weather_condition"] for r in read_ingested(spark, target).collect()] == ["Rain"]


def test_readers_before_any_batch_are_empty(spark, scratch):
    assert read_ingested(spark, f"{scratch}/none").count() == 0
    assert read_quarantine(spark, f"{scratch}/none").count() == 0
    assert read_sink_appended(spark, f"{scratch}/none").count() == 0


def test_weather_sink_appends_only_new_times(spark, scratch):
    dim = spark.createDataFrame(
        [(7, datetime(2023, 2, 3, 17), 9.0, 10, 1.0, "Clear", "clear", "Clear", 17, 6)],
        "id long, timestamp timestamp_ntz, temperature double, humidity int, wind_speed double, weather_condition string,"
        " weather_description string, weather_category string, hour_of_day int, day_of_week int",
    )
    src, appended, ck = f"{scratch}/landing", f"{scratch}/appended", f"{scratch}/ck"
    landing(spark, [("k1", datetime(2024, 4, 1), 1, _body(T0, "Rain")), ("k2", datetime(2024, 4, 1, 0, 1), 1, _body(T0 + 3600, "Rain"))]).write.mode("append").parquet(src)
    run_weather_sink(spark, src, dim, appended, ck)
    landing(spark, [("k3", datetime(2024, 4, 2), 2, _body(T0 + 3600, "Snow")), ("k4", datetime(2024, 4, 2, 0, 1), 2, _body(T0 + 7200, "Snow"))]).write.mode("append").parquet(src)
    run_weather_sink(spark, src, dim, appended, ck)
    run_weather_sink(spark, src, dim, appended, ck)
    got = read_sink_appended(spark, appended, with_id=True).collect()
    assert sorted(r["timestamp"] for r in got) == [datetime(2023, 2, 3, 18), datetime(2023, 2, 3, 19)]
    assert {r["timestamp"]: r["weather_condition"] for r in got}[datetime(2023, 2, 3, 18)] == "Rain"
    ids = [r["id"] for r in got]
    assert len(set(ids)) == 2 and min(ids) > 7


def test_hours_change_when_late_trips_or_readings_arrive(spark, sf0001, scratch):
    raw = q.raw_trips(spark, sf0001).filter("tpep_pickup_datetime >= '2023-02-03' AND tpep_pickup_datetime < '2023-02-05'").cache()
    trips, weather, root = f"{scratch}/trips", f"{scratch}/landing", f"{scratch}/hours"
    early, late = raw.filter("PULocationID % 2 = 0"), raw.filter("PULocationID % 2 = 1")
    early.coalesce(1).write.mode("append").parquet(trips)
    landing(spark, [("k1", datetime(2024, 4, 1), 1, _body(T0 + 3600, "Clear"))]).write.mode("append").parquet(weather)
    run_trip_weather_hours(spark, trips, weather, root)
    late.coalesce(1).write.mode("append").parquet(trips)
    landing(spark, [("k2", datetime(2024, 3, 1), 1, _body(T0 + 3600, "Rain"))]).write.mode("append").parquet(weather)
    run_trip_weather_hours(spark, trips, weather, root)
    run_trip_weather_hours(spark, trips, weather, root)  # nothing new: nothing counts twice
    fact = fact_trips(raw).selectExpr("date_trunc('HOUR', pickup_datetime) AS h", "trip_duration_minutes AS m").toPandas()
    expected = fact.groupby("h")["m"].agg(["size", "mean"])
    got = read_trip_weather_hours(spark, root).toPandas().set_index("hour_start").sort_index()
    assert len(got) and list(got["trips"]) == list(expected["size"])
    assert abs(got["avg_duration"] - expected["mean"].to_numpy()).max() < 1e-9
    assert set(got["weather_category"].dropna()) <= {"Rainy"}
