"""Named queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input tables
as ``<name>.parquet`` (``yellow_trips``, ``weather_docs``, ``weather_landing`` and
``loaded_weather``), and returns a lazy DataFrame. Queries that run a stream or publish
tables do so under a fresh folder of the shared checkpoint directory and return a
reader over what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareweather.config import FULL_DATA_CUSTOMER_RULES, CustomerRules, SampleRules, TripRules, WeatherRules
from fareweather.operators import analyses, checks, durations, forecast, marts, quality, sampling, uncertainty, weather, weather_effects
from fareweather.operators.trips import fact_trips
from fareweather.schemas import LOADED_WEATHER_SCHEMA
from fareweather.sources import materialize_table, read_landing_table, read_table, read_trips, read_weather_docs, table_path, work_dir
from fareweather.streaming import (
    grown_dimension,
    read_ingested,
    read_sink_appended,
    read_streamed_trips,
    read_trip_cube,
    read_trip_weather_hours,
    run_trip_cube,
    run_trip_stream,
    run_trip_weather_hours,
    run_weather_ingest,
    run_weather_sink,
)

# Readers of the inputs and shared intermediate frames; not queries in their own right.
INPUT_READERS = ("raw_trips", "weather_docs", "weather_landing", "loaded_weather", "fact", "dim", "windowed_fact", "enriched")

TRIPS = "yellow_trips"
DOCS = "weather_docs"
LANDING = "weather_landing"
LOADED = "loaded_weather"


# ----------------------------------------------------------------------------- inputs


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip records, read with the declared schema."""
    return read_trips(spark, table_path(tables_dir, TRIPS))


def weather_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched weather documents with their delivery metadata."""
    return read_weather_docs(spark, table_path(tables_dir, DOCS))


def weather_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather files as (object_key, landed_at, run_id, body) rows."""
    return read_landing_table(spark, table_path(tables_dir, LANDING))


def loaded_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather dimension rows loaded in the past."""
    return read_table(spark, tables_dir, LOADED, LOADED_WEATHER_SCHEMA)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated fact rows from all raw trip records."""
    return fact_trips(raw_trips(spark, tables_dir), TripRules())


def dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather dimension built from the fetched documents."""
    return weather.dim_weather_from_docs(weather_docs(spark, tables_dir), WeatherRules())


def windowed_fact(spark: SparkSession, tables_dir: str, rules: SampleRules = SampleRules()) -> DataFrame:
    """Fact rows with pickup in the sample window.

    The window is applied to the raw pickup time, ahead of the derivations, so the cheap
    time test rejects rows before any duration arithmetic runs on them.
    """
    raw = sampling.pickup_date_window(
        raw_trips(spark, tables_dir), rules.window_start, rules.window_end, column="tpep_pickup_datetime"
    )
    return fact_trips(raw, TripRules())


def enriched(spark: SparkSession, tables_dir: str, rules: SampleRules = SampleRules()) -> DataFrame:
    """Sampled (or, with the sample disabled, all) windowed trips with slot weather."""
    return marts.trip_enriched(windowed_fact(spark, tables_dir, rules), loaded_weather(spark, tables_dir), rules)


# ---------------------------------------------------------------------- loads & marts


def fact_taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated fact rows from every raw trip record."""
    return fact(spark, tables_dir)


def dim_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One categorised weather row per observation time, from fetched documents."""
    return dim(spark, tables_dir)


def weather_category_stormy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather dimension with the alternative mapping that has a Stormy class."""
    return weather.dim_weather_from_docs(weather_docs(spark, tables_dir), WeatherRules(stormy_mapping=True))


def trip_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest-trips sample of first-quarter 2022 trips with their slot's mean weather."""
    return enriched(spark, tables_dir)


def trip_enriched_unsampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All first-quarter 2022 trips with their slot's mean weather (no sample)."""
    return enriched(spark, tables_dir, SampleRules(enabled=False))


def trip_summary_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mart by pickup hour and weather category."""
    return marts.trip_summary_per_hour(enriched(spark, tables_dir))


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart with the sample thresholds."""
    return marts.high_value_customers(enriched(spark, tables_dir), CustomerRules())


def high_value_customers_full_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart with the full-data thresholds (10 trips, 300 spent, 15% tip)."""
    return marts.high_value_customers(enriched(spark, tables_dir), FULL_DATA_CUSTOMER_RULES)


def weather_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weather per weekly slot of the loaded weather dimension (at most 168 rows)."""
    return marts.weather_slot_profile(loaded_weather(spark, tables_dir)).orderBy("hour_of_day", "day_of_week")


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer group of the enriched trips, before thresholds, unrounded."""
    return marts.customer_stats(enriched(spark, tables_dir)).orderBy("passenger_count", "pickup_location_id")


# --------------------------------------------------------------------- weather loads


def weather_drift_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files of mixed shapes -> one row per observation time."""
    return weather.weather_from_landing(weather_landing(spark, tables_dir))


def weather_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot be loaded, with a reason."""
    return weather.quarantine_landing(weather_landing(spark, tables_dir))


def weather_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-aside landed weather deliveries per failure reason."""
    return weather.quarantine_reasons(weather_landing(spark, tables_dir))


def source_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file name: deliveries, loaded and set-aside counts."""
    return weather.source_file_inventory(weather_landing(spark, tables_dir))


# ------------------------------------------------------------------------- streaming


def _stream_source(tables_dir: str, name: str) -> str:
    # A file stream takes a folder or a pattern; this pattern fits the one table only.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files as a stream into the fact table; returns the stored fact rows."""
    out = work_dir(spark, "stream-trips")
    run_trip_stream(spark, _stream_source(tables_dir, TRIPS), f"{out}/fact", f"{out}/checkpoint")
    return read_streamed_trips(spark, f"{out}/fact")


def stream_weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather files as a stream; returns the ingested dimension rows."""
    out = work_dir(spark, "stream-weather")
    source = _stream_source(tables_dir, LANDING)
    run_weather_ingest(spark, source, f"{out}/weather", f"{out}/quarantine", f"{out}/checkpoint")
    return read_ingested(spark, f"{out}/weather")


def stream_weather_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings merged into the loaded dimension; returns the appended rows."""
    out = work_dir(spark, "stream-sink")
    source = _stream_source(tables_dir, LANDING)
    run_weather_sink(spark, source, loaded_weather(spark, tables_dir), f"{out}/appended", f"{out}/checkpoint")
    return read_sink_appended(spark, f"{out}/appended")


def stream_trip_weather_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trip figures with the weather observed then, from trip and weather files that both arrive as streams."""
    out = work_dir(spark, "stream-hours")
    run_trip_weather_hours(spark, _stream_source(tables_dir, TRIPS), _stream_source(tables_dir, LANDING), out)
    return read_trip_weather_hours(spark, out)


def _grown_dimension(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    loaded = loaded_weather(spark, tables_dir)
    source = _stream_source(tables_dir, LANDING)
    run_weather_sink(spark, source, loaded, f"{out}/appended", f"{out}/checkpoint", quarantine=f"{out}/quarantine")
    return grown_dimension(spark, loaded, f"{out}/appended")


def dim_weather_appended_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole weather dimension after the streamed merge, ids included."""
    return _grown_dimension(spark, tables_dir, work_dir(spark, "stream-sink"))


def weather_dimension_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The doubly loaded dimension, stored anew with one row per observation time."""
    stored = f"{work_dir(spark, 'repair')}/dim_weather"
    return materialize_table(weather.repair_dimension(loaded_weather(spark, tables_dir)), stored)


def weather_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each observation time's weather as files were rewritten."""
    return weather.weather_versions(weather_landing(spark, tables_dir))


# ------------------------------------------------------------------ samples & quality


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of raw trip records, repeatable for a seed."""
    return sampling.bernoulli_sample(raw_trips(spark, tables_dir), 0.01, seed=42)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 fact rows in pickup order."""
    return quality.preview_rows(fact(spark, tables_dir), 20)


def trip_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips, trips with a tip and mean duration, as one row."""
    return quality.trip_quality_summary(fact(spark, tables_dir))


def invalid_trip_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips per first failing validation rule, plus the valid ones, with shares."""
    return quality.invalid_trip_reasons(raw_trips(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated raw records per monthly file."""
    return quality.duplicate_trip_rows(raw_trips(spark, tables_dir))


def fare_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: meter totals equal to, a cent off, or further from their charges."""
    return quality.fare_total_mismatches(raw_trips(spark, tables_dir))


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: records with pickups before, in or after the file's month."""
    return quality.late_trip_records(raw_trips(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each stage of the trip and weather loads, with the share kept."""
    return quality.stage_row_counts(raw_trips(spark, tables_dir), weather_docs(spark, tables_dir))


def weather_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather coverage of 2022-2023: expected, present, missing and repeated hours.

    The one-row check runs at once and logs a warning when hours are missing.
    """
    result = quality.weather_completeness(weather_docs(spark, tables_dir))
    return spark.createDataFrame([quality.warn_on_missing_hours(result)], result.schema)


def weather_backfill_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation times reported more than once, with their runs and value spread."""
    return quality.weather_backfill_churn(weather_docs(spark, tables_dir))


def weather_dimension_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double loads, default fills, odd categories and slot mismatches in the loaded dimension."""
    return quality.weather_dimension_audit(loaded_weather(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each input table."""
    return quality.table_row_counts(
        {name: spark.read.parquet(table_path(tables_dir, name)) for name in (TRIPS, DOCS, LANDING, LOADED)}
    )


# ------------------------------------------------------------------------- analyses


def trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip volume, fare and tip totals of the fact rows."""
    return analyses.trips_by_month(fact(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and tipping per payment method of the fact rows."""
    return analyses.payment_type_mix(fact(spark, tables_dir))


def slot_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per weekly (weekday, hour) slot of the fact rows."""
    return analyses.slot_volume(fact(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest pickup/drop-off zone pairs of the fact rows."""
    return analyses.zone_pair_flows(fact(spark, tables_dir), 20)


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share per 5-minute duration bin."""
    return analyses.duration_distribution(fact(spark, tables_dir))


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 duration per pickup hour."""
    return analyses.duration_quantiles_approx(fact(spark, tables_dir))


def tips_by_distance_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean tip and mean tip % per distance bucket."""
    return analyses.tips_by_distance_bucket(fact(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup hours ranked by trip volume and by mean tip %."""
    return analyses.peak_hours(fact(spark, tables_dir))


def rush_hour_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning (7-9) against evening (17-19) rush: volume, fares and tips."""
    return analyses.rush_hour_comparison(fact(spark, tables_dir))


def distance_tip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of distance with tip amount and with tip %."""
    return analyses.distance_tip_correlation(fact(spark, tables_dir))


def trip_weather_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid trip with the weather observed in its pickup clock hour."""
    return analyses.trip_weather_observed(fact(spark, tables_dir), dim(spark, tables_dir))


def temperature_at_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup clock hours and their observed temperature."""
    return analyses.temperature_at_peaks(fact(spark, tables_dir), dim(spark, tables_dir))


def wind_rain_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per observed weather hour and mean duration, by wind band and rain."""
    return analyses.wind_rain_impact(fact(spark, tables_dir), dim(spark, tables_dir))


def behaviour_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance, duration and fare per observed weather category."""
    return analyses.behaviour_by_weather(fact(spark, tables_dir), dim(spark, tables_dir))


def tips_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip % and tipped share per observed weather category."""
    return analyses.tips_by_weather(fact(spark, tables_dir), dim(spark, tables_dir))


def premium_customer_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips, spend and active groups of the high-value customer groups."""
    return analyses.premium_customer_hours(enriched(spark, tables_dir), CustomerRules())


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pickup zones with the most spend among retained customer groups."""
    return analyses.top_pickup_zones(marts.high_value_customers(enriched(spark, tables_dir), CustomerRules(money_precision=18)))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of windowed trips the sample keeps, and share of kept trips with weather."""
    rules = SampleRules()
    profile = marts.weather_slot_profile(loaded_weather(spark, tables_dir))
    return analyses.enrichment_coverage(windowed_fact(spark, tables_dir, rules), profile, rules)


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips per pickup zone in the last quarter of 2023, forecast from the months before."""
    return forecast.zone_demand_forecast(fact(spark, tables_dir), dim(spark, tables_dir))


def trip_duration_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of each trip of the last quarter of 2023 as estimated at its pickup, learned from the months before.

    What was learned is stored first and then read back, as a later run would do.
    """

    def trips(start: str, end: str) -> DataFrame:
        raw = sampling.pickup_date_window(raw_trips(spark, tables_dir), start, end, column="tpep_pickup_datetime")
        return fact_trips(raw, TripRules())

    out = work_dir(spark, "durations")
    seen = materialize_table(dim(spark, tables_dir), f"{out}/weather")
    learned = durations.learn_durations(trips("2022-01-01 00:00:00", "2023-10-01 00:00:00"), seen)
    factors = materialize_table(learned, f"{out}/factors")
    return durations.estimate_durations(trips("2023-10-01 00:00:00", "2024-01-01 00:00:00"), seen, factors)


def trip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip figures for every combination of month, weekday, hour, distance and weather, with all subtotals."""
    out = work_dir(spark, "cube")
    seen = materialize_table(dim(spark, tables_dir), f"{out}/weather")
    run_trip_cube(spark, _stream_source(tables_dir, TRIPS), seen, f"{out}/cube", f"{out}/checkpoint")
    return read_trip_cube(spark, f"{out}/cube")


def weather_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in the hourly weather of 2022-2023, with the trips it leaves without weather."""
    return weather_effects.weather_outages(weather_docs(spark, tables_dir), fact(spark, tables_dir))


def trip_weather_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid trip with the latest weather reading known at its pickup."""
    return weather_effects.trip_weather_latest(fact(spark, tables_dir), dim(spark, tables_dir))


def weather_effect_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and duration per weather category against clear weather at equal weekday and hour."""
    return weather_effects.weather_effect_adjusted(fact(spark, tables_dir), dim(spark, tables_dir))


def duration_quantiles_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile duration for every span of months of 2022-2023."""
    first, last = "2022-01-01", "2023-12-01"
    stored = f"{work_dir(spark, 'sketches')}/durations"
    sketches = materialize_table(uncertainty.monthly_duration_sketches(fact(spark, tables_dir), first, last), stored)
    return uncertainty.duration_quantiles_by_span(sketches, first, last)


def tip_difference_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip percentage per distance bucket and its lead over short trips, with 95 percent intervals."""
    return uncertainty.tip_difference_intervals(fact(spark, tables_dir))
