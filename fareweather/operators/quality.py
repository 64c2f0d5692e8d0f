"""Data-quality reports: stage counts, validation reasons, repeats, coverage and audits.

Each report is one or two aggregates over its input; no rows are collected to the
driver except the summary row that ``warn_on_missing_hours`` logs and the row counts per hash
by which ``count_copies`` deals out its work.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.config import TripRules, WeatherRules
from fareweather.functions import day_of_week, epoch_seconds_to_timestamp, hour_of_day, share
from fareweather.functions.weather import STANDARD_CATEGORIES
from fareweather.operators.trips import DROPOFF, PICKUP, derive_trip_fields, invalid_reason, valid_trip_condition
from fareweather.schemas import FACT_COLUMNS

log = logging.getLogger(__name__)

TRIP_SORT = (
    "pickup_datetime",
    "dropoff_datetime",
    "distance_km",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
)


def trip_quality_summary(fact: DataFrame) -> DataFrame:
    """Fact trips, trips with a tip, and mean duration, as one row."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("tip_percentage") > 0).alias("trips_with_tips"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
    )


def invalid_trip_reasons(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Raw trips per first failing validation rule, plus the valid ones, with shares."""
    reasons = derive_trip_fields(raw).select(invalid_reason(rules).alias("reason"))
    agg = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy(F.lit(0)))
    return agg.withColumn("share", share(F.col("trips"), total)).orderBy("reason")


def count_copies(rows: DataFrame, task_rows: int = 250_000, crowded: int = 1_000_000) -> DataFrame:
    """Each different row once (NULLs equal), with the number of its ``_copies``.

    Rows are dealt out by a hash of their values and compared there, so that a task holds about
    ``task_rows`` of them, however much it reads. A first pass counts the rows per hash: where
    copies of one row would put over ``crowded`` more rows than usual into a task, the rows are
    counted where they are read instead, and only their counts are moved.
    """
    buckets = 1 << 16
    rows = rows.select("*", F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)).cast("int").alias("_bucket"))
    sizes = {r["_bucket"]: r["count"] for r in rows.groupBy("_bucket").count().collect()}
    total = sum(sizes.values())
    full = [b for b, n in sizes.items() if n > 2 * total / buckets + crowded]
    is_full = F.col("_bucket").isin(full)
    dealt = rows.filter(~is_full).repartition(total // task_rows + 1, "_bucket")
    parts = [dealt, rows.filter(is_full)] if full else [dealt]
    counts = [part.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")) for part in parts]
    return reduce(DataFrame.unionAll, counts).drop("_bucket")


def duplicate_trip_rows(raw: DataFrame, exact: bool = True) -> DataFrame:
    """Exactly repeated raw records per source file (all columns equal, NULLs equal).

    With ``exact=False`` records are compared by a 128-bit fingerprint (two independent
    64-bit hashes of all columns) instead of all their values, which shrinks the shuffle for
    wide records; two different records of one file then merge only on a fingerprint
    collision, with probability about n^2 / 2^129 for n records.
    """
    if not exact:
        # Hashes skip NULL values, so each column's NULL flag is hashed too: otherwise
        # (NULL, x) and (x, NULL) in two columns of one type would fingerprint alike.
        cols = [F.col(c) for c in raw.columns] + [F.col(c).isNull() for c in raw.columns]
        raw = raw.select("source_file", F.xxhash64(F.lit(1), *cols).alias("_h1"), F.xxhash64(F.lit(2), *cols).alias("_h2"))
    copies = count_copies(raw)
    return (
        copies.groupBy("source_file")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_copies") > 1).alias("repeat_groups"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .select("source_file", "rows", "distinct_rows", "repeated_rows", "repeat_groups")
        .orderBy("source_file")
    )


FILE_MONTH_PATTERN = r"(\d{4}-\d{2})\.parquet$"


def late_trip_records(raw: DataFrame, pattern: str = FILE_MONTH_PATTERN) -> DataFrame:
    """Per monthly file: records whose pickup falls before, in or after the file's month.

    Records are first counted per (file, pickup year-month) as integers, so the file
    name is parsed and months compared only on those few aggregated rows.
    """
    p = F.col(PICKUP)
    per_month = raw.groupBy(
        "source_file", (F.year(p) * 100 + F.month(p)).alias("_ym")
    ).agg(F.count(F.lit(1)).alias("_n"), F.min(p).alias("_min"), F.max(p).alias("_max"))
    file_month = F.regexp_extract(F.col("source_file"), pattern, 1)
    file_ym = F.substring(file_month, 1, 4).try_cast("int") * 100 + F.substring(file_month, 6, 2).try_cast("int")
    rows = per_month.withColumn("file_month", file_month).withColumn("_file_ym", file_ym)
    ym, n = F.col("_ym"), F.col("_n")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return (
        rows.groupBy("source_file", "file_month")
        .agg(
            F.sum(n).cast("long").alias("rows"),
            total(ym == F.col("_file_ym")).alias("in_month"),
            total(ym < F.col("_file_ym")).alias("earlier"),
            total(ym > F.col("_file_ym")).alias("later"),
            total(ym.isNull()).alias("null_pickup"),
            F.min("_min").alias("min_pickup"),
            F.max("_max").alias("max_pickup"),
        )
        .orderBy("source_file")
    )


def preview_rows(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows in pickup order (a top-n, not a full sort)."""
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in TRIP_SORT]).limit(n).select(*FACT_COLUMNS)


def stage_row_counts(raw_trips: DataFrame, weather_docs: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Rows surviving each stage of the trip and weather loads, and the share kept.

    Each load is counted in one pass: all stage counts are conditional counts of the same
    scan.
    """
    derived = derive_trip_fields(raw_trips)
    has_times = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    trips = derived.agg(
        F.count(F.lit(1)).alias("trips_raw"),
        F.count_if(has_times).alias("trips_with_times"),
        F.count_if(has_times & F.coalesce(valid_trip_condition(rules), F.lit(False))).alias("trips_valid"),
    )
    weather = weather_docs.agg(
        F.count(F.lit(1)).alias("weather_raw"),
        F.count("dt").alias("weather_with_dt"),
        F.count_distinct("dt").alias("weather_dedup"),
    )

    def long_form(df: DataFrame, first: str, names: list[str]) -> DataFrame:
        stack = "stack({n}, {pairs}) as (stage, rows)".format(
            n=len(names), pairs=", ".join(f"'{s}', {s}" for s in names)
        )
        order = F.array_position(F.array(*[F.lit(s) for s in names]), F.col("stage"))
        return df.selectExpr(stack).withColumn("_order", order).withColumn("_first", F.lit(first))

    t = long_form(trips, "trips_raw", ["trips_raw", "trips_with_times", "trips_valid"])
    w = long_form(weather, "weather_raw", ["weather_raw", "weather_with_dt", "weather_dedup"])
    both = t.unionByName(w)
    first_rows = F.max(F.when(F.col("stage") == F.col("_first"), F.col("rows"))).over(Window.partitionBy("_first"))
    return (
        both.withColumn("retained_share", share(F.col("rows"), first_rows))
        .orderBy("_first", "_order")
        .select("stage", F.col("rows").cast("long").alias("rows"), "retained_share")
    )


def _epoch_seconds(ts: str) -> int:
    return int((datetime.fromisoformat(ts) - datetime(1970, 1, 1)).total_seconds())


def weather_completeness(weather_docs: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Hourly coverage of the expected range: expected, present, missing, repeated hours.

    Documents are counted per hour (at most one row per hour of the range survives the
    map-side aggregate), then summarised in one row.
    """
    start, end = _epoch_seconds(rules.coverage_start), _epoch_seconds(rules.coverage_end)
    expected = (end - start) // 3600
    dt = F.col("dt")
    in_range = (dt >= start) & (dt < end)
    hour_idx = F.when(in_range, F.floor((dt - F.lit(start)) / 3600).cast("long"))
    hourly = weather_docs.filter(dt.isNotNull()).groupBy(hour_idx.alias("_h")).agg(F.count(F.lit(1)).alias("_docs"))
    h = F.col("_h").isNotNull()
    summary = hourly.agg(
        F.count_if(h).alias("present_hours"),
        F.count_if(h & (F.col("_docs") >= 2)).alias("repeated_hours"),
        F.coalesce(F.sum(F.when(h, F.col("_docs"))), F.lit(0)).cast("long").alias("docs_in_range"),
        F.coalesce(F.sum(F.when(~h, F.col("_docs"))), F.lit(0)).cast("long").alias("docs_out_of_range"),
    )
    return summary.select(
        F.lit(expected).cast("long").alias("expected_hours"),
        "present_hours",
        (F.lit(expected) - F.col("present_hours")).cast("long").alias("missing_hours"),
        "repeated_hours",
        "docs_in_range",
        "docs_out_of_range",
        (F.col("present_hours") != F.lit(expected)).alias("mismatch"),
    )


def warn_on_missing_hours(completeness: DataFrame) -> dict:
    """Log a warning when the coverage row reports missing hours; returns the row."""
    row = completeness.first().asDict()
    if row["mismatch"]:
        log.warning(
            "weather coverage: %s of %s expected hours present, %s missing",
            row["present_hours"],
            row["expected_hours"],
            row["missing_hours"],
        )
    return row


def weather_dimension_audit(dim: DataFrame) -> DataFrame:
    """Audit a loaded weather dimension for double loads, default fills and odd categories.

    Rows are first reduced to one row per timestamp holding flag counts, then summed.
    """
    ts = F.col("timestamp")
    slot_ok = F.col("hour_of_day").eqNullSafe(hour_of_day(ts)) & F.col("day_of_week").eqNullSafe(day_of_week(ts))
    flags = dim.select(
        ts,
        ((F.col("weather_condition") == "Unknown") & (F.col("temperature") == 0)).cast("int").alias("_default"),
        F.col("temperature").isNull().cast("int").alias("_null_temp"),
        (~F.coalesce(F.col("weather_category").isin(*STANDARD_CATEGORIES), F.lit(False))).cast("int").alias("_odd"),
        (
            ~slot_ok | F.col("hour_of_day").isNull() | F.col("day_of_week").isNull() | ts.isNull()
        ).cast("int").alias("_slot"),
    )
    per_ts = flags.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("_default"), F.lit(0))).alias("_default"),
        F.sum("_null_temp").alias("_null_temp"),
        F.sum("_odd").alias("_odd"),
        F.sum("_slot").alias("_slot"),
    )
    known = ts.isNotNull()
    out = per_ts.agg(
        F.sum("_n").alias("rows"),
        F.count_if(known).alias("distinct_timestamps"),
        F.count_if(known & (F.col("_n") >= 2)).alias("repeated_timestamps"),
        (F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)) - F.count_if(known)).alias("extra_rows"),
        F.sum("_default").alias("default_rows"),
        F.sum("_null_temp").alias("null_temperature_rows"),
        F.sum("_odd").alias("nonstandard_category_rows"),
        F.sum("_slot").alias("slot_mismatch_rows"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather_backfill_churn(weather_docs: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Per observation time: how many deliveries and runs reported it, and how they differ.

    Back-filling runs redraw values for hours they cover, so one hour can carry several
    readings. Only times reported more than once are listed. Temperatures, conditions and
    runs are compared as delivered (NULLs left out of the spread and distinct counts).
    """
    docs = weather_docs.filter(F.col("dt").isNotNull())
    condition = F.get(F.col("weather"), 0)["main"]
    return (
        docs.groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct(condition).alias("distinct_conditions"),
            F.min("main.temp").alias("min_temperature"),
            F.max("main.temp").alias("max_temperature"),
        )
        .filter(F.col("deliveries") > 1)
        .select(
            epoch_seconds_to_timestamp("dt", rules.local_tz).alias("timestamp"),
            "deliveries",
            "runs",
            "distinct_conditions",
            "min_temperature",
            "max_temperature",
        )
        .orderBy("timestamp")
    )


# Charges that make up the meter's total; a missing charge counts as 0.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _cents(c: Column) -> Column:
    return F.round(c * F.lit(100.0)).cast("long")


def fare_total_mismatches(raw: DataFrame) -> DataFrame:
    """Per monthly file: totals that equal the sum of their charges, are a cent off, or more.

    Amounts are compared in whole cents, so floating-point noise never counts as a
    difference. Records without a total are counted but not checked.
    """
    parts = [F.coalesce(_cents(F.col(c)), F.lit(0)) for c in TOTAL_COMPONENTS]
    summed = parts[0]
    for p in parts[1:]:
        summed = summed + p
    diff = F.abs(_cents(F.col("total_amount")) - summed)
    return (
        raw.select("source_file", diff.alias("_diff"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_diff").alias("with_total"),
            F.count_if(F.col("_diff") == 0).alias("exact"),
            F.count_if(F.col("_diff") == 1).alias("off_by_one_cent"),
            F.count_if(F.col("_diff") > 1).alias("larger_mismatch"),
            F.max("_diff").alias("max_diff_cents"),
        )
        .orderBy("source_file")
    )
