"""Data tests on the built warehouse: missing and repeated values, unknown labels, trips without a weather slot."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CATEGORIES = ("Clear", "Rainy", "Snowy", "Stormy", "Other")

NOT_NULL = {
    "fact_taxi_trips": ("pickup_datetime", "dropoff_datetime", "trip_duration_minutes", "distance_km", "fare_amount",
                        "pickup_hour", "pickup_day_of_week"),
    "dim_weather": ("timestamp", "temperature", "hour_of_day", "day_of_week"),
    "trip_enriched": ("temperature",),
}
UNIQUE = {
    "dim_weather": ("timestamp",),
    "trip_summary_per_hour": ("pickup_hour", "weather_category"),
    "high_value_customers": ("passenger_count", "pickup_location_id"),
}
KNOWN_CATEGORY = ("dim_weather", "trip_enriched")
SLOT = {"pickup_hour": "hour_of_day", "pickup_day_of_week": "day_of_week"}

RESULT = "table_name string, column_name string, test string, rows_checked bigint, failing_rows bigint"


def _tested(table: str, column: str, test: str, rows: Column, failing: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
        F.coalesce(rows, zero).alias("rows_checked"), F.coalesce(failing, zero).alias("failing_rows"),
    )


def warehouse_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test: rows checked, rows that fail, and whether none does.

    Needs the tables fact_taxi_trips, dim_weather, trip_enriched, trip_summary_per_hour and
    high_value_customers. All tests of missing values and labels of a table share one scan.
    """
    rows, parts = F.count(F.lit(1)), []
    for name in dict.fromkeys([*NOT_NULL, *KNOWN_CATEGORY]):
        tests = [_tested(name, c, "not_null", rows, F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(name, ())]
        if name in KNOWN_CATEGORY:
            unknown = F.count_if(~F.col("weather_category").isin(*CATEGORIES))
            tests.append(_tested(name, "weather_category", "accepted_values", rows, unknown))
        parts.append(tables[name].agg(F.array(*tests).alias("tests")).select(F.inline("tests")))
    for name, key in UNIQUE.items():
        groups = tables[name].groupBy(*key).agg(rows.alias("n"))
        repeated = F.sum(F.when(F.col("n") > 1, F.col("n")))
        parts.append(groups.agg(_tested(name, ", ".join(key), "unique", F.sum("n"), repeated).alias("t")).select("t.*"))
    # Trips are counted per weekly slot before these are looked up in the weather.
    slots = tables["fact_taxi_trips"].groupBy(*SLOT).agg(rows.alias("n"))
    known = tables["dim_weather"].select(*[F.col(w).alias(t) for t, w in SLOT.items()], F.lit(True).alias("known")).distinct()
    missing = F.sum(F.when(F.col("known").isNull(), F.col("n")))
    related = slots.join(known, list(SLOT), "left").agg(
        _tested("fact_taxi_trips", ", ".join(SLOT), "relationships", F.sum("n"), missing).alias("t")
    )
    return reduce(DataFrame.union, [*parts, related.select("t.*")]).withColumn("passed", F.col("failing_rows") == 0)


def warn_on_failures(checks: DataFrame) -> DataFrame:
    """Run the tests, log a warning for each one that failed, and return their results."""
    found = checks.collect()  # one row per test
    for row in found:
        if not row["passed"]:
            log.warning("%s.%s fails %s in %d of %d rows", row["table_name"], row["column_name"], row["test"],
                        row["failing_rows"], row["rows_checked"])
    return checks.sparkSession.createDataFrame(found, checks.schema)
