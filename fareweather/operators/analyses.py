"""Analyses of trips, tips and weather.

Analyses that relate trips to the weather actually observed in their pickup hour first
reduce the trips to one row of partial sums per clock hour, then join those few rows to
the weather hours. The trips never travel through a join, and a clock hour holding a
large share of all trips is already collapsed to one row by map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.config import CustomerRules, SampleRules
from fareweather.functions import hour_start, share
from fareweather.functions.money import HIGH_VALUE
from fareweather.operators.marts import UNKNOWN_CATEGORY, customer_trips, label_customers
from fareweather.operators.sampling import STRATA, stratum_quota
from fareweather.schemas import FACT_COLUMNS

WEATHER_FIELDS = ("temperature", "humidity", "wind_speed", "weather_condition", "weather_category")


def _with_share_of_total(df: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    # Runs over an already aggregated result of a handful of rows.
    total = F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(share_col, share(F.col(count_col), total))


def duration_distribution(fact: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Trips and share of all trips per ``bin_minutes``-minute duration bin."""
    start = (F.floor(F.col("trip_duration_minutes") / bin_minutes) * bin_minutes).cast("int")
    agg = fact.groupBy(start.alias("bin_start_minutes")).agg(F.count(F.lit(1)).alias("trips"))
    return _with_share_of_total(agg, "trips").orderBy("bin_start_minutes")


def duration_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 duration per pickup hour (exact trip counts).

    Each hour keeps a mergeable quantile sketch, so the work is one map-side aggregate.
    Returned values are durations present in the hour, within 1/accuracy of the rank.
    """
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select(
        "pickup_hour",
        "trips",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    ).orderBy("pickup_hour")


def tips_by_distance_bucket(fact: DataFrame) -> DataFrame:
    """Trips, mean tip and mean tip % per distance bucket (NULLs left out of the means)."""
    return (
        fact.groupBy("distance_bucket")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("tip_amount").alias("avg_tip_amount"),
            F.avg("tip_percentage").alias("avg_tip_percentage"),
        )
        .orderBy("distance_bucket")
    )


def peak_hours(fact: DataFrame) -> DataFrame:
    """Pickup hours ranked by trip volume and by mean tip % (ties share a rank)."""
    agg = fact.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_percentage").alias("avg_tip_percentage")
    )
    # At most 24 rows: a single-partition window is the right tool here.
    all_hours = Window.partitionBy(F.lit(0))
    return agg.select(
        "pickup_hour",
        "trips",
        "avg_tip_percentage",
        F.rank().over(all_hours.orderBy(F.col("trips").desc())).alias("trips_rank"),
        F.rank().over(all_hours.orderBy(F.col("avg_tip_percentage").desc_nulls_last())).alias("tip_rank"),
    ).orderBy("pickup_hour")


def rush_hour_comparison(
    fact: DataFrame, morning: tuple[int, ...] = (7, 8, 9), evening: tuple[int, ...] = (17, 18, 19)
) -> DataFrame:
    """Morning against evening rush: trips, mean fare, mean tip % and tipped share."""
    period = F.when(F.col("pickup_hour").isin(*morning), "morning").when(F.col("pickup_hour").isin(*evening), "evening")
    return (
        fact.filter(F.col("pickup_hour").isin(*morning, *evening))
        .groupBy(period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare_amount"),
            F.avg("tip_percentage").alias("avg_tip_percentage"),
            F.count_if(F.col("tip_percentage") > 0).alias("_tipped"),
        )
        .select("period", "trips", "avg_fare_amount", "avg_tip_percentage", share(F.col("_tipped"), F.col("trips")).alias("tipped_share"))
        .orderBy(F.col("period").desc())
    )


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    # NULL, not an error, for fewer than two pairs or a side without variance.
    corr = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.count_if(both), corr


def distance_tip_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of distance with tip amount and with tip percentage."""
    n_a, c_a = _pearson("distance_km", "tip_amount")
    n_p, c_p = _pearson("distance_km", "tip_percentage")
    return fact.agg(
        n_a.alias("pairs_amount"),
        c_a.alias("corr_tip_amount"),
        n_p.alias("pairs_percentage"),
        c_p.alias("corr_tip_percentage"),
    )


def _hour_keys(ts: str) -> list[Column]:
    # Calendar day and hour: integer-like keys of a clock hour, cheaper per row than
    # building the hour's timestamp.
    return [F.col(ts).cast("date").alias("_day"), F.hour(ts).alias("_hour")]


def _hour_start_of(day: str = "_day", hour: str = "_hour") -> Column:
    return F.timestamp_add("HOUR", F.col(hour), F.col(day).cast("timestamp_ntz"))


def observed_weather_hours(dim_weather: DataFrame) -> DataFrame:
    """Weather rows that fall exactly on a clock hour, keyed by (day, hour).

    One row per timestamp. Readings taken off the hour can never be a pickup's hour.
    """
    on_hour = F.col("timestamp") == hour_start("timestamp")
    return dim_weather.filter(on_hour).select(
        *_hour_keys("timestamp"), F.col("timestamp").alias("hour_start"), *WEATHER_FIELDS
    )


def trip_weather_observed(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Every trip with the weather observed in its pickup clock hour (NULL when none).

    Weather has one row per timestamp, so the left join keeps each trip once. The join
    is left to adaptive execution: the weather side is tiny and gets broadcast at run
    time, with a sort-merge join (and skew splitting) if it were not.
    """
    trips = fact.select("*", *_hour_keys("pickup_datetime"))
    w = observed_weather_hours(dim_weather).drop("hour_start")
    return trips.join(w, ["_day", "_hour"], "left").select(*FACT_COLUMNS, *WEATHER_FIELDS)


def hourly_trip_totals(fact: DataFrame) -> DataFrame:
    """Partial sums of trips per pickup clock hour (keyed by day and hour)."""

    def summed(c: str) -> list[Column]:
        return [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]

    return fact.groupBy(*_hour_keys("pickup_datetime")).agg(
        F.count(F.lit(1)).alias("trips"),
        *summed("distance_km"),
        *summed("trip_duration_minutes"),
        *summed("fare_amount"),
        *summed("tip_percentage"),
        F.count_if(F.col("tip_percentage") > 0).alias("tipped"),
    )


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}").cast("double"))


def temperature_at_peaks(fact: DataFrame, dim_weather: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup clock hours and the weather observed in each."""
    totals = fact.groupBy(*_hour_keys("pickup_datetime")).agg(F.count(F.lit(1)).alias("trips"))
    top = totals.withColumn("hour_start", _hour_start_of()).orderBy(F.col("trips").desc(), F.col("hour_start").asc()).limit(k)
    w = observed_weather_hours(dim_weather).select("_day", "_hour", "temperature", "weather_condition")
    return (
        top.join(w, ["_day", "_hour"], "left")
        .select("hour_start", "trips", "temperature", "weather_condition")
        .orderBy(F.col("trips").desc(), F.col("hour_start").asc())
    )


def _category_of_hour(totals: DataFrame, dim_weather: DataFrame) -> DataFrame:
    w = observed_weather_hours(dim_weather).select("_day", "_hour", "weather_category")
    return totals.join(w, ["_day", "_hour"], "left").withColumn(
        "weather_category", F.coalesce(F.col("weather_category"), F.lit(UNKNOWN_CATEGORY))
    )


def behaviour_by_weather(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Trips, mean distance, duration and fare per observed weather category."""
    rows = _category_of_hour(hourly_trip_totals(fact), dim_weather)
    return (
        rows.groupBy("weather_category")
        .agg(
            F.sum("trips").alias("trips"),
            _mean("distance_km").alias("avg_distance_km"),
            _mean("trip_duration_minutes").alias("avg_duration"),
            _mean("fare_amount").alias("avg_fare_amount"),
        )
        .orderBy("weather_category")
    )


def tips_by_weather(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Mean tip % and share of tipped trips per observed weather category."""
    rows = _category_of_hour(hourly_trip_totals(fact), dim_weather)
    return (
        rows.groupBy("weather_category")
        .agg(
            F.sum("trips").alias("trips"),
            _mean("tip_percentage").alias("avg_tip_percentage"),
            share(F.sum("tipped"), F.sum("trips")).alias("tipped_share"),
        )
        .orderBy("weather_category")
    )


def wind_band(speed: Column) -> Column:
    """'calm' below 3 m/s, 'breezy' below 8, 'windy' from 8, 'unknown' when missing."""
    return F.when(speed.isNull(), "unknown").when(speed < 3, "calm").when(speed < 8, "breezy").otherwise("windy")


def wind_rain_impact(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Trips per observed weather hour and mean duration, by wind band and rain.

    Every observed clock hour counts once, by its earliest reading, with zero trips when none
    started in it.
    """
    totals = hourly_trip_totals(fact).select("_day", "_hour", "trips", "sum_trip_duration_minutes", "n_trip_duration_minutes")
    first = F.min(F.struct("timestamp", "wind_speed", "weather_category")).alias("first")
    observed = dim_weather.groupBy(hour_start("timestamp").alias("hour")).agg(first).select("first.*")
    hours = observed.select(
        F.col("timestamp").cast("date").alias("_day"),
        F.hour("timestamp").alias("_hour"),
        wind_band(F.col("wind_speed")).alias("wind_band"),
        F.coalesce(F.col("weather_category") == "Rainy", F.lit(False)).alias("rainy"),
    )
    rows = hours.join(totals, ["_day", "_hour"], "left")
    return (
        rows.groupBy("wind_band", "rainy")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
            _mean("trip_duration_minutes").alias("avg_duration"),
        )
        .withColumn("trips_per_hour", share(F.col("trips"), F.col("hours")))
        .select("wind_band", "rainy", "hours", "trips", "trips_per_hour", "avg_duration")
        .orderBy("wind_band", "rainy")
    )


def premium_customer_hours(enriched: DataFrame, rules: CustomerRules = CustomerRules()) -> DataFrame:
    """Hourly trips, spend and active groups of the customer groups labelled high value.

    Trips are summed once per (group, pickup hour); a group's own totals, which decide its
    label, are sums over its few hours. A NULL pickup zone is a group of its own.
    """
    hourly = (
        customer_trips(enriched)
        .groupBy("passenger_count", "pickup_location_id", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("fare_amount") + F.col("tip_amount")).alias("spent"),
            F.sum(F.coalesce(F.col("tip_percentage"), F.lit(0.0))).alias("tip_percentages"),
        )
    )
    group = Window.partitionBy("passenger_count", "pickup_location_id")
    stats = hourly.withColumns(
        {
            "num_trips": F.sum("trips").over(group),
            "total_spent": F.sum("spent").over(group),
            "avg_tip_percentage": F.sum("tip_percentages").over(group) / F.sum("trips").over(group),
        }
    )
    return (
        label_customers(stats, rules)
        .filter(F.col("customer_category") == HIGH_VALUE)
        .groupBy("pickup_hour")
        .agg(F.sum("trips").alias("trips"), F.sum("spent").alias("total_spent"), F.count(F.lit(1)).alias("groups"))
        .orderBy("pickup_hour")
    )


def top_pickup_zones(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most spend among the retained customer groups."""
    agg = customers.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("num_trips").alias("trips"),
        F.sum("total_spent").cast("decimal(20,2)").alias("total_spent"),
        F.count_if(F.col("customer_category") == HIGH_VALUE).alias("high_value_groups"),
    )
    return agg.orderBy(F.col("total_spent").desc(), F.col("pickup_location_id").asc_nulls_last()).limit(k)


def enrichment_coverage(windowed: DataFrame, profile: DataFrame, rules: SampleRules = SampleRules()) -> DataFrame:
    """Share of windowed trips kept by the sample, and share of kept trips with weather.

    The sample keeps an exact number of trips per weekly slot, which follows from the slot's
    trip count, so one pass that counts trips is enough. A slot's kept trips are matched when
    the weather ``profile`` has a row for it.
    """
    n = F.count(F.lit(1))
    slots = windowed.groupBy(*STRATA).agg(
        n.alias("windowed"), (stratum_quota(n, rules.tiles, rules.keep) if rules.enabled else n).alias("kept")
    )
    known = profile.select(
        F.col("hour_of_day").alias(STRATA[0]), F.col("day_of_week").alias(STRATA[1]), F.lit(True).alias("matched")
    )
    return (
        slots.join(known, list(STRATA), "left")
        .agg(
            F.coalesce(F.sum("windowed"), F.lit(0)).alias("windowed_trips"),
            F.coalesce(F.sum("kept"), F.lit(0)).alias("kept_trips"),
            F.coalesce(F.sum(F.when(F.col("matched"), F.col("kept"))), F.lit(0)).alias("matched_trips"),
        )
        .select(
            "windowed_trips",
            "kept_trips",
            share(F.col("kept_trips"), F.col("windowed_trips")).alias("kept_share"),
            "matched_trips",
            share(F.col("matched_trips"), F.col("kept_trips")).alias("matched_share"),
        )
    )


def trips_by_month(fact: DataFrame) -> DataFrame:
    """Trips, fare and tip totals, mean tip % and tipped share per pickup month ('YYYY-MM').

    Grouping is on integer year and month; the label is formatted on the aggregated rows.
    """
    return (
        fact.groupBy(F.year("pickup_datetime").alias("_y"), F.month("pickup_datetime").alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_amount_sum"),
            F.sum("tip_amount").alias("tip_amount_sum"),
            F.avg("tip_percentage").alias("avg_tip_percentage"),
            F.count_if(F.col("tip_percentage") > 0).alias("_tipped"),
        )
        .select(
            F.format_string("%04d-%02d", F.col("_y"), F.col("_m")).alias("pickup_month"),
            "trips",
            "fare_amount_sum",
            "tip_amount_sum",
            "avg_tip_percentage",
            share(F.col("_tipped"), F.col("trips")).alias("tipped_share"),
        )
        .orderBy("pickup_month")
    )


def payment_type_mix(fact: DataFrame) -> DataFrame:
    """Trips, share, mean fare, mean tip % and tipped share per payment method.

    Card tips are recorded by the meter and cash tips mostly are not, so tip figures
    are best read per method. Trips without a known method form their own (NULL) group.
    """
    agg = fact.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.count_if(F.col("tip_percentage") > 0).alias("_tipped"),
    )
    return (
        _with_share_of_total(agg, "trips")
        .select(
            "payment_type",
            "trips",
            "share",
            "avg_fare_amount",
            "avg_tip_percentage",
            share(F.col("_tipped"), F.col("trips")).alias("tipped_share"),
        )
        .orderBy(F.col("trips").desc(), F.col("payment_type").asc_nulls_last())
    )


def slot_volume(fact: DataFrame) -> DataFrame:
    """Trips and mean duration per weekly slot (weekday 1 = Sunday, hour 0-23)."""
    return (
        fact.groupBy("pickup_day_of_week", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_minutes").alias("avg_duration"))
        .orderBy("pickup_day_of_week", "pickup_hour")
    )


def zone_pair_flows(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) pairs: trips, spend and mean duration.

    Spend is fare plus tip (a NULL tip counts as 0). Ties are broken by the zone ids. A
    busy zone's trips are combined map-side per pair before the shuffle.
    """
    agg = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_amount") + F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_spent"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
    )
    return agg.orderBy(
        F.col("trips").desc(),
        F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last(),
    ).limit(k)
