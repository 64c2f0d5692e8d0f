"""The earliest-trips sample against a direct ntile, and the repeatable Bernoulli sample."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from fareweather.operators.sampling import SAMPLE_ORDER, bernoulli_sample, earliest_per_stratum, earliest_per_stratum_refined
from fareweather.operators.trips import fact_trips
from fareweather.schemas import FACT_SCHEMA
from fareweather.sources import read_trips
from tests.builders import trips


def _ntile_direct(df, tiles, keep):
    w = Window.partitionBy("pickup_hour", "pickup_day_of_week").orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER])
    return df.withColumn("_g", F.ntile(tiles).over(w)).filter(F.col("_g") <= keep).drop("_g")


def _fact_rows(spark, n_per_stratum, seed=7):
    rnd = random.Random(seed)
    rows = []
    base = datetime(2022, 1, 3, 8, 0, 0)
    for s, n in enumerate(n_per_stratum):
        for i in range(n):
            # Few distinct times per stratum, so ties on pickup are common.
            pickup = base + timedelta(days=7 * rnd.randint(0, 3), seconds=rnd.choice([0, 5, 59, 60, 61, 3599]))
            rows.append(
                (
                    pickup,
                    pickup + timedelta(minutes=rnd.choice([5, 6])),
                    1.0,
                    rnd.choice([1.0, 2.0, None]),
                    "0-2 km",
                    rnd.choice([10.0, 11.0]),
                    rnd.choice([1.0, None]),
                    10.0,
                    rnd.choice(["Cash", None]),
                    8,
                    s + 1,
                    rnd.choice([1, None]),
                    rnd.choice([5, 6]),
                    7,
                )
            )
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_matches_ntile_on_ties_and_nulls(spark):
    df = _fact_rows(spark, [40, 7, 1, 90])
    for tiles, keep, bins in [(10, 3, 60), (1000, 3, 60), (7, 2, 1), (4, 4, 3600)]:
        got = earliest_per_stratum(df, tiles=tiles, keep=keep, bin_seconds=bins)
        assert _multiset(got) == _multiset(_ntile_direct(df, tiles, keep)), (tiles, keep, bins)


def test_kept_counts_per_stratum_size(spark):
    sizes = [2, 533, 1000, 1001, 1003, 2500]
    rows = []
    for day, n in enumerate(sizes, start=1):
        rows.append(
            spark.range(n).select(
                F.expr(f"timestampadd(SECOND, id, TIMESTAMP_NTZ'2022-01-0{day} 08:00:00')").alias("pickup_datetime"),
                F.lit(day).alias("pickup_day_of_week"),
            )
        )
    df = rows[0]
    for r in rows[1:]:
        df = df.unionByName(r)
    df = df.select(
        "pickup_datetime",
        F.col("pickup_datetime").alias("dropoff_datetime"),
        F.lit(1.0).alias("distance_km"),
        F.lit(1.0).alias("fare_amount"),
        F.lit(1.0).alias("tip_amount"),
        F.lit(1).alias("passenger_count"),
        F.lit(1).alias("pickup_location_id"),
        F.lit(1).alias("dropoff_location_id"),
        F.lit("Cash").alias("payment_type"),
        F.lit(8).alias("pickup_hour"),
        "pickup_day_of_week",
    )
    got = {r[0]: r[1] for r in earliest_per_stratum(df).groupBy("pickup_day_of_week").count().collect()}
    assert [got[d] for d in range(1, 7)] == [2, 3, 3, 4, 6, 9]
    # The kept rows are the earliest ones of each stratum.
    latest = earliest_per_stratum(df).filter(F.col("pickup_day_of_week") == 6).agg(F.max("pickup_datetime")).first()[0]
    assert latest == datetime(2022, 1, 6, 8, 0, 8)


def test_bernoulli_sample_is_repeatable_and_bounded(spark):
    n, f = 20000, 0.05
    raw = trips(spark, [{"fare_amount": float(i % 500), "PULocationID": i} for i in range(n)])
    a = bernoulli_sample(raw.repartition(3), f, seed=11)
    b = bernoulli_sample(raw.repartition(7), f, seed=11)
    assert _multiset(a) == _multiset(b)
    k = a.count()
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 5
    assert _multiset(bernoulli_sample(raw, f, seed=12)) != _multiset(a)


def test_bernoulli_sample_never_adds_rows(spark):
    raw = trips(spark, [{}] * 50 + [{"fare_amount": 1.0}])
    got = bernoulli_sample(raw, 0.5, seed=3).collect()
    assert len(got) <= 51
    # Exact repeats are decided alike: all fifty or none.
    same = sum(1 for r in got if r["fare_amount"] == 20.0)
    assert same in (0, 50)


def test_bernoulli_sample_decides_rows_with_moved_nulls_separately(spark):
    rows = []
    for i in range(400):
        rows.append({"fare_amount": float(i), "congestion_surcharge": 2.5, "airport_fee": None})
        rows.append({"fare_amount": float(i), "congestion_surcharge": None, "airport_fee": 2.5})
    raw = trips(spark, rows)
    kept = bernoulli_sample(raw, 0.5, seed=5).collect()
    by_fare = {}
    for r in kept:
        by_fare.setdefault(r["fare_amount"], 0)
        by_fare[r["fare_amount"]] += 1
    # Decided independently, about half of the pairs keep exactly one of the two rows;
    # decided together, none would.
    singles = sum(1 for v in by_fare.values() if v == 1)
    assert 60 < singles < 340


def test_refined_cut_equals_ntile_when_one_minute_holds_everything(spark):
    df = _fact_rows(spark, [700, 7, 1, 90]).withColumn("pickup_day_of_week", F.when(F.col("pickup_day_of_week") < 4, F.col("pickup_day_of_week")))
    busy = df.withColumn("pickup_datetime", F.lit(datetime(2022, 1, 3, 8)))  # all in one minute, with many ties
    for rows in (df, busy):
        for tiles, keep, at_once in [(10, 3, 1), (1000, 3, 5), (2, 1, 20), (4, 4, 1), (7, 0, 1)]:
            got = earliest_per_stratum_refined(rows, tiles=tiles, keep=keep, at_once=at_once)
            assert _multiset(got) == _multiset(_ntile_direct(rows, tiles, keep)), (tiles, keep, at_once)
    assert earliest_per_stratum_refined(df.limit(0)).count() == 0


def test_refined_cut_on_stored_trips(spark, sf0001):
    fact = fact_trips(read_trips(spark, f"{sf0001}/yellow_trips.parquet")).checkpoint()
    got = earliest_per_stratum_refined(fact, tiles=50, keep=7, at_once=2)
    assert _multiset(got) == _multiset(_ntile_direct(fact, 50, 7))
