"""Property test: the histogram-based sample equals a direct ntile for random inputs."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareweather.operators.sampling import SAMPLE_ORDER, earliest_per_stratum
from fareweather.schemas import FACT_SCHEMA

BASE = datetime(2022, 1, 3, 8, 0, 0)

row = st.tuples(
    st.sampled_from([0, 1, 2, 3, None]),  # stratum (weekday offset); NULL is a stratum too
    st.one_of(st.integers(0, 7200), st.none()),  # seconds after the first hour; NULL time
    st.sampled_from([1.0, 2.0, None]),
    st.sampled_from([5.0, 7.5]),
)


def _frame(spark, rows):
    data = []
    for stratum, secs, km, fare in rows:
        pickup = None if secs is None else BASE + timedelta(days=7 * (secs % 3), seconds=secs // 3)
        dropoff = None if pickup is None else pickup + timedelta(minutes=3)
        day = None if stratum is None else stratum + 1
        data.append((pickup, dropoff, 1.0, km, "0-2 km", fare, 1.0, 10.0, None, 8, day, 1, 4, 5))
    return spark.createDataFrame(data, FACT_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=120), tiles=st.integers(1, 40), keep=st.integers(0, 5),
       bin_seconds=st.sampled_from([1, 7, 60, 3600]))
def test_sample_equals_ntile(spark, rows, tiles, keep, bin_seconds):
    df = _frame(spark, rows)
    got = earliest_per_stratum(df, tiles=tiles, keep=keep, bin_seconds=bin_seconds)
    w = Window.partitionBy("pickup_hour", "pickup_day_of_week").orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER])
    want = df.withColumn("_g", F.ntile(tiles).over(w)).filter(F.col("_g") <= keep).drop("_g")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
