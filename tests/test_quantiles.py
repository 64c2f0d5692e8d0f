"""Approximate duration quantiles against the exact ranks of each hour's durations."""

import bisect
from collections import defaultdict

from fareweather.plans import queries as q


def test_quantiles_are_present_values_within_rank_error(spark, sf001):
    fact = q.fact_taxi_trips(spark, sf001).select("pickup_hour", "trip_duration_minutes").collect()
    by_hour = defaultdict(list)
    for r in fact:
        by_hour[r[0]].append(r[1])
    result = q.duration_quantiles_approx(spark, sf001).collect()
    assert {r["pickup_hour"] for r in result} == set(by_hour)
    for r in result:
        values = sorted(by_hour[r["pickup_hour"]])
        n = len(values)
        assert r["trips"] == n
        for col, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[col]
            assert v in set(values)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = quantile * n
            # Some rank the value occupies lies within the allowed error.
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1), (r["pickup_hour"], col)
