"""Quantiles from stored summaries, and intervals around means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy of the stored sketches: about 0.1 percent of the trips in rank.
SKETCH_SIZE = 4000


def monthly_duration_sketches(fact: DataFrame, first: str, last: str) -> DataFrame:
    """One small row per pickup month in [first, last]: trips and a mergeable sketch of their durations."""
    month = F.trunc("pickup_datetime", "month")
    rows = fact.withColumn("month", month).filter(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    sketch = F.kll_sketch_agg_double("trip_duration_minutes", F.lit(SKETCH_SIZE))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), sketch.alias("sketch"))


def duration_quantiles_by_span(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Median, 90th and 99th percentile duration for every span of months in [first, last], from the sketches alone.

    Trip counts are exact. A quantile is the duration of some trip of the span; its rank is off by
    well under half a percent. Spans without trips have none.
    """
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    months = sketches.sparkSession.range(1).select(F.explode(span).alias("from_month"))
    spans = months.join(months.withColumnRenamed("from_month", "to_month"), F.col("from_month") <= F.col("to_month"))
    inside = F.col("month").between(F.col("from_month"), F.col("to_month"))
    merged = spans.join(F.broadcast(sketches), inside, "left").groupBy("from_month", "to_month")
    found = merged.agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return found.select(
        "from_month",
        "to_month",
        "trips",
        *[F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(n) for n, q in QUANTILES.items()],
    ).orderBy("from_month", "to_month")


def _poisson(chance: Column, most: int = 8) -> Column:
    """How often a row is drawn, given a number between 0 and 1: Poisson with mean one."""
    out, total, term = F.lit(0), 0.0, 0.36787944117144233  # exp(-1)
    for k in range(most):
        total += term
        term /= k + 1
        out = out + (chance >= F.lit(total)).cast("int")
    return out


def tip_difference_intervals(fact: DataFrame, baseline: str = "0-2 km", groups: int = 1000, draws: int = 1000) -> DataFrame:
    """Mean tip percentage per distance bucket and its lead over ``baseline``, each with a 95 percent interval.

    The intervals come from a Poisson bootstrap. Trips are first added up in ``groups`` random
    groups per bucket, in one pass; then whole groups are drawn with replacement ``draws`` times.
    So the work after the first pass does not grow with the trips. Trips without a tip
    percentage are left out. The lead is NULL everywhere if the baseline has no trips.
    """
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    tips = fact.filter("tip_percentage IS NOT NULL").select("distance_bucket", "tip_percentage", group.alias("part"))
    sums = tips.groupBy("distance_bucket", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("tip_percentage").alias("total")).checkpoint()
    drawn = sums.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    chance = F.pmod(F.xxhash64("distance_bucket", "part", "draw"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = drawn.withColumn("times", _poisson(chance))
    mean = F.try_divide(F.sum(F.col("total") * F.col("times")), F.sum(F.col("n") * F.col("times")))
    # From here on there is one row per bucket and draw.
    means = drawn.groupBy("distance_bucket", "draw").agg(mean.alias("mean"))
    base = means.filter(F.col("distance_bucket") == baseline).select("draw", F.col("mean").alias("base_mean"))
    both = means.join(base, "draw", "left").withColumn("lead", F.col("mean") - F.col("base_mean"))
    ends = F.lit([0.025, 0.975])
    bounds = both.groupBy("distance_bucket").agg(F.percentile("mean", ends).alias("tip"), F.percentile("lead", ends).alias("lead"))
    found = sums.groupBy("distance_bucket").agg(F.sum("n").alias("trips"), (F.sum("total") / F.sum("n")).alias("avg_tip_percentage"))
    own = found.filter(F.col("distance_bucket") == baseline).select(F.col("avg_tip_percentage").alias("base"))
    joined = found.join(bounds, "distance_bucket").join(own, how="left")
    return joined.select(
        "distance_bucket",
        "trips",
        "avg_tip_percentage",
        F.col("tip")[0].alias("tip_low"),
        F.col("tip")[1].alias("tip_high"),
        (F.col("avg_tip_percentage") - F.col("base")).alias("difference"),
        F.col("lead")[0].alias("difference_low"),
        F.col("lead")[1].alias("difference_high"),
    ).orderBy("distance_bucket")
