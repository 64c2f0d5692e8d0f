"""Sampling: a repeatable Bernoulli sample and the earliest-trips stratified sample."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.functions import floor_to_unit

# Sides of a join whose row count is bounded below this are broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

STRATA = ("pickup_hour", "pickup_day_of_week")

# Total order of fact trips inside a stratum; rows equal in all of these are identical.
SAMPLE_ORDER = (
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

_MASK_53 = (1 << 53) - 1


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, method: str = "hash") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``method="hash"`` decides each row from a 64-bit hash of the seed and all its values,
    so the same seed and input give the same rows however the input is partitioned, and
    filters above the sample can still be pushed into the scan. Exact repeats are decided
    alike. ``method="rand"`` uses ``rand(seed)``, whose choice depends on partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if method == "rand":
        return df.filter(F.rand(seed) < fraction)
    if method != "hash":
        raise ValueError("method must be 'hash' or 'rand'")
    # Hashes skip NULL values, so each column's NULL flag is hashed too; otherwise rows
    # differing only in where a NULL sits would always be decided together.
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    u = h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))


def pickup_date_window(fact: DataFrame, start: str | None, end: str | None, column: str = "pickup_datetime") -> DataFrame:
    """Half-open window ``[start, end)`` on a wall-clock time; either end may be open.

    The bounds are zone-less literals, so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("timestamp_ntz"))
    return fact.filter(cond)


def stratum_quota(n: Column, tiles: int, keep: int) -> Column:
    """Rows in the first ``keep`` of ``tiles`` tiles of a stratum of ``n`` rows.

    Tiles differ in size by at most one and the larger ones come first, so the first
    ``keep`` tiles hold ``keep * (n div tiles) + min(keep, n mod tiles)`` rows.
    """
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = F.pmod(n, F.lit(tiles))
    return F.lit(keep) * q + F.least(F.lit(keep).cast("long"), r)


def earliest_per_stratum(
    trips: DataFrame,
    tiles: int = 1000,
    keep: int = 3,
    bin_seconds: int = 60,
    strata: Sequence[str] = STRATA,
    order: Sequence[str] = SAMPLE_ORDER,
    max_bins: int | None = None,
) -> DataFrame:
    """Keep the first ``keep`` of ``tiles`` tiles of each stratum, in ``order``.

    Equivalent to ``ntile(tiles) OVER (PARTITION BY strata ORDER BY order) <= keep``, but a
    whole stratum is never sorted in one task. A histogram of the first order column
    (a time) in ``bin_seconds`` bins gives, per stratum, how many rows precede each bin;
    only bins that still hold kept rows are read again, and rows are ranked inside their
    own (stratum, bin). The histogram is bounded by the number of bins, not by the data,
    so it is broadcast when ``max_bins`` proves it small.
    """
    time_col = order[0]
    binned = trips.withColumn("_bin", floor_to_unit(time_col, bin_seconds))
    keys = [*strata, "_bin"]

    per_stratum = Window.partitionBy(*strata)
    running = per_stratum.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    hist = counts.select(
        *[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)],
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_before"),
        stratum_quota(F.sum("_cnt").over(per_stratum), tiles, keep).alias("_quota"),
    )
    h = hist.filter(F.col("_before") < F.col("_quota"))
    if max_bins is not None and max_bins <= BROADCAST_ROW_LIMIT:
        h = F.broadcast(h)

    # NULL times and strata are rows like any other (ranked first, as in ntile), so the
    # keys are matched NULL-safely.
    on = [binned[k].eqNullSafe(h[f"_h{i}"]) for i, k in enumerate(keys)]
    joined = binned.join(h, on[0] if len(on) == 1 else _all(on), "inner")
    rank_in_bin = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        joined.withColumn("_rn", F.row_number().over(rank_in_bin))
        .filter(F.col("_before") + F.col("_rn") <= F.col("_quota"))
        .select(*trips.columns)
    )


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def window_bin_bound(start: str | None, end: str | None, bin_seconds: int) -> int | None:
    """Upper bound on the histogram size of ``earliest_per_stratum`` for a closed window."""
    if start is None or end is None:
        return None
    span = datetime.fromisoformat(end) - datetime.fromisoformat(start)
    # A bin that straddles an hour boundary can fall in two strata.
    return 2 * (int(span.total_seconds() // bin_seconds) + 2)



# A group of at most this many rows may be ranked in one task.
RANKED_AT_ONCE = 100_000


def _splits(column: str, df: DataFrame) -> Column:
    """Values that part the rows of a group: about a hundred quantiles, or both ends of a text column."""
    if df.schema[column].dataType.typeName() == "string":
        return F.array(F.min(column), F.max(column))
    return F.percentile_approx(column, [i / 100 for i in range(1, 100)], 1000)


def _bucket(value: Column, splits: Column) -> Column:
    """Order-preserving bucket of ``value``: at one of the ``splits`` or between them; NULL comes first.

    Each split has a bucket for itself, so a value held by very many rows ends up alone.
    """
    below = F.size(F.filter(splits, lambda s: s < value))
    return F.when(value.isNull(), -1).otherwise(2 * below + F.array_contains(splits, value).cast("int"))


def earliest_per_stratum_refined(
    trips: DataFrame,
    tiles: int = 1000,
    keep: int = 3,
    strata: Sequence[str] = STRATA,
    order: Sequence[str] = SAMPLE_ORDER,
    at_once: int = RANKED_AT_ONCE,
) -> DataFrame:
    """The rows of ``earliest_per_stratum``, however many trips share a minute.

    Each stratum's cut is narrowed down step by step. Quantiles of a sort column split the rows
    that are still undecided into buckets; those before the cut's bucket are kept, those behind
    it dropped. Rows that tie go on to the next column. Once no stratum has more than
    ``at_once`` undecided rows, these are ranked. Rows equal in all sort columns are alike, so
    their copies are counted out instead.

    The steps run when this is called. They store only undecided rows and one row per stratum
    and bucket in the checkpoint folder.
    """
    names = [f"_stratum{i}" for i in range(len(strata))]
    # NULL strata are strata like any other.
    same = {n: F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for n, k in zip(names, strata, strict=True)}
    rest, columns, kept = trips.withColumns(same), list(order), []
    left = stratum_quota(F.count(F.lit(1)), tiles, keep)
    while columns:
        column = columns[0]
        found = rest.groupBy(*names).agg(left.alias("_left"), _splits(column, trips).alias("_splits")).checkpoint()
        placed = rest.drop("_left").join(F.broadcast(found), names)
        placed = placed.withColumn("_at", _bucket(F.col(column), F.col("_splits")))
        counts = placed.groupBy(*names, "_at", "_left").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(column).alias("_values"))
        before = F.sum("_n").over(Window.partitionBy(*names).orderBy("_at")) - F.col("_n")
        cut = counts.withColumn("_before", before).filter("_before < _left")
        cut = cut.withColumn("_whole", F.col("_before") + F.col("_n") <= F.col("_left")).drop("_left").checkpoint()
        reached = placed.join(F.broadcast(cut), [*names, "_at"])
        kept.append(reached.filter("_whole").select(*trips.columns))
        largest, values = cut.filter("NOT _whole").agg(F.max("_n"), F.max("_values")).first()
        if largest is None:
            return reduce(DataFrame.unionAll, kept)
        rest = reached.filter("NOT _whole").withColumn("_left", F.col("_left") - F.col("_before"))
        rest = rest.select(*trips.columns, *names, "_left").checkpoint()
        if largest <= at_once:
            ranked = Window.partitionBy(*names).orderBy(*[F.col(c).asc_nulls_first() for c in columns])
            last = rest.withColumn("_rank", F.row_number().over(ranked)).filter("_rank <= _left")
            return reduce(DataFrame.unionAll, [*kept, last.select(*trips.columns)])
        left = F.max("_left")
        if values <= 1:  # the undecided rows of every stratum tie
            columns = columns[1:]
    alike = rest.groupBy(*names).agg(F.max("_left").alias("_left"), *[F.first(c).alias(c) for c in trips.columns])
    copies = alike.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_left"))).select(*trips.columns)
    return reduce(DataFrame.unionAll, [*kept, copies])
