"""Time arithmetic on zone-less (``timestamp_ntz``) columns.

Trip and weather times are wall-clock values. Spark's ``date_trunc``, ``timestamp_diff``
and casts to ``long`` go through the session time zone, so a daylight-saving change
could shift a duration or an hour key. Everything here is built from the calendar date
(``unix_date``) and the hour, minute and second fields, which need no time zone, are
plain integer arithmetic and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# 0001-01-02 00:00:00 and 9999-12-30 23:59:59, a day inside the range for any time zone.
FIRST_SECOND = -62_135_510_400
LAST_SECOND = 253_402_214_399


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 wall-clock time to ``ts`` (fractions cut off)."""
    ts = _col(ts)
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * SECONDS_PER_DAY + F.hour(ts) * SECONDS_PER_HOUR + F.minute(ts) * 60 + F.second(ts)


def _floor_div(x: Column, unit: int) -> Column:
    # Exact floor division on longs: subtract the non-negative remainder first.
    return ((x - F.pmod(x, F.lit(unit))) / F.lit(unit)).cast("long")


def floor_to_unit(ts: Column | str, unit_seconds: int) -> Column:
    """Index of the ``unit_seconds``-wide bucket holding ``ts`` (floor, also before 1970)."""
    return _floor_div(epoch_seconds(ts), unit_seconds)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 wall-clock time to ``ts``."""
    ts = _col(ts)
    within_minute = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (epoch_seconds(ts) - F.second(ts)) * 1_000_000 + within_minute


def hour_start(ts: Column | str) -> Column:
    """``ts`` cut down to the whole hour, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between pickup and drop-off, each end first cut to whole seconds.

    00:00:00.9 -> 00:00:01.1 counts as one second (1/60 minute), not 0.2 s.
    """
    seconds = epoch_seconds(dropoff) - epoch_seconds(pickup)
    return seconds.cast("double") / F.lit(60.0)


def epoch_seconds_to_timestamp(seconds: Column | str, local_tz: str = "UTC") -> Column:
    """Epoch seconds -> wall-clock ``timestamp_ntz`` in ``local_tz`` (UTC by default).

    Seconds outside the years 1 to 9999 give NULL.
    """
    seconds = _col(seconds).cast("long")
    known = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    utc = F.timestamp_add("SECOND", known, _epoch())
    if local_tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(local_tz), utc)


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock time."""
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Weekday 1 (Sunday) to 7 (Saturday) of a wall-clock time."""
    return F.dayofweek(_col(ts))
