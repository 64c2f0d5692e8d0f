"""Rounding of money and percentages, and the customer label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

HIGH_VALUE = "High Value Customer"
REGULAR = "Regular Customer"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable(x: Column | str) -> Column:
    """A double fixed at 8 decimals.

    Sums and means come out in a different order on every partitioning, which moves the
    last bits. Fixing them at 8 decimals first makes threshold tests and the final
    2-decimal rounding repeatable.
    """
    return _col(x).try_cast(DecimalType(38, 8))


def round_money(x: Column | str, precision: int = 10) -> Column:
    """Double -> DECIMAL(precision, 2), halves away from zero (1.005 -> 1.01).

    A value too large for ``precision`` digits stops the job with an error that says so.
    """
    kind = DecimalType(precision, 2)
    exact = stable(x)
    rounded = exact.try_cast(kind)
    too_large = F.raise_error(
        F.concat(F.lit(f"amount does not fit {precision} digits, set a larger money_precision: "), exact.cast("string"))
    )
    return F.when(exact.isNotNull() & rounded.isNull(), too_large.cast(kind)).otherwise(rounded)


def customer_category(
    num_trips: Column | str,
    total_spent: Column | str,
    avg_tip_percentage: Column | str,
    min_trips: int = 5,
    min_spent: float = 100.0,
    min_tip_percentage: float = 12.0,
) -> Column:
    """'High Value Customer' when all three thresholds are met, else 'Regular Customer'."""
    high = (
        (_col(num_trips) >= min_trips)
        & (stable(total_spent) >= F.lit(min_spent))
        & (stable(avg_tip_percentage) >= F.lit(min_tip_percentage))
    )
    return F.when(high, HIGH_VALUE).otherwise(REGULAR)
