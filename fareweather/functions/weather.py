"""Weather condition -> category mappings. Matching is exact: case and spaces count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard mapping: the categories the weather dimension is meant to hold.
STANDARD_CATEGORIES = ("Clear", "Rainy", "Snowy", "Other")
RAINY_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weather_category(condition: Column | str) -> Column:
    """Clear -> Clear; Rain, Drizzle, Thunderstorm -> Rainy; Snow -> Snowy; else Other."""
    c = _col(condition)
    return (
        F.when(c == "Clear", "Clear")
        .when(c.isin(*RAINY_CONDITIONS), "Rainy")
        .when(c == "Snow", "Snowy")
        .otherwise("Other")
    )


def weather_category_stormy(condition: Column | str) -> Column:
    """Alternative mapping with a storm class.

    Clear -> Clear; Rain -> Rainy; Thunderstorm -> Stormy; anything else (Snow and Drizzle
    included) -> Other.
    """
    c = _col(condition)
    return (
        F.when(c == "Clear", "Clear")
        .when(c == "Rain", "Rainy")
        .when(c == "Thunderstorm", "Stormy")
        .otherwise("Other")
    )
