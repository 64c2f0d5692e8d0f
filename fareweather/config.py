"""Tunable rules of the jobs, as frozen dataclasses whose defaults are the standard values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TripRules:
    """Validation bounds for fact trips: ``0 < minutes < 300``, ``0 < km < 100``, ``0 <= fare < 500``."""

    min_minutes: float = 0.0
    max_minutes: float = 300.0
    min_km: float = 0.0
    max_km: float = 100.0
    min_fare: float = 0.0
    max_fare: float = 500.0


@dataclass(frozen=True)
class SampleRules:
    """The earliest-trips stratified sample of the enrichment step.

    Trips with pickup in ``[window_start, window_end)`` are split into (hour, weekday)
    strata; each stratum is cut into ``tiles`` tiles in pickup order and the first ``keep``
    tiles are kept. ``bin_seconds`` is the width of the pickup-time histogram used to find
    each stratum's cut without sorting whole strata. ``refined`` finds the cut step by step
    instead, for inputs where a single minute may hold millions of trips; it gives the same rows.
    """

    window_start: str | None = "2022-01-01 00:00:00"
    window_end: str | None = "2022-04-01 00:00:00"
    tiles: int = 1000
    keep: int = 3
    bin_seconds: int = 60
    enabled: bool = True
    refined: bool = False


@dataclass(frozen=True)
class CustomerRules:
    """Customer mart thresholds. Groups failing ``keep_*`` are dropped; ``high_*`` label."""

    keep_min_trips: int = 2
    keep_min_spent: float = 50.0
    keep_min_tip_percentage: float = 10.0
    high_min_trips: int = 5
    high_min_spent: float = 100.0
    high_min_tip_percentage: float = 12.0
    money_precision: int = 10


# Thresholds meant for unsampled, full-volume data.
FULL_DATA_CUSTOMER_RULES = CustomerRules(keep_min_trips=10, keep_min_spent=300.0, keep_min_tip_percentage=15.0)


@dataclass(frozen=True)
class WeatherRules:
    """Weather normalisation: the expected hourly coverage and the category mapping."""

    coverage_start: str = "2022-01-01 00:00:00"
    coverage_end: str = "2024-01-01 00:00:00"
    stormy_mapping: bool = False
    keep_supplied_category: bool = True
    local_tz: str = "UTC"
