"""Derived trip measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Miles in one kilometre; distances are converted by dividing by it.
MILES_PER_KM = 0.621371

# Upper bounds (inclusive) of the distance buckets, in km, and their labels.
BUCKET_2KM = "0-2 km"
BUCKET_5KM = "2-5 km"
BUCKET_LONG = ">5 km"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(trip_distance_miles: Column | str) -> Column:
    """Miles -> km by dividing by 0.621371 (multiplying by 1.609344 rounds differently)."""
    return _col(trip_distance_miles) / F.lit(MILES_PER_KM)


def distance_bucket(km: Column | str) -> Column:
    """'0-2 km' up to 2 km, '2-5 km' up to 5 km, otherwise (NULL included) '>5 km'."""
    km = _col(km)
    return F.when(km <= 2, BUCKET_2KM).when(km <= 5, BUCKET_5KM).otherwise(BUCKET_LONG)


def tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of a positive fare; 0.0 for a zero, negative or NULL fare.

    A NULL tip on a positive fare stays NULL. There is no cap.
    """
    tip, fare = _col(tip), _col(fare)
    return F.when(fare > 0, (tip / fare) * F.lit(100.0)).otherwise(F.lit(0.0))
