"""Geospatial distance helpers for coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0088

AXES = ("x", "y", "z")


def is_finite(col_name: str) -> Column:
    """Return whether the value is a number other than NaN or infinity."""
    return F.abs(col_name) < math.inf


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return whether latitude and longitude are both non-null and in range."""
    return F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null or non-finite."""
    sin_dlat = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    sin_dlng = F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2)
    hav = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlng * sin_dlng
    )
    # greatest and least skip nulls, so only use the clamped value for finite, non-null input.
    clamped = F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))
    return F.when(hav < math.inf, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def to_cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in km, which are continuous at the poles and date line."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lng)),
        "y": axis_distance * F.sin(F.radians(lng)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
