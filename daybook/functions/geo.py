"""Geospatial helpers that use a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. Null and NaN do not pass."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def unit_vector() -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, avoiding pole and antimeridian edge cases."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def unit_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
