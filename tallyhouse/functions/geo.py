"""Geospatial distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.sin(F.radians(destination[axis] - origin[axis]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    # Clamp to 1, since floating-point error can push the half chord just above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
