"""Distances and map grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 0.01


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in the atan2 form; null when any input is null.

    Degrees are converted to radians before differencing.  The haversine term
    is capped at 1 (rounding can push it just past 1 near antipodes); a
    ``when`` keeps nulls null, which ``least`` would not.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def grid_cell(coord, size: float = CELL_DEGREES) -> Column:
    """Cell index ``floor(coord / size)`` as bigint (about 1 km at 0.01 degrees)."""
    return F.floor(_c(coord) / F.lit(size)).cast("bigint")


def cell_center(cell, size: float = CELL_DEGREES) -> Column:
    """Centre coordinate of a cell index."""
    return (_c(cell) + F.lit(0.5)) * F.lit(size)
