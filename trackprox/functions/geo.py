"""Spherical geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackprox.params import EARTH_RADIUS_M, KM_PER_DEGREE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def great_circle_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    NULL in gives NULL out and NaN gives NaN. The argument of ``asin`` is capped at 1, so
    rounding can never push it out of the function's domain.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dp = F.radians(la2 - la1) / 2
    half_dl = F.radians(lo2 - lo1) / 2
    s_dp = F.sin(half_dp)
    s_dl = F.sin(half_dl)
    h = s_dp * s_dp + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * s_dl * s_dl
    root = F.sqrt(h)
    capped = F.when((root > 1) & ~F.isnan(root), F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_m) * F.asin(capped)


def box_half_sizes(center_lat: float, radius_km: float) -> tuple[float, float]:
    """Half-height and half-width in degrees of the cheap box around a circle.

    Uses 111 km per degree of latitude and 111 km times cos(latitude) per degree of longitude.
    """
    half_h = radius_km / KM_PER_DEGREE
    half_w = radius_km / (KM_PER_DEGREE * math.cos(math.radians(center_lat)))
    return half_h, half_w


def exact_cell_sizes(max_m: float, max_abs_lat: float,
                     radius_m: float = EARTH_RADIUS_M) -> tuple[float, float]:
    """Smallest grid cell (height, width in degrees) such that two points at most ``max_m``
    apart, both at latitudes of absolute value at most ``max_abs_lat``, lie in the same or
    adjacent cells.

    Height: the latitude gap of two points ``max_m`` apart is at most ``max_m / R`` radians.
    Width: the longitude gap is at most ``2 asin(sin(max_m / 2R) / cos(lat))`` radians at the
    highest latitude. Both are widened by a relative 1e-9 so floating point never loses a pair.
    """
    if not 0 <= max_abs_lat < 89.0:
        raise ValueError(f"latitude bound {max_abs_lat} too close to a pole for a degree grid")
    height = math.degrees(max_m / radius_m)
    s = math.sin(max_m / (2 * radius_m)) / math.cos(math.radians(max_abs_lat))
    if s >= 1:
        raise ValueError("distance too large for a degree grid at this latitude")
    width = math.degrees(2 * math.asin(s))
    return height * (1 + 1e-9), width * (1 + 1e-9)


def cell_index(value, size: float) -> Column:
    """``floor(value / size)`` as a long, rounding toward minus infinity."""
    return F.floor(_col(value) / F.lit(float(size))).cast("long")


def circle_bounds(center_lat: float, center_lon: float, radius_m: float,
                  earth_radius_m: float = EARTH_RADIUS_M) -> tuple[float, float, float, float]:
    """Exact latitude/longitude bounds (lat_lo, lat_hi, lon_lo, lon_hi) of a spherical circle,
    widened by a hair so rounding never excludes a point on the circle.

    Raises for circles that reach a pole or cross the ±180° meridian, which a degree box
    cannot describe.
    """
    ang = radius_m / earth_radius_m
    dlat = math.degrees(ang) * (1 + 1e-9) + 1e-9
    if abs(center_lat) + dlat >= 90.0:
        raise ValueError("study circle reaches a pole")
    s = math.sin(ang) / math.cos(math.radians(center_lat))
    dlon = math.degrees(math.asin(min(1.0, s))) * (1 + 1e-9) + 1e-9
    if abs(center_lon) + dlon >= 180.0:
        raise ValueError("study circle crosses the ±180° meridian")
    return center_lat - dlat, center_lat + dlat, center_lon - dlon, center_lon + dlon
