"""Great-circle distance on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.util import as_col

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "miles": 1609.34}


def haversine_m(lon: Column | str, lat: Column | str, center_lon: float, center_lat: float,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres from ``(center_lon, center_lat)``; inputs in degrees."""
    lat1 = F.radians(as_col(lat))
    lat0 = math.radians(center_lat)
    dlat = lat1 - F.lit(lat0)
    dlon = F.radians(as_col(lon)) - F.lit(math.radians(center_lon))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.lit(math.cos(lat0)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def latitude_band(center_lat: float, radius_m: float,
                  sphere_radius_m: float = EARTH_RADIUS_M) -> tuple[float, float]:
    """Latitudes a point within ``radius_m`` can have: a cheap prefilter before haversine."""
    delta = math.degrees(radius_m / sphere_radius_m) * 1.000001 + 1e-9
    return center_lat - delta, center_lat + delta
