"""Geodesy as column expressions: great-circle length and the query box."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for lengths and box sizes.
EARTH_RADIUS_M = 6371009.0
# Half-size of the query box in metres.
BOX_DIST_M = 1000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def box_dlat(dist_m: float = BOX_DIST_M) -> float:
    """Half-height of the box in degrees of latitude."""
    return math.degrees(dist_m / EARTH_RADIUS_M)


def box_dlon(lat: Column, dist_m: float = BOX_DIST_M) -> Column:
    """Half-width of the box in degrees of longitude at latitude ``lat``."""
    return F.lit(box_dlat(dist_m)) / F.cos(F.radians(lat))
