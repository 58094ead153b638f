"""Geometry on the sphere: search radius and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371000.0


def search_radius_m(area: Column) -> Column:
    """Search distance in metres: the square root of the area (km²) truncated, times 1000.

    Areas below 1, negative areas and NaN give 0; a null area gives null.
    """
    root = F.sqrt(area)
    return (
        F.when(area.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(root) | (area < 1), F.lit(0))
        .otherwise((F.floor(root) * 1000).cast("int"))
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (double), haversine formula."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
