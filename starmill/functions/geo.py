"""Geospatial functions for latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude and longitude are both in range. NaN is out of range."""
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    # For antipodal points, floating-point error can push the haversine just above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))
