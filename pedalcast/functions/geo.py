"""The Web Mercator projection (EPSG:3857)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137


def is_projectable(longitude: str, latitude: str) -> Column:
    """Check whether coordinates in degrees can be projected. Nulls, NaN and the poles cannot."""
    return F.expr(f"abs({longitude}) <= 180 AND abs({latitude}) < 90")


def mercator_x(longitude: str) -> Column:
    """Return the x coordinate, in metres east of the prime meridian."""
    return F.expr(f"{EARTH_RADIUS_M} * radians({longitude})")


def mercator_y(latitude: str) -> Column:
    """Return the y coordinate, in metres north of the equator."""
    return F.expr(f"{EARTH_RADIUS_M} * ln(tan(pi() / 4 + radians({latitude}) / 2))")


def projected(longitude: str, latitude: str) -> list[Column]:
    """Return the projected coordinates as columns `x` and `y`."""
    return [mercator_x(longitude).alias("x"), mercator_y(latitude).alias("y")]
