"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, as_column
from doorstep.functions.text import regexp_extract_or_null

EARTH_RADIUS_KM = 6371.0


def parse_degrees(text: ColumnOrName, max_degrees: float) -> Column:
    """Parse decimal degrees, ignoring surrounding spaces. Magnitudes above ``max_degrees`` yield null."""
    degrees = regexp_extract_or_null(
        text, r"^ *([+-]?(?:\d+(?:\.\d*)?|\.\d+)) *\z"
    ).cast("double")
    return F.when(F.abs(degrees) <= max_degrees, degrees)


def haversine_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 for equal coordinates."""
    sin_lat = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_lon = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon * sin_lon
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def to_cartesian_km(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Convert a point to Earth-centered ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }
