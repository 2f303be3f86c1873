"""Map projections as column expressions: State Plane feet, Web Mercator pixels and a local plane in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    atan,
    atan2,
    coalesce,
    floor,
    get,
    hypot,
    lit,
    log,
    radians,
    sin,
    sinh,
    tan,
    transform,
    when,
)

from kerbline.functions.columns import ColumnOrName, as_column, reusable

DEGREES_SRID = 4326
STATE_PLANE_SRID = 2263

# Length of one degree at the city's latitude. Distances and areas use this planar approximation.
METRES_PER_DEGREE_LONGITUDE = 84_300.0
METRES_PER_DEGREE_LATITUDE = 111_200.0

TILE_PIXELS = 256

# EPSG:2263, a Lambert conformal conic projection of the GRS80 ellipsoid in US feet.
_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_STANDARD_PARALLELS = (40 + 40 / 60, 41 + 2 / 60)
_ORIGIN_LATITUDE = 40 + 10 / 60
_ORIGIN_LONGITUDE = -74.0
_FALSE_EASTING_M = 300_000.0
_METRES_PER_FOOT = 1200 / 3937

_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))


def _isometric_latitude(degrees: float) -> float:
    sin_lat = math.sin(math.radians(degrees))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)


def _parallel_radius(degrees: float) -> float:
    lat_rad = math.radians(degrees)
    return (
        _SEMI_MAJOR_AXIS_M
        * math.cos(lat_rad)
        / math.sqrt(1 - (_ECCENTRICITY * math.sin(lat_rad)) ** 2)
    )


def _conic_projection_constants() -> tuple[float, float, float]:
    """Return the cone constant and the distances from the cone's apex to the equator and to the origin."""
    south, north = _STANDARD_PARALLELS
    isometric_delta = _isometric_latitude(north) - _isometric_latitude(south)
    cone_constant = (
        math.log(_parallel_radius(south) / _parallel_radius(north)) / isometric_delta
    )
    rho_equator = (
        _parallel_radius(south)
        / cone_constant
        * math.exp(cone_constant * _isometric_latitude(south))
    )
    return (
        cone_constant,
        rho_equator,
        rho_equator * math.exp(-cone_constant * _isometric_latitude(_ORIGIN_LATITUDE)),
    )


def _geodetic_latitude(conformal: Column) -> Column:
    """Convert conformal to geodetic latitude by a third-flattening series (Karney, On auxiliary latitudes, 2023)."""
    n = _FLATTENING / (2 - _FLATTENING)
    coefficients = (
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4 + 26 / 45 * n**5,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4 + 2704 / 315 * n**5,
        56 / 15 * n**3 - 136 / 35 * n**4 - 1262 / 105 * n**5,
        4279 / 630 * n**4 - 332 / 35 * n**5,
        4174 / 315 * n**5,
    )
    terms = (
        sin(conformal * (2 * order)) * coeff
        for order, coeff in enumerate(coefficients, start=1)
    )
    return sum(terms, conformal)


def state_plane_to_degrees(x_feet: Column, y_feet: Column) -> tuple[Column, Column]:
    """Convert State Plane coordinates to longitude and latitude (Snyder, Map Projections, 1987, chapter 15)."""
    cone_constant, rho_equator, rho_origin = _conic_projection_constants()
    east_offset = x_feet * _METRES_PER_FOOT - _FALSE_EASTING_M
    south_offset = rho_origin - y_feet * _METRES_PER_FOOT
    isometric_lat = log(hypot(east_offset, south_offset) / rho_equator) / -cone_constant
    longitude = (
        F.degrees(atan2(east_offset, south_offset) / cone_constant) + _ORIGIN_LONGITUDE
    )
    return longitude, F.degrees(_geodetic_latitude(atan(sinh(isometric_lat))))


def is_supported_srid(srid: ColumnOrName) -> Column:
    """Check whether the SRID is EPSG:4326 (degrees) or EPSG:2263 (State Plane feet). Null is treated as EPSG:2263."""
    return coalesce(srid, lit(STATE_PLANE_SRID)).isin(DEGREES_SRID, STATE_PLANE_SRID)


@reusable
def outline_in_degrees(outline: ColumnOrName, srid: ColumnOrName) -> Column:
    """Reproject an outline to longitude and latitude, returning null for an unsupported SRID."""

    def reproject_ring(ring: Column) -> Column:
        return transform(
            ring, lambda xy: array(*state_plane_to_degrees(get(xy, 0), get(xy, 1)))
        )

    reprojected = transform(outline, lambda polygon: transform(polygon, reproject_ring))
    return when(as_column(srid) == DEGREES_SRID, as_column(outline)).when(
        is_supported_srid(srid), reprojected
    )


@reusable
def map_pixel(
    zoom: int,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> tuple[Column, Column]:
    """Project a position to fractional Web Mercator pixel coordinates; x increases eastward and y southward."""
    world_size = float(TILE_PIXELS * 2**zoom)
    x = (as_column(longitude) + 180) * world_size / 360
    y = (1 - asinh(tan(radians(latitude))) / math.pi) * world_size / 2
    return x, y


def map_cell(zoom: int, cell_pixels: float, prefix: str = "cell") -> list[Column]:
    """Return each row's grid cell as ``<prefix>_x`` and ``<prefix>_y``, for square cells ``cell_pixels`` wide."""
    x, y = map_pixel(zoom)
    return [
        floor(x / cell_pixels).alias(f"{prefix}_x"),
        floor(y / cell_pixels).alias(f"{prefix}_y"),
    ]
