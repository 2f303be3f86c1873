"""Planar geometry expressions for points, edges and multipolygon outlines.

An edge is a struct ``(x1, y1, x2, y2)`` normalized so that ``y1 <= y2``. Adjacent polygons therefore evaluate
a shared edge identically, and a point near that edge never falls inside both.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    flatten,
    get,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from kerbline.functions.columns import ColumnOrName, as_column, reusable
from kerbline.functions.numbers import is_finite, ratio_or_zero, squared_length
from kerbline.functions.projections import (
    DEGREES_SRID,
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    STATE_PLANE_SRID,
    state_plane_to_degrees,
)


class Point(NamedTuple):
    """A position in degrees: x is longitude and y latitude."""

    x: Column
    y: Column


def point(
    x: ColumnOrName = "longitude",
    y: ColumnOrName = "latitude",
    srid: int = DEGREES_SRID,
) -> Point:
    """Build a ``Point`` in degrees from two coordinate columns in the coordinate system ``srid``."""
    if srid == DEGREES_SRID:
        return Point(as_column(x), as_column(y))
    if srid == STATE_PLANE_SRID:
        return Point(*state_plane_to_degrees(as_column(x), as_column(y)))
    raise ValueError(
        f"Unsupported coordinate system {srid}; use {DEGREES_SRID} or {STATE_PLANE_SRID}"
    )


def array_tail(items: ColumnOrName) -> Column:
    """Drop the first element of an array. Zip the result with the original to pair consecutive elements."""
    return F.slice(items, 2, size(items))


@reusable
def path_edges(vertices: ColumnOrName) -> Column:
    """Build edges between consecutive ``[x, y]`` vertices, dropping edges with a non-finite endpoint."""

    def build_edge(start: Column, end: Column) -> Column:
        x1 = get(start, 0)
        y1 = get(start, 1)
        x2 = get(end, 0)
        y2 = get(end, 1)
        forward_edge = struct(
            x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2")
        )
        reversed_edge = struct(
            x2.alias("x1"), y2.alias("y1"), x1.alias("x2"), y1.alias("y2")
        )
        return when(
            is_finite(x1 + y1 + x2 + y2),
            when(y1 <= y2, forward_edge).otherwise(reversed_edge),
        )

    return array_compact(zip_with(vertices, array_tail(vertices), build_edge))


def _side_of_edge(edge: Column, pt: Point) -> Column:
    """Return the cross product: positive if the point is west of the edge's line, negative if east, 0 if collinear."""
    x1, y1 = edge["x1"], edge["y1"]
    return (edge["x2"] - x1) * (pt.y - y1) - (edge["y2"] - y1) * (pt.x - x1)


def is_on_edge(edge: Column, pt: Point) -> Column:
    """Check whether the point lies on the edge, including its endpoints."""
    within_bounds = pt.y.between(edge["y1"], edge["y2"]) & (
        (pt.x - edge["x1"]) * (pt.x - edge["x2"]) <= 0
    )
    return within_bounds & (_side_of_edge(edge, pt) == 0)


def is_inside_ring(ring_edges: Column, pt: Point) -> Column:
    """Check whether the point is inside a ring, using eastward ray casting and the even-odd rule.

    Edges include only their lower endpoint, so a ray through a vertex is counted correctly (Hormann and Agathos, 2001).
    """
    crossed_edges = F.filter(
        ring_edges,
        lambda e: (e["y1"] <= pt.y) & (pt.y < e["y2"]) & (_side_of_edge(e, pt) > 0),
    )
    return size(crossed_edges) % 2 == 1


def metres_to_edge(edge: Column, pt: Point) -> Column:
    """Return the distance in metres from the point to the nearest point on the edge."""
    edge_dx = (edge["x2"] - edge["x1"]) * METRES_PER_DEGREE_LONGITUDE
    edge_dy = (edge["y2"] - edge["y1"]) * METRES_PER_DEGREE_LATITUDE
    point_dx = (pt.x - edge["x1"]) * METRES_PER_DEGREE_LONGITUDE
    point_dy = (pt.y - edge["y1"]) * METRES_PER_DEGREE_LATITUDE
    projection = ratio_or_zero(
        point_dx * edge_dx + point_dy * edge_dy, squared_length(edge_dx, edge_dy)
    )
    clamped_projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(
        point_dx - clamped_projection * edge_dx, point_dy - clamped_projection * edge_dy
    )


def array_sum(values: Column) -> Column:
    """Sum the elements of an array, ignoring nulls."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


@reusable
def coordinates(outline: ColumnOrName, axis: int) -> Column:
    """Return all x (axis 0) or y (axis 1) coordinates of an outline, in vertex order."""
    return transform(flatten(flatten(outline)), lambda vertex: get(vertex, axis))


def _ring_area(ring: Column) -> Column:
    """Compute a ring's area with the trapezoid formula, offset by the first vertex to avoid cancellation error."""
    y0 = ring[0][1]
    doubled_areas = zip_with(
        ring, array_tail(ring), lambda a, b: (b[0] - a[0]) * ((a[1] - y0) + (b[1] - y0))
    )
    return F.abs(array_sum(doubled_areas)) / 2


@reusable
def area_km2(outline: ColumnOrName) -> Column:
    """Compute an outline's area in square kilometres (shells minus holes), regardless of winding order."""

    def signed_areas(polygon: Column) -> Column:
        return transform(
            polygon,
            lambda ring, index: _ring_area(ring) * when(index == 0, 1).otherwise(-1),
        )

    square_degrees = array_sum(flatten(transform(outline, signed_areas)))
    return square_degrees * (
        METRES_PER_DEGREE_LONGITUDE * METRES_PER_DEGREE_LATITUDE / 1e6
    )
