"""Transformations for shape tables, which have a key column and an ``outline`` of polygons, rings and vertices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, get, isnotnull, posexplode, posexplode_outer

from kerbline.functions.geometry import path_edges
from kerbline.functions.projections import is_supported_srid, outline_in_degrees


def reproject_to_degrees(shapes: DataFrame) -> DataFrame:
    """Reproject outlines from their ``srid`` to degrees, dropping shapes with an unsupported SRID or null outline."""
    valid_df = shapes.filter(is_supported_srid("srid") & isnotnull("outline"))
    return valid_df.withColumn("outline", outline_in_degrees("outline", "srid")).drop(
        "srid"
    )


def explode_rings(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per ring, numbered from 0 within its polygon; ring 0 is the exterior ring."""
    polygons_df = shapes.select(
        key, posexplode_outer("outline").alias("polygon_no", "polygon")
    )
    return polygons_df.select(
        key, "polygon_no", posexplode("polygon").alias("ring_no", "ring")
    )


def explode_vertices(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per vertex, including closing vertices. Outlines must be in degrees."""
    vertices_df = explode_rings(shapes, key).select(
        "*", posexplode("ring").alias("vertex_no", "vertex")
    )
    coordinates = {"longitude": get("vertex", 0), "latitude": get("vertex", 1)}
    return vertices_df.withColumns(coordinates).drop("ring", "vertex")


def explode_edges(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per ``edge`` between two consecutive, finite vertices of a ring."""
    return (
        explode_rings(shapes, key)
        .withColumn("edge", explode(path_edges("ring")))
        .drop("ring")
    )
