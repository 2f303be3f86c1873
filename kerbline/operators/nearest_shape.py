"""Find the nearest shape boundary for each point, at any distance, without cross joining points and edges.

Boundaries are split into short chunks of edges, each with a bounding circle centred on one of its vertices. From
a coarse grid to a fine one, each non-empty cell keeps only those candidate chunks of its parent cell that could be
nearest to some location in it. Each point is then compared only with the edges of its cell's candidate chunks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    hypot,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from kerbline.functions.geometry import metres_to_edge, path_edges, point
from kerbline.functions.projections import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)
from kerbline.operators.map_grid import CELL_COLUMNS, POSITION_COLUMNS
from kerbline.operators.shapes import explode_rings
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize, materialize_with_metrics

# Distances within this tolerance of each other are treated as equal, and distances below it as zero.
TOLERANCE_METRES = 0.001

EDGES_PER_CHUNK = 16
FINEST_CELL_DEGREES = 1 / 128

# Each cell has 16x16 children. The search starts on the finest grid where the points span at most that many cells.
_BITS_PER_LEVEL = 4


def with_nearest_shape(points: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Add the ``key`` of the shape with the closest edge and ``distance_m`` to it, breaking ties by lowest key.

    ``points`` must have finite coordinates and is scanned twice. The result is empty if there are no shapes.
    """
    cell_cols = {
        axis: floor(degrees / FINEST_CELL_DEGREES)
        for axis, degrees in zip(CELL_COLUMNS, point())
    }
    extent_aggs = {
        axis: array(*(coalesce(agg_fn(axis), lit(0)) for agg_fn in (F.min, F.max)))
        for axis in CELL_COLUMNS
    }
    positions, extent = materialize_with_metrics(
        points.select(*POSITION_COLUMNS).distinct().withColumns(cell_cols),
        **extent_aggs,
    )
    chunks = materialize(_build_edge_chunks(shapes, key))
    candidates = _candidates(
        positions, extent, chunks.select("stretch", "anchor", "radius")
    )

    shape_distances = (
        join_skewed(
            positions,
            candidates.join(chunks.select("stretch", key, "edges"), "stretch"),
            CELL_COLUMNS,
        )
        .select(*POSITION_COLUMNS, key, explode("edges").alias("edge"))
        .groupBy(*POSITION_COLUMNS, key)
        .agg(F.min(metres_to_edge(col("edge"), point())).alias("metres"))
    )
    min_distance = col("least")
    tied_shapes = F.filter(
        "shapes", lambda shape: shape["metres"] <= min_distance + TOLERANCE_METRES
    )
    nearest = (
        shape_distances.groupBy(*POSITION_COLUMNS)
        .agg(
            F.min("metres").alias("least"),
            collect_list(struct(key, "metres")).alias("shapes"),
        )
        .select(
            *POSITION_COLUMNS,
            array_min(tied_shapes[key]).alias(key),
            when(min_distance < TOLERANCE_METRES, 0.0)
            .otherwise(min_distance)
            .alias("distance_m"),
        )
    )
    return join_skewed(points, nearest, POSITION_COLUMNS)


def _distance_metres(a: Column, b: Column) -> Column:
    return hypot(
        (a[0] - b[0]) * METRES_PER_DEGREE_LONGITUDE,
        (a[1] - b[1]) * METRES_PER_DEGREE_LATITUDE,
    )


def _build_edge_chunks(shapes: DataFrame, key: str) -> DataFrame:
    """Split rings into chunks of consecutive ``edges``, each with a middle ``anchor`` vertex and bounding ``radius``."""
    ring, vertices = col("ring"), col("vertices")
    starts = when(
        size(ring) > 1, sequence(lit(1), size(ring) - 1, lit(EDGES_PER_CHUNK))
    )
    radius = array_max(
        transform(vertices, lambda vertex: _distance_metres(vertex, col("anchor")))
    )
    return (
        explode_rings(shapes, key)
        .withColumn("start", explode(starts))
        .withColumn("vertices", F.slice(ring, col("start"), EDGES_PER_CHUNK + 1))
        .withColumn("edges", path_edges("vertices"))
        .filter(size("edges") > 0)
        .withColumn("vertices", flatten(transform("edges", _edge_endpoints)))
        .withColumn("anchor", get(vertices, size("edges")))
        .select(
            monotonically_increasing_id().alias("stretch"),
            key,
            "edges",
            "anchor",
            radius.alias("radius"),
        )
    )


def _edge_endpoints(edge: Column) -> Column:
    return array(array(edge["x1"], edge["y1"]), array(edge["x2"], edge["y2"]))


def _candidates(
    positions: DataFrame, extent: dict[str, list[int]], chunks: DataFrame
) -> DataFrame:
    """Return candidate chunks as ``(cell_x, cell_y, stretch)`` rows for the non-empty cells of the finest grid."""
    shift = 0
    while (
        math.prod((high >> shift) - (low >> shift) + 1 for low, high in extent.values())
        > 4**_BITS_PER_LEVEL
    ):
        shift += _BITS_PER_LEVEL
    for axis, (low, high) in extent.items():
        cells = sequence(
            lit(low >> shift).cast("bigint"), lit(high >> shift).cast("bigint")
        )
        chunks = chunks.withColumn(axis, explode(cells))
    candidates = _prune_distant_chunks(chunks, shift)
    for child_shift in reversed(range(0, shift, _BITS_PER_LEVEL)):
        children = positions.select(
            *(
                shiftright(axis, child_shift).alias(f"child_{axis}")
                for axis in CELL_COLUMNS
            )
        ).distinct()
        children = children.withColumns(
            {
                axis: shiftright(f"child_{axis}", _BITS_PER_LEVEL)
                for axis in CELL_COLUMNS
            }
        )
        inherited = candidates.join(children, list(CELL_COLUMNS)).withColumns(
            {axis: col(f"child_{axis}") for axis in CELL_COLUMNS}
        )
        candidates = _prune_distant_chunks(
            inherited.select(*candidates.columns), child_shift
        )
    return candidates.select(*CELL_COLUMNS, "stretch")


def _prune_distant_chunks(candidates: DataFrame, shift: int) -> DataFrame:
    """Drop chunks that, by the triangle inequality, cannot be nearest to any location in the cell."""
    cell_degrees = FINEST_CELL_DEGREES * 2**shift
    diagonal = cell_degrees * math.hypot(
        METRES_PER_DEGREE_LONGITUDE, METRES_PER_DEGREE_LATITUDE
    )
    anchor_distance = _distance_metres(
        array(*((col(axis) + 0.5) * cell_degrees for axis in CELL_COLUMNS)),
        col("anchor"),
    )
    return (
        candidates.withColumn(
            "best", F.min(anchor_distance).over(Window.partitionBy(*CELL_COLUMNS))
        )
        .filter(
            anchor_distance - col("radius") <= col("best") + diagonal + TOLERANCE_METRES
        )
        .drop("best")
    )
