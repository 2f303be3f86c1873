"""Point-in-polygon join implemented as an equi-join on grid cells.

Shapes are split into horizontal bands, and bands into cells. A cell that no edge intersects is entirely inside
or outside its shape, which is precomputed when the index is built. Most points therefore need a single hash
lookup, and points near a boundary are tested only against the few edges in their band.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    floor,
    isnull,
    sequence,
    struct,
    when,
    zip_with,
)

from kerbline.functions.columns import reusable
from kerbline.functions.geometry import (
    Point,
    array_sum,
    coordinates,
    is_inside_ring,
    point,
    array_tail,
    is_on_edge,
)
from kerbline.functions.numbers import is_finite
from kerbline.operators.shapes import explode_edges
from kerbline.operators.skew import join_on, join_skewed
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import materialize

CELLS_ACROSS_SHAPE = 16
MIN_CELL_DEGREES = 1e-7

# Broadcast the index if its edge count upper bound is within this limit (about 50 bytes per edge); otherwise shuffle.
MAX_BROADCAST_EDGES = 2_500_000

_EDGES_PER_TASK = 50_000


@dataclass(frozen=True)
class Grid:
    """Cell dimensions in degrees and an upper bound on the edge count of an index built on this grid."""

    width: float
    height: float
    max_edges: float

    def column(self, x: Column) -> Column:
        """Return the grid column index for a longitude."""
        return floor(x / self.width)

    def band(self, y: Column) -> Column:
        """Return the band (grid row) index for a latitude."""
        return floor(y / self.height)


@dataclass(frozen=True)
class ShapeIndex:
    """A spatial index for point-in-polygon joins, built by ``index_shapes``.

    Containment is strict: a point on an edge or vertex, or in a hole, is outside.
    """

    key: str
    grid: Grid
    cells: DataFrame

    def materialized(self) -> "ShapeIndex":
        """Return a materialized copy of the index for reuse across joins or streaming micro-batches."""
        return replace(self, cells=materialize(self.cells))

    def locate(self, points: DataFrame, at: Point | None = None) -> DataFrame:
        """Return one row per point and containing shape, with the shape's key added."""
        return self._join(points, at, "inner").select(*points.columns, self.key)

    def inside(self, points: DataFrame, at: Point | None = None) -> DataFrame:
        """Return the points inside at least one shape, without duplicating rows where shapes overlap."""
        return self._join(points, at, "left_semi").select(*points.columns)

    def outside(self, points: DataFrame, at: Point | None = None) -> DataFrame:
        """Return the points that are not inside any shape."""
        return self._join(points, at, "left_anti").select(*points.columns)

    def _join(self, points: DataFrame, at: Point | None, how: str) -> DataFrame:
        at = at or point()
        join_keys = ["_band", "_column"]
        keyed_points = points.withColumns(
            {
                "_x": at.x,
                "_y": at.y,
                "_band": self.grid.band(at.y),
                "_column": self.grid.column(at.x),
            }
        )
        is_contained = isnull("_polygons") | _polygons_contain_point()
        if self.grid.max_edges <= MAX_BROADCAST_EDGES:
            return join_on(
                keyed_points, broadcast(self.cells), join_keys, how, is_contained
            )
        return join_skewed(keyed_points, self.cells, join_keys, how, is_contained)


def index_shapes(shapes: DataFrame, key: str) -> ShapeIndex:
    """Build a spatial index over shapes whose outline coordinates are in degrees."""
    grid = _fit_grid(shapes)
    return ShapeIndex(
        key, grid, _build_cells(_build_bands(shapes, key, grid), key, grid)
    )


@reusable
def _polygons_contain_point() -> Column:
    """Check whether ``_polygons`` contains ``(_x, _y)``. The rings hold only the edges in that point's band."""
    polygons = col("_polygons")
    query_point = point("_x", "_y")

    def is_inside_polygon(rings: Column) -> Column:
        enclosing_rings = F.filter(
            rings, lambda ring: is_inside_ring(ring["edges"], query_point)
        )
        return array_max(enclosing_rings["ring_no"]).eqNullSafe(0)

    def is_on_ring(ring: Column) -> Column:
        return exists(ring["edges"], lambda edge: is_on_edge(edge, query_point))

    return exists(polygons, is_inside_polygon) & ~exists(flatten(polygons), is_on_ring)


@reusable
def _shape_size_columns() -> tuple[Column, ...]:
    """Return a shape's ``edges`` count, ``width`` and ``rise`` (sum of edge heights), which may be slight overestimates."""
    xs, ys = (F.filter(coordinates("outline", axis), is_finite) for axis in (0, 1))
    rise = array_sum(zip_with(ys, array_tail(ys), lambda a, b: F.abs(b - a)))
    return (
        array_size(xs).alias("edges"),
        (array_max(xs) - array_min(xs)).alias("width"),
        rise.alias("rise"),
    )


def _fit_grid(shapes: DataFrame) -> Grid:
    """Set band height to the mean edge height and cell width to a fraction of the edge-weighted mean shape width."""
    sizes_df = shapes.select(*_shape_size_columns())
    num_edges, total_rise, edges_times_width, rise_times_width = sizes_df.agg(
        F.sum("edges"),
        F.sum("rise"),
        F.sum(col("edges") * col("width")),
        F.sum(col("rise") * col("width")),
    ).first()
    if not num_edges:
        return Grid(width=1.0, height=1.0, max_edges=0)
    height = max(total_rise / num_edges, MIN_CELL_DEGREES)
    width = max(edges_times_width / num_edges / CELLS_ACROSS_SHAPE, MIN_CELL_DEGREES)
    # Sum over all shapes of (rise / height + 2 * edges) edge-band pairs times (shape width / width + 2) cells per band.
    max_edges = (rise_times_width / height + 2 * edges_times_width) / width + 2 * (
        total_rise / height + 2 * num_edges
    )
    return Grid(width, height, max_edges)


def _build_bands(shapes: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Group edges by shape and band, nested by polygon and ring, and collect the grid columns they cross."""
    edge = col("edge")
    crossed_columns = sequence(grid.column(edge["x1"]), grid.column(edge["x2"]))
    all_crossed_columns = array_distinct(flatten(collect_list("crossed"))).alias(
        "crossed"
    )
    num_partitions = min(
        get_shuffle_partitions(shapes.sparkSession),
        1 + grid.max_edges // _EDGES_PER_TASK,
    )
    return (
        explode_edges(shapes, key)
        .withColumn(
            "_band", explode(sequence(grid.band(edge["y1"]), grid.band(edge["y2"])))
        )
        .repartition(int(num_partitions), key, "_band")
        .withColumn("crossed", crossed_columns)
        .groupBy(key, "_band", "polygon_no", "ring_no")
        .agg(collect_list("edge").alias("edges"), all_crossed_columns)
        .groupBy(key, "_band", "polygon_no")
        .agg(
            collect_list(struct("ring_no", "edges")).alias("rings"), all_crossed_columns
        )
        .groupBy(key, "_band")
        .agg(collect_list("rings").alias("_polygons"), all_crossed_columns)
    )


def _build_cells(bands: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Return boundary cells with their band's edges and interior cells with null ``_polygons``; drop exterior cells."""
    grid_column = col("_column")
    is_boundary = array_contains("crossed", grid_column)
    cell_center = {
        "_x": (grid_column + 0.5) * grid.width,
        "_y": (col("_band") + 0.5) * grid.height,
    }
    return (
        bands.withColumn(
            "_column", explode(sequence(array_min("crossed"), array_max("crossed")))
        )
        .withColumns(cell_center)
        .filter(is_boundary | _polygons_contain_point())
        .select(
            key,
            "_band",
            "_column",
            when(is_boundary, col("_polygons")).alias("_polygons"),
        )
    )
