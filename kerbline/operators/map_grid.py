"""Shared constants and helpers for operators on the web map's pixel grid.

Input DataFrames have ``latitude`` and ``longitude`` columns. An optional ``weight`` column gives the number of
points each row represents, so callers can pre-aggregate persons per crash before joining to its location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, floor, lit, sequence

INITIAL_ZOOM = 12
MAP_ZOOMS = range(10, 19)

POSITION_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_x", "cell_y")


def row_weight(weight_col: str | None) -> Column:
    """Return the number of points a row represents: the weight column if given, otherwise 1."""
    return col(weight_col) if weight_col else lit(1)


def cells_within(coordinate: Column, radius: float, cell_size: float) -> Column:
    """Return the indexes of the cells within ``radius`` of a coordinate along one axis."""
    return sequence(
        floor((coordinate - radius) / cell_size),
        floor((coordinate + radius) / cell_size),
    )


def explode_zoom_levels(
    max_zoom_cells: DataFrame, zooms: Sequence[int], prefix: str = "cell"
) -> DataFrame:
    """Explode max-zoom cells to one row per ``zoom``, with the indexes of the enclosing cell at that zoom."""
    zoom_delta = lit(max(zooms)) - col("zoom")
    axes = (f"{prefix}_x", f"{prefix}_y")
    parent_cell_cols = {
        axis: call_function("shiftright", col(axis), zoom_delta) for axis in axes
    }
    return max_zoom_cells.withColumn("zoom", explode(lit(list(zooms)))).withColumns(
        parent_cell_cols
    )
