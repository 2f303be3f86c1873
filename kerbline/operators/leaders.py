"""Leader clustering: assign each marker to a leader within a radius, avoiding grid boundary artifacts.

Leaders are selected greedily, as in client-side clustering, but in parallel. The map is divided into cells too
small to contain two leaders, and the cells are processed in nine rounds, so that cells in the same round are too
far apart to conflict. Each cell selects the position with the most markers that no earlier leader covers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, struct

from kerbline.functions.numbers import squared_length
from kerbline.functions.projections import map_cell, map_pixel
from kerbline.operators.map_grid import (
    CELL_COLUMNS,
    INITIAL_ZOOM,
    POSITION_COLUMNS,
    cells_within,
)
from kerbline.operators.markers import CLUSTER_PIXELS
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize

LEADER_COLUMNS = ("leader_latitude", "leader_longitude")

# A cell's diagonal is under one radius, and cells three apart have more than one radius between them.
_CELL_SIZE_IN_RADII = 0.7
_CELL_STRIDE = 3


def with_leaders(
    markers: DataFrame, zoom: int = INITIAL_ZOOM, radius: float = CLUSTER_PIXELS
) -> DataFrame:
    """Add the position of each marker's nearest leader and the ``cluster_size``. The input is scanned twice.

    Leaders are more than ``radius`` pixels apart, and every marker is within ``radius`` of its leader.
    """
    x, y = map_pixel(zoom)
    cell_round = pmod("cell_x", lit(_CELL_STRIDE)) * _CELL_STRIDE + pmod(
        "cell_y", lit(_CELL_STRIDE)
    )
    positions = materialize(
        markers.groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("markers"))
        .select(
            "*",
            x.alias("x"),
            y.alias("y"),
            *map_cell(zoom, radius * _CELL_SIZE_IN_RADII),
        )
        .withColumn("turn", cell_round),
        partition_by="turn",
    )
    leaders = materialize(_select_leaders(positions.filter(col("turn") == 0)))
    for round_index in range(1, _CELL_STRIDE**2):
        uncovered = _join_leaders(
            positions.filter(col("turn") == round_index), leaders, radius, "left_anti"
        )
        leaders = materialize(leaders.unionByName(_select_leaders(uncovered)))

    nearest_leader = F.min(struct(_squared_distance(), *LEADER_COLUMNS)).alias("leader")
    assignments = materialize(
        _join_leaders(positions, leaders, radius, "inner")
        .groupBy(*POSITION_COLUMNS, "markers")
        .agg(nearest_leader)
        .select(
            *POSITION_COLUMNS,
            "markers",
            *(col("leader")[name].alias(name) for name in LEADER_COLUMNS),
        )
    )
    cluster_sizes = assignments.groupBy(*LEADER_COLUMNS).agg(
        F.sum("markers").alias("cluster_size")
    )
    return join_skewed(
        markers,
        join_skewed(assignments.drop("markers"), cluster_sizes, LEADER_COLUMNS),
        POSITION_COLUMNS,
    )


def _select_leaders(candidates: DataFrame) -> DataFrame:
    top_per_cell = candidates.groupBy(*CELL_COLUMNS).agg(
        F.max(struct("markers", *POSITION_COLUMNS, "x", "y")).alias("best")
    )
    return top_per_cell.select(
        *(
            col("best")[name].alias(f"leader_{name}")
            for name in (*POSITION_COLUMNS, "x", "y")
        )
    )


def _squared_distance() -> Column:
    return squared_length(col("x") - col("leader_x"), col("y") - col("leader_y"))


def _join_leaders(
    positions: DataFrame, leaders: DataFrame, radius: float, how: str
) -> DataFrame:
    """Join positions to the leaders within ``radius``. Leader spacing bounds the join fan-out per cell."""
    for axis in ("x", "y"):
        # Pad by one pixel so that floating-point error cannot exclude a cell on the boundary.
        cells = cells_within(
            col(f"leader_{axis}"), radius + 1, radius * _CELL_SIZE_IN_RADII
        )
        leaders = leaders.withColumn(f"cell_{axis}", explode(cells))
    return join_skewed(
        positions, leaders, CELL_COLUMNS, how, where=_squared_distance() <= radius**2
    )
