"""Exact density-based clustering (DBSCAN; Ester, Kriegel, Sander and Xu, 1996) on integer pixel coordinates.

Points are pre-aggregated per pixel to handle skew: a junction with a third of all crashes becomes one row.
Pixels are grouped into cells small enough that all points in a cell are neighbours (Gan and Tao, 2015). A cell
with at least ``min_points`` points is therefore core without a neighbour search, and clusters are the connected
components of a graph of cells, each with a fixed number of neighbours.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbline.functions.numbers import squared_length
from kerbline.functions.projections import map_cell
from kerbline.operators.components import find_component_roots, relabel
from kerbline.operators.map_grid import CELL_COLUMNS
from kerbline.operators.skew import join_on, join_skewed
from kerbline.sources.scratch import materialize, release

PIXEL_COLUMNS = ("pixel_x", "pixel_y")


@dataclass(frozen=True)
class _Neighborhood:
    radius: int

    @property
    def cell_pixels(self) -> int:
        return math.isqrt(self.radius**2 // 2) + 1

    @property
    def offsets(self) -> list[tuple[int, int]]:
        """Offsets of all cells that can contain a neighbour, including the cell itself."""
        max_offset = math.ceil(self.radius / self.cell_pixels)
        min_dist = {
            offset: max((abs(offset) - 1) * self.cell_pixels + 1, 0)
            for offset in range(-max_offset, max_offset + 1)
        }
        return [
            (dx, dy)
            for dx, dy in product(min_dist, min_dist)
            if min_dist[dx] ** 2 + min_dist[dy] ** 2 <= self.radius**2
        ]

    def holds(self, a: Column, b: Column) -> Column:
        return (
            squared_length(a["pixel_x"] - b["pixel_x"], a["pixel_y"] - b["pixel_y"])
            <= self.radius**2
        )

    def pair_up(
        self, pixels: DataFrame, candidates: DataFrame, value_column: str
    ) -> DataFrame:
        """Left join each pixel to the candidates within the radius, as the struct ``other`` (null if unmatched)."""
        targets_df = candidates.select(
            *CELL_COLUMNS, struct(*PIXEL_COLUMNS, value_column).alias("other")
        )
        within_radius = self.holds(struct(*PIXEL_COLUMNS), col("other"))
        return join_on(
            _explode_cell_offsets(pixels, self.offsets),
            targets_df,
            CELL_COLUMNS,
            "left",
            within_radius,
        )


def _explode_cell_offsets(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    exploded_df = df.withColumn(
        "step", explode(lit([list(offset) for offset in offsets]))
    )
    return exploded_df.withColumns(
        {axis: col(axis) + col("step")[i] for i, axis in enumerate(CELL_COLUMNS)}
    ).drop("step")


def cluster_by_density(
    points: DataFrame, key: str, zoom: int = 13, radius: int = 7, min_points: int = 5
) -> DataFrame:
    """Run DBSCAN and return each point's ``role`` (core, border or noise), ``cluster_id`` and ``cluster_size``.

    A core point has at least ``min_points`` points within ``radius`` pixels, including itself. A cluster's ID is the
    minimum ``key`` of its core points. A border point joins the cluster with the lowest ID within the radius.
    """
    neighborhood = _Neighborhood(radius)
    projected_df = points.select(key, *map_cell(zoom, 1, "pixel"))
    pixels_df = _flag_core_pixels(projected_df, key, neighborhood, min_points)
    core_df = _cluster_core_pixels(pixels_df.filter("core"), neighborhood)
    non_core_df = (
        neighborhood.pair_up(pixels_df.filter(~col("core")), core_df, "cluster_id")
        .groupBy(*PIXEL_COLUMNS, "points", "core")
        .agg(F.min("other.cluster_id").alias("cluster_id"))
    )
    labelled_df = materialize(
        core_df.select(*non_core_df.columns).unionByName(non_core_df)
    )
    release(pixels_df, core_df)
    is_clustered = isnotnull("cluster_id")
    sizes_df = (
        labelled_df.filter(is_clustered)
        .groupBy("cluster_id")
        .agg(F.sum("points").alias("cluster_size"))
    )
    role = when(col("core"), "core").when(is_clustered, "border").otherwise("noise")
    enriched_df = join_skewed(labelled_df, sizes_df, ["cluster_id"], "left")
    return join_skewed(projected_df, enriched_df, PIXEL_COLUMNS).select(
        key, role.alias("role"), "cluster_id", "cluster_size"
    )


def _flag_core_pixels(
    projected_df: DataFrame, key: str, neighborhood: _Neighborhood, min_points: int
) -> DataFrame:
    """Return one row per occupied pixel with its ``points`` count, ``least_key``, cell and ``core`` flag."""
    cell_coords = {
        axis: floor(col(pixel) / neighborhood.cell_pixels)
        for axis, pixel in zip(CELL_COLUMNS, PIXEL_COLUMNS)
    }
    pixels_df = materialize(
        projected_df.groupBy(*PIXEL_COLUMNS)
        .agg(count("*").alias("points"), F.min(key).alias("least_key"))
        .withColumns(cell_coords)
        .withColumn(
            "core",
            F.sum("points").over(Window.partitionBy(*CELL_COLUMNS)) >= min_points,
        )
    )
    sparse_pixels_df = (
        neighborhood.pair_up(pixels_df.filter(~col("core")), pixels_df, "points")
        .groupBy(*PIXEL_COLUMNS, "points", "least_key")
        .agg((F.sum("other.points") >= min_points).alias("core"))
        .withColumns(cell_coords)
    )
    flagged_df = materialize(pixels_df.filter("core").unionByName(sparse_pixels_df))
    release(pixels_df)
    return flagged_df


def _cluster_core_pixels(core_df: DataFrame, neighborhood: _Neighborhood) -> DataFrame:
    """Add ``cluster_id`` to core pixels. Each cell is a graph node identified by its minimum key."""
    cells_df = core_df.groupBy(*CELL_COLUMNS).agg(
        F.min("least_key").alias("node"),
        collect_list(struct(*PIXEL_COLUMNS)).alias("pixels"),
    )

    def select_endpoint(prefix: str) -> DataFrame:
        aliases = {
            prefix: "node",
            f"{prefix}_x": "cell_x",
            f"{prefix}_y": "cell_y",
            f"{prefix}_pixels": "pixels",
        }
        return cells_df.select(
            *CELL_COLUMNS,
            *(col(source).alias(target) for target, source in aliases.items()),
        )

    forward_offsets = [offset for offset in neighborhood.offsets if offset > (0, 0)]
    is_connected = exists(
        "a_pixels", lambda a: exists("b_pixels", lambda b: neighborhood.holds(a, b))
    )
    links_df = join_on(
        _explode_cell_offsets(select_endpoint("a"), forward_offsets),
        select_endpoint("b"),
        CELL_COLUMNS,
        "inner",
        is_connected,
    )
    roots_df = find_component_roots(
        links_df.drop(*CELL_COLUMNS, "a_pixels", "b_pixels")
    )
    initial_labels_df = core_df.withColumn(
        "cluster_id", F.min("least_key").over(Window.partitionBy(*CELL_COLUMNS))
    )
    clustered_df = materialize(relabel(initial_labels_df, "cluster_id", roots_df))
    release(roots_df)
    return clustered_df
