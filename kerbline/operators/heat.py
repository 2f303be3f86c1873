"""Heatmap layers and hotspot detection, based on point counts on the web map's pixel grid."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from kerbline.functions.numbers import squared_length
from kerbline.functions.projections import TILE_PIXELS, map_cell
from kerbline.functions.severity import is_serious, severity_of_weight, severity_weight
from kerbline.operators.map_grid import (
    CELL_COLUMNS,
    MAP_ZOOMS,
    INITIAL_ZOOM,
    row_weight,
    explode_zoom_levels,
)
from kerbline.schemas import FACTOR_COLUMNS, INJURED, KILLED
from kerbline.sources.scratch import materialize_with_metrics

# The z-score above which a cell is significant at the 5% level.
HOTSPOT_Z_THRESHOLD = 1.96


@dataclass(frozen=True)
class HeatStyle:
    """Heatmap settings: point radius and blur in pixels, and the lowest zoom at which points have full strength."""

    radius: int = 25
    blur: int = 15
    full_strength_zoom: int = 13

    @property
    def cell_pixels(self) -> float:
        """Grid cell size in pixels: half the kernel radius (``radius + blur``)."""
        return (self.radius + self.blur) / 2

    def strength(self, zoom: int) -> float:
        """Return the intensity multiplier, which halves with each zoom level below ``full_strength_zoom``."""
        return 0.5 ** max(self.full_strength_zoom - zoom, 0)


HEAT_STYLE = HeatStyle()


def heat_cell_columns(
    zoom: int = INITIAL_ZOOM, style: HeatStyle = HEAT_STYLE
) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` columns for a row's position on the heatmap grid."""
    return map_cell(zoom, style.cell_pixels)


def _explode_to_neighbor_cells(cells: DataFrame) -> DataFrame:
    """Replicate each row to its 3x3 neighbourhood; ``steps`` is 0 at the centre, 1 if adjacent and 2 if diagonal."""
    dx, dy = col("dx"), col("dy")
    offsets = explode(lit([-1, 0, 1]))
    neighbor_cols = {
        "cell_x": col("cell_x") + dx,
        "cell_y": col("cell_y") + dy,
        "steps": squared_length(dx, dy),
    }
    return (
        cells.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .withColumns(neighbor_cols)
    )


def smooth_density(
    points: DataFrame,
    group_cols: Sequence[str],
    weight: str | None = None,
    zoom: int = INITIAL_ZOOM,
    style: HeatStyle = HEAT_STYLE,
) -> DataFrame:
    """Compute the ``points`` count and the ``intensity`` smoothed over a 3x3 neighbourhood, per layer and cell."""
    counts = points.groupBy(*group_cols, *heat_cell_columns(zoom, style)).agg(
        F.sum(row_weight(weight)).alias("points")
    )
    count, steps = col("points"), col("steps")
    return (
        _explode_to_neighbor_cells(counts)
        .groupBy(*group_cols, *CELL_COLUMNS)
        .agg(
            F.sum(when(steps == 0, count).otherwise(0)).alias("points"),
            (F.sum(count * (4 - steps)) / 4 * style.strength(zoom)).alias("intensity"),
        )
    )


def aggregate_weighted_tiles(
    crashes: DataFrame, zooms: Sequence[int] = MAP_ZOOMS
) -> DataFrame:
    """Aggregate labelled crashes per zoom and map tile into a count, total weight and worst severity."""
    weight = severity_weight()
    max_zoom_tiles = crashes.groupBy(*map_cell(max(zooms), TILE_PIXELS, "tile")).agg(
        F.count("*").alias("crashes"),
        F.sum(weight).alias("weight"),
        F.max(weight).alias("worst"),
    )
    return (
        explode_zoom_levels(max_zoom_tiles, zooms, "tile")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("crashes").alias("crashes"),
            F.sum("weight").alias("weight"),
            severity_of_weight(F.max("worst")).alias("worst_severity"),
        )
    )


def get_top_cells(locations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each borough's top cells by serious crashes, with casualty totals and the most common primary factor."""
    totals = [
        F.sum(name).alias(name) for name in ("serious_crashes", "killed", "injured")
    ]
    top_factor = F.min(struct(-col("serious_crashes"), "factor"))["factor"]
    rank_window = Window.partitionBy("borough").orderBy(
        desc("serious_crashes"), desc("killed"), *CELL_COLUMNS
    )
    return (
        locations.filter(is_serious())
        .groupBy(
            "borough", *heat_cell_columns(), col(FACTOR_COLUMNS[0]).alias("factor")
        )
        .agg(
            F.count("*").alias("serious_crashes"),
            F.sum(KILLED).alias("killed"),
            F.sum(INJURED).alias("injured"),
        )
        .groupBy("borough", *CELL_COLUMNS)
        .agg(*totals, top_factor.alias("top_factor"))
        .withColumn("hotspot_rank", row_number().over(rank_window))
        .filter(col("hotspot_rank") <= top_n)
        .select(
            "borough",
            "hotspot_rank",
            *CELL_COLUMNS,
            "serious_crashes",
            "killed",
            "injured",
            "top_factor"
        )
    )


def compute_getis_ord_scores(crashes: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score of serious crashes for each cell with a labelled crash of any severity."""
    serious_count = col("serious_crashes")
    cells, metrics = materialize_with_metrics(
        crashes.groupBy(*heat_cell_columns()).agg(
            count_if(is_serious()).alias("serious_crashes")
        ),
        cells=F.count("*"),
        mean=avg(serious_count),
        deviation=stddev_pop(serious_count),
    )
    num_cells, mean, stddev = (
        lit(metrics[name]).cast("double") for name in ("cells", "mean", "deviation")
    )
    num_neighbors = col("near_cells")
    std_error = stddev * sqrt(
        try_divide(
            num_cells * num_neighbors - num_neighbors * num_neighbors, num_cells - 1
        )
    )
    return (
        _explode_to_neighbor_cells(cells)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.max(when(col("steps") == 0, serious_count)).alias("serious_crashes"),
            F.count("*").cast("int").alias("near_cells"),
            F.sum(serious_count).alias("near_serious"),
        )
        .filter(serious_count.isNotNull())
        .withColumn(
            "z_score", try_divide(col("near_serious") - mean * num_neighbors, std_error)
        )
        .withColumn("hot", coalesce(col("z_score") >= HOTSPOT_Z_THRESHOLD, lit(False)))
    )
