"""Build map markers and cluster them on a grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    when,
)

from kerbline.functions.dates import season_name
from kerbline.functions.markers import marker_color, marker_style, popup_text
from kerbline.functions.projections import map_cell
from kerbline.functions.severity import is_fatal
from kerbline.operators.map_grid import (
    CELL_COLUMNS,
    MAP_ZOOMS,
    POSITION_COLUMNS,
    row_weight,
    explode_zoom_levels,
)
from kerbline.operators.persons import UNKNOWN, normalize_unknowns
from kerbline.schemas import MERGED_KEY, SEVERITY_COLUMN

CLUSTER_PIXELS = 80

# Popups show these raw person columns, which the merged table does not include by default.
POPUP_EXTRA_COLUMNS = ("person_injury", "emotional_status")


def build_person_markers(merged: DataFrame) -> DataFrame:
    """Build a marker with colour, tooltip, tags and popup for each merged row with a known severity.

    Popup columns missing from the input default to ``Unknown``.
    """
    defaults = {
        name: lit(UNKNOWN) for name in POPUP_EXTRA_COLUMNS if name not in merged.columns
    }
    style_cols = marker_style()
    return (
        merged.withColumns(
            {**defaults, **style_cols, "season_name": season_name("crash_date")}
        )
        .filter(isnotnull("color"))
        .select(
            *MERGED_KEY,
            "collision_id",
            "latitude",
            "longitude",
            *style_cols,
            popup_text().alias("popup"),
        )
    )


def filter_by_any_tag(markers: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the markers that have at least one of the given tags."""
    return markers.filter(arrays_overlap("tags", lit(list(tags)).cast("array<string>")))


def build_crash_markers(locations: DataFrame, person_details: DataFrame) -> DataFrame:
    """Build one marker per located crash, aggregating its person records before the join."""
    person_summaries = (
        normalize_unknowns(person_details)
        .groupBy("collision_id")
        .agg(
            F.count("*").alias("people"),
            F.min("person_age").alias("youngest"),
            F.max("person_age").alias("oldest"),
            collect_set("person_type").alias("person_types"),
            collect_set("bodily_injury").alias("bodily_injuries"),
        )
    )
    empty_array = array().cast("array<string>")
    return locations.join(person_summaries, "collision_id", "left").select(
        "collision_id",
        "borough",
        "latitude",
        "longitude",
        SEVERITY_COLUMN,
        marker_color().alias("color"),
        coalesce("people", lit(0)).alias("people"),
        "youngest",
        "oldest",
        *(
            coalesce(sort_array(name), empty_array).alias(name)
            for name in ("person_types", "bodily_injuries")
        ),
    )


def cluster_markers_by_grid(
    markers: DataFrame,
    weight: str | None = None,
    zooms: Sequence[int] = MAP_ZOOMS,
    cell_pixels: int = CLUSTER_PIXELS,
) -> DataFrame:
    """Compute the marker count, fatal marker count and centroid per zoom and non-empty cell.

    Markers are aggregated once at the maximum zoom, then rolled up to the lower zoom levels.
    """
    count = row_weight(weight)
    max_zoom_cells = markers.groupBy(*map_cell(max(zooms), cell_pixels)).agg(
        F.sum(count).alias("markers"),
        F.sum(when(is_fatal(), count).otherwise(0)).alias("fatal_markers"),
        *(F.sum(count * col(axis)).alias(f"{axis}_sum") for axis in POSITION_COLUMNS),
    )
    return (
        explode_zoom_levels(max_zoom_cells, zooms)
        .groupBy("zoom", *CELL_COLUMNS)
        .agg(
            F.sum("markers").alias("markers"),
            F.sum("fatal_markers").alias("fatal_markers"),
            *(
                (F.sum(f"{axis}_sum") / F.sum("markers")).alias(axis)
                for axis in POSITION_COLUMNS
            ),
        )
    )
