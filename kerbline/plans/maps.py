"""Mapping stage jobs that build the heat layers, markers, clusters and tiles for the hotspot map."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    crc32,
    lit,
    regexp_replace,
    struct,
    substring,
)

from kerbline.functions.predicates import within_box
from kerbline.functions.severity import (
    FATAL,
    MINOR_INJURY,
    SEVERITIES,
    is_fatal,
    is_serious,
)
from kerbline.operators.heat import HEAT_STYLE, smooth_density, aggregate_weighted_tiles
from kerbline.operators.heat_tiles import TILE_ZOOMS, render_tiles
from kerbline.operators.leaders import with_leaders
from kerbline.operators.map_grid import INITIAL_ZOOM
from kerbline.operators.markers import (
    POPUP_EXTRA_COLUMNS,
    build_crash_markers,
    cluster_markers_by_grid,
    build_person_markers,
    filter_by_any_tag,
)
from kerbline.operators.persons import merged_data
from kerbline.plans import inputs
from kerbline.plans.cleaning import (
    POPUP_TABLE,
    get_or_build_cleaned_warehouse,
    read_merged,
)
from kerbline.schemas import MERGED_KEY
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize
from kerbline.sources.warehouse import Warehouse

# Map viewer settings: initial viewport, heatmap style and available filter tags.
MAP_VIEW = {
    "center_latitude": 40.7128,
    "center_longitude": -74.0060,
    "zoom": INITIAL_ZOOM,
    "heat": asdict(HEAT_STYLE),
    "filter_tags": list(SEVERITIES),
}


def _layer_name(borough: Column) -> Column:
    """Build a short, ASCII-only partition value from any borough name."""
    slug = substring(regexp_replace(borough, "[^A-Za-z0-9]+", ""), 1, 40)
    return concat(slug, lit("_"), F.hex(crc32(borough)))


def _write_layers(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    layered_df = df.withColumn("layer", _layer_name(col("borough")))
    return warehouse.replace_and_read(name, layered_df, partition_by="layer").drop(
        "layer"
    )


def read_layer(warehouse: Warehouse, name: str, borough: str) -> DataFrame:
    """Read one borough's rows from ``heat_points`` or ``heat_density``, pruning the other partitions."""
    predicate = (col("layer") == _layer_name(lit(borough))) & (
        col("borough") == borough
    )
    return warehouse.read(name).filter(predicate).drop("layer")


def _load_serious_persons(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    # Serious crashes are rare. Materializing gives Spark their size, so it can broadcast them and not shuffle persons.
    serious_crashes = materialize(
        inputs.locations(spark, data_dir).filter(is_serious())
    )
    return merged_data(
        serious_crashes, inputs.load_person_details(spark, data_dir, extra_columns)
    )


def _load_serious_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_crashes_with_people(spark, data_dir).filter(is_serious())


def mapping_stage(warehouse: Warehouse, sampled: bool = False) -> DataFrame:
    """Write ``heat_density``, ``map_markers`` and ``marker_clusters`` from the cleaning stage's output.

    If ``sampled``, only the modelling stage's sample is mapped. Returns a per-borough summary of the output.
    """
    merged = read_merged(warehouse, sampled)
    warehouse.require(POPUP_TABLE, "the cleaning stage")
    serious_df = warehouse.read(POPUP_TABLE)
    if sampled:
        sample_df = merged.filter(is_serious()).select(
            struct(*merged.columns).alias("drawn")
        )
        serious_df = materialize(
            serious_df.join(
                sample_df, struct(*merged.columns) == col("drawn"), "left_semi"
            )
        )
    heat, markers, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                _write_layers,
                warehouse,
                "heat_density",
                smooth_density(serious_df, ["borough"]),
            ),
            partial(
                warehouse.replace_and_read,
                "map_markers",
                build_person_markers(serious_df),
            ),
            partial(
                warehouse.replace,
                "marker_clusters",
                cluster_markers_by_grid(serious_df),
            ),
        ],
    )
    warehouse.report("map_view", MAP_VIEW)
    return _build_map_summary(heat, markers)


def _build_map_summary(heat: DataFrame, markers: DataFrame) -> DataFrame:
    count_aggs = {
        "markers": count("*"),
        "fatal_markers": count_if(is_fatal("tooltip")),
        "major_markers": count_if(~is_fatal("tooltip")),
        "crashes": count_distinct("collision_id"),
    }
    heat_aggs = {"heat_cells": count("*"), "peak_intensity": F.max("intensity")}
    bounds_aggs = {
        "min_latitude": F.min("latitude"),
        "max_latitude": F.max("latitude"),
        "min_longitude": F.min("longitude"),
        "max_longitude": F.max("longitude"),
    }

    def aggregate_by_borough(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        return df.groupBy("borough").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    summary = aggregate_by_borough(markers, count_aggs | bounds_aggs).join(
        aggregate_by_borough(heat, heat_aggs), "borough"
    )
    return summary.select("borough", *count_aggs, *heat_aggs, *bounds_aggs)


def build_hotspot_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all data for the serious-crash map and return a per-borough summary.

    If given, ``output_dir`` must contain the cleaning stage's tables, which are read but not modified.
    """
    return mapping_stage(
        get_or_build_cleaned_warehouse(spark, data_dir, output_dir, popups=True)
    )


def heat_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one point per person in a serious crash, partitioned by borough."""
    points = _load_serious_persons(spark, data_dir).select(
        *MERGED_KEY, "latitude", "longitude"
    )
    return _write_layers(Warehouse(spark, output_dir), "heat_points", points)


def heat_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's smoothed density grid of persons in serious crashes at the initial zoom level."""
    return smooth_density(
        _load_serious_crashes(spark, data_dir), ["borough"], weight="people"
    )


def render_heat_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zooms: Sequence[int] = TILE_ZOOMS,
) -> DataFrame:
    """Write each borough's heat layer as transparent PNG tiles, partitioned by zoom level."""
    tiles = render_tiles(
        _load_serious_crashes(spark, data_dir),
        ["borough"],
        weight="people",
        zooms=zooms,
    )
    return Warehouse(spark, output_dir).replace_and_read(
        "heat_tiles", tiles, partition_by="zoom"
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marker with a colour, tags and popup text for each person in a serious crash."""
    return build_person_markers(
        _load_serious_persons(spark, data_dir, POPUP_EXTRA_COLUMNS)
    )


def filter_markers_by_tag(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = (FATAL, MINOR_INJURY)
) -> DataFrame:
    """Return the markers, of any severity, that match at least one of ``tags``, as the map's tag filter does."""
    return filter_by_any_tag(
        build_person_markers(inputs.merged(spark, data_dir)), tags
    ).drop("popup")


def crash_level_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one marker per located crash, summarising the people involved to avoid overlapping person markers."""
    return build_crash_markers(
        inputs.locations(spark, data_dir), inputs.load_person_details(spark, data_dir)
    )


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate serious-crash markers into grid clusters for each zoom level."""
    return cluster_markers_by_grid(
        _load_serious_crashes(spark, data_dir), weight="people"
    )


def radius_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serious-crash markers by leader clustering, with an 80-pixel radius at the initial zoom level."""
    return with_leaders(
        materialize(
            _load_serious_persons(spark, data_dir).select(
                *MERGED_KEY, "latitude", "longitude"
            )
        )
    )


def severity_weighted_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a tile pyramid of severity-weighted totals for all crashes, partitioned by zoom level."""
    tiles = aggregate_weighted_tiles(
        inputs.load_labelled_crashes(spark, data_dir).filter(within_box())
    )
    return Warehouse(spark, output_dir).replace_and_read(
        "severity_tiles", tiles, partition_by="zoom"
    )
