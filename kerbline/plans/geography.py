"""Geospatial jobs that load borough and zone boundaries and spatially join crashes to them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    flatten,
    when,
)

from kerbline.functions.geometry import area_km2, coordinates
from kerbline.functions.predicates import has_finite_position, within_box
from kerbline.functions.projections import is_supported_srid
from kerbline.functions.severity import is_serious
from kerbline.operators.containment import index_shapes
from kerbline.operators.junctions import impute_positions_from_junctions
from kerbline.operators.nearest_shape import with_nearest_shape
from kerbline.operators.profiling import MissingValueObserver
from kerbline.operators.shapes import explode_vertices, reproject_to_degrees
from kerbline.operators.skew import join_skewed
from kerbline.plans import inputs
from kerbline.sources.boundaries import STATUS_OK, parse_features, read_boroughs
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import read_table
from kerbline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _load_parsed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_features(read_table(spark, data_dir, "zone_features"), "zone_name")


def _filter_valid_zones(zones: DataFrame) -> DataFrame:
    return zones.filter(col("status") == STATUS_OK).select(
        "zone_id", "zone_name", "outline"
    )


def _load_valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_valid_zones(_load_parsed_zones(spark, data_dir))


def reproject_borough_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every borough vertex reprojected to longitude and latitude.

    Boroughs in an unsupported coordinate system are excluded and written to ``unsupported_boroughs``.
    """
    boroughs = read_boroughs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    unsupported = MissingValueObserver(
        boroughs.filter(~is_supported_srid("srid")).select("boro_name", "srid")
    )
    warehouse.replace("unsupported_boroughs", unsupported.table)
    if unsupported.rows:
        table_path = warehouse.require("unsupported_boroughs")
        logger.warning(
            "%d boroughs have an unsupported coordinate system; see %s",
            unsupported.rows,
            table_path,
        )
    return explode_vertices(reproject_to_degrees(boroughs), "boro_name")


def read_zone_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid GeoJSON zones, in degrees, to ``zones`` and quarantine the rest in ``invalid_zones``.

    Returns each feature's status and, if it is valid, its name, polygon, hole and vertex counts, and bounding box.
    """
    parsed = _load_parsed_zones(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("zones", _filter_valid_zones(parsed))
    warehouse.replace(
        "invalid_zones",
        parsed.filter(col("status") != STATUS_OK).drop("zone_name", "outline"),
    )
    longitudes = coordinates("outline", 0)
    latitudes = coordinates("outline", 1)
    return parsed.select(
        "zone_id",
        "status",
        "zone_name",
        array_size("outline").alias("polygons"),
        (array_size(flatten("outline")) - array_size("outline")).alias("holes"),
        array_size(longitudes).alias("vertices"),
        array_min(longitudes).alias("min_longitude"),
        array_max(longitudes).alias("max_longitude"),
        array_min(latitudes).alias("min_latitude"),
        array_max(latitudes).alias("max_latitude"),
    )


def assign_crash_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crash and neighbourhood zone that strictly contains it."""
    zones = _load_valid_zones(spark, data_dir)
    crashes = read_table(spark, data_dir, "crashes").filter(has_finite_position())
    crash_zones = (
        index_shapes(zones, "zone_id").locate(crashes).select("collision_id", "zone_id")
    )
    return join_skewed(crash_zones, zones.drop("outline"), ["zone_id"])


def zone_crash_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes, serious crashes and crashes per square kilometre in each valid zone, for a choropleth map."""
    zones = _load_valid_zones(spark, data_dir)
    crashes = inputs.load_labelled_crashes(spark, data_dir).filter(
        has_finite_position()
    )
    counts = (
        index_shapes(zones, "zone_id")
        .locate(crashes)
        .groupBy("zone_id")
        .agg(
            count("*").alias("crashes"), count_if(is_serious()).alias("serious_crashes")
        )
    )
    area = col("area_km2")
    return (
        zones.select("zone_id", "zone_name", area_km2("outline").alias("area_km2"))
        .join(counts, "zone_id", "left")
        .fillna(0, ["crashes", "serious_crashes"])
        .select("zone_id", "zone_name", "crashes", "serious_crashes", area)
        .withColumn("crashes_per_km2", when(area > 0, col("crashes") / area))
    )


def nearest_borough_for_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest borough and its distance for crashes not inside any, e.g. on a boundary, bridge or water."""
    boroughs = reproject_to_degrees(read_boroughs(spark, data_dir)).withColumnRenamed(
        "boro_name", "nearest_borough"
    )
    crashes = read_table(spark, data_dir, "crashes").filter(within_box())
    unlocated = index_shapes(boroughs, "nearest_borough").outside(crashes)
    nearest = with_nearest_shape(
        materialize(unlocated.select("collision_id", "latitude", "longitude")),
        boroughs,
        "nearest_borough",
    )
    return nearest.select("collision_id", "nearest_borough", "distance_m")


def recover_crash_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid crash coordinates from other crashes at the same junction."""
    return impute_positions_from_junctions(read_table(spark, data_dir, "crashes"))
