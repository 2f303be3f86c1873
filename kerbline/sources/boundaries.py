"""Read boundaries from a table of multipolygons or from GeoJSON features."""

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    md5,
    raise_error,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from kerbline.functions.projections import (
    DEGREES_SRID,
    is_supported_srid,
    outline_in_degrees,
)
from kerbline.schemas import BOROUGHS_SCHEMA, MULTIPOLYGON_TYPE
from kerbline.session import overridden
from kerbline.sources import filesystem
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import (
    validate_required_columns,
    has_table,
    read_table,
    table_path,
)

STATUS_OK = "ok"

# JSON allows duplicate keys in an object. The setting is session-wide, so a lock limits it to one thread at a time.
_LENIENT_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_parse_lock = Lock()


def resolve_boroughs_path(spark: SparkSession, data_dir: str) -> str:
    """The table ``boroughs`` or else the collection ``boroughs.geojson``; fails without either."""
    if has_table(spark, data_dir, "boroughs"):
        return table_path(spark, data_dir, "boroughs")
    geojson_path = filesystem.child(data_dir, "boroughs.geojson")
    filesystem.require_input(
        spark, geojson_path, "the table boroughs, or a GeoJSON collection"
    )
    return geojson_path


def validate_boroughs_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise if the ``boroughs`` table exists but lacks a required column."""
    if has_table(spark, data_dir, "boroughs"):
        validate_required_columns(spark, data_dir, "boroughs", BOROUGHS_SCHEMA.names)


def read_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(boro_name, srid, outline)`` from the table ``boroughs`` or else the collection ``boroughs.geojson``.

    An invalid feature fails the job, since leaving a borough out would silently drop all of its crashes.
    """
    path = resolve_boroughs_path(spark, data_dir)
    if path.endswith(".parquet"):
        return read_table(spark, data_dir, "boroughs")
    reader = spark.read.options(multiLine=True, mode="FAILFAST")
    features = reader.json(filesystem.literal(path), "features array<string>")
    features = features.select(
        lit(DEGREES_SRID).alias("srid"), explode("features").alias("feature_json")
    )
    invalid_feature_error = raise_error(
        concat(lit(f"A feature of {path} is invalid: "), "status")
    )
    outline = coalesce("outline", invalid_feature_error).alias("outline")
    return parse_features(features, "boro_name").select("boro_name", "srid", outline)


def parse_features(features: DataFrame, name_property: str) -> DataFrame:
    """Parse GeoJSON features, adding a ``status`` and, for valid features, the name and ``outline`` in degrees.

    The status is ``bad_json``, ``bad_geometry``, ``bad_srid`` or ``ok``. Polygons are normalised to MultiPolygons,
    so downstream steps handle a single geometry type. The result is materialized, so each feature is parsed once.
    """
    feature = col("_feature")
    outline = col("outline")
    status = (
        when(feature.isNull(), "bad_json")
        .when(~_is_well_formed(outline).eqNullSafe(True), "bad_geometry")
        .when(~is_supported_srid("srid"), "bad_srid")
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    name = try_variant_get(feature["properties"], f"$['{name_property}']", "string")
    with _parse_lock, overridden(features.sparkSession, _LENIENT_JSON_SETTINGS):
        return materialize(
            features.withColumn("_feature", _parse_json_object(col("feature_json")))
            .withColumn("outline", _parse_multipolygon(feature["geometry"]))
            .withColumn("status", status)
            .withColumn(name_property, when(is_valid, name))
            .withColumn(
                "outline", when(is_valid, outline_in_degrees("outline", "srid"))
            )
            .drop("_feature")
        )


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its members; return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as the first
    element of a two-element array, with its own hash as a sentinel in the second.
    """
    digest = md5(text)
    items = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    members = try_variant_get(items, "$[0]", "map<string,variant>")
    return when(try_variant_get(items, "$[1]", "string") == digest, members)


def _parse_multipolygon(geometry: Column) -> Column:
    geometry_type = try_variant_get(geometry, "$.type", "string")
    coordinates = try_variant_get(geometry, "$.coordinates", "variant")
    # Reject non-numeric values first, since a cast would coerce "1.5" and true to numbers.
    has_non_numeric_values = to_json(coordinates).rlike(r"[^-+.,0-9eE\[\]]")
    return (
        when(has_non_numeric_values, None)
        .when(geometry_type == "MultiPolygon", coordinates.try_cast(MULTIPOLYGON_TYPE))
        .when(
            geometry_type == "Polygon",
            array(coordinates.try_cast(MULTIPOLYGON_TYPE.elementType)),
        )
    )


def _is_well_formed(multipolygon: Column) -> Column:
    def is_coordinate_pair(vertex: Column) -> Column:
        return (array_size(vertex) == 2) & forall(vertex, isnotnull)

    def is_closed_ring(ring: Column) -> Column:
        is_closed = get(ring, 0) == get(ring, array_size(ring) - 1)
        return (array_size(ring) >= 4) & is_closed & forall(ring, is_coordinate_pair)

    def is_polygon(rings: Column) -> Column:
        return (array_size(rings) > 0) & forall(rings, is_closed_ring)

    return (array_size(multipolygon) > 0) & forall(multipolygon, is_polygon)
