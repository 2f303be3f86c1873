"""Impute missing or invalid crash coordinates from the street junction named in the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lower,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from kerbline.functions.predicates import CITY_BBOX, BoundingBox, within_box
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize

# Lowercase placeholder values that indicate a missing street name.
MISSING_STREET_VALUES = ("", "n/a")


def _normalize_street_name(col_name: str) -> Column:
    normalized = trim(regexp_replace(lower(col_name), " +", " "))
    return when(~normalized.isin(*MISSING_STREET_VALUES), normalized)


def junction() -> Column:
    """Return the junction key: the sorted pair of normalized street names, or null if either is missing."""
    streets = sort_array(
        array(
            _normalize_street_name("on_street_name"),
            _normalize_street_name("cross_street_name"),
        )
    )
    return when(streets[0].isNotNull(), streets)


def impute_positions_from_junctions(
    crashes: DataFrame, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """For each crash not within ``bbox``, impute the most common in-bounds position at the same junction.

    Ties are broken by lowest latitude, then longitude. ``junction_crashes`` and ``agreeing_crashes`` measure the
    support for the position, and ``status`` gives the reason when none is found. Crashes are pre-aggregated by
    position before grouping by junction, so high-volume junctions do not cause skew.
    """
    keyed = crashes.select(
        "collision_id", "latitude", "longitude", junction().alias("junction")
    )
    in_bounds = within_box(bbox).eqNullSafe(True)
    top_position = F.min(
        struct((-col("count")).alias("rarity"), "latitude", "longitude")
    )
    position_counts = (
        keyed.filter(in_bounds).groupBy("junction", "latitude", "longitude").count()
    )
    junction_groups = position_counts.dropna(subset="junction").groupBy("junction")
    lookup = materialize(
        junction_groups.agg(top_position.alias("best"), F.sum("count").alias("crashes"))
    )
    status = when(isnull("junction"), "no_junction").when(
        isnull("best"), "unknown_junction"
    )
    return join_skewed(
        keyed.filter(~in_bounds).select("collision_id", "junction"),
        lookup,
        ["junction"],
        "left",
    ).select(
        "collision_id",
        status.otherwise("recovered").alias("status"),
        "best.latitude",
        "best.longitude",
        zeroifnull("crashes").alias("junction_crashes"),
        zeroifnull(-col("best.rarity")).alias("agreeing_crashes"),
    )
