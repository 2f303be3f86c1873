"""Crash hotspot detection jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.predicates import has_finite_position, within_box
from kerbline.functions.severity import is_serious
from kerbline.models.centers import with_centers
from kerbline.operators.density import cluster_by_density
from kerbline.operators.heat import compute_getis_ord_scores, get_top_cells
from kerbline.operators.site_history import count_prior_nearby_crashes
from kerbline.operators.sketches import find_frequent_values
from kerbline.plans import inputs
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import read_table


def top_hotspots_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top ten grid cells by serious crash count, with their most common contributing factor."""
    return get_top_cells(inputs.locations(spark, data_dir))


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells with the Getis-Ord Gi* statistic and flag significant clusters of serious crashes."""
    return compute_getis_ord_scores(
        inputs.load_labelled_crashes(spark, data_dir).filter(within_box())
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots of any shape with DBSCAN, where a core point has at least five crashes within 100 m."""
    return cluster_by_density(
        read_table(spark, data_dir, "crashes").filter(within_box()), "collision_id"
    )


def kmeans_hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serious crashes into twenty hotspot areas with k-means."""
    serious_crashes = inputs.locations(spark, data_dir).filter(is_serious())
    return with_centers(
        materialize(
            serious_crashes.select("collision_id", "latitude", "longitude").distinct()
        )
    )


def repeat_crash_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each serious crash, count the crashes within 100 metres during the preceding year."""
    crashes = (
        inputs.load_labelled_crashes(spark, data_dir)
        .filter(within_box())
        .dropna(subset="crash_date")
    )
    history = count_prior_nearby_crashes(crashes)
    return history.select(
        "collision_id",
        "crash_date",
        "earlier_crashes",
        "earlier_serious",
        "days_since_last",
    )


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Estimate which coordinates account for at least ``min_share`` of crashes: hotspots or default values."""
    crashes = read_table(spark, data_dir, "crashes").filter(has_finite_position())
    return find_frequent_values(
        crashes, ["latitude", "longitude"], min_share
    ).withColumnRenamed("rows", "estimated_crashes")
