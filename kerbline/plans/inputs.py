"""Loaders that derive the cleaned input tables shared by most jobs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.containment import ShapeIndex
from kerbline.operators.crashes import index_boroughs, label_crashes, location_data
from kerbline.operators.persons import merged_data, person_detail, with_people_count
from kerbline.sources.boundaries import read_boroughs
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import read_table


def load_labelled_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all crash reports with typed columns and a severity label."""
    return label_crashes(read_table(spark, data_dir, "crashes"))


def load_borough_index(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Load the borough boundaries as a spatial index for point-in-polygon joins."""
    return index_boroughs(read_boroughs(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location table: valid crashes joined to their boroughs."""
    return location_data(
        read_table(spark, data_dir, "crashes"), load_borough_index(spark, data_dir)
    )


def load_person_details(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the cleaned person table, passing ``extra_columns`` through unchanged."""
    return person_detail(read_table(spark, data_dir, "persons"), extra_columns)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table, with one row per person and crash borough.

    The locations are materialized first so that Spark plans the join using their actual size.
    """
    return merged_data(
        materialize(locations(spark, data_dir)), load_person_details(spark, data_dir)
    )


def load_crashes_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load location rows with a ``people`` column: the merged table's row count per crash and borough."""
    return with_people_count(
        locations(spark, data_dir), read_table(spark, data_dir, "persons")
    )


def materialize_merged(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the given columns of the merged table so that multi-pass jobs compute them only once."""
    return materialize(merged(spark, data_dir).select(*dict.fromkeys(columns)))
