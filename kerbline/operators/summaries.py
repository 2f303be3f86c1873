"""Aggregations of crash severity by location, person attributes and contributing factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    try_divide,
)

from kerbline.functions.dates import season_name
from kerbline.functions.severity import is_fatal, is_serious
from kerbline.operators.crashes import UNSPECIFIED
from kerbline.operators.persons import normalize_unknowns
from kerbline.operators.skew import join_skewed
from kerbline.schemas import FACTOR_COLUMNS, INJURED, KILLED, SEVERITY_COLUMN
from kerbline.sources.scratch import materialize

AGE_BAND_YEARS = 10


def casualty_totals() -> list[Column]:
    """Return the ``injured`` and ``killed`` sum expressions for labelled crashes."""
    return [F.sum(INJURED).alias("injured"), F.sum(KILLED).alias("killed")]


def aggregate_severity_by_borough(crashes_with_people: DataFrame) -> DataFrame:
    """Count crashes and people per borough and severity, given located crashes with a ``people`` column."""
    grouped = crashes_with_people.groupBy("borough", SEVERITY_COLUMN)
    return grouped.agg(count("*").alias("crashes"), F.sum("people").alias("people"))


def build_severity_cube(locations: DataFrame) -> DataFrame:
    """Build a cube of crash and casualty counts by borough, season and severity; null dimensions mark subtotals.

    Rows are pre-aggregated at the finest grain so that the cube does not expand every location row eight times.
    """
    dimensions = ["borough", "season_name", SEVERITY_COLUMN]
    with_season = locations.withColumn("season_name", season_name("crash_date"))
    base_totals = with_season.groupBy(*dimensions).agg(
        count("*").alias("crashes"), *casualty_totals()
    )
    return base_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("crashes", "injured", "killed"))
    )


def compute_factor_rates(locations: DataFrame) -> DataFrame:
    """Compute the share of serious crashes per borough and specified factor, and its lift over the borough's share."""
    # Also count every crash under a null factor to get the borough totals in the same pass.
    factors = array_distinct(array(*FACTOR_COLUMNS, lit(None)))
    counts = materialize(
        locations.withColumn("factor", explode(factors))
        .groupBy("borough", "factor")
        .agg(
            count("*").alias("crashes"), count_if(is_serious()).alias("serious_crashes")
        )
        .withColumn("serious_share", col("serious_crashes") / col("crashes"))
    )
    borough_rates = counts.filter(isnull("factor")).select(
        "borough", col("serious_share").alias("overall_share")
    )
    rates = join_skewed(
        counts.filter(col("factor") != UNSPECIFIED), borough_rates, ["borough"]
    )
    return rates.withColumn("lift", try_divide("serious_share", "overall_share")).drop(
        "overall_share"
    )


def build_person_profile(locations: DataFrame, person_details: DataFrame) -> DataFrame:
    """Count merged rows per person type, sex and age band, in total and in fatal or serious crashes.

    Both sides are aggregated per crash before the join, so counting distinct crashes needs no extra pass.
    """
    group_columns = ["person_type", "person_sex", "age_band"]
    person_counts = (
        normalize_unknowns(person_details)
        .withColumn(
            "age_band", floor(col("person_age") / AGE_BAND_YEARS) * AGE_BAND_YEARS
        )
        .groupBy("collision_id", *group_columns)
        .agg(count("*").alias("persons"))
    )
    location_counts = locations.groupBy("collision_id").agg(
        count("*").alias("places"),
        count_if(is_fatal()).alias("fatal"),
        count_if(is_serious()).alias("serious"),
    )
    return (
        person_counts.join(location_counts, "collision_id")
        .groupBy(*group_columns)
        .agg(
            F.sum(col("persons") * col("places")).alias("people"),
            count("*").alias("crashes"),
            F.sum(col("persons") * col("fatal")).alias("in_fatal"),
            F.sum(col("persons") * col("serious")).alias("in_serious"),
        )
        .withColumn("serious_share", col("in_serious") / col("people"))
    )
