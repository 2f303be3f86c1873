"""Crash summaries and trends by location, time and demographic group."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.numbers import is_finite
from kerbline.models.forecast import forecast_holdout
from kerbline.operators.persons import normalize_unknowns
from kerbline.operators.sketches import estimate_distinct_counts, estimate_percentiles
from kerbline.operators.skew import join_skewed
from kerbline.operators.summaries import (
    compute_factor_rates,
    build_person_profile,
    aggregate_severity_by_borough,
    build_severity_cube,
)
from kerbline.operators.timeseries import (
    count_daily_crashes,
    compute_monthly_trend,
    compute_rolling_means,
    compute_weekly_profile,
)
from kerbline.plans import inputs
from kerbline.schemas import SEVERITY_COLUMN
from kerbline.sources.tables import read_table

AGE_PERCENTILES = (5, 25, 50, 75, 95)


def borough_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and people by borough and severity, starting from the raw tables."""
    return aggregate_severity_by_borough(
        inputs.load_crashes_with_people(spark, data_dir)
    )


def season_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by borough, season and severity, including all subtotals."""
    return build_severity_cube(inputs.locations(spark, data_dir))


def factor_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serious crash rate by borough and contributing factor."""
    return compute_factor_rates(inputs.locations(spark, data_dir))


def person_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of people involved in serious crashes by person type, sex and age band."""
    return build_person_profile(
        inputs.locations(spark, data_dir), inputs.load_person_details(spark, data_dir)
    )


def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct crash count by person type and bodily injury."""
    persons_df = normalize_unknowns(
        read_table(spark, data_dir, "persons").dropna(subset="collision_id")
    )
    estimates_df = estimate_distinct_counts(
        persons_df, ["person_type", "bodily_injury"], "collision_id"
    )
    return estimates_df.withColumnsRenamed(
        {"rows": "people", "estimate": "estimated_crashes"}
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age percentiles by crash severity. Percentiles are robust to outlier ages."""
    ages_df = (
        read_table(spark, data_dir, "persons")
        .select("collision_id", "person_age")
        .filter(is_finite("person_age"))
    )
    severities_df = inputs.load_labelled_crashes(spark, data_dir).select(
        "collision_id", SEVERITY_COLUMN
    )
    joined_df = join_skewed(ages_df, severities_df, ["collision_id"])
    estimates_df = estimate_percentiles(
        joined_df, [SEVERITY_COLUMN], "person_age", AGE_PERCENTILES
    )
    return estimates_df.select(SEVERITY_COLUMN, "pct", "rows", "value").toDF(
        SEVERITY_COLUMN, "pct", "people", "age"
    )


def monthly_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by borough and month, with the year-over-year change in crashes."""
    return compute_monthly_trend(inputs.locations(spark, data_dir))


def daily_rolling_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily crash counts with a 7-day rolling mean and a baseline ratio to highlight anomalies."""
    return compute_rolling_means(inputs.load_labelled_crashes(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by day of week and hour, with a severity breakdown."""
    return compute_weekly_profile(inputs.load_labelled_crashes(spark, data_dir))


def forecast_daily_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast crash counts for the last 364 days, training on the preceding days."""
    return forecast_holdout(
        *count_daily_crashes(inputs.load_labelled_crashes(spark, data_dir))
    )
