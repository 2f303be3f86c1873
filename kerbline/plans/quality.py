"""Data profiling and data quality audits for the raw and cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbline.functions.predicates import BoundingBox
from kerbline.operators.audits import (
    find_casualty_mismatches,
    summarize_age_imputation,
    reconcile_merge,
)
from kerbline.operators.crashes import (
    FACTOR_SPELLINGS,
    INVALID_FACTOR_CODES,
    CleaningRules,
    build_cleaning_funnel,
)
from kerbline.operators.persons import (
    DOES_NOT_APPLY,
    PERSON_CATEGORY_COLUMNS,
    get_first_merged_rows,
)
from kerbline.operators.profiling import (
    get_distinct_values,
    preview,
    profile_columns,
    value_counts,
)
from kerbline.operators.rule_changes import compare_cleaning_rules
from kerbline.operators.spelling import build_spelling_lookup, find_spelling_variants
from kerbline.plans import inputs
from kerbline.schemas import (
    LABEL_ENCODED_COLUMNS,
    FACTOR_COLUMNS,
    MERGED_KEY,
    SEVERITY_COLUMN,
)
from kerbline.sources.tables import read_with_source_schema, read_table

# Extends further south, west and east than the default bounding box, but not as far north.
WIDER_BOX = BoundingBox(south=40.5, north=41.0, west=-74.3, east=-73.6)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the raw crash and person tables."""
    crash_profile_df, person_profile_df = (
        profile_columns(read_with_source_schema(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("crashes", "persons")
    )
    return crash_profile_df.unionByName(person_profile_df)


def profile_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the merged table; no values should be missing."""
    return profile_columns(inputs.merged(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each value in the raw categorical columns."""
    factor_counts_df = value_counts(
        read_table(spark, data_dir, "crashes"), FACTOR_COLUMNS
    )
    return factor_counts_df.unionByName(
        value_counts(read_table(spark, data_dir, "persons"), PERSON_CATEGORY_COLUMNS)
    )


def merged_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the merged table's severity and categorical columns, to show class imbalance."""
    return value_counts(inputs.merged(spark, data_dir), LABEL_ENCODED_COLUMNS)


def first_seen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct boroughs, severities and factors of located crashes in order of first appearance, for legends."""
    columns = ["borough", SEVERITY_COLUMN, *FACTOR_COLUMNS]
    order_by = ["collision_id", "borough"]
    first_id = col("first_seen.collision_id").alias("first_collision_id")
    values_df = get_distinct_values(
        inputs.locations(spark, data_dir), columns, order_by
    )
    return values_df.select("column_name", "value", first_id, "seen_no")


def preview_merged_rows(
    spark: SparkSession, data_dir: str, rows: int = 20
) -> DataFrame:
    """Return the first rows of the merged table, ordered by crash, person and borough."""
    first_rows_df = get_first_merged_rows(
        inputs.locations(spark, data_dir),
        inputs.load_person_details(spark, data_dir),
        rows,
    )
    return preview(first_rows_df, ["collision_id", *MERGED_KEY], rows)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crash reports dropped by each cleaning rule, attributing each to the first rule it fails."""
    return build_cleaning_funnel(
        read_table(spark, data_dir, "crashes"),
        inputs.load_borough_index(spark, data_dir),
    )


def merge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile location and person row counts across the join, and report the maximum rows per crash."""
    crashes_df = read_table(spark, data_dir, "crashes")
    return reconcile_merge(
        crashes_df,
        inputs.locations(spark, data_dir),
        inputs.load_person_details(spark, data_dir),
    )


def age_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean age per person type before and after imputing missing ages with the overall mean."""
    return summarize_age_imputation(
        read_table(spark, data_dir, "persons"), "person_type"
    )


def factor_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contributing factors that are likely misspellings of a more frequent value."""
    return find_spelling_variants(
        read_table(spark, data_dir, "crashes"), FACTOR_COLUMNS
    )


def cleaning_rule_impact(
    spark: SparkSession, data_dir: str, rules: CleaningRules | None = None
) -> DataFrame:
    """Classify location rows as added, removed, respelled or unchanged under alternative cleaning ``rules``.

    If ``rules`` is omitted, use a wider bounding box, treat "Does Not Apply" as invalid, and apply all
    corrections suggested by ``factor_spelling_variants`` before the default ones.
    """
    if rules is None:
        spellings = build_spelling_lookup(
            factor_spelling_variants(spark, data_dir), afterwards=FACTOR_SPELLINGS
        )
        rules = CleaningRules(
            WIDER_BOX, (*INVALID_FACTOR_CODES, DOES_NOT_APPLY), spellings
        )
    return compare_cleaning_rules(
        read_table(spark, data_dir, "crashes"),
        inputs.load_borough_index(spark, data_dir),
        rules,
    )


def casualty_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose casualty counts do not match their person rows, with the severity from each source."""
    return find_casualty_mismatches(
        read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "persons")
    )
