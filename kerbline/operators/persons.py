"""Clean person records and join them to their crashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from kerbline.functions.columns import ColumnOrName, lookup
from kerbline.functions.predicates import differs_from
from kerbline.operators.skew import join_skewed
from kerbline.operators.values import (
    fill_defaults,
    impute_mean,
    recode,
    compute_rounded_mean,
)
from kerbline.schemas import FACTOR_COLUMNS, PERSON_DETAIL_SCHEMA
from kerbline.sources.scratch import materialize_with_count, materialize_with_metrics

UNKNOWN = "Unknown"
DOES_NOT_APPLY = "Does Not Apply"

# Labels for the sex codes. A null code gets a different label from one explicitly recorded as unknown.
SEX_NAMES = {"M": "Male", "F": "Female", "U": "Unknown"}
UNRECORDED_SEX = "UNKNOWN"

PERSON_CATEGORY_COLUMNS = (
    "person_type",
    "person_sex",
    "bodily_injury",
    "ejection",
    "person_injury",
    "emotional_status",
    "safety_equipment",
)

_CANDIDATE_CRASHES_PER_ROW = 10


def decode_sex(code: ColumnOrName) -> Column:
    """Map a sex code to its label; unrecognized non-null values pass through unchanged."""
    return lookup(code, SEX_NAMES, default=coalesce(code, lit(UNRECORDED_SEX)))


def _is_injury_not_unknown() -> Column:
    return differs_from("bodily_injury", UNKNOWN)


def drop_unknown_injuries(persons: DataFrame) -> DataFrame:
    """Drop persons whose injury was recorded as unknown; rows with a null injury are kept."""
    return persons.filter(_is_injury_not_unknown())


def compute_mean_age(persons: DataFrame) -> int:
    """Return the rounded mean age, so that callers can compute the imputation value once and reuse it."""
    return compute_rounded_mean(persons, "person_age").first().person_age


def person_detail(
    persons: DataFrame, extra_columns: Sequence[str] = (), mean_age: int | None = None
) -> DataFrame:
    """Drop unknown injuries and return persons with integer ages, decoded sex and the raw ``extra_columns``.

    Missing ages are imputed with ``mean_age``, which defaults to the mean over all input rows, before filtering.
    """
    valid_df = drop_unknown_injuries(impute_mean(persons, "person_age", mean_age))
    return valid_df.withColumn("person_sex", decode_sex("person_sex")).select(
        *PERSON_DETAIL_SCHEMA.names, *extra_columns
    )


def person_detail_with_count(
    persons: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return ``person_detail`` and its row count. One scan computes both the count and the mean age for reuse."""
    mean_age, row_count = compute_rounded_mean(
        persons, "person_age", count_if(_is_injury_not_unknown())
    ).first()
    return person_detail(persons, extra_columns, mean_age), row_count


def normalize_unknowns(df: DataFrame) -> DataFrame:
    """Standardize on ``UNKNOWN`` in whichever person category and factor columns are present."""
    filled_df = fill_defaults(df, dict.fromkeys(PERSON_CATEGORY_COLUMNS, UNKNOWN))
    columns = [
        name
        for name in (*FACTOR_COLUMNS, *PERSON_CATEGORY_COLUMNS)
        if name in df.columns
    ]
    return recode(filled_df, {DOES_NOT_APPLY: UNKNOWN}, columns)


def merged_data(locations: DataFrame, details: DataFrame) -> DataFrame:
    """Join cleaned persons to located crashes, salting skewed join keys such as catch-all collision ids."""
    person_columns = [name for name in details.columns if name != "collision_id"]
    joined_df = join_skewed(details, locations, ["collision_id"])
    return normalize_unknowns(joined_df.select(*locations.columns, *person_columns))


def get_first_merged_rows(
    locations: DataFrame, details: DataFrame, min_rows: int
) -> DataFrame:
    """Return at least ``min_rows`` merged rows for the lowest collision ids, falling back to the full merged table.

    The first few crashes almost always yield enough rows, which avoids the full join.
    """
    candidates_df, metrics = materialize_with_metrics(
        locations.orderBy("collision_id").limit(_CANDIDATE_CRASHES_PER_ROW * min_rows),
        last_id=F.max("collision_id"),
    )
    # Exclude the last id, because the limit may have dropped some of its borough rows.
    is_complete = col("collision_id") < metrics["last_id"]
    head_df, row_count = materialize_with_count(
        merged_data(candidates_df.filter(is_complete), details)
    )
    return head_df if row_count >= min_rows else merged_data(locations, details)


def count_people_per_crash(persons: DataFrame) -> DataFrame:
    """Count persons per collision id as ``people``, excluding those with unknown injuries."""
    return (
        drop_unknown_injuries(persons)
        .groupBy("collision_id")
        .agg(count("*").alias("people"))
    )


def with_people_count(locations: DataFrame, persons: DataFrame) -> DataFrame:
    """Add a ``people`` count to the located crashes, dropping crashes with no matching persons.

    Use this instead of ``merged_data`` when only counts are needed: aggregating before the join avoids key skew.
    """
    return locations.join(count_people_per_crash(persons), "collision_id")
