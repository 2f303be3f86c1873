"""Label encoding for categorical columns and feature vector assembly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from kerbline.functions.dates import calendar_features, is_weekend, season
from kerbline.operators.profiling import count_values
from kerbline.operators.ranking import with_row_number
from kerbline.operators.skew import is_broadcastable, join_skewed
from kerbline.schemas import (
    CATEGORICAL_FEATURES,
    LABEL_ENCODED_COLUMNS,
    MODEL_DATA_SCHEMA,
    SEVERITY_COLUMN,
)
from kerbline.sources.scratch import materialize


def fit_category_codes(
    df: DataFrame, columns: Sequence[str] = LABEL_ENCODED_COLUMNS
) -> DataFrame:
    """Build the dictionary ``(column_name, value, code, row_count)``, numbering each column's sorted values from 0.

    Free-text columns have unbounded cardinality, so the dictionary stays a DataFrame and is never collected.
    """
    ranked_df = with_row_number(count_values(df, columns), ["column_name"], ["value"])
    return ranked_df.select(
        "column_name",
        "value",
        (col("row_no") - 1).cast("int").alias("code"),
        "row_count",
    )


def _get_column_codes(
    dictionary: DataFrame, column: str, value_alias: str, code_alias: str
) -> DataFrame:
    entries_df = dictionary.filter(col("column_name") == column)
    lookup_df = entries_df.select(
        col("value").alias(value_alias), col("code").alias(code_alias)
    )
    # Materialize separately so a low-cardinality column's lookup can be broadcast even if the full dictionary is too large.
    return lookup_df if is_broadcastable(dictionary) else materialize(lookup_df)


def encode(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str] = LABEL_ENCODED_COLUMNS
) -> DataFrame:
    """Add ``<column>_encoded`` for each column using a materialized dictionary. Unseen values get a null code."""
    for column in columns:
        df = join_skewed(
            df,
            _get_column_codes(dictionary, column, column, f"{column}_encoded"),
            [column],
            "left",
        )
    return df


def decode(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    code_column: str,
    output_column: str,
) -> DataFrame:
    """Decode ``code_column`` into ``output_column`` using the entries for ``column``. Unknown codes decode to null."""
    return join_skewed(
        df,
        _get_column_codes(dictionary, column, output_column, code_column),
        [code_column],
        "left",
    )


def with_features(merged_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the encoded ``label`` and an array of ten unscaled ``features``. Unseen categories are encoded as null."""
    encoded_columns = [f"{name}_encoded" for name in CATEGORICAL_FEATURES]
    features = array(
        *encoded_columns, "person_age", is_weekend("crash_date"), season("crash_date")
    )
    label = col(f"{SEVERITY_COLUMN}_encoded")
    return encode(merged_df, dictionary).select(
        *merged_df.columns, label.alias("label"), features.alias("features")
    )


def model_data(sample_df: DataFrame) -> DataFrame:
    """Add calendar features and category codes to a materialized sample of merged rows, fitting the codes on that sample."""
    encoded_df = encode(sample_df, materialize(fit_category_codes(sample_df)))
    return encoded_df.withColumns(calendar_features("crash_date")).select(
        *MODEL_DATA_SCHEMA.names
    )
