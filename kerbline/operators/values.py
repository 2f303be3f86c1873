"""Generic value cleaning: recoding, null handling and imputation."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from kerbline.functions.numbers import (
    nan_to_null,
    round_half_even,
    whole_number,
    within_int_range,
)
from kerbline.operators.skew import join_skewed


def recode(
    df: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace exact matches in ``columns`` (default: all string columns), leaving unmapped values unchanged.

    A large mapping can be passed as a ``(variant, preferred)`` lookup table with one row per variant.
    """
    if not isinstance(mapping, DataFrame):
        return df.replace(
            dict(mapping), subset=None if columns is None else list(columns)
        )
    lookup = mapping.select("variant", col("preferred").alias("_recoded"))
    for column in (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    ):
        joined = join_skewed(
            df, lookup.withColumnRenamed("variant", column), [column], "left"
        )
        df = joined.withColumn(column, coalesce("_recoded", column)).drop("_recoded")
    return df


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with per-column defaults, ignoring defaults for columns that are not in ``df``."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def truncate_to_int(
    df: DataFrame, columns: Sequence[str], default: Column | int = 0
) -> DataFrame:
    """Truncate numeric columns to ints, using ``default`` for missing or out-of-range values."""
    return df.withColumns({name: whole_number(name, default) for name in columns})


def compute_rounded_mean(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return one row with the rounded mean of the column's values in int range (0 if none), plus ``extra_aggs``."""
    return df.agg(
        coalesce(round_half_even(avg(within_int_range(column))), lit(0)).alias(column),
        *extra_aggs
    )


def impute_mean(df: DataFrame, column: str, mean: int | None = None) -> DataFrame:
    """Truncate a column to ints and impute missing values with the column mean or a precomputed ``mean``.

    The column mean is a scalar subquery, so it is never computed if a later step drops the column.
    """
    return truncate_to_int(
        df,
        [column],
        compute_rounded_mean(df, column).scalar() if mean is None else mean,
    )
