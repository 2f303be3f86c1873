"""Data profiling: table shape, missing values, value distributions and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnan,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from kerbline.functions.columns import named, reusable
from kerbline.operators.ranking import with_row_number


@reusable
def _missing_count(field: StructField) -> Column:
    value = named(field.name)
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return count_if(value.isNull() | isnan(value) if is_float else value.isNull())


def missing_counts(df: DataFrame) -> dict[str, int]:
    """Return the number of null or NaN values in each column."""
    return dict(zip(df.columns, df.agg(*map(_missing_count, df.schema)).first()))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null or NaN count, in a single scan."""
    row_count = col("row_count")
    missing_count = col("missing")[col("position")]
    data_types = [dtype.replace("timestamp_ntz", "timestamp") for _, dtype in df.dtypes]
    return (
        df.agg(
            count("*").alias("row_count"),
            array(*map(_missing_count, df.schema)).alias("missing"),
        )
        .select("*", posexplode(lit(df.columns)).alias("position", "column_name"))
        .select(
            "column_name",
            "position",
            lit(data_types)[col("position")].alias("data_type"),
            row_count,
            lit(len(data_types)).alias("column_count"),
            missing_count.alias("missing"),
            (row_count - missing_count).alias("present"),
        )
    )


class MissingValueObserver:
    """Collects row and missing-value counts during another action on ``table``, avoiding an extra scan."""

    def __init__(self, df: DataFrame) -> None:
        self._seen = Observation()
        count_exprs = (_missing_count(field).alias(field.name) for field in df.schema)
        self.table = df.observe(self._seen, count("*").alias("_rows"), *count_exprs)

    @property
    def rows(self) -> int:
        """The row count. Blocks until the action completes."""
        return self._seen.get["_rows"]

    @property
    def missing(self) -> dict[str, int]:
        """The number of null or NaN values in each column. Blocks until the action completes."""
        metrics = self._seen.get
        return {name: metrics[name] for name in self.table.columns}


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, row_count)`` for each non-null value of the string columns, in a single scan."""
    counts_df = (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.filter(isnotnull("value"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``count_values`` plus each value's share of its column and its rank by descending frequency."""
    ranked_df = with_row_number(
        count_values(df, columns), ["column_name"], [desc("row_count"), "value"]
    )
    totals_df = ranked_df.groupBy("column_name").agg(
        struct("column_name", F.sum("row_count")).alias("entry")
    )
    totals_map = totals_df.agg(map_from_entries(collect_list("entry"))).scalar()
    share = (col("row_count") / totals_map[col("column_name")]).alias("share")
    return ranked_df.select(
        "column_name",
        "value",
        "row_count",
        share,
        col("row_no").alias("frequency_rank"),
    )


def get_distinct_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each column's distinct values, including null, numbered by first occurrence in ``order_by`` order.

    ``first_seen`` holds the ``order_by`` columns of the row in which the value first occurs.
    """
    unpivoted_df = _unpivot_columns(
        df.withColumn("_at", struct(*order_by)), columns, keep=["_at"]
    )
    # min() over a struct needs a sort aggregate, so first reduce the rows with a hash aggregate on its first field.
    first_key, *other_keys = order_by
    grouped = unpivoted_df.select("column_name", "value", "_at.*").groupBy(
        "column_name", "value", *other_keys
    )
    partial_min_df = grouped.agg(F.min(first_key).alias(first_key))
    first_seen_df = partial_min_df.groupBy("column_name", "value").agg(
        F.min(struct(*order_by)).alias("first_seen")
    )
    return with_row_number(
        first_seen_df, ["column_name"], ["first_seen"]
    ).withColumnRenamed("row_no", "seen_no")


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, numbered from 1. Uses a per-partition top-N instead of a global sort."""
    entry = struct(
        struct(*order_by).alias("position"), struct(*df.columns).alias("row")
    )
    head_df = (
        df.orderBy(*order_by)
        .limit(num_rows)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    numbered_df = head_df.select(posexplode("entries.row").alias("index", "row"))
    return numbered_df.select((col("index") + 1).alias("row_no"), "row.*")
