"""Row numbering for groups that may be too large to sort in a single task.

Each group is range-partitioned. Each range is numbered independently and offset by the row count of the preceding
ranges, so the group-wide window only processes one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from kerbline.functions.columns import ColumnOrName
from kerbline.sources.scratch import materialize, materialize_with_count

# Tables with at most this many rows are numbered with a regular window function.
MAX_WINDOW_ROWS = 1_000_000


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each ``by`` group. ``order_by`` must not have ties."""
    materialized_df, row_count = materialize_with_count(df)
    if row_count <= MAX_WINDOW_ROWS:
        window = Window.partitionBy(*by).orderBy(*order_by)
        return materialized_df.withColumn(
            "row_no", row_number().over(window).cast("bigint")
        )
    # Range boundaries are sampled, so materialize the partition ids to keep them consistent across both reads.
    ranged_df = materialize(
        materialized_df.repartitionByRange(*by, *order_by).withColumn(
            "_part", spark_partition_id()
        )
    )
    return with_row_number_by_range(ranged_df, by, col("_part"), order_by).drop(
        "_part", "group_rows"
    )


def with_row_keys(df: DataFrame, key: str, within: Sequence[str]) -> DataFrame:
    """Add a ``row_key`` that is unique in each ``within`` group and independent of input row order.

    Uses the ``key`` column if it is non-null and unique in every group, and falls back to row numbers otherwise.
    """
    key_counts_df = df.groupBy(key, *within).count()
    if not key_counts_df.filter(isnull(key) | (col("count") > 1)).count():
        return df.withColumn("row_key", col(key))
    return materialize(
        with_row_number(df, within, df.columns).withColumnRenamed("row_no", "row_key")
    )


def with_row_number_by_range(
    df: DataFrame,
    by: Sequence[str],
    range_id: Column,
    order_by: Sequence[ColumnOrName],
    first: int | None = None,
) -> DataFrame:
    """Add ``row_no`` and ``group_rows``, given a ``range_id`` that is non-decreasing in ``order_by`` order.

    If ``first`` is set, only that many rows per group are kept, and later ranges are pruned before the sort.
    The input is scanned twice.
    """
    range_keys = ["_group", "_range"]
    # Wrapping the group columns in a struct makes the join null-safe.
    ranged_df = df.withColumns(
        {"_group": struct(*by) if by else lit(0), "_range": range_id}
    )
    group_window = Window.partitionBy("_group")
    range_size = col("count")
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .count()
        .select(
            *range_keys,
            (F.sum(range_size).over(group_window.orderBy("_range")) - range_size).alias(
                "_before"
            ),
            F.sum(range_size).over(group_window).alias("group_rows"),
        )
    )
    if first is not None:
        offsets_df = offsets_df.filter(col("_before") < first)
    row_no = col("_before") + row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    numbered_df = ranged_df.join(materialize(offsets_df), range_keys).select(
        *df.columns, row_no.alias("row_no"), "group_rows"
    )
    return numbered_df if first is None else numbered_df.filter(col("row_no") <= first)
