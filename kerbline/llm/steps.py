"""Shared operator helpers for checkpointing, size-limited broadcasts and document filtering."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, floor, log2

from kerbline.session import overridden
from kerbline.sources.scratch import materialize, materialize_with_count

# Row limit for broadcasting tables with a few numeric columns, about 64 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

_BUCKETS_PER_DOUBLING = 16


def _shuffle_cleanup_enabled(df: DataFrame) -> AbstractContextManager[None]:
    # By default, shuffle files stay on executor disks until the plan is garbage-collected.
    return overridden(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df):
        return materialize(df)


def checkpoint_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``checkpoint_table``, but also count all rows, or those matching ``where``, in the same pass."""
    with _shuffle_cleanup_enabled(df):
        return materialize_with_count(df, where)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``rows`` is within the limit; larger tables use a shuffle join."""
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def select_most_frequent(df: DataFrame, count_column: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest counts, keeping only whole buckets of similar counts.

    The cutoff comes from a histogram. A sort with a limit would send ``max_rows`` rows per partition to one task.
    """
    bucket = floor(log2(count_column) * _BUCKETS_PER_DOUBLING)
    cumulative_rows = 0
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > max_rows:
            return df.filter(bucket > bucket_id)
    return df


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``. No text is shuffled if the ids can be broadcast."""
    ids = broadcast_if_small(*checkpoint_and_count(excluded.select("doc_id")))
    return documents.join(
        ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
