"""Skew-aware joins that salt hot keys to keep tasks balanced."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, NumericType

from kerbline.functions.columns import named
from kerbline.functions.predicates import all_of
from kerbline.session import get_shuffle_partitions

# Target sample size and minimum sampling fraction for hot key detection.
SAMPLE_BYTES = 2**20
MIN_SAMPLE_FRACTION = 1e-4

# Key counts below this may be sampling noise.
MIN_SAMPLED_ROWS = 32

# Hot keys are split into salt buckets a quarter the size of an average task, so the buckets distribute evenly.
SPLITS_PER_TASK = 4

# Only this many of the most frequent keys are salted. Adaptive query execution handles any remaining skew.
MAX_HOT_KEYS = 256

_HOT_KEY_CACHE_SIZE = 100
_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _get_cached_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return ``_find_hot_keys``, cached per input. A stale entry can affect join balance but not correctness."""
    keys_df = df.select(key_hash.alias("key"))
    size_bytes = _estimate_size_bytes(df)
    session_cache = _hot_key_cache.setdefault(df.sparkSession, {})
    cache_key = (
        keys_df.semanticHash(),
        size_bytes,
        get_shuffle_partitions(df.sparkSession),
    )
    if (hot_keys := session_cache.get(cache_key)) is None:
        if len(session_cache) >= _HOT_KEY_CACHE_SIZE:
            session_cache.clear()
        hot_keys = session_cache[cache_key] = _find_hot_keys(keys_df, size_bytes)
    return hot_keys


def _find_hot_keys(keys_df: DataFrame, table_bytes: int) -> dict[int, int]:
    """Map the hash of each key that would overload a task to its number of salt buckets, most frequent first."""
    sample_df = keys_df.sample(
        min(1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(table_bytes, 1))), seed=0
    )
    # Hashes are never null, so the rollup's null key holds the total sample size, and it sorts first.
    counts = (
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(MAX_HOT_KEYS + 1)
    )
    if not counts:
        return {}
    (_, sample_size), *top_keys = counts
    bucket_size = max(
        sample_size / (SPLITS_PER_TASK * get_shuffle_partitions(keys_df.sparkSession)),
        MIN_SAMPLED_ROWS,
    )
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_keys
        if count > bucket_size
    }


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    """Equi-join on same-named keys and an optional extra condition, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    keys_match = all_of(
        col(name) == col(alias) for name, alias in right_aliases.items()
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _row_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies among rows with the same key and does not depend on row order when a task is retried.

    Hashing non-key columns spreads input that is clustered by key; hashing the partition id spreads duplicate rows.
    """
    non_key_fields = [
        field
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, AtomicType)
    ]
    numeric_fields = [
        field for field in non_key_fields if isinstance(field.dataType, NumericType)
    ]
    return xxhash64(
        spark_partition_id(),
        *(named(field.name) for field in numeric_fields or non_key_fields),
    )


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``left`` to a ``right`` that has only a few rows per key.

    If ``right`` is small, Spark broadcasts it and skew does not matter. If ``left`` is small, such as a streaming
    micro-batch, Spark broadcasts it or its keys, avoiding a full shuffle of ``right``. Otherwise hot keys are salted
    in ``left``, and their rows in ``right`` are replicated once per salt bucket. Hot keys are detected from a sample
    of the join keys, which affects only the partitioning, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the copied side"
        )
    if is_broadcastable(right):
        return join_on(left, right, on, how, where)
    key_hash = xxhash64(
        *(col(name).try_cast(left.schema[name].dataType) for name in on)
    )
    if is_broadcastable(left):
        # Only an inner join can broadcast its left side, so other join types prefilter the right side by key.
        right = (
            right
            if how == "inner"
            else join_on(right, left.select(*on).distinct(), on, "left_semi", None)
        )
    elif hot_keys := _get_cached_hot_keys(left, key_hash):
        buckets_by_key = map_from_arrays(
            lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
        )
        num_buckets = when(
            key_hash.isin(*hot_keys), buckets_by_key[key_hash]
        ).otherwise(1)
        left = left.withColumn(
            "_salt", pmod(_row_salt(left, on), num_buckets).cast("int")
        )
        right = right.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        on = [*on, "_salt"]
    return join_on(left, right, on, how, where).drop("_salt")
