"""Exact-size random samples, train/test splits and cross-validation folds.

Randomness comes from a seeded hash of each row's key instead of ``rand()``, so results do not depend on row
order, partitioning or task retries. Each step hashes with its own ``salt``, which keeps steps that share a seed
independent. Keys must be unique, and inputs are scanned more than once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from kerbline.functions.columns import ColumnOrName
from kerbline.operators.ranking import with_row_number_by_range
from kerbline.operators.skew import join_skewed
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import materialize

SEED = 42
TEST_FRACTION = Fraction(3, 10)
TRAIN, TEST = "train", "test"

# The split cutoff search narrows the hash range by this many bits per pass, until few enough rows remain to sort.
_BITS_PER_PASS = 12
MAX_ROWS_TO_SORT = 50_000


def seeded_hash(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a deterministic pseudo-random 64-bit integer for each key."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_fraction(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) for each key."""
    return shiftrightunsigned(seeded_hash(keys, seed, salt), 11) / float(2**53)


def with_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    seed: int,
    salt: str,
    first: int | None = None,
) -> DataFrame:
    """Add ``group_rows`` and a randomly ordered ``row_no`` per group, keeping only the ``first`` rows if set."""
    key_hash = seeded_hash(keys, seed, salt)
    range_bits = (16 * get_shuffle_partitions(df.sparkSession)).bit_length()
    return with_row_number_by_range(
        df, by, shiftright(key_hash, 64 - range_bits), [key_hash, *keys], first
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly from each group; smaller groups are returned in full.

    Adds ``group_rows`` and ``row_no``, the sampling order. Any prefix of that order is also a uniform sample.
    """
    return with_random_row_number(df, keys, by, seed, "sample", first=size)


@dataclass(frozen=True)
class Split:
    """A train/test split of keys. ``is_test`` is a row-level predicate, so applying it needs no shuffle."""

    is_test: Column
    train_keys: int
    test_keys: int

    @property
    def side(self) -> Column:
        """A column that labels each row as ``train`` or ``test``."""
        return when(self.is_test, TEST).otherwise(TRAIN)


def split_rows(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    salt: str = "split",
) -> Split:
    """Assign exactly ``ceil(test_fraction * row_count)`` rows, those with the lowest hashes, to the test set."""
    sort_keys = [seeded_hash(keys, seed, salt).alias("_draw"), *keys]
    candidates_df = df.select(*sort_keys)
    shift = 64 - _BITS_PER_PASS
    histogram = _hash_prefix_histogram(candidates_df, shift)
    row_count = sum(bucket_size for _, bucket_size in histogram)
    rank = test_count = math.ceil(test_fraction * row_count)
    if not test_count:
        return Split(lit(False), row_count, 0)
    while True:
        prefix, bucket_size, rank = _find_histogram_bucket(histogram, rank)
        candidates_df = candidates_df.filter(shiftright("_draw", shift) == prefix)
        shift -= _BITS_PER_PASS
        if bucket_size <= MAX_ROWS_TO_SORT or shift < 0:
            break
        histogram = _hash_prefix_histogram(candidates_df, shift)
    cutoff_row = candidates_df.orderBy(*candidates_df.columns).offset(rank - 1).first()
    cutoff = struct(
        *(
            lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name)
            for f in candidates_df.schema
        )
    )
    return Split(struct(*sort_keys) <= cutoff, row_count - test_count, test_count)


def _hash_prefix_histogram(
    candidates_df: DataFrame, shift: int
) -> list[tuple[int, int]]:
    """Collect row counts per hash prefix, sorted by prefix. There are at most 4,096 buckets."""
    return sorted(candidates_df.groupBy(shiftright("_draw", shift)).count().collect())


def _find_histogram_bucket(
    histogram: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the prefix and size of the bucket containing the row at ``rank``, and the row's rank in that bucket."""
    for prefix, bucket_size in histogram:
        if rank <= bucket_size:
            return prefix, bucket_size, rank
        rank -= bucket_size
    raise ValueError("The test share must not exceed 1")


def split_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Split like ``split_rows``, but assign whole groups, each with equal probability regardless of its size."""
    return split_rows(
        materialize(df.select(*group_keys).distinct()),
        group_keys,
        test_fraction,
        seed,
        "group split",
    )


def assign_folds(
    df: DataFrame, group_keys: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``, assigning whole groups to folds randomly and as evenly as possible."""
    groups_df = with_random_row_number(
        materialize(df.select(*group_keys).distinct()), group_keys, [], seed, "folds"
    )
    fold = ((col("row_no") - 1) % num_folds + 1).cast("int").alias("fold")
    return join_skewed(df, materialize(groups_df.select(*group_keys, fold)), group_keys)
