"""Summary statistics for very large tables, using fixed-size sketches to minimize shuffled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

# With 32 hash buckets per frequent value, the average bucket count stays far below the threshold.
_BUCKETS_PER_FREQUENT_VALUE = 32

# Retaining 2**14 hashes gives a standard error of 0.8%, and exact counts below that cardinality.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the combinations of ``columns`` found in at least ``min_share`` of the rows, with counts in ``rows``.

    The first pass counts rows per hash bucket. A frequent value's bucket must also be frequent, and at most
    ``1 / min_share`` buckets can be, so the second pass only counts the values in those buckets.
    """
    bucket = pmod(xxhash64(*columns), lit(int(_BUCKETS_PER_FREQUENT_VALUE / min_share)))
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).count()
    rollup_df = bucket_counts_df.rollup("bucket").agg(F.sum("count").alias("rows"))
    top_buckets = dict(
        rollup_df.orderBy(desc("rows"), "bucket").take(int(1 / min_share) + 2)
    )
    threshold = top_buckets.pop(None, 0) * min_share
    candidates_df = df.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, count in top_buckets.items()
                if count >= threshold
            ]
        )
    )
    return (
        candidates_df.groupBy(*columns)
        .agg(F.count("*").alias("rows"))
        .filter(col("rows") >= threshold)
    )


def estimate_distinct_counts(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Return each group's ``rows`` and a distinct count ``estimate`` for ``column``, unaffected by duplicates."""
    estimate = theta_sketch_estimate(theta_sketch_agg(column, _DISTINCT_SKETCH_BITS))
    return df.groupBy(*by).agg(F.count("*").alias("rows"), estimate.alias("estimate"))


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct``, with the group's ``rows`` and an actual ``value`` near that percentile."""
    values = percentile_approx(
        column, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    aggregated_df = df.groupBy(*by).agg(
        F.count("*").alias("rows"), values.alias("values")
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return aggregated_df.select(
        *by, "rows", explode(percentile_map).alias("pct", "value")
    )
