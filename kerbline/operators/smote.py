"""Class balancing with SMOTE, or synthetic minority oversampling (Chawla, Bowyer, Hall and Kegelmeyer, 2002).

Inputs must have an int ``label``, ``features`` as an array of ints and unique ``keys``. They are scanned several
times, so they should be materialized.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    pmod,
    posexplode,
)

from kerbline.operators.neighbors import DEFAULT_NUM_NEIGHBORS, with_neighbors
from kerbline.operators.sampling import (
    SEED,
    with_random_row_number,
    seeded_fraction,
    seeded_hash,
)
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize_with_metrics

MAX_CLASSES = 100


def count_rows_per_class(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label."""
    class_sizes = df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"A label with more than {MAX_CLASSES} values is not a class")
    return dict(class_sizes)


def _get_class_deficits(class_sizes: Mapping[int, int]) -> dict[int, int]:
    majority_size = max(class_sizes.values(), default=0)
    return {
        label: majority_size - size
        for label, size in class_sizes.items()
        if size < majority_size
    }


def find_minority_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    k: int = DEFAULT_NUM_NEIGHBORS,
    visits: int | None = None,
) -> DataFrame:
    """Return one row per pair of minority-class row and ``neighbor``, numbered from 1 in ``neighbor_no``."""
    minority_df = df.filter(
        col("label").isin(*_get_class_deficits(count_rows_per_class(df)))
    )
    neighbors_df = with_neighbors(minority_df, keys, k, visits)
    pairs_df = neighbors_df.select(
        *df.columns, posexplode("neighbors").alias("neighbor_no", "neighbor")
    )
    return pairs_df.withColumn("neighbor_no", col("neighbor_no") + 1)


def oversample(
    df: DataFrame,
    keys: Sequence[str],
    k: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = SEED,
    visits: int | None = None,
) -> DataFrame:
    """Return all input rows, plus ``synthetic`` rows that bring every class up to the size of the majority class.

    A synthetic row copies the other columns of a randomly sampled base row. Its features are interpolated by the
    fraction ``gap`` toward one of the base's neighbours, identified by ``neighbor_<key>``, and truncated to integers.
    The only row of a class is its own neighbour. ``visits`` bounds the search as in ``with_neighbors``.
    """
    original_df = df.withColumns(
        {
            "synthetic": lit(False),
            **{
                f"neighbor_{key}": lit(None).cast(df.schema[key].dataType)
                for key in keys
            },
            "gap": lit(None).cast("double"),
        }
    )
    class_sizes = count_rows_per_class(df)
    deficits = _get_class_deficits(class_sizes)
    if not deficits:
        return original_df
    minority_df = with_random_row_number(
        df.filter(col("label").isin(*deficits)), keys, ["label"], seed, "bases"
    )
    minority_df, metrics = materialize_with_metrics(
        minority_df, width=F.max(F.size("features"))
    )
    base_df = with_neighbors(minority_df, keys, k, visits)
    sample_dfs = (
        _draw_synthetic_samples(
            df.sparkSession, label, class_sizes[label], count, k, seed
        )
        for label, count in deficits.items()
    )
    # Put row_no first: the join's sort is only fast when its leading key has high cardinality.
    sampled_df = join_skewed(
        reduce(DataFrame.unionByName, sample_dfs), base_df, ["row_no", "label"]
    )

    neighbor = get("neighbors", "neighbor_index")
    synthetic_df = sampled_df.withColumn(
        "_toward", coalesce(neighbor["features"], "features")
    ).withColumns(
        {
            "synthetic": lit(True),
            **{f"neighbor_{key}": coalesce(neighbor[key], key) for key in keys},
            "features": _interpolate(col("features"), col("_toward"), metrics["width"]),
        }
    )
    return original_df.unionByName(synthetic_df.select(*original_df.columns))


def _interpolate(base: Column, neighbor: Column, num_features: int) -> Column:
    """Interpolate between two feature arrays. Unrolled per feature because ``zip_with`` does not support codegen."""
    interpolated = (
        base[i] + col("gap") * (neighbor[i].cast("double") - base[i])
        for i in range(num_features)
    )
    return array(*(value.cast("int") for value in interpolated))


def _draw_synthetic_samples(
    spark: SparkSession,
    label: int,
    class_size: int,
    num_samples: int,
    k: int,
    seed: int,
) -> DataFrame:
    """Sample a base row, neighbour index and interpolation gap for each of a class's ``num_samples`` synthetic rows."""
    hash_keys = [lit(label), "id"]
    num_neighbors = max(min(k, class_size - 1), 1)
    return spark.range(num_samples).select(
        lit(label).alias("label"),
        (pmod(seeded_hash(hash_keys, seed, "base"), lit(class_size)) + 1).alias(
            "row_no"
        ),
        pmod(seeded_hash(hash_keys, seed, "neighbor"), lit(num_neighbors))
        .cast("int")
        .alias("neighbor_index"),
        seeded_fraction(hash_keys, seed, "gap").alias("gap"),
    )


def class_balance(oversampled_df: DataFrame, class_column: str) -> DataFrame:
    """Return each class's ``label``, with its row count and share before and after oversampling."""
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    global_window = Window.partitionBy()
    counts_df = oversampled_df.groupBy(class_column, "label").agg(
        count_if(~col("synthetic")).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    return counts_df.select(
        class_column,
        "label",
        rows_before,
        (rows_before / F.sum(rows_before).over(global_window)).alias("share_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after,
        (rows_after / F.sum(rows_after).over(global_window)).alias("share_after"),
    )
