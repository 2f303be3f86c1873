"""Convert training examples into weighted feature vectors for MLlib."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from kerbline.operators.sampling import SEED, seeded_fraction
from kerbline.sources.scratch import cached, materialize_with_metrics, release

# Each partition sends statistics for every tree node being split, so prefer a few large partitions.
INSTANCES_PER_PARTITION = 1_000_000

# Split small training sets into several partitions to retain some parallelism.
SMALL_SET_PARTITIONS = 8
MIN_INSTANCES_PER_PARTITION = 10_000

_EXAMPLE_KEY = ("label", "features")


class WeightedExamples(NamedTuple):
    """A materialized ``table`` of ``distinct`` examples, each with its row count as ``weight``; weights sum to ``rows``."""

    table: DataFrame
    distinct: int
    rows: int
    classes: int


class TrainingSet(NamedTuple):
    """Training ``instances`` (``vector``, ``label``, ``weight``) and the number of source ``rows`` they represent."""

    instances: DataFrame
    rows: int


@contextmanager
def counted_examples(examples: DataFrame) -> Iterator[WeightedExamples]:
    """Aggregate duplicate examples into weighted rows, materialized for the duration of the context."""
    weight = F.sum("weight") if "weight" in examples.columns else count("*")
    weighted_df, metrics = materialize_with_metrics(
        examples.groupBy(*_EXAMPLE_KEY).agg(weight.alias("weight")),
        distinct=count("*"),
        rows=coalesce(F.sum("weight"), lit(0)),
        classes=greatest(F.max("label") + 1, lit(2)),
    )
    yield WeightedExamples(weighted_df, **metrics)
    release(weighted_df)


@contextmanager
def training_set(
    examples: DataFrame, single_rows: int | None = None, seed: int = SEED
) -> Iterator[TrainingSet]:
    """Yield a cached training set whose row order depends only on its values, so seeded fits are reproducible.

    Duplicate examples are aggregated into one weighted instance, which preserves the loss and bounds the cost of
    each pass. Learners that sample rows need them unaggregated and should set ``single_rows`` to the maximum row
    count. Larger inputs are sampled uniformly down to approximately that size.
    """
    with counted_examples(examples) as weighted, cached(
        _build_instances(weighted, single_rows, seed)
    ) as instances_df:
        yield TrainingSet(instances_df, weighted.rows)


def _build_instances(
    weighted: WeightedExamples, single_rows: int | None, seed: int
) -> DataFrame:
    instances_df = weighted.table.withColumn("copy", lit(1))
    num_instances = weighted.distinct
    if single_rows is not None:
        num_instances = min(single_rows, weighted.rows)
        sample_fraction = num_instances / max(weighted.rows, 1)
        num_copies = floor(
            col("weight") * sample_fraction
            + seeded_fraction(_EXAMPLE_KEY, seed, "training rows")
        )
        copy_indices = when(num_copies > 0, sequence(lit(1), num_copies))
        instances_df = weighted.table.withColumn(
            "copy", explode(copy_indices)
        ).withColumn("weight", lit(1))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": weighted.classes}}
    return (
        instances_df.repartition(
            get_partition_count(num_instances), *_EXAMPLE_KEY, "copy"
        )
        .sortWithinPartitions(*_EXAMPLE_KEY, "copy")
        .select(
            array_to_vector("features").alias("vector"),
            col("label").cast("double").alias("label", metadata=label_metadata),
            col("weight").cast("double"),
        )
    )


def get_partition_count(num_instances: int) -> int:
    """Return the number of partitions to use for a training set of the given size."""
    min_partitions = min(
        1 + num_instances // MIN_INSTANCES_PER_PARTITION, SMALL_SET_PARTITIONS
    )
    return max(math.ceil(num_instances / INSTANCES_PER_PARTITION), min_partitions)
