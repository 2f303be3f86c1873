"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from kerbline.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = (
    WeakKeyDictionary()
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(filesystem.TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return filesystem.TemporaryFolder(spark, _get_checkpoint_dir(spark)).path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint``. It also enables column pruning on later reads and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    folder = filesystem.TemporaryFolder(spark, _get_checkpoint_dir(spark))
    df.write.parquet(folder.path, mode="append", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(
        filesystem.literal(folder.path)
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results. Call after their last use; other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count all rows, or those matching ``where``, in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, rows=count("*") if where is None else count_if(where)
    )
    return materialized_df, metrics["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a ``with`` block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
