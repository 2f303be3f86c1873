"""Helpers for running streaming queries against an output directory.

A streaming job processes all available input and then stops. Its checkpoint is stored in the output directory,
so a rerun, whether scheduled or after a failure, processes only the new files.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbline.session import overridden
from kerbline.sources.warehouse import UpsertTable, Warehouse

# Late records are always counted, so state never expires. RocksDB keeps the state off-heap, and changelog
# checkpointing makes checkpoint cost proportional to the batch size.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    default_conf: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query to completion, starting it with any ``default_conf`` entries the session has not set."""
    spark = warehouse.spark
    checkpointed_writer = writer.option(
        "checkpointLocation", warehouse.path("stream_progress", name)
    )
    missing_conf = {
        key: value
        for key, value in (default_conf or {}).items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, missing_conf):
        query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. It must tolerate a replay of the last batch."""
    _run_stream(stream.writeStream.foreachBatch(process_batch), warehouse, name)


def for_each_update(
    aggregates: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], bool],
) -> None:
    """Pass each micro-batch's updated aggregate rows to ``write_batch``, which returns whether it consumed them."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not write_batch(updates_df, batch_id):
            # A batch already written before a restart must still be evaluated so that Spark commits its state.
            updates_df.write.format("noop").mode("append").save()

    _run_stream(
        aggregates.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        STATE_STORE_SETTINGS,
    )


def upsert_aggregates(
    aggregates: DataFrame, warehouse: Warehouse, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate after each micro-batch and return the resulting table."""
    table = UpsertTable(
        warehouse.spark, warehouse.path(name), aggregates.schema, key_columns
    )
    for_each_update(aggregates, warehouse, name, table.upsert)
    return table.read()
