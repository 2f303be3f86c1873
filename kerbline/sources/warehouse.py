"""Output tables with atomic replace and append operations.

Each write goes to a new numbered part folder under the table's path and is committed by its ``_FINISHED`` marker.
Nothing is overwritten or deleted, so a job can safely be interrupted at any point and readers of earlier versions
are unaffected. Cleanup of superseded folders is left to the storage retention policy.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from kerbline.errors import MissingInputError, require_columns
from kerbline.sources import filesystem
from kerbline.sources.csv_files import read_written_csv, write_csv
from kerbline.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

CSV = "csv"
PARQUET = "parquet"

# Spark's _SUCCESS is not a reliable commit marker: clusters can disable it, and it is written before the schema file.
_FINISHED = "_FINISHED"
_SCHEMA_FILE = "_schema.json"
_REPORT_FILE = "report.json"


def _list_committed_parts(
    spark: SparkSession, table: str, numbers: Sequence[int] | None = None
) -> dict[int, str]:
    """Return a table's committed folders keyed by part number in ascending order, optionally only ``numbers``."""
    number_glob = (
        "[0-9]" * 8
        if numbers is None
        else "{" + ",".join(f"{number:08d}" for number in numbers) + "}"
    )
    markers = filesystem.glob_paths(spark, table, f"v{number_glob}-*/{_FINISHED}")
    folders = (marker.rpartition("/")[0] for marker in markers)
    return {int(folder.rpartition("/")[2][1:9]): folder for folder in folders}


@contextmanager
def _create_part(
    spark: SparkSession, table: str, number: int, file_format: str
) -> Iterator[str]:
    """Yield a new part's path and commit it on success. A random suffix isolates retries from failed attempts."""
    folder = filesystem.child(
        table, f"v{number:08d}-{uuid.uuid4().hex[:8]}.{file_format}"
    )
    yield folder
    filesystem.touch(spark, filesystem.child(folder, _FINISHED))


def _read_parts(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return (
            spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(filesystem.literal, folders))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of numbered batches. Appends are idempotent per batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch ID."""
        return _list_committed_parts(self.spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without evaluating ``df`` if the batch is already committed."""
        if _list_committed_parts(self.spark, self.path, [batch_id]):
            return False
        with _create_part(self.spark, self.path, batch_id, PARQUET) as folder:
            df.select(*self.schema.names).write.parquet(folder)
        return True

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all committed batches, or only those in ``batch_ids``."""
        return _read_parts(
            self.spark,
            list(_list_committed_parts(self.spark, self.path, batch_ids).values()),
            self.schema,
        )


@dataclass(frozen=True)
class CompactedTable:
    """A streaming state table that compacts on write to keep reads small. Batch IDs are consecutive from 0.

    The n-th write merges the latest k batches, including the new one, where k is the largest power of two dividing
    n. So n batches span at most log2(n) + 1 folders, and each row is written at most that many times.
    """

    log: AppendTable

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return max(self.log.batches(), default=-1) + 1

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> bool:
        """Write a batch unless it is already committed. ``compact`` drops obsolete rows when batches are merged."""
        df = df.select(*self.log.schema.names)
        if parts_to_merge := _get_covering_parts(batch_id & (batch_id + 1), batch_id):
            df = compact(df.unionByName(self.log.read(parts_to_merge)))
        return self.log.append(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the state just prior to batch ``before``, or the latest state by default."""
        return self.log.read(
            _get_covering_parts(0, self.next_batch() if before is None else before)
        )


def _get_covering_parts(start: int, end: int) -> list[int]:
    """Return the part numbers of a compacted table that cover the batches in ``[start, end)``."""
    return (
        [*_get_covering_parts(start, end & (end - 1)), end - 1] if end > start else []
    )


class UpsertTable:
    """A merge-on-read table in which each batch replaces all existing rows for the keys it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.changes = CompactedTable(
            AppendTable(
                spark, path, StructType([*schema, StructField("_batch", LongType())])
            )
        )
        self._newest_first = Window.partitionBy(*key).orderBy(desc("_batch"))

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch. Return False if it was already applied."""
        return self.changes.add(
            df.withColumn("_batch", lit(batch_id).cast("bigint")),
            batch_id,
            self._resolve,
        )

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._resolve(self.changes.read()).drop("_batch")

    def _resolve(self, changes: DataFrame) -> DataFrame:
        ranked = changes.withColumn("_rank", rank().over(self._newest_first))
        return ranked.filter(col("_rank") == 1).drop("_rank")


class Warehouse:
    """An output folder of named tables and reports. Defaults to scratch space if no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, *segments: str) -> str:
        """Return a path under the output folder."""
        return filesystem.child(self.folder, *segments)

    def appendable(self, name: str, schema: StructType | str) -> AppendTable:
        """Return the named append-only table in this warehouse."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return AppendTable(self.spark, self.path(name), struct_type)

    def current(self, name: str) -> str | None:
        """Return the folder of a table's latest committed version, or None if there is none."""
        parts = _list_committed_parts(self.spark, self.path(name))
        return parts[max(parts)] if parts else None

    @contextmanager
    def new_version(self, name: str, file_format: str) -> Iterator[str]:
        """Yield a folder to write to, and commit it as the table's latest version if the block succeeds."""
        table = self.path(name)
        with _create_part(
            self.spark,
            table,
            max(_list_committed_parts(self.spark, table), default=0) + 1,
            file_format,
        ) as part:
            yield part

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: str | None = None,
    ) -> None:
        """Atomically replace the table's contents with ``df``. Only Parquet tables can be partitioned."""
        with self.new_version(name, file_format) as folder:
            if file_format == CSV:
                write_csv(df, folder)
            else:
                df.write.parquet(folder, partitionBy=partition_by)
            # Save the schema: CSV is untyped, and an empty partitioned table has no files to infer it from.
            filesystem.write_text(
                self.spark, filesystem.child(folder, _SCHEMA_FILE), df.schema.json()
            )

    def require(self, name: str, upstream_job: str = "the job that stores it") -> str:
        """Return the folder of a table's latest version; raise an error naming ``upstream_job`` if there is none."""
        folder = self.current(name)
        if folder is None:
            raise MissingInputError(
                f"Missing input: no finished {name} in {self.folder}; run {upstream_job} first"
            )
        return folder

    def read(self, name: str, required_schema: StructType | None = None) -> DataFrame:
        """Read a table's latest version with its stored types, selecting the ``required_schema`` columns if given."""
        folder = self.require(name)
        stored_schema = StructType.fromJson(
            json.loads(
                filesystem.read_text(self.spark, filesystem.child(folder, _SCHEMA_FILE))
            )
        )
        schema = required_schema or stored_schema
        require_columns(stored_schema.names, schema.names, f"The stored table {name}")
        if folder.endswith(CSV):
            return read_written_csv(self.spark, folder, stored_schema).select(
                *schema.names
            )
        return _read_parts(self.spark, [folder], stored_schema).select(*schema.names)

    def replace_and_read(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a Parquet table and read it back to avoid recomputing ``df``."""
        self.replace(name, df, PARQUET, partition_by)
        return self.read(name)

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and save them as JSON alongside the tables."""
        report_json = json.dumps(metrics, ensure_ascii=False)
        logger.info("%s: %s", name, report_json)
        with self.new_version(f"reports/{name}", "json") as folder:
            filesystem.write_text(
                self.spark, filesystem.child(folder, _REPORT_FILE), report_json
            )

    def read_report(self, name: str) -> Any:
        """Return the latest metrics reported under ``name``."""
        return json.loads(
            filesystem.read_text(
                self.spark,
                filesystem.child(self.require(f"reports/{name}"), _REPORT_FILE),
            )
        )
