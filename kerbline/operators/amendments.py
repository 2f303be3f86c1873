"""Apply upserts and deletes to a stored crash table using merge-on-read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, lit, row_number, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from kerbline.operators.skew import join_skewed
from kerbline.schemas import CRASH_AMENDMENTS_SCHEMA
from kerbline.sources.warehouse import UpsertTable, Warehouse

UPSERT, DELETE = "upsert", "delete"

# The amendment with the highest version determines a crash's state, regardless of arrival order.
VERSION_COLUMNS = ("amended_at", "amendment_id")

# Compact the change log into a new base snapshot after this many batches to keep reads cheap.
BATCHES_PER_BASE = 32


def unknown_amendments(amendments: DataFrame) -> DataFrame:
    """Return amendments that are neither an upsert nor a delete."""
    return amendments.filter(
        ~F.col("change_kind").isin(UPSERT, DELETE).eqNullSafe(True)
    )


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per crash. Each task drops superseded rows locally before the shuffle."""
    latest_first = Window.partitionBy("collision_id").orderBy(
        *map(desc, VERSION_COLUMNS)
    )
    valid_df = amendments.filter(F.col("change_kind").isin(UPSERT, DELETE))
    return (
        valid_df.withColumn("_no", row_number().over(latest_first))
        .filter(F.col("_no") == 1)
        .drop("_no")
    )


class AmendedTable:
    """A table keyed by ``collision_id``, stored as a base snapshot plus a change log.

    A deleted crash is kept as a tombstone with the version of the delete, so an older, late-arriving amendment
    cannot restore it. Each base snapshot is identified by the first batch ID it does not include.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self._warehouse = warehouse
        self._name = name
        self._columns = schema.names
        cdc_fields = [
            *(CRASH_AMENDMENTS_SCHEMA[col] for col in VERSION_COLUMNS),
            StructField("present", BooleanType()),
        ]
        self._bases = warehouse.appendable(name, StructType([*schema, *cdc_fields]))

    def load_once(self, rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless one already exists."""
        if not self._bases.batches():
            null_version = {
                col: lit(None).cast(CRASH_AMENDMENTS_SCHEMA[col].dataType)
                for col in VERSION_COLUMNS
            }
            self._bases.append(
                rows().withColumns({**null_version, "present": lit(True)}), 0
            )

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert the changes that are newer than the stored version of their row.

        ``present`` is false for deletes. ``batch_id`` defaults to the next batch.
        """
        base_id = max(self._bases.batches())
        batch_id = (
            base_id + self._since(base_id).changes.next_batch()
            if batch_id is None
            else batch_id
        )
        if batch_id >= base_id + BATCHES_PER_BASE:
            self._bases.append(self._versioned(base_id), batch_id)
            base_id = batch_id
        if batch_id:
            stored_df = self._bases.read([base_id]).unionByName(
                self._since(base_id).changes.read().drop("_batch")
            )
            versions_df = stored_df.filter(isnotnull("amendment_id")).select(
                "collision_id", struct(*VERSION_COLUMNS).alias("known")
            )
            is_stale = struct(*VERSION_COLUMNS) <= F.col("known")
            changes = join_skewed(
                changes, versions_df, ["collision_id"], "left_anti", where=is_stale
            )
        self._since(base_id).upsert(changes, batch_id - base_id)

    def read(self) -> DataFrame:
        """Return the current rows with their latest ``amendment_id``, which is null if never amended."""
        return (
            self._versioned(max(self._bases.batches()))
            .filter("present")
            .select(*self._columns, "amendment_id")
        )

    def _since(self, base_id: int) -> UpsertTable:
        path = self._warehouse.path(f"{self._name}_changes", f"since-{base_id}")
        return UpsertTable(
            self._warehouse.spark, path, self._bases.schema, ["collision_id"]
        )

    def _versioned(self, base_id: int) -> DataFrame:
        change_log = self._since(base_id)
        unchanged_df = self._bases.read([base_id]).join(
            change_log.changes.read(), "collision_id", "left_anti"
        )
        return change_log.read().unionByName(unchanged_df)
