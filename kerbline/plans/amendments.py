"""Job that applies upserts and deletes to the stored crash table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.operators.amendments import (
    UPSERT,
    AmendedTable,
    unknown_amendments,
    get_latest_amendments,
)
from kerbline.operators.values import nans_to_null
from kerbline.schemas import CRASH_REPORT_SCHEMA
from kerbline.sources.tables import read_table
from kerbline.sources.warehouse import Warehouse


def upsert_crash_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserted, updated and deleted reports into the ``current_crashes`` table and return it.

    Only the first run loads the base crash table. Each run's changes are committed atomically, and amendments
    with an unknown change kind are quarantined in ``unknown_amendments``.
    """
    warehouse = Warehouse(spark, output_dir)
    amendments = nans_to_null(read_table(spark, data_dir, "crash_amendments"))
    table = AmendedTable(warehouse, "current_crashes", CRASH_REPORT_SCHEMA)
    table.load_once(lambda: nans_to_null(read_table(spark, data_dir, "crashes")))
    warehouse.replace("unknown_amendments", unknown_amendments(amendments))
    table.apply(
        get_latest_amendments(amendments).withColumn(
            "present", col("change_kind") == UPSERT
        )
    )
    return table.read()
