"""Incrementally update the location tables as crash reports and amendments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from kerbline.operators.amendments import (
    UPSERT,
    VERSION_COLUMNS,
    AmendedTable,
    get_latest_amendments,
)
from kerbline.operators.crashes import (
    DEFAULT_RULES,
    CleaningRules,
    location_data,
    unreadable_crashes,
)
from kerbline.plans import inputs
from kerbline.schemas import CRASH_REPORT_SCHEMA, LOCATION_DATA_SCHEMA
from kerbline.sources.scratch import cached, materialize, release
from kerbline.sources.tables import read_table, stream_table
from kerbline.sources.warehouse import Warehouse
from kerbline.streaming.runner import for_each_batch


def stream_clean_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean, label and assign boroughs to incoming crash reports, and append them to ``arrived_locations``.

    Reports with an unparseable date or time are quarantined in ``arrived_unreadable_crashes``.
    """
    warehouse = Warehouse(spark, output_dir)
    crashes = stream_table(spark, data_dir, "crashes").select(
        *CRASH_REPORT_SCHEMA.names
    )
    borough_index = inputs.load_borough_index(spark, data_dir).materialized()
    locations_table = warehouse.appendable("arrived_locations", LOCATION_DATA_SCHEMA)
    quarantine_table = warehouse.appendable(
        "arrived_unreadable_crashes", unreadable_crashes(crashes).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.append(unreadable_crashes(batch_df), batch_id)
            locations_table.append(
                location_data(batch_df, borough_index, rules), batch_id
            )

    for_each_batch(crashes, warehouse, "arrived_locations", process_batch)
    return locations_table.read()


def stream_refresh_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply amendments, which may arrive out of order, to the ``current_locations`` table.

    A crash is deleted when it is withdrawn or no longer passes cleaning, and inserted when it is new or
    corrected. Only amended crashes are reprocessed and rewritten.
    """
    warehouse = Warehouse(spark, output_dir)
    borough_index = inputs.load_borough_index(spark, data_dir).materialized()
    table = AmendedTable(warehouse, "current_locations", LOCATION_DATA_SCHEMA)
    table.load_once(
        lambda: location_data(
            read_table(spark, data_dir, "crashes"), borough_index, rules
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_amendments(batch_df)) as latest_amendments:
            locations = location_data(
                latest_amendments.filter(col("change_kind") == UPSERT),
                borough_index,
                rules,
            )
            changes = latest_amendments.select("collision_id", *VERSION_COLUMNS).join(
                locations, "collision_id", "left"
            )
            changes = materialize(changes.withColumn("present", isnotnull("borough")))
        table.apply(changes, batch_id)
        release(changes)

    for_each_batch(
        stream_table(spark, data_dir, "crash_amendments"),
        warehouse,
        "current_locations",
        process_batch,
    )
    return table.read().drop("amendment_id")
