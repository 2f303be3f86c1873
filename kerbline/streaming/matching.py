"""Streaming join of the crash and person feeds that handles either side arriving first.

Spark's stream-stream join needs a watermark, which drops matches when files arrive out of order. Without one it
would keep every person in state indefinitely, with all persons of a catch-all crash in one partition. Instead,
state is stored in two tables, seen crashes and unmatched persons, and each micro-batch runs a skew-aware batch
join. Both tables are compacted as they grow, and compaction removes persons that have since been matched.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from kerbline.operators.crashes import label_crashes
from kerbline.operators.skew import join_skewed
from kerbline.schemas import SEVERITY_COLUMN
from kerbline.sources.scratch import cached, materialize, release
from kerbline.sources.tables import stream_table
from kerbline.sources.warehouse import CompactedTable, Warehouse
from kerbline.streaming.runner import for_each_batch

MAX_LAG = timedelta(days=30)

_CRASH_SCHEMA = (
    f"collision_id bigint, {SEVERITY_COLUMN} string, crash_received_at timestamp_ntz"
)
_PERSON_SCHEMA = "person_key bigint, collision_id bigint, person_type string, bodily_injury string, received_at timestamp_ntz"
_PAIR_SCHEMA = (
    f"person_key bigint, collision_id bigint, {SEVERITY_COLUMN} string, person_type string, bodily_injury string, "
    "lag_seconds bigint"
)


class CrashPersonJoiner:
    """Joins micro-batches containing rows from both feeds, appending each pair once both sides have arrived."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.crashes = CompactedTable(
            warehouse.appendable("crashes_seen", _CRASH_SCHEMA)
        )
        self.waiting = CompactedTable(
            warehouse.appendable("unmatched_persons", _PERSON_SCHEMA)
        )
        self.pairs = warehouse.appendable("crash_person_pairs", _PAIR_SCHEMA)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Unmatched persons are read from earlier batches only, so replays are idempotent."""
        batch_df = materialize(batch_df)
        new_crashes = batch_df.filter(isnotnull("crash_received_at")).select(
            *self.crashes.log.schema.names
        )
        new_persons = batch_df.filter(isnotnull("received_at")).select(
            *self.waiting.log.schema.names
        )
        self.crashes.add(new_crashes, batch_id)
        crashes = self.crashes.read(before=batch_id + 1)

        def drop_matched_persons(persons: DataFrame) -> DataFrame:
            return _join_within_max_lag(
                persons,
                crashes.filter(
                    _build_time_range_filter(
                        "crash_received_at", persons, "received_at"
                    )
                ),
                "left_anti",
            )

        recent_crashes = crashes.filter(
            _build_time_range_filter("crash_received_at", new_persons, "received_at")
        )
        with cached(
            _add_lag_seconds(_join_within_max_lag(new_persons, recent_crashes, "left"))
        ) as joined_df:
            self.waiting.add(
                joined_df.filter(isnull("lag_seconds")),
                batch_id,
                compact=drop_matched_persons,
            )
            # Each crash arrives only once, so a matched person left in state until compaction cannot match again.
            unmatched_persons = self.waiting.read(before=batch_id).filter(
                _build_time_range_filter(
                    "received_at", new_crashes, "crash_received_at"
                )
            )
            late_pairs = _add_lag_seconds(
                _join_within_max_lag(unmatched_persons, new_crashes, "inner")
            )
            self.pairs.append(
                joined_df.filter(isnotnull("lag_seconds")).unionByName(late_pairs),
                batch_id,
            )
        release(batch_df)


def _build_time_range_filter(
    column: str, new_rows: DataFrame, new_column: str
) -> Column:
    """Build a filter for arrival times that could match a new row. Literal bounds enable Parquet predicate pushdown."""
    bounds = (F.min(new_column) - MAX_LAG, F.max(new_column) + MAX_LAG)
    # Collect the bounds as strings to preserve wall-clock time and allow years outside Python's datetime range.
    bound_strings = new_rows.agg(*(bound.cast("string") for bound in bounds)).first()
    return col(column).between(
        *(lit(value).cast("timestamp_ntz") for value in bound_strings)
    )


def _arrival_lag() -> Column:
    return col("received_at") - col("crash_received_at")


def _join_within_max_lag(persons: DataFrame, crashes: DataFrame, how: str) -> DataFrame:
    return join_skewed(
        persons, crashes, ["collision_id"], how, where=F.abs(_arrival_lag()) <= MAX_LAG
    )


def _add_lag_seconds(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("lag_seconds", _arrival_lag().cast("bigint"))


def stream_join_crash_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join persons to crashes received within 30 days of them and append the matches to ``crash_person_pairs``."""
    warehouse = Warehouse(spark, output_dir)
    joiner = CrashPersonJoiner(warehouse)
    crashes = label_crashes(stream_table(spark, data_dir, "crashes"))
    crashes = crashes.withColumnRenamed("received_at", "crash_received_at").select(
        *joiner.crashes.log.schema.names
    )
    persons = stream_table(spark, data_dir, "persons").select(
        *joiner.waiting.log.schema.names
    )
    combined_stream = crashes.unionByName(persons, allowMissingColumns=True).filter(
        isnotnull("collision_id")
    )
    for_each_batch(combined_stream, warehouse, "crash_person_pairs", joiner.add)
    return joiner.pairs.read()
