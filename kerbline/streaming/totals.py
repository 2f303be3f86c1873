"""Streaming aggregations over the crash feed and the prediction log.

No watermarks are used, so late records always update their aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    datediff,
    explode,
)

from kerbline.functions.dates import day_of_week
from kerbline.functions.predicates import within_box
from kerbline.functions.severity import is_fatal, is_serious
from kerbline.operators.crashes import label_crashes
from kerbline.operators.evaluation import (
    compute_class_metrics,
    count_outcomes,
    decode_prediction_log,
)
from kerbline.operators.heat import heat_cell_columns
from kerbline.operators.map_grid import CELL_COLUMNS
from kerbline.operators.summaries import casualty_totals
from kerbline.operators.timeseries import DAYS_PER_WEEK
from kerbline.schemas import SEVERITY_COLUMN
from kerbline.sources.tables import stream_table
from kerbline.sources.warehouse import CompactedTable, Warehouse
from kerbline.streaming.runner import for_each_update, upsert_aggregates

ALLOWED_LATENESS_DAYS = 7
WINDOW_WEEKS = 4


def _stream_dated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_crashes(stream_table(spark, data_dir, "crashes")).dropna(
        subset="crash_date"
    )


def stream_daily_severity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of crashes, casualties and late reports by day and severity."""
    key_columns = ["crash_date", SEVERITY_COLUMN]
    is_late = (
        datediff(col("received_at").cast("date"), "crash_date") > ALLOWED_LATENESS_DAYS
    )
    totals = (
        _stream_dated_crashes(spark, data_dir)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("crashes"),
            *casualty_totals(),
            count_if(is_late).alias("late_reports"),
        )
    )
    return upsert_aggregates(
        totals, Warehouse(spark, output_dir), "daily_severity_counts", key_columns
    )


def stream_heat_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain serious crash counts per map cell over four-week sliding windows that start each Monday."""
    week_start = date_sub("crash_date", day_of_week("crash_date"))
    # Date arithmetic, unlike Spark's timestamp windows, does not depend on the session's time zone.
    window_starts = array(
        *(date_sub(week_start, DAYS_PER_WEEK * weeks) for weeks in range(WINDOW_WEEKS))
    )
    totals = (
        _stream_dated_crashes(spark, data_dir)
        .filter(within_box() & is_serious())
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start", *heat_cell_columns())
        .agg(
            count("*").alias("serious_crashes"),
            count_if(is_fatal()).alias("fatal_crashes"),
        )
    )
    return upsert_aggregates(
        totals,
        Warehouse(spark, output_dir),
        "heat_cells",
        ["window_start", *CELL_COLUMNS],
    )


def stream_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain recall and precision by model and severity, deduplicating redelivered log rows.

    State holds one entry per ``log_id``. An aggregation is used because streaming deduplication does no partial
    aggregation before its shuffle, so heavy redelivery of one row would overload a single task.
    """
    warehouse = Warehouse(spark, output_dir)
    table_name = "running_model_scores"
    outcome_columns = ["model_name", "actual", "predicted"]
    log_df = decode_prediction_log(
        stream_table(spark, data_dir, "prediction_log")
    ).dropna(subset=["actual", "predicted"])
    # current_timestamp() is fixed per micro-batch, even when the batch is replayed after a restart.
    grouped_by_log_id = log_df.withColumn("batch_time", current_timestamp()).groupBy(
        "log_id"
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    deduplicated_df = grouped_by_log_id.agg(
        is_new, *(F.max(column).alias(column) for column in outcome_columns)
    )
    counts_table = CompactedTable(
        warehouse.appendable(
            f"{table_name}_counts", count_outcomes(log_df, ["model_name"]).schema
        )
    )

    def write_scores() -> None:
        scores = compute_class_metrics(counts_table.read(), ["model_name"])
        warehouse.replace(
            table_name, scores.withColumnRenamed("class", SEVERITY_COLUMN).drop("f1")
        )

    def process_batch(updates_df: DataFrame, batch_id: int) -> bool:
        new_counts = count_outcomes(updates_df.filter("is_new"), ["model_name"])
        was_added = counts_table.add(
            new_counts,
            batch_id,
            lambda df: df.groupBy(*outcome_columns).agg(F.sum("cases").alias("cases")),
        )
        write_scores()
        return was_added

    for_each_update(deduplicated_df, warehouse, table_name, process_batch)
    if warehouse.current(table_name) is None:
        write_scores()
    return warehouse.read(table_name)
