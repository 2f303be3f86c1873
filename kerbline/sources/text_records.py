"""Read a folder of CSV files as a table of numbered records, splitting large files across tasks.

Spark's multiline CSV reader assigns each file to one task, and an unclosed quote merges the valid lines that follow
into the same value. Quarantining requires a malformed line to affect only itself, so files are read as plain text
and consecutive lines are merged only when they form one well-formed record.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from kerbline.functions.csv_text import closes_record, continues_record, opens_record
from kerbline.operators.ranking import with_row_number
from kerbline.operators.skew import join_skewed
from kerbline.sources import filesystem
from kerbline.sources.scratch import materialize, materialize_with_count

# line_id = file index (0-based, ordered by name) * IDS_PER_FILE + line number within the file (1-based).
IDS_PER_FILE = 10**11

_LINES_PER_STRIDE = 10_000


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(line_id, file_name, line_text)`` per record. Multiline records take the ID of their first line."""
    # File splits depend on the available executors, so materialize the lines to keep block boundaries stable.
    raw_lines, opening_line_count = materialize_with_count(
        spark.read.text(filesystem.literal(folder)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        ),
        where=opens_record(col("line_text")),
    )
    lines = _assign_line_ids(raw_lines)
    return _merge_multiline_records(lines) if opening_line_count else lines


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Convert read order to line IDs. Lines in a block are read consecutively, so one offset per block is enough."""
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("read_order").alias("last")
    )
    file_index = dense_rank().over(Window.orderBy("file_name")) - 1
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = file_index * IDS_PER_FILE + cumulative_lines - col("last")
    block_offsets = materialize(
        blocks.select("file_name", "block", offset.alias("shift"))
    )
    line_id = (col("read_order") + col("shift")).alias("line_id")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        line_id, "file_name", "line_text"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line ID of each multiline record.

    A record spans from an opening line to the next non-continuation line, provided that line closes it.
    Otherwise the opening quote is unmatched and its line remains a single-line record.
    """
    text = col("line_text")
    boundary_lines = lines.filter(~continues_record(text)).select(
        "line_id",
        "file_name",
        opens_record(text).alias("opens"),
        closes_record(text).alias("closes"),
    )
    boundary_lines = with_row_number(boundary_lines, [], ["line_id"])
    starts = boundary_lines.filter("opens").select(
        "file_name", "row_no", col("line_id").alias("first")
    )
    prev_row_no = (col("row_no") - 1).alias("row_no")
    ends = boundary_lines.filter("closes").select(
        "file_name", prev_row_no, col("line_id").alias("last")
    )
    spans = starts.join(ends, ["file_name", "row_no"]).select(
        "first", "last", col("row_no").alias("turn_no")
    )

    # A line such as '",x' can either close or open a record. In a chain of overlapping spans, keep every other one.
    chained = with_row_number(spans, [], ["first"]).withColumn(
        "chain", col("turn_no") - col("row_no")
    )
    chain_heads = chained.groupBy("chain").agg(F.min("row_no").alias("head"))
    valid_spans = join_skewed(
        chained, chain_heads, ["chain"], where=(col("row_no") - col("head")) % 2 == 0
    )
    return valid_spans.select("first", "last")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    stride_end = least(col("stride") + _LINES_PER_STRIDE - 1, "last")
    span_line_ids = materialize(
        _find_multiline_spans(lines)
        .withColumn(
            "stride", explode(sequence("first", "last", lit(_LINES_PER_STRIDE)))
        )
        .select("first", explode(sequence("stride", stride_end)).alias("line_id"))
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))
    records = (
        lines.join(span_line_ids, "line_id")
        .groupBy("first", "file_name")
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    return lines.join(span_line_ids, "line_id", "left_anti").unionByName(
        records.withColumnRenamed("first", "line_id")
    )
