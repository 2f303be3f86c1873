"""Parse raw CSV exports, whose files differ in column order and may contain invalid lines.

An export is represented as a table of lines ``(line_id, file_name, line_text)``, where each file's lowest
``line_id`` is its header. This lets large files be split across tasks and preserves the exact text of rejected lines.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructType

from kerbline.errors import MissingInputError
from kerbline.functions.columns import ColumnOrName, reusable
from kerbline.functions.csv_text import (
    INFERRED_TYPES,
    infer_type_index,
    null_if_token,
    parse_field,
    split_fields,
    unquote,
)
from kerbline.functions.predicates import all_of, any_of
from kerbline.operators.skew import join_skewed
from kerbline.schemas import CRASH_REPORT_SCHEMA, PERSON_RECORD_SCHEMA
from kerbline.sources import filesystem
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import has_table, read_table, table_path
from kerbline.sources.text_records import read_records


@dataclass(frozen=True, eq=False)
class ExportLayout:
    """Schema and header mapping for an export type. Headers are upper-cased column names unless set in ``renamed``."""

    source: str
    schema: StructType
    optional: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    def header(self, column: str) -> str:
        """Return the normalised CSV header name for a column."""
        return self.renamed.get(column, column.upper())

    @property
    def needed_headers(self) -> list[str]:
        """The required headers. A file missing any of them is rejected."""
        return [
            self.header(name) for name in self.schema.names if name not in self.optional
        ]


CRASH_EXPORT = ExportLayout(
    "crash", CRASH_REPORT_SCHEMA, renamed={"location_text": "LOCATION"}
)
PERSON_EXPORT = ExportLayout(
    "person",
    PERSON_RECORD_SCHEMA,
    optional=("person_key", "person_injury", "emotional_status", "safety_equipment"),
)


def export_path(spark: SparkSession, data_dir: str, layout: ExportLayout) -> str:
    """Return the path of the ``<source>_csv_lines`` table or the ``<source>_csv`` folder; raise if neither exists."""
    table_name = f"{layout.source}_csv_lines"
    if has_table(spark, data_dir, table_name):
        return table_path(spark, data_dir, table_name)
    folder = filesystem.child(data_dir, f"{layout.source}_csv")
    if not filesystem.glob_paths(spark, folder, "[!._]*"):
        raise MissingInputError(
            f"Missing input: expected {layout.source} CSV files in {folder} or the table {table_name} beside it"
        )
    return folder


def read_export(spark: SparkSession, data_dir: str, layout: ExportLayout) -> DataFrame:
    """Read an export's lines from its Parquet table, falling back to its CSV files."""
    path = export_path(spark, data_dir, layout)
    if path.endswith(".parquet"):
        return read_table(spark, data_dir, f"{layout.source}_csv_lines")
    return read_records(spark, path)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``header_id``, with its fields as ``raw_names`` and normalised ``names``."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
    )
    fields = coalesce(split_fields(col("header")), array().cast("array<string>"))
    names = transform("raw_names", lambda name: translate(name, " ", "_"))
    return first_lines.withColumn("raw_names", transform(fields, unquote)).withColumn(
        "names", names
    )


def build_header_report(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Report each file's distinct headers with their first positions, plus any missing required headers."""
    name = col("column_name")
    position = nullif(array_position("names", name), lit(0)).cast("int")
    status = when(position.isNull(), "missing").when(
        name.isin(layout.needed_headers), "needed"
    )
    return (
        _extract_headers(lines)
        .withColumn(
            "column_name", explode(array_union("names", lit(layout.needed_headers)))
        )
        .select(
            lit(layout.source).alias("source"),
            "file_name",
            name,
            get("raw_names", position - 1).alias("raw_name"),
            position.alias("position"),
            status.otherwise("extra").alias("status"),
        )
    )


def infer_column_types(lines: DataFrame, source: str) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file.

    Blank lines, malformed lines and repeated headers are skipped. To match tools without nullable integers, a column
    with missing values is widened to at least ``double``. Columns default to ``string`` if a file has no valid lines.
    """
    headers = materialize(
        _extract_headers(lines).select("file_name", "header", "raw_names")
    )
    field_counts = headers.select(
        "file_name", "header", size("raw_names").alias("field_count")
    )
    split_lines = join_skewed(lines, field_counts, ["file_name"]).withColumn(
        "fields", split_fields(col("line_text"))
    )
    is_data_row = (col("line_text") != col("header")) & (
        array_size("fields") == col("field_count")
    )
    column_stats = (
        split_lines.select(
            "file_name",
            posexplode(when(is_data_row, col("fields"))).alias("position", "field"),
        )
        .withColumn("value", null_if_token(unquote(col("field"))))
        .groupBy("file_name", "position")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("present"),
            F.max(infer_type_index(col("value"))).alias("widest"),
        )
    )
    header_fields = headers.select(
        "file_name", posexplode("raw_names").alias("position", "column_name")
    )
    null_count = col("row_count") - col("present")
    type_names = lit([data_type.simpleString() for data_type in INFERRED_TYPES])
    inferred_type = type_names[greatest("widest", (null_count > 0).cast("int"))]
    return (
        header_fields.join(column_stats, ["file_name", "position"], "left")
        .fillna(0, ["row_count", "present"])
        .select(
            lit(source).alias("source"),
            *header_fields.columns,
            when(col("row_count") == 0, "string")
            .otherwise(inferred_type)
            .alias("inferred_type"),
            "row_count",
            null_count.alias("missing"),
            "present",
        )
    )


def parse_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each data line into typed columns and a rejection ``reason``, which is null for valid lines."""
    file_layouts = materialize(
        _extract_headers(lines).select(*_build_header_columns(layout))
    )
    parsed = join_skewed(lines, file_layouts, ["file_name"]).filter(
        col("line_id") != col("header_id")
    )
    for step in _build_parsing_steps(layout):
        parsed = parsed.withColumns(step)
    line_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    # The generator blocks predicate pushdown, which would otherwise re-split the line for every check.
    return parsed.select(
        inline(
            array(
                struct(
                    "line_id", "file_name", line_text, "reason", *layout.schema.names
                )
            )
        )
    )


@reusable
def _build_header_columns(layout: ExportLayout) -> tuple[ColumnOrName, ...]:
    """Build expressions for a header's field count, ``complete`` flag and column indexes (-1 if absent)."""
    return (
        "file_name",
        "header_id",
        size("names").alias("field_count"),
        all_of(
            array_contains("names", header) for header in layout.needed_headers
        ).alias("complete"),
        *(
            (array_position("names", layout.header(name)) - 1)
            .cast("int")
            .alias(f"{name}_index")
            for name in layout.schema.names
        ),
    )


@reusable
def _build_parsing_steps(layout: ExportLayout) -> tuple[dict[str, Column], ...]:
    """Build the ordered ``withColumns`` steps: split the line, extract fields, cast them, set the rejection reason."""
    names = layout.schema.names
    numeric_cols = [
        column.name for column in layout.schema if column.dataType != StringType()
    ]
    reason = (
        when(~col("complete"), "missing_column")
        .when(col("line_text") == "", "blank_line")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "malformed")
        .when(
            any_of(isnotnull(f"{name}_field") & isnull(name) for name in numeric_cols),
            "bad_number",
        )
    )
    return (
        {"fields": split_fields(col("line_text"))},
        {f"{name}_field": unquote(get("fields", f"{name}_index")) for name in names},
        {f"{name}_field": null_if_token(col(f"{name}_field")) for name in names},
        {
            name: parse_field(col(f"{name}_field"), layout.schema[name].dataType)
            for name in names
        },
        {"reason": reason},
    )


def select_valid_rows(parsed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed.filter(isnull("reason")).select("line_id", *layout.schema.names)


def rejected_lines(parsed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the rejected lines with their original text, file name and rejection reason."""
    source = lit(layout.source).alias("source")
    return parsed.filter(isnotnull("reason")).select(
        source, "line_id", "file_name", "line_text", "reason"
    )
