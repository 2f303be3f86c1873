"""Jobs that ingest raw CSV exports and export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import parse_date
from kerbline.schemas import FACTOR_COLUMNS
from kerbline.sources.csv_exports import (
    CRASH_EXPORT,
    PERSON_EXPORT,
    ExportLayout,
    select_valid_rows,
    build_header_report,
    infer_column_types,
    parse_lines,
    read_export,
    rejected_lines,
)
from kerbline.sources.csv_files import read_csv
from kerbline.sources.scratch import cached
from kerbline.sources.tables import read_table
from kerbline.sources.warehouse import CSV, Warehouse

EXPORTS = (CRASH_EXPORT, PERSON_EXPORT)


def load_export(
    warehouse: Warehouse, lines: DataFrame, layout: ExportLayout
) -> DataFrame:
    """Write an export's valid rows to ``<source>_rows`` and its invalid lines to ``rejected_<source>_lines``."""
    with cached(parse_lines(lines, layout)) as parsed:
        warehouse.replace(
            f"rejected_{layout.source}_lines", rejected_lines(parsed, layout)
        )
        return warehouse.replace_and_read(
            f"{layout.source}_rows", select_valid_rows(parsed, layout)
        )


def ingest_crash_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crash CSV files into one typed table, regardless of column order, and quarantine invalid lines."""
    lines = read_export(spark, data_dir, CRASH_EXPORT)
    return load_export(Warehouse(spark, output_dir), lines, CRASH_EXPORT)


def ingest_person_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the person CSV files into one typed table, filling missing optional columns with null."""
    lines = read_export(spark, data_dir, PERSON_EXPORT)
    return load_export(Warehouse(spark, output_dir), lines, PERSON_EXPORT)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required, extra and missing columns of each CSV file before ingestion."""
    crash_df, person_df = (
        build_header_report(read_export(spark, data_dir, layout), layout)
        for layout in EXPORTS
    )
    return crash_df.unionByName(person_df)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values for each CSV file, without using a declared schema."""
    crash_df, person_df = (
        infer_column_types(read_export(spark, data_dir, layout), layout.source)
        for layout in EXPORTS
    )
    return crash_df.unionByName(person_df)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected lines of both exports, with their rejection reasons, to one table for correction."""
    crash_df, person_df = (
        rejected_lines(
            parse_lines(read_export(spark, data_dir, layout), layout), layout
        )
        for layout in EXPORTS
    )
    return Warehouse(spark, output_dir).replace_and_read(
        "rejected_lines", crash_df.unionByName(person_df)
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export crashes as CSV and read them back with typed dates.

    Quotes, line breaks, padding and numeric precision are preserved. NaN and tokens such as ``N/A`` become null.
    """
    crashes = read_table(spark, data_dir, "crashes").select(
        "collision_id",
        parse_date("crash_date").alias("crash_date"),
        "latitude",
        "longitude",
        "location_text",
        "on_street_name",
        "cross_street_name",
        *FACTOR_COLUMNS,
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("crash_export", crashes, CSV)
    return read_csv(spark, warehouse.require("crash_export"), crashes.schema)
