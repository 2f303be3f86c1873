"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.errors import require_columns
from kerbline.sources.tables import read_with_source_schema

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, raising an error if the table or a required column is missing."""
    table = read_with_source_schema(spark, data_dir, name)
    require_columns(table.columns, REQUIRED_COLUMNS[name], f"The table {name}")
    return table
