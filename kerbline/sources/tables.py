"""Read input tables. Each is a Parquet file or folder named ``<table>.parquet`` in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline import schemas
from kerbline.errors import require_columns
from kerbline.sources import filesystem

INPUT_SCHEMAS = {
    "crashes": schemas.CRASHES_SCHEMA,
    "persons": schemas.PERSONS_SCHEMA,
    "boroughs": schemas.BOROUGHS_SCHEMA,
    "zone_features": schemas.ZONE_FEATURES_SCHEMA,
    "crash_csv_lines": schemas.CSV_LINES_SCHEMA,
    "person_csv_lines": schemas.CSV_LINES_SCHEMA,
    "crash_amendments": schemas.CRASH_AMENDMENTS_SCHEMA,
    "prediction_log": schemas.PREDICTION_LOG_SCHEMA,
}

# Cap the micro-batch size so that a stream interrupted while processing a backlog loses little work.
MAX_BYTES_PER_BATCH = 64 * 2**30


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in the data directory."""
    return filesystem.exists(spark, filesystem.child(data_dir, f"{name}.parquet"))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table; raise if it does not exist."""
    path = filesystem.child(data_dir, f"{name}.parquet")
    filesystem.require_input(spark, path, f"the table {name}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        filesystem.literal(table_path(spark, data_dir, name))
    )


def read_with_source_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its Parquet files."""
    return spark.read.parquet(filesystem.literal(table_path(spark, data_dir, name)))


def validate_required_columns(
    spark: SparkSession, data_dir: str, name: str, required_cols: Sequence[str]
) -> None:
    """Raise if an input table lacks required columns, which the declared schema would silently read as null."""
    require_columns(
        read_with_source_schema(spark, data_dir, name).columns,
        required_cols,
        f"The table {name}",
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    table_path(spark, data_dir, name)
    # The file source requires a folder or a glob; a single-name glob also matches a table stored as one file.
    pattern = filesystem.child(filesystem.literal(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Using Arrow avoids a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
