"""Read and write CSV folders whose files share a header. For raw exports with mixed layouts, see ``csv_exports``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from kerbline.errors import require_columns
from kerbline.functions.columns import named
from kerbline.functions.csv_text import INFERRED_TYPES, infer_type_index, null_if_token
from kerbline.functions.dates import parse_date
from kerbline.sources import filesystem

# RFC 4180: preserve whitespace and allow line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 500_000


def normalize_headers(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files with headers. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, lineSep="\n"
    )


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader that validates each file's header and fails on malformed records."""
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that cannot occur in the data.
    return spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly: null-like values, such as a category named "None", stay strings."""
    return _create_csv_reader(spark).csv(
        filesystem.literal(folder), schema, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dates: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or folder, matching the columns of ``schema`` by header name.

    Without a schema, all columns are read: those in ``dates`` are parsed as dates and the rest are inferred as the
    narrowest of bigint, double and string. Tokens such as ``N/A`` become null, and any other value that
    cannot be cast to its type fails the job.
    """
    filesystem.require_input(spark, path, "a CSV file or folder")
    raw_df = normalize_headers(_create_csv_reader(spark).csv(filesystem.literal(path)))
    string_df = raw_df.select(
        *(null_if_token(named(name)).alias(name) for name in raw_df.columns)
    )
    schema = schema or _infer_schema(string_df, dates)
    require_columns(string_df.columns, schema.names, path)
    return string_df.select(
        *(
            _cast_column(named(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def _cast_column(column: Column, data_type: DataType) -> Column:
    if data_type == DateType():
        return parse_date(column, strict=True)
    if data_type == IntegerType():
        # Cast via double, since tools without nullable integers write counts as "2.0".
        return column.cast("double").cast("int")
    return column.cast(data_type)


def _infer_schema(string_df: DataFrame, dates: Sequence[str]) -> StructType:
    """Infer column types. Spark's inference supports only one null token and would type ``N/A`` columns as string."""
    type_indexes = string_df.agg(
        *(F.max(infer_type_index(named(name))) for name in string_df.columns)
    ).first()
    schema = StructType()
    for name, type_index in zip(string_df.columns, type_indexes):
        schema.add(
            name,
            (
                DateType()
                if name in dates
                else INFERRED_TYPES[-1 if type_index is None else type_index]
            ),
        )
    return schema
