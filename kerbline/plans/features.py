"""Feature engineering on the merged table: sampling, train/test splits, encoding, feature vectors and SMOTE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from kerbline.models.experiment import EXAMPLE_COLUMNS, Examples
from kerbline.operators.encoding import fit_category_codes, model_data, with_features
from kerbline.operators.neighbors import APPROXIMATE_CELL_PROBES
from kerbline.operators.ranking import with_row_keys
from kerbline.operators.sampling import sample_per_group, split_groups, split_rows
from kerbline.operators.smote import class_balance, find_minority_neighbors, oversample
from kerbline.plans import inputs
from kerbline.plans.cleaning import get_or_build_cleaned_warehouse, read_merged
from kerbline.schemas import (
    LABEL_ENCODED_COLUMNS,
    MERGED_KEY,
    MODEL_DATA_SCHEMA,
    SEVERITY_COLUMN,
)
from kerbline.sources.scratch import materialize, release
from kerbline.sources.warehouse import CSV, Warehouse

ROWS_PER_BOROUGH = 50_000
SAMPLE_CAPS = (2000, ROWS_PER_BOROUGH)

# Columns of the merged table needed to build labelled examples.
MODEL_INPUT_COLUMNS = (
    "person_key",
    "collision_id",
    "crash_date",
    "person_age",
    *LABEL_ENCODED_COLUMNS,
)

_SPLIT_COLUMNS = (*MERGED_KEY, "collision_id", SEVERITY_COLUMN)


def examples(spark: SparkSession, data_dir: str) -> Examples:
    """Encode all merged rows from ``data_dir`` as labels and feature vectors."""
    merged = inputs.materialize_merged(spark, data_dir, MODEL_INPUT_COLUMNS)
    encoded = Examples.of(merged)
    release(merged)
    return encoded


def load_modelling_rows(warehouse: Warehouse, sampled: bool = False) -> DataFrame:
    """Load the merged table or its sample for repeated scans, adding a ``row_key`` for randomized steps.

    The key is needed because ``person_key`` can be null or duplicated in CSV exports.
    """
    merged = read_merged(warehouse, sampled)
    if sampled or warehouse.require("merged_data").endswith(CSV):
        merged = materialize(merged)
    return with_row_keys(merged, "person_key", within=["borough"])


def store_model_data(
    warehouse: Warehouse, rows: DataFrame, file_format: str = CSV
) -> None:
    """Write an encoded per-borough sample to ``location_model_data`` and its sizes to ``drawn_per_borough``."""
    sample = materialize(
        sample_per_group(rows, ["borough"], ["row_key", "borough"], ROWS_PER_BOROUGH)
    )
    warehouse.replace("location_model_data", model_data(sample), file_format)
    sizes = sample.groupBy("borough").agg(
        count("*").alias("drawn_rows"), F.max("group_rows").alias("merged_rows")
    )
    warehouse.replace("drawn_per_borough", sizes)
    release(sample)


def build_model_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write up to 50,000 merged rows per borough as CSV, with category codes and calendar features.

    If given, ``output_dir`` must contain the cleaning stage's merged table, which is read but not modified.
    """
    warehouse = get_or_build_cleaned_warehouse(spark, data_dir, output_dir)
    store_model_data(warehouse, load_modelling_rows(warehouse))
    return warehouse.read("location_model_data", MODEL_DATA_SCHEMA)


def sample_per_borough(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = SAMPLE_CAPS
) -> DataFrame:
    """Sample each borough's merged rows uniformly for each ``cap``; smaller samples are subsets of larger ones."""
    columns = ["borough", "person_key", "collision_id", "crash_date", SEVERITY_COLUMN]
    sample = sample_per_group(
        inputs.materialize_merged(spark, data_dir, columns),
        ["borough"],
        MERGED_KEY,
        max(caps),
    )
    capped = sample.withColumn("cap", explode(lit(list(caps)))).filter(
        col("row_no") <= col("cap")
    )
    return capped.select("cap", *columns, col("group_rows").alias("borough_rows"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the merged rows into exactly 70% training and 30% test rows."""
    merged = inputs.materialize_merged(spark, data_dir, _SPLIT_COLUMNS)
    return merged.withColumn("split", split_rows(merged, MERGED_KEY).side)


def split_by_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the merged rows by ``collision_id`` so that no crash leaks between the training and test sets."""
    merged = inputs.materialize_merged(spark, data_dir, _SPLIT_COLUMNS)
    return merged.withColumn("split", split_groups(merged, ["collision_id"]).side)


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table for encoding and decoding the severity and the seven categorical features."""
    category_codes = fit_category_codes(inputs.merged(spark, data_dir))
    return Warehouse(spark, output_dir).replace_and_read(
        "category_dictionary", category_codes
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every merged row as the label and ten-element feature vector used to train the classifiers."""
    merged = inputs.materialize_merged(spark, data_dir, MODEL_INPUT_COLUMNS)
    return with_features(merged, materialize(fit_category_codes(merged))).select(
        *EXAMPLE_COLUMNS
    )


def smote_neighbors(
    spark: SparkSession, data_dir: str, visits: int | None = None
) -> DataFrame:
    """Find the five nearest same-class neighbours of every row in the minority severity classes."""
    neighbor = col("neighbor")
    return find_minority_neighbors(
        examples(spark, data_dir).rows, MERGED_KEY, visits=visits
    ).select(
        *MERGED_KEY,
        "neighbor_no",
        SEVERITY_COLUMN,
        *(neighbor[key].alias(f"neighbor_{key}") for key in MERGED_KEY),
        neighbor["squared_distance"].alias("squared_distance"),
    )


def smote_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``smote_neighbors`` at a bounded cost per row for large classes; most neighbours are exact."""
    return smote_neighbors(spark, data_dir, APPROXIMATE_CELL_PROBES)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all examples plus synthetic SMOTE examples that bring every class up to the majority class size."""
    neighbor_key_columns = [f"neighbor_{key}" for key in MERGED_KEY]
    balanced = oversample(examples(spark, data_dir).rows, MERGED_KEY)
    return balanced.select(
        SEVERITY_COLUMN,
        "synthetic",
        *MERGED_KEY,
        *neighbor_key_columns,
        "gap",
        "features",
    )


def smote_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each severity's row count and share before and after oversampling, from the oversampled table."""
    return class_balance(
        oversample(examples(spark, data_dir).rows, MERGED_KEY), SEVERITY_COLUMN
    )
