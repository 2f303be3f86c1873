"""Jobs that evaluate classifiers from the prediction log, per run and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.functions.severity import SEVERITIES
from kerbline.operators.evaluation import (
    classification_report,
    count_outcomes,
    decode_prediction_log,
    build_confusion_matrix,
    compute_overall_metrics,
    rank_models,
    get_valid_predictions,
    pivot_confusion_matrix,
)
from kerbline.sources.tables import read_table

MODEL_RUN_KEY = ("run_name", "model_name")


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_outcomes(
        get_valid_predictions(
            read_table(spark, data_dir, "prediction_log"), MODEL_RUN_KEY
        ),
        MODEL_RUN_KEY,
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction log, decode severity codes to names, and add a ``correct`` flag."""
    predictions = (
        read_table(spark, data_dir, "prediction_log").drop("logged_at").distinct()
    )
    is_correct = (col("actual") == col("predicted")).alias("correct")
    return decode_prediction_log(predictions).select(
        "log_id", *MODEL_RUN_KEY, "case_id", "actual", "predicted", is_correct
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per actual and predicted severity, with one row per cell, including zero-count cells."""
    return build_confusion_matrix(_load_outcome_counts(spark, data_dir), MODEL_RUN_KEY)


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the confusion matrix for plotting: one row per actual severity, one column per predicted severity."""
    renames = {
        name: f"predicted_{name.lower().replace(' ', '_')}" for name in SEVERITIES
    }
    return pivot_confusion_matrix(
        _load_outcome_counts(spark, data_dir), SEVERITIES, MODEL_RUN_KEY
    ).withColumnsRenamed(renames)


def macro_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1, which weight all classes equally."""
    return compute_overall_metrics(_load_outcome_counts(spark, data_dir), MODEL_RUN_KEY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per severity, plus accuracy, macro and weighted average rows."""
    return classification_report(_load_outcome_counts(spark, data_dir), MODEL_RUN_KEY)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by macro F1 on the cases they all scored, so no model benefits from skipping cases."""
    return rank_models(read_table(spark, data_dir, "prediction_log"))
