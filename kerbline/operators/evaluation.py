"""Classifier evaluation. Predictions are aggregated once, and all metrics are derived from those counts.

A group's classes are the union of its actual and predicted labels. Metrics with a zero denominator are 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from kerbline.functions.numbers import ratio_or_zero
from kerbline.functions.predicates import all_of
from kerbline.functions.severity import SEVERITIES, severity_name
from kerbline.sources.scratch import materialize

CLASS_METRICS = ("precision", "recall", "f1")

# Models whose macro F1 differs by no more than this share a rank.
F1_TOLERANCE = 1e-9


def decode_prediction_log(log_df: DataFrame) -> DataFrame:
    """Add the severity names ``actual`` and ``predicted``. Unknown codes decode to null."""
    return log_df.withColumns(
        {
            "actual": severity_name("actual_code"),
            "predicted": severity_name("predicted_code"),
        }
    )


def _has_known_codes() -> Column:
    return all_of(
        col(column).between(0, len(SEVERITIES) - 1)
        for column in ("actual_code", "predicted_code")
    )


def get_valid_predictions(log_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return decoded log rows with valid actual and predicted codes, deduplicating redelivered rows."""
    valid_df = log_df.filter(_has_known_codes()).select(
        "log_id", *group_by, "actual_code", "predicted_code"
    )
    return decode_prediction_log(valid_df.distinct())


def count_outcomes(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the ``cases`` for each observed pair of ``actual`` and ``predicted``."""
    return predictions.groupBy(*group_by, "actual", "predicted").agg(
        F.count("*").alias("cases")
    )


def build_confusion_matrix(
    outcomes: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix in long format, with one row per label pair, including zero counts."""
    label_pair = struct("actual", "predicted")
    matrices_df = outcomes.groupBy(*group_by).agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("classes"),
        map_from_entries(collect_list(struct(label_pair, "cases"))).alias("filled"),
    )
    cells_df = matrices_df.withColumn("actual", explode("classes")).withColumn(
        "predicted", explode("classes")
    )
    return cells_df.select(
        *group_by,
        "actual",
        "predicted",
        coalesce(col("filled")[label_pair], lit(0)).alias("cases"),
    )


def pivot_confusion_matrix(
    outcomes: DataFrame, classes: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix in wide format, with a row per actual class and a column per predicted class."""
    pivoted_df = (
        build_confusion_matrix(outcomes, group_by)
        .groupBy(*group_by, "actual")
        .pivot("predicted", list(classes))
        .sum("cases")
    )
    return pivoted_df.fillna(0, list(classes))


def compute_class_metrics(
    outcomes: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute actual, predicted and correct case counts, precision, recall and F1 for each ``class``."""
    actual = col("actual")
    predicted = col("predicted")
    cases = col("cases")
    is_actual = col("class") == actual
    is_predicted = col("class") == predicted
    totals_df = (
        outcomes.withColumn("class", explode(array_distinct(array(actual, predicted))))
        .groupBy(*group_by, "class")
        .agg(
            F.sum(when(is_actual, cases).otherwise(0)).alias("actual_cases"),
            F.sum(when(is_predicted, cases).otherwise(0)).alias("predicted_cases"),
            F.sum(when(is_actual & is_predicted, cases).otherwise(0)).alias(
                "correct_cases"
            ),
        )
    )
    return totals_df.withColumns(
        {
            "recall": ratio_or_zero("correct_cases", "actual_cases"),
            "precision": ratio_or_zero("correct_cases", "predicted_cases"),
            "f1": ratio_or_zero(
                col("correct_cases") * 2, col("actual_cases") + col("predicted_cases")
            ),
        }
    )


def _accuracy() -> Column:
    return try_divide(F.sum("correct_cases"), F.sum("actual_cases"))


def compute_overall_metrics(
    outcomes: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and macro-averaged class metrics. MLlib's evaluator would weight them by support instead."""
    macro_averages = (avg(metric).alias(f"macro_{metric}") for metric in CLASS_METRICS)
    grouped_metrics = compute_class_metrics(outcomes, group_by).groupBy(*group_by)
    return grouped_metrics.agg(
        F.sum("actual_cases").alias("cases"),
        _accuracy().alias("accuracy"),
        *macro_averages,
    )


def classification_report(
    outcomes: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return a report with one ``line`` per class, followed by ``accuracy``, ``macro avg`` and ``weighted avg``."""
    support = col("actual_cases")
    total_support = F.sum(support)
    null_score = lit(None).cast("double")

    def build_line(name: Column, scores: Sequence[Column], count: Column) -> Column:
        return struct(
            name.alias("line"),
            *(s.alias(n) for s, n in zip(scores, CLASS_METRICS)),
            count.alias("support"),
        )

    class_lines = collect_list(
        build_line(col("class"), [col(metric) for metric in CLASS_METRICS], support)
    )
    summary_lines = array(
        build_line(
            lit("accuracy"), [null_score, null_score, _accuracy()], total_support
        ),
        build_line(
            lit("macro avg"), [avg(metric) for metric in CLASS_METRICS], total_support
        ),
        build_line(
            lit("weighted avg"),
            [F.sum(support * col(metric)) / total_support for metric in CLASS_METRICS],
            total_support,
        ),
    )
    lines = concat(sort_array(class_lines), summary_lines).alias("lines")
    return (
        compute_class_metrics(outcomes, group_by)
        .groupBy(*group_by)
        .agg(lines)
        .select(*group_by, inline("lines"))
    )


def rank_models(log_df: DataFrame) -> DataFrame:
    """Rank each run's models by macro F1 on the cases they all scored, using each model's latest prediction per case."""
    model_keys = ["run_name", "model_name"]
    latest_codes = [
        max_by(column, "log_id").alias(column)
        for column in ("actual_code", "predicted_code")
    ]
    latest_df = decode_prediction_log(
        log_df.filter(_has_known_codes())
        .groupBy(*model_keys, "case_id")
        .agg(*latest_codes)
    )

    case_window = Window.partitionBy("run_name", "case_id")
    is_correct = col("actual") == col("predicted")
    comparison_df = latest_df.withColumns(
        {
            "models": F.count("*").over(case_window),
            "sole": is_correct & (count_if(is_correct).over(case_window) == 1),
        }
    )
    # Aggregate before filtering to shared cases, so the per-run window processes counts rather than raw predictions.
    run_window = Window.partitionBy("run_name")
    shared_outcomes_df = materialize(
        count_outcomes(comparison_df, [*model_keys, "models", "sole"])
        .withColumn("run_models", size(collect_set("model_name").over(run_window)))
        .filter(col("models") == col("run_models"))
    )
    sole_correct_df = shared_outcomes_df.groupBy(*model_keys).agg(
        F.sum(col("sole").cast("int") * col("cases")).alias("sole_correct")
    )
    higher_f1_scores = F.filter(
        "run_f1s", lambda f1: f1 - col("macro_f1") > F1_TOLERANCE
    )
    return (
        compute_overall_metrics(shared_outcomes_df, model_keys)
        .withColumnRenamed("cases", "shared_cases")
        .join(sole_correct_df, model_keys)
        .withColumn("run_f1s", collect_list("macro_f1").over(run_window))
        .withColumn("f1_rank", size(higher_f1_scores) + 1)
        .drop("run_f1s")
    )
