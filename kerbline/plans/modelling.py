"""Modelling stage: train, evaluate, inspect and apply severity classifiers."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from kerbline.functions.severity import SEVERITIES
from kerbline.models.classifiers import (
    FOREST_DEPTH,
    fit_boosted_trees,
    fit_forest,
    fit_logistic,
)
from kerbline.models.experiment import (
    EXAMPLE_COLUMNS,
    Examples,
    Holdout,
    cross_validate,
    compute_confusion_counts,
    grid_search_forests,
)
from kerbline.models.inspection import coefficient_table, importance_table
from kerbline.models.risk import (
    PROBABILITY_COLUMNS,
    fit_risk_model,
    with_risk_probabilities,
)
from kerbline.models.saved import SeverityModel
from kerbline.operators.crashes import location_data
from kerbline.operators.encoding import fit_category_codes, with_features
from kerbline.operators.evaluation import (
    classification_report,
    count_outcomes,
    build_confusion_matrix,
    compute_overall_metrics,
)
from kerbline.operators.persons import compute_mean_age, merged_data, person_detail
from kerbline.plans import inputs
from kerbline.plans.cleaning import get_or_build_cleaned_warehouse
from kerbline.plans.features import MODEL_INPUT_COLUMNS, examples, load_modelling_rows
from kerbline.plans.ingest import EXPORTS, load_export
from kerbline.schemas import SEVERITY_COLUMN
from kerbline.session import run_concurrently
from kerbline.sources.csv_exports import read_export
from kerbline.sources.scratch import materialize, release
from kerbline.sources.tables import read_table, create_small_df
from kerbline.sources.warehouse import Warehouse

FitFunction = Callable[[DataFrame], Transformer | None]

# Models that score new crashes are trained on crashes before this date.
SCORING_START_DATE = date(2024, 1, 1)

# Limit the depth to avoid overfitting the synthetic rows.
BALANCED_FOREST_DEPTH = 5

_fit_shallow_forest = partial(fit_forest, max_depth=BALANCED_FOREST_DEPTH)

# Models compared in the experiment, keyed by the name their scores are stored under.
UNBALANCED_MODELS = {"severity_random_forest": fit_forest}
BALANCED_MODELS = {
    "severity_random_forest_smote": _fit_shallow_forest,
    "severity_regression": fit_logistic,
}


def _oversample_training_rows(warehouse: Warehouse, holdout: Holdout) -> DataFrame:
    """Oversample the training set and report the class counts before and after."""
    original_weight = when(~col("synthetic"), col("weight"))
    counts = (
        holdout.balanced.groupBy(SEVERITY_COLUMN)
        .agg(F.sum(original_weight), F.sum("weight"))
        .collect()
    )
    warehouse.report(
        "class_balance",
        {
            label: {"before": before, "after": after}
            for label, before, after in sorted(counts)
        },
    )
    return holdout.balanced


def _fit_and_evaluate(
    holdout: Holdout, models: Mapping[str, FitFunction], train_df: DataFrame
) -> DataFrame:
    """Fit the models concurrently and return each model's confusion counts on the test set."""

    def evaluate_model(name: str) -> DataFrame:
        counts_df = compute_confusion_counts(
            models[name](train_df), holdout.test, holdout.dictionary
        )
        return materialize(counts_df).withColumn("model_name", lit(name))

    outcome_dfs = run_concurrently(
        train_df.sparkSession, [partial(evaluate_model, name) for name in models]
    )
    return reduce(DataFrame.unionByName, outcome_dfs)


def store_experiment(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Evaluate the models on one holdout split and write ``confusion_matrices``, ``class_reports`` and ``model_scores``."""
    holdout = Holdout(Examples.of(rows.withColumn("person_key", col("row_key"))))
    unbalanced_df, balanced_df = run_concurrently(
        warehouse.spark,
        [
            lambda: _fit_and_evaluate(holdout, UNBALANCED_MODELS, holdout.train),
            lambda: _fit_and_evaluate(
                holdout, BALANCED_MODELS, _oversample_training_rows(warehouse, holdout)
            ),
        ],
    )
    release(holdout.examples.rows, holdout.balanced)
    outcomes_df = unbalanced_df.unionByName(balanced_df)
    group_keys = ["model_name"]
    warehouse.replace(
        "confusion_matrices", build_confusion_matrix(outcomes_df, group_keys)
    )
    warehouse.replace("class_reports", classification_report(outcomes_df, group_keys))

    def count_cases(actual: str, predicted: str) -> Column:
        matches_cell = (col("actual") == actual) & (col("predicted") == predicted)
        return F.sum(when(matches_cell, col("cases")).otherwise(0))

    model_names_df = create_small_df(
        warehouse.spark,
        [(name,) for name in UNBALANCED_MODELS | BALANCED_MODELS],
        "model_name string",
    )
    counts_df = (
        model_names_df.join(outcomes_df, group_keys, "left")
        .groupBy(*group_keys)
        .agg(
            lit(holdout.split.train_keys).cast("bigint").alias("train_rows"),
            lit(holdout.split.test_keys).cast("bigint").alias("test_rows"),
            array(
                *(count_cases(*pair) for pair in product(SEVERITIES, repeat=2))
            ).alias("confusion"),
        )
    )
    scores_df = counts_df.join(
        compute_overall_metrics(outcomes_df, group_keys).drop("cases"),
        group_keys,
        "left",
    ).fillna(0.0)
    return warehouse.replace_and_read("model_scores", scores_df)


def run_severity_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a baseline random forest with a shallow forest and a logistic regression trained on oversampled data.

    All models share one test set. If given, ``output_dir`` must contain the cleaning stage's merged table,
    which is read but not modified.
    """
    warehouse = get_or_build_cleaned_warehouse(spark, data_dir, output_dir)
    return store_experiment(warehouse, load_modelling_rows(warehouse))


def forest_severity(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Predict test set severity with a random forest trained without resampling."""
    holdout = Holdout(examples(spark, data_dir))
    return holdout.all_rows(fit_forest(holdout.train, max_depth=max_depth))


def forest_smote_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set severity with a shallow random forest trained on oversampled data."""
    holdout = Holdout(examples(spark, data_dir))
    return holdout.all_rows(
        _fit_shallow_forest(
            _oversample_training_rows(Warehouse(spark, output_dir), holdout)
        )
    )


def logistic_smote_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set severity with a logistic regression trained on oversampled data."""
    holdout = Holdout(examples(spark, data_dir))
    return holdout.all_rows(
        fit_logistic(_oversample_training_rows(Warehouse(spark, output_dir), holdout))
    )


def boosted_trees_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set severity with boosted trees, using class weights instead of oversampling."""
    holdout = Holdout(examples(spark, data_dir))
    return holdout.all_rows(fit_boosted_trees(holdout.train))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on all rows; empty with fewer than two classes."""
    dataset = examples(spark, data_dir)
    classes = dataset.class_names()
    return coefficient_table(
        spark, fit_logistic(dataset.rows) if len(classes) > 1 else None, classes
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by their importance in a random forest fitted on all rows."""
    return importance_table(spark, fit_forest(examples(spark, data_dir).rows))


def cross_validate_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation grouped by crash, write ``fold_scores`` and return out-of-fold predictions."""
    predictions_df = cross_validate(examples(spark, data_dir))
    scores_df = compute_overall_metrics(
        count_outcomes(predictions_df.dropna(subset="predicted"), ["fold"]), ["fold"]
    )
    Warehouse(spark, output_dir).report(
        "fold_scores", [row.asDict() for row in sorted(scores_df.collect())]
    )
    return predictions_df


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid search tree count and depth on a validation set; evaluate only the best model on the test set."""
    return grid_search_forests(Holdout(examples(spark, data_dir)), tree_counts, depths)


def crash_risk_probabilities(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict severity probabilities for located crashes on or after ``score_from``, training on earlier crashes."""
    locations_df = materialize(inputs.locations(spark, data_dir))
    in_scoring_period = col("crash_date") >= score_from
    scored_df = with_risk_probabilities(
        fit_risk_model(locations_df.filter(~in_scoring_period)),
        locations_df.filter(in_scoring_period),
    )
    return scored_df.select(
        "collision_id",
        "borough",
        col(SEVERITY_COLUMN).alias("actual"),
        *PROBABILITY_COLUMNS
    )


def train_model(
    merged_df: DataFrame, persons_df: DataFrame, learn_from: Column | None = None
) -> SeverityModel:
    """Fit a random forest on a materialized merged table, optionally filtered by ``learn_from``.

    Category codes and the mean age are computed from all rows, regardless of the filter.
    """
    category_codes_df = materialize(fit_category_codes(merged_df))
    train_df = with_features(
        merged_df if learn_from is None else merged_df.filter(learn_from),
        category_codes_df,
    )
    return SeverityModel(
        fit_forest(train_df.select(*EXAMPLE_COLUMNS)),
        category_codes_df,
        compute_mean_age(persons_df),
    )


def train_and_save(warehouse: Warehouse, data_dir: str) -> SeverityModel:
    """Fit the severity model on all merged rows from ``data_dir`` and save it."""
    merged_df = inputs.materialize_merged(
        warehouse.spark, data_dir, MODEL_INPUT_COLUMNS
    )
    model = train_model(merged_df, read_table(warehouse.spark, data_dir, "persons"))
    model.save(warehouse)
    return model


def score_export(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Clean a new CSV export, score it with the saved model and write the ``predictions`` table."""
    spark = warehouse.spark
    loaders = [
        partial(load_export, warehouse, read_export(spark, data_dir, layout), layout)
        for layout in EXPORTS
    ]
    model, crashes_df, persons_df = run_concurrently(
        spark, [partial(SeverityModel.load, warehouse), *loaders]
    )
    merged_df = merged_data(
        location_data(crashes_df, inputs.load_borough_index(spark, data_dir)),
        person_detail(persons_df),
    )
    scored_df = model.score(merged_df).select(
        "person_key", "collision_id", "borough", "actual", "unseen", "predicted"
    )
    return warehouse.replace_and_read("predictions", scored_df)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the severity model, then reload it and score the CSV export."""
    warehouse = Warehouse(spark, output_dir)
    train_and_save(warehouse, data_dir)
    return score_export(warehouse, data_dir)
