"""Accuracy tests for the modelling jobs, evaluated on held-out rows of the sample dataset."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from kerbline.functions.severity import SEVERITIES
from kerbline.models.risk import PROBABILITY_COLUMNS
from kerbline.plans import modelling
from kerbline.plans.cleaning import get_or_build_cleaned_warehouse
from kerbline.plans.cleaning_sql import LOCATION_ROWS, MERGED_EXPORT_ROWS, MERGED_ROWS
from kerbline.plans.features_sql import FEATURE_VECTORS
from kerbline.plans.reports import forecast_daily_crashes
from kerbline.plans.reports_sql import DAILY_ROLLING_MEANS
from kerbline.schemas import CATEGORICAL_FEATURES, FEATURE_COLUMNS
from kerbline.streaming.scoring import stream_score_severity
from tests.comparison import collect_sorted_rows, run_sql

REPORTING_JOBS = (
    modelling.run_severity_experiment,
    modelling.cross_validate_forest,
    modelling.score_with_saved_model,
)


def parametrize_job(job):
    """Parametrize a test with the job whose output the ``result`` fixture returns."""
    return pytest.mark.parametrize("job", [job])


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return get_or_build_cleaned_warehouse(spark, sample_dir, output_dir=None)


@pytest.fixture(scope="module")
def runs(spark, sample_dir, warehouse, selected_jobs):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small tables."""
    job_kwargs = {job: {"output_dir": warehouse.folder} for job in REPORTING_JOBS}
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(job, spark, sample_dir, **job_kwargs.get(job, {}))
            for job in selected_jobs
        }


@pytest.fixture
def result(runs, job):
    return runs[job].result()


@pytest.fixture(scope="module")
def examples(sample_dir):
    rows = run_sql(FEATURE_VECTORS, sample_dir).to_pandas()
    return rows.assign(features=rows.features.map(tuple), actual=rows.accident_severity)


def compute_confusion_metrics(matrix):
    true_positives = np.diag(matrix)
    actual = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    return {
        "accuracy": true_positives.sum() / matrix.sum(),
        "macro_precision": np.mean(true_positives / np.maximum(predicted, 1)),
        "macro_recall": np.mean(true_positives / np.maximum(actual, 1)),
        "macro_f1": np.mean(2 * true_positives / (actual + predicted)),
    }


def scores(rows):
    classes = sorted({*rows.actual, *rows.predicted})
    return compute_confusion_metrics(
        pd.crosstab(rows.actual, rows.predicted)
        .reindex(classes, columns=classes)
        .fillna(0)
        .values
    )


def assert_beats_majority_baseline(rows):
    assert scores(rows)["accuracy"] > rows.actual.value_counts(normalize=True).max()


def validate_and_get_holdout_rows(result, examples):
    """Check the invariants shared by all holdout jobs and return the test rows."""
    rows = result.toPandas().merge(examples, validate="one_to_one")
    test_rows = rows[rows.split == "test"]
    assert len(rows) == len(examples) and len(test_rows) == -(-3 * len(rows) // 10)
    assert (rows.predicted.notna() == (rows.split == "test")).all()
    assert test_rows.groupby("features").predicted.nunique().max() == 1
    return test_rows


@parametrize_job(modelling.forest_severity)
def test_forest_severity(result, examples):
    test_rows = validate_and_get_holdout_rows(result, examples)
    assert_beats_majority_baseline(test_rows)
    assert scores(test_rows)["macro_f1"] >= 0.38


@pytest.mark.parametrize(
    ("job", "least_recall"),
    [
        (modelling.forest_smote_severity, 0.38),
        (modelling.logistic_smote_severity, 0.32),
        (modelling.boosted_trees_severity, 0.42),
    ],
)
def test_imbalance_aware_models_predict_all_classes_and_meet_min_recall(
    result, examples, least_recall
):
    test_rows = validate_and_get_holdout_rows(result, examples)
    assert test_rows.predicted.nunique() == 4
    assert scores(test_rows)["macro_recall"] >= least_recall


@parametrize_job(modelling.run_severity_experiment)
def test_experiment_evaluates_three_models_on_same_holdout(result, examples, warehouse):
    results = result.orderBy("model_name").collect()
    baseline_forest, balanced_forest, regression = results
    assert (
        baseline_forest.macro_f1 >= 0.38
        and balanced_forest.macro_recall >= 0.38
        and regression.macro_recall >= 0.32
    )
    confusion_df = warehouse.read("confusion_matrices")
    for model in results:
        matrix = np.reshape(model.confusion, (4, 4))
        assert matrix.sum() == model.test_rows == len(examples) - model.train_rows
        assert (
            matrix.sum(axis=1)
            == np.reshape(baseline_forest.confusion, (4, 4)).sum(axis=1)
        ).all()
        assert all(
            model[name] == pytest.approx(value)
            for name, value in compute_confusion_metrics(matrix).items()
        )
        assert [
            row[-1]
            for row in collect_sorted_rows(
                confusion_df.filter(col("model_name") == model.model_name)
            )
        ] == model.confusion
    assert warehouse.read("class_reports").count() == 3 * 7
    before, after = zip(
        *(counts.values() for counts in warehouse.read_report("class_balance").values())
    )
    assert sum(before) == baseline_forest.train_rows and set(after) == {max(before)}


def _compute_regularized_loss(weights, design, labels):
    margins = design @ weights.T
    normalisers = np.logaddexp.reduce(margins, axis=1)
    loss = (normalisers - margins[np.arange(len(labels)), labels]).sum() + (
        weights[:, 1:] ** 2
    ).sum() / 2
    return loss, np.exp(margins - normalisers[:, None])


def _compute_min_loss(design, labels):
    """Return the minimum regularized loss, using Newton's method with step halving from zero weights."""
    num_classes = labels.max() + 1
    num_terms = design.shape[1]
    weights = np.zeros((num_classes, num_terms))
    penalty_mask = np.tile(np.arange(num_terms) > 0, (num_classes, 1))
    for _ in range(20):
        loss, probabilities = _compute_regularized_loss(weights, design, labels)
        gradient = (
            probabilities - np.eye(num_classes)[labels]
        ).T @ design + weights * penalty_mask
        curvature = probabilities[:, :, None] * (
            np.eye(num_classes) - probabilities[:, None, :]
        )
        hessian = np.block(
            [
                [design.T * curvature[:, a, b] @ design for b in range(num_classes)]
                for a in range(num_classes)
            ]
        )
        step = np.linalg.lstsq(
            hessian + np.diag(penalty_mask.ravel()), gradient.ravel()
        )[0].reshape(weights.shape)
        while _compute_regularized_loss(weights - step, design, labels)[0] > loss:
            step /= 2
        weights -= step
    return _compute_regularized_loss(weights, design, labels)[0]


@parametrize_job(modelling.logistic_coefficients)
def test_logistic_coefficients_minimize_regularized_loss(result, examples):
    coefficients = result.toPandas()
    weights = coefficients.pivot(
        index="accident_severity", columns="term", values="coefficient"
    )[["intercept", *FEATURE_COLUMNS]]
    design = np.array([(1, *vector) for vector in examples.features], float)
    labels = examples.label.to_numpy()
    assert weights.intercept.sum() == pytest.approx(0, abs=1e-9)
    loss, _ = _compute_regularized_loss(weights.to_numpy(), design, labels)
    assert loss == pytest.approx(_compute_min_loss(design, labels), rel=1e-3)


@parametrize_job(modelling.forest_feature_importance)
def test_feature_importance_ranks_bodily_injury_in_top_three(result):
    importances = result.toPandas().set_index("feature")
    assert tuple(importances.sort_values("feature_no").index) == FEATURE_COLUMNS
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing
    rank = importances.importance_rank
    assert (
        rank["bodily_injury"] <= 3
        and rank["contributing_factor_vehicle_1"] < rank["is_weekend"]
    )


@parametrize_job(modelling.cross_validate_forest)
def test_cross_validation_assigns_each_crash_to_one_fold(result, examples, warehouse):
    rows = result.toPandas()
    assert len(rows.merge(examples, validate="one_to_one")) == len(examples)
    crashes = rows.drop_duplicates(["collision_id", "fold"])
    assert crashes.collision_id.is_unique and np.ptp(crashes.fold.value_counts()) <= 1
    assert scores(rows)["macro_f1"] >= 0.35
    reported_f1 = {
        entry["fold"]: entry["macro_f1"]
        for entry in warehouse.read_report("fold_scores")
    }
    assert reported_f1 == pytest.approx(
        {fold: scores(rows[rows.fold == fold])["macro_f1"] for fold in range(1, 6)}
    )


@parametrize_job(modelling.tune_forest)
def test_tuning_evaluates_only_best_model_on_test_set(result, examples):
    rows = result.collect()
    train_size = len(examples) * 7 // 10
    assert {(row.trees, row.max_depth) for row in rows} == {
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    }
    assert {(row.fit_rows, row.validation_rows) for row in rows} == {
        (train_size * 4 // 5, -(-train_size // 5))
    }
    best = max(rows, key=lambda row: (row.validation_f1, -row.max_depth, -row.trees))
    assert all(row.chosen == (row.test_f1 is not None) == (row is best) for row in rows)
    assert best.test_f1 >= 0.38


@parametrize_job(modelling.score_with_saved_model)
def test_new_export_is_scored_with_training_category_codes(
    result, sample_dir, warehouse
):
    rows = result.toPandas()
    train_rows, export_rows = (
        run_sql(sql, sample_dir).to_pandas()
        for sql in (MERGED_ROWS, MERGED_EXPORT_ROWS)
    )
    unseen = ~pd.concat(
        [export_rows[name].isin(train_rows[name]) for name in CATEGORICAL_FEATURES],
        axis=1,
    ).all(axis=1)
    assert unseen.any() and (rows.unseen == rows.predicted.isna()).all()
    assert Counter(zip(rows.collision_id, rows.unseen)) == Counter(
        zip(export_rows.collision_id, unseen)
    )
    assert_beats_majority_baseline(rows[~rows.unseen])
    assert warehouse.read("predictions").count() == len(rows)


@parametrize_job(stream_score_severity)
def test_streamed_persons_are_scored_by_model_trained_on_earlier_years(
    result, sample_dir
):
    rows = result.toPandas()
    recent = run_sql(
        f"{MERGED_ROWS} WHERE crash_date >= '2024-01-01'", sample_dir
    ).to_pandas()
    assert len(
        rows.merge(
            recent.assign(actual=recent.accident_severity), validate="one_to_one"
        )
    ) == len(recent)
    assert len(rows) == len(recent)
    assert_beats_majority_baseline(rows)


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    forecast = (
        forecast_daily_crashes(spark, large_dir).toPandas().sort_values("crash_date")
    )
    series = (
        run_sql(DAILY_ROLLING_MEANS, large_dir)
        .to_pandas()
        .sort_values("crash_date")
        .crashes.to_numpy()
    )
    assert forecast.crashes.tolist() == series[-364:].tolist()
    baseline_error = np.abs(series[-364:] - series[:-364].mean()).mean()
    assert (forecast.crashes - forecast.forecast).abs().mean() <= 0.75 * baseline_error


@parametrize_job(modelling.crash_risk_probabilities)
def test_crash_risk_log_loss_beats_class_prior_baseline(result, sample_dir):
    location_rows = run_sql(LOCATION_ROWS, sample_dir).to_pandas()
    train_rows = location_rows[pd.to_datetime(location_rows.crash_date).dt.year < 2024]
    rows = result.toArrow().to_pandas()
    probabilities = rows[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (
        len(rows) == len(location_rows) - len(train_rows)
        and probabilities.min() > 0
        and np.allclose(probabilities.sum(axis=1), 1)
    )
    log_loss = -np.log(
        probabilities[np.arange(len(rows)), rows.actual.map(SEVERITIES.index)]
    ).mean()
    assert (
        log_loss
        <= -0.97
        * np.log(
            rows.actual.map(train_rows.accident_severity.value_counts(normalize=True))
        ).mean()
    )
