"""Tests that logistic regression on large training sets converges to the minimum loss in few passes."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from kerbline.models import regression
from kerbline.models.classifiers import fit_logistic, predict
from kerbline.sources.tables import create_small_df

WEIGHTED_EXAMPLES_SCHEMA = "label int, features array<int>, weight bigint"


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per pass over the training data, and make MLlib's ``fit`` fail if it is called."""
    calls, original_loss = [], regression._loss
    monkeypatch.setattr(
        regression, "_loss", lambda *args: calls.append(1) or original_loss(*args)
    )
    monkeypatch.setattr(LogisticRegression, "fit", None)
    return calls


@pytest.mark.parametrize("c", [1.0, 1e-6])
def test_large_regression_converges_in_few_passes(spark, passes, c):
    rng = np.random.default_rng(3)
    labels = np.arange(400) % 4
    features = rng.integers([9, 4, 100, 1], size=(400, 4)) + np.outer(
        labels, [2, 0, -5, 0]
    )
    features[0, 2] = 2000
    weights = rng.integers(10**4, 10**5, size=400)
    train_df = create_small_df(
        spark,
        list(zip(labels.tolist(), features.tolist(), weights.tolist())),
        WEIGHTED_EXAMPLES_SCHEMA,
    )
    model = fit_logistic(train_df, c=c)

    coefficients = model.coefficientMatrix.toArray()
    logits = features @ coefficients.T + model.interceptVector.toArray()
    residuals = (
        np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True) - np.eye(4)[labels]
    ).T * weights
    gradient = np.column_stack(
        [residuals.sum(axis=1), residuals @ features + coefficients / c]
    )
    assert np.abs(gradient).max() < 1e-4 * weights.sum() and len(passes) <= 12
    predicted = {
        tuple(row.features): row.predicted_label
        for row in predict(model, train_df).collect()
    }
    assert predicted == dict(zip(map(tuple, features.tolist()), logits.argmax(axis=1)))


@pytest.mark.parametrize("labels", [(2, 2), (1, 3)])
def test_large_regression_predicts_only_classes_seen_in_training(spark, passes, labels):
    train_df = create_small_df(
        spark,
        [(labels[0], [1, 0], 10**6), (labels[1], [4, 0], 10**6)],
        WEIGHTED_EXAMPLES_SCHEMA,
    )
    test_df = create_small_df(
        spark, [([0, 0],), ([9, 0],), ([None, 0],)], "features array<int>"
    )
    model = fit_logistic(train_df, max_iterations=3)
    assert [row.predicted_label for row in predict(model, test_df).collect()] == [
        *labels,
        None,
    ]
    assert len(passes) <= 4
