"""Logistic regression over hashed word features, with non-negative word weights.

Because word weights cannot be negative, padding a toxic passage with benign words cannot hide it. Regularization
keeps most weights at zero, so long benign texts do not accumulate noise.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.word_arrays import positions, run_starts

# Feature selection threshold: how many standard deviations a feature's count in positive rows must be above chance.
MIN_Z_SCORE = 3.0

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.2


class Features(NamedTuple):
    """Sparse features as ``(row, key, value)`` triples sorted by key, plus a ``dense`` feature matrix."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    def with_column(self, column: np.ndarray) -> "Features":
        """Return a copy with ``column`` appended as a dense feature."""
        return self._replace(dense=np.column_stack([self.dense, column]))


class LinearModel(NamedTuple):
    """Model weights for the sorted sparse feature ``keys`` and for the dense features."""

    keys: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        starts = np.searchsorted(features.keys, self.keys)
        counts = np.searchsorted(features.keys, self.keys, side="right") - starts
        matched_idx = np.repeat(starts, counts) + positions(counts)
        terms = np.repeat(self.weights, counts) * features.values[matched_idx]
        sparse_logits = np.bincount(
            features.rows[matched_idx], terms, len(features.dense)
        )
        return _sigmoid(
            sparse_logits + features.dense @ self.dense_weights + self.intercept
        )


def constant_model(is_positive: bool, num_dense: int) -> LinearModel:
    """Return a model that predicts the same class with probability 1 for every input."""
    return LinearModel(
        np.zeros(0, np.int32),
        np.zeros(0),
        np.zeros(num_dense),
        np.inf if is_positive else -np.inf,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _informative_feature_mask(features: Features, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the triples that are in labelled rows and whose key is associated with the positive class."""
    starts = run_starts(features.keys)
    is_labelled = ~np.isnan(labels)[features.rows]
    counts = np.add.reduceat(is_labelled, starts, dtype=np.int32)
    positive_counts = np.add.reduceat(
        (labels == 1)[features.rows], starts, dtype=np.int32
    )
    base_rate = np.nanmean(labels)
    z_scores = (positive_counts - counts * base_rate) / np.sqrt(
        np.maximum(counts, 1) * base_rate * (1 - base_rate)
    )
    return is_labelled & np.repeat(
        z_scores >= MIN_Z_SCORE, np.diff(starts, append=len(is_labelled))
    )


def fit_linear(features: Features, labels: np.ndarray, reg_param: float) -> LinearModel:
    """Fit a model using projected Adam on the elastic-net loss. Labels are 0 or 1; rows labelled NaN are ignored.

    If only one class is present, return a constant model for that class. If no rows are labelled, it predicts 0.
    """
    is_labelled = ~np.isnan(labels)
    is_positive = labels == 1
    num_dense = features.dense.shape[1]
    if not 0 < is_positive.sum() < is_labelled.sum():
        return constant_model(is_positive.any(), num_dense)

    is_informative = _informative_feature_mask(features, labels)
    rows = features.rows[is_informative]
    values = features.values[is_informative]
    keys, columns = np.unique(features.keys[is_informative], return_inverse=True)
    dense_mean = features.dense[is_labelled].mean(axis=0)
    dense = np.column_stack([features.dense - dense_mean, np.ones(len(labels))])

    weights, first_moment, second_moment = np.zeros((3, len(keys) + num_dense + 1))
    sparse_weights = weights[: len(keys)]
    dense_weights = weights[len(keys) :]
    for step in range(1, _NUM_ITERATIONS + 1):
        logits = (
            np.bincount(rows, sparse_weights[columns] * values, len(labels))
            + dense @ dense_weights
        )
        errors = (_sigmoid(logits) - is_positive) * is_labelled
        sparse_grad = np.bincount(
            columns, errors[rows] * values, len(keys)
        ) + reg_param * (1 + sparse_weights / 10)
        grad = np.concatenate(
            [sparse_grad, errors @ dense + np.append(reg_param * dense_weights[:-1], 0)]
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * update
        np.maximum(sparse_weights, 0, out=sparse_weights)

    is_nonzero = sparse_weights > 0
    intercept = dense_weights[-1] - dense_mean @ dense_weights[:-1]
    return LinearModel(
        keys[is_nonzero],
        sparse_weights[is_nonzero],
        dense_weights[:-1],
        float(intercept),
    )
