"""Multinomial logistic regression fitted with Newton's method, for training sets where each pass is expensive.

With few features the full Hessian is small, and using it gives convergence in about ten passes. Each pass is one Spark
job: partitions aggregate the loss, gradient and Hessian, and only the sums are collected to the driver.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, get, lit

from kerbline.models.forest import num_training_partitions
from kerbline.models.training import WeightedExamples
from kerbline.operators.partitioning import to_matrix
from kerbline.operators.smote import count_rows_per_class
from kerbline.sources.scratch import cached

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = "features binary, labels binary, weights binary"
_SUM_SCHEMA = "place bigint, value double"

# Stop when the next step is expected to reduce the loss by less than this fraction.
_TOLERANCE = 1e-9

# If the loss does not decrease after this many halvings, any remaining improvement is within rounding error.
_MAX_STEP_HALVINGS = 30


class LinearClassifier(Transformer):
    """Predicts the label with the highest linear score. Coefficient attributes are named as in MLlib's model."""

    def __init__(self, labels: Sequence[int], terms: np.ndarray) -> None:
        super().__init__()
        self.labels = labels
        self.interceptVector = DenseVector(terms[:, 0])
        self.coefficientMatrix = DenseMatrix(
            *terms[:, 1:].shape, terms[:, 1:].ravel("F")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        class_params = zip(
            self.interceptVector.toArray().tolist(),
            self.coefficientMatrix.toArray().tolist(),
        )
        scores = (
            sum((get("features", i) * coef for i, coef in enumerate(coefs)), intercept)
            for intercept, coefs in class_params
        )
        prediction = get(
            lit(list(self.labels)),
            array_position("_scores", array_max("_scores")).cast("int") - 1,
        )
        return dataset.withColumn("_scores", F.array(*scores)).select(
            *dataset.columns, prediction.alias("prediction")
        )


class _Loss(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_multinomial_regression(
    examples: WeightedExamples, max_iterations: int, c: float
) -> LinearClassifier:
    """Fit an L2-regularised multinomial regression over the classes present in the data.

    The objective is ``c`` times the summed log loss plus half the squared L2 norm of the coefficients.
    """
    labels = list(count_rows_per_class(examples.table))
    initial_terms = np.zeros((len(labels), 1 + len(examples.table.first().features)))
    partitioned_df = examples.table.repartition(
        num_training_partitions(examples.distinct), "label", "features"
    )
    with cached(partitioned_df.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)) as blocks:
        return LinearClassifier(
            labels,
            _minimise_newton(
                partial(_loss, blocks, labels, c), initial_terms, max_iterations
            ),
        )


def _minimise_newton(
    loss_fn: Callable[[np.ndarray], _Loss], terms: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise the loss using Newton's method with a backtracking line search.

    Each row of ``terms`` holds one class's intercept followed by its coefficients.
    """
    loss = loss_fn(terms)
    for _ in range(max_iterations):
        # Unscaled features differ by orders of magnitude, so precondition the system with the Hessian's diagonal.
        scale = np.sqrt(np.maximum(loss.curvature.diagonal(), _TOLERANCE))
        scaled_step = np.linalg.lstsq(
            loss.curvature / np.outer(scale, scale), loss.gradient / scale, rcond=None
        )[0]
        step = (scaled_step / scale).reshape(terms.shape)
        # Centre the step: a shift common to all classes leaves the probabilities unchanged and only adds to the penalty.
        step -= step.mean(axis=0)
        if loss.gradient @ step.ravel() / 2 <= _TOLERANCE * loss.value:
            break
        for _ in range(_MAX_STEP_HALVINGS):
            if (candidate_loss := loss_fn(terms - step)).value < loss.value:
                break
            step /= 2
        else:
            break
        terms, loss = terms - step, candidate_loss
    return terms


def _loss(
    blocks: DataFrame, labels: Sequence[int], c: float, terms: np.ndarray
) -> _Loss:
    """Compute the regularised loss, gradient and Hessian in one pass over the examples."""
    sums_df = (
        blocks.mapInArrow(
            partial(_compute_partition_loss_terms, labels, terms), _SUM_SCHEMA
        )
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    (log_loss,), gradient, hessian = np.split(
        sums_df.toArrow().sort_by("place")["value"].to_numpy(), [1, 1 + terms.size]
    )
    flat_terms = terms.ravel()
    penalty = np.tile(np.arange(terms.shape[1]) > 0, len(terms)) / c
    hessian = hessian.reshape(terms.size, terms.size) + np.diag(penalty)
    return _Loss(
        log_loss + penalty @ flat_terms**2 / 2, gradient + penalty * flat_terms, hessian
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of examples into a single binary row, so later passes avoid per-row conversion."""
    for batch in batches:
        arrays = {
            "features": to_matrix(batch["features"]).astype(np.int32).T,
            "labels": np.asarray(batch["label"], np.int32),
            "weights": np.asarray(batch["weight"], float),
        }
        yield pa.RecordBatch.from_pylist(
            [{name: array.tobytes() for name, array in arrays.items()}]
        )


def _compute_partition_loss_terms(
    labels: Sequence[int], terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's log loss, gradient and Hessian, flattened into a single indexed vector."""
    num_classes, num_terms = terms.shape
    log_loss = 0.0
    gradient = np.zeros(terms.shape)
    hessian = np.zeros((num_classes, num_terms, num_classes, num_terms))
    for block in (row for batch in batches for row in batch.to_pylist()):
        weights = np.frombuffer(block["weights"])
        one_hot_labels = (
            np.frombuffer(block["labels"], np.int32) == np.array(labels)[:, None]
        )
        features = np.frombuffer(block["features"], np.int32).reshape(
            num_terms - 1, len(weights)
        )
        design_matrix = np.vstack([np.ones(len(weights)), features])
        scores = terms @ design_matrix
        scores -= scores.max(axis=0)
        scores -= np.log(np.exp(scores).sum(axis=0))
        probabilities = np.exp(scores)
        log_loss -= (scores * one_hot_labels).sum(axis=0) @ weights
        gradient += (probabilities - one_hot_labels) * weights @ design_matrix.T
        for i, j in zip(*np.triu_indices(num_classes, 1)):
            cross_term = (
                design_matrix
                * (probabilities[i] * probabilities[j] * weights)
                @ design_matrix.T
            )
            hessian[[i, j], :, [i, j]] += cross_term
            hessian[[i, j], :, [j, i]] -= cross_term
    sums = np.concatenate([[log_loss], gradient.ravel(), hessian.ravel()])
    yield pa.record_batch(
        {"place": np.arange(len(sums), dtype=np.int64), "value": sums}
    )
