"""Coefficients and feature importances of fitted models, as DataFrames."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from kerbline.models.regression import LinearClassifier
from kerbline.schemas import FEATURE_COLUMNS, SEVERITY_COLUMN
from kerbline.sources.tables import create_small_df


def coefficient_table(
    spark: SparkSession,
    model: LogisticRegressionModel | LinearClassifier | None,
    class_names: Sequence[str],
) -> DataFrame:
    """Return one coefficient per class and term. Intercepts are centred, as they are only defined up to a constant."""
    rows = []
    if model is not None:
        intercepts = model.interceptVector.toArray()
        for name, intercept, weights in zip(
            class_names,
            intercepts - intercepts.mean(),
            model.coefficientMatrix.toArray(),
        ):
            terms = {"intercept": intercept, **dict(zip(FEATURE_COLUMNS, weights))}
            rows += [(name, term, float(value)) for term, value in terms.items()]
    return create_small_df(
        spark, rows, f"{SEVERITY_COLUMN} string, term string, coefficient double"
    )


def importance_table(
    spark: SparkSession, forest: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each feature's normalised impurity-based importance and its rank."""
    importances = (
        [0.0] * len(FEATURE_COLUMNS)
        if forest is None
        else forest.featureImportances.toArray().tolist()
    )
    ranked_indices = sorted(range(len(FEATURE_COLUMNS)), key=lambda i: -importances[i])
    rows = [
        (i, FEATURE_COLUMNS[i], importances[i], rank)
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "feature_no int, feature string, importance double, importance_rank int",
    )
