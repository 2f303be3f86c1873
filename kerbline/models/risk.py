"""Severity probabilities for a crash, using only features available before injuries are counted.

The model is a multinomial regression on contributing factors, time of day, weekday, season, borough and neighbourhood.
Categories are encoded by feature hashing, so no dictionary is needed and unseen values need no special handling.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    floor,
    lit,
    substring,
    zeroifnull,
)

from kerbline.functions.dates import day_of_week, season
from kerbline.functions.severity import SEVERITIES
from kerbline.models.training import get_partition_count
from kerbline.schemas import FACTOR_COLUMNS, SEVERITY_COLUMN
from kerbline.sources.scratch import materialize_with_metrics, release
from kerbline.sources.tables import create_small_df

PROBABILITY_COLUMNS = tuple(
    f"p_{name.lower().replace(' ', '_')}" for name in SEVERITIES
)

# Standard deviation of the Gaussian prior on each coefficient; its influence shrinks as the training set grows.
TYPICAL_WEIGHT = 0.3

NEIGHBORHOOD_DEGREES = 0.04
HOURS_PER_PERIOD = 3
HASHED_FEATURES = 2**13

# Iterations that reduce the loss by less than this fraction have no noticeable effect on the probabilities.
_CONVERGENCE_TOLERANCE = 1e-4


def _risk_feature_columns() -> dict[str, Column]:
    lat_cell, lon_cell = (
        floor(col(axis) / NEIGHBORHOOD_DEGREES) for axis in ("latitude", "longitude")
    )
    features = {
        **{name: col(name) for name in (*FACTOR_COLUMNS, "borough")},
        "period": floor(substring("crash_time", 1, 2).cast("int") / HOURS_PER_PERIOD),
        "weekday": day_of_week("crash_date"),
        "season": season("crash_date"),
        "neighborhood": concat_ws("/", lat_cell, lon_cell),
    }
    return {name: column.cast("string") for name, column in features.items()}


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=list(_risk_feature_columns()),
        outputCol="features",
    )
    return hasher.transform(df)


def fit_risk_model(locations_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit on all location rows, aggregating identical examples into weights. Return None if the input is empty."""
    spark = locations_df.sparkSession
    label = (
        (array_position(lit(list(SEVERITIES)), col(SEVERITY_COLUMN)) - 1)
        .cast("double")
        .alias("label")
    )
    grouped = locations_df.withColumns(_risk_feature_columns()).groupBy(
        label, *_risk_feature_columns()
    )
    counts_df, metrics = materialize_with_metrics(
        grouped.agg(count("*").alias("weight")),
        instances=count("*"),
        rows=zeroifnull(F.sum("weight")),
    )
    model = None
    if metrics["rows"]:
        # Add one pseudo-observation per severity so that unseen severities keep a non-zero probability.
        pseudocounts_df = create_small_df(
            spark,
            [(i, 1) for i in range(len(SEVERITIES))],
            "label double, weight bigint",
        )
        instances_df = counts_df.unionByName(pseudocounts_df, allowMissingColumns=True)
        partitioned_df = instances_df.repartition(
            get_partition_count(metrics["instances"]), *counts_df.columns
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            standardization=False,
            regParam=1 / (TYPICAL_WEIGHT**2 * metrics["rows"]),
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = estimator.fit(
            _hash_features(partitioned_df.sortWithinPartitions(*counts_df.columns))
        )
    release(counts_df)
    return model


def with_risk_probabilities(
    model: LogisticRegressionModel | None, locations_df: DataFrame
) -> DataFrame:
    """Add the four ``PROBABILITY_COLUMNS``, which sum to 1, or are null if ``model`` is None."""
    if model is None:
        return locations_df.withColumns(
            dict.fromkeys(PROBABILITY_COLUMNS, lit(None).cast("double"))
        )
    scored_df = model.transform(
        _hash_features(locations_df.withColumns(_risk_feature_columns()))
    )
    probabilities = vector_to_array("probability")
    return scored_df.select(
        *locations_df.columns,
        *(probabilities[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS)),
    )
