"""Severity classifiers. Each is trained to predict an int ``label`` from ``features``, an array of ints.

Category codes are treated as ordinal values, and a row with a ``weight`` represents that many identical rows. Fitting
an empty DataFrame returns None, which ``predict`` treats as a model that predicts null.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from kerbline.functions.columns import lookup
from kerbline.models.forest import ForestSize, train_forests
from kerbline.models.histograms import FEATURES_PER_SPLIT
from kerbline.models.regression import LinearClassifier, fit_multinomial_regression
from kerbline.models.training import counted_examples, training_set
from kerbline.operators.sampling import SEED
from kerbline.operators.smote import count_rows_per_class
from kerbline.session import run_concurrently

FOREST_TREES = 100

# Training cost doubles with each level. MLlib allows a depth of up to 30.
FOREST_DEPTH = 10

# MLlib caches almost 1 KB per row for 100 trees. Above this limit, ``train_forests`` is used on weighted examples.
MAX_MLLIB_FOREST_ROWS = 600_000

# MLlib's solver needs many passes, and on millions of rows it has terminated with its initial all-zero coefficients.
MAX_MLLIB_REGRESSION_ROWS = 600_000

# Enough bins for every age and every contributing factor code to get its own.
BINS = 128

# Checkpoint to truncate lineage only for forests deep enough to need more than this many passes.
_PASSES_PER_CHECKPOINT = 20


def _fit(estimator: Estimator, instances: DataFrame) -> Model:
    """Fit a model that outputs only the prediction column, and drop its training summary.

    A binary model's summary references the SparkSession, which Spark 4.1 cannot serialize for tasks once an
    Observation has been used in that session.
    """
    model = estimator.fit(instances)
    model._java_obj.setSummary(instances.sparkSession._jvm.scala.Option.empty())
    return model.setRawPredictionCol("").setProbabilityCol("")


def fit_forest(
    examples: DataFrame,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = SEED,
    bins: int = BINS,
    max_rows: int | None = None,
) -> RandomForestClassificationModel | None:
    """Fit a random forest with row-level bootstrap sampling and three candidate features per split.

    All rows are used by default. For a quick run, set ``max_rows`` to train with MLlib on a seeded uniform sample.
    """
    return fit_forests(examples, [ForestSize(trees, max_depth)], seed, bins, max_rows)[
        0
    ]


def fit_forests(
    examples: DataFrame,
    sizes: Sequence[ForestSize],
    seed: int = SEED,
    bins: int = BINS,
    max_rows: int | None = None,
) -> list[RandomForestClassificationModel | None]:
    """Fit one forest per size, equivalent to calling ``fit_forest`` for each but running shared work only once."""
    make_estimator = partial(
        RandomForestClassifier,
        featuresCol="vector",
        weightCol="weight",
        maxBins=bins,
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        seed=seed,
    )
    estimators = [
        make_estimator(numTrees=num_trees, maxDepth=max_depth)
        for num_trees, max_depth in sizes
    ]
    with counted_examples(examples) as weighted:
        if not weighted.rows:
            return [None] * len(sizes)
        if max_rows is None and weighted.rows > MAX_MLLIB_FOREST_ROWS:
            models = train_forests(weighted, sizes, seed, bins)
            return [
                model.setFeaturesCol("vector")
                .setRawPredictionCol("")
                .setProbabilityCol("")
                for model in models
            ]
        with training_set(
            weighted.table, weighted.rows if max_rows is None else max_rows, seed
        ) as training:
            return run_concurrently(
                examples.sparkSession,
                [partial(_fit, rf, training.instances) for rf in estimators],
            )


def fit_logistic(
    examples: DataFrame, max_iterations: int = 1000, c: float = 1.0
) -> LogisticRegressionModel | LinearClassifier | None:
    """Fit a multinomial logistic regression on unscaled features.

    The objective is ``c`` times the summed log loss plus half the squared L2 norm of the coefficients. MLlib averages
    the loss instead, so the penalty is divided by the row count. Large training sets are fitted with Newton's method.
    """
    with counted_examples(examples) as weighted:
        if not weighted.rows:
            return None
        if weighted.rows > MAX_MLLIB_REGRESSION_ROWS:
            return fit_multinomial_regression(weighted, max_iterations, c)
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            family="multinomial",
            standardization=False,
            regParam=1 / (c * weighted.rows),
            maxIter=max_iterations,
        )
        with training_set(weighted.table) as training:
            return _fit(estimator, training.instances)


class BoostedTrees(Transformer):
    """One-vs-rest GBT model that predicts the class with the highest margin.

    Used instead of MLlib's OneVsRest, which scores rows in Python.
    """

    def __init__(self, models: Mapping[int, GBTClassificationModel]) -> None:
        super().__init__()
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset
        for label, model in self.models.items():
            class_score = struct(
                vector_to_array("rawPrediction")[1].alias("margin"),
                lit(label).alias("label"),
            )
            scored_df = model.transform(scored_df).select(
                *scored_df.columns, class_score.alias(f"_vote_{label}")
            )
        best_score = array_max(array(*(f"_vote_{label}" for label in self.models)))
        return scored_df.select(
            *dataset.columns, best_score["label"].alias("prediction")
        )


def fit_boosted_trees(
    examples: DataFrame,
    trees: int = 10,
    max_depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = SEED,
    bins: int = BINS,
) -> BoostedTrees | None:
    """Fit one-vs-rest gradient-boosted trees with balanced class weights."""
    class_counts = count_rows_per_class(examples)
    if not class_counts:
        return None
    estimator = GBTClassifier(
        featuresCol="vector",
        weightCol="weight",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=bins,
        seed=seed,
    )
    with training_set(examples) as training:
        class_weight = lookup(
            "label",
            {
                label: training.rows / (len(class_counts) * n)
                for label, n in class_counts.items()
            },
        )
        weighted_df = training.instances.withColumn(
            "weight", col("weight") * class_weight
        )
        one_vs_rest_dfs = (
            weighted_df.withColumn("label", (col("label") == label).cast("double"))
            for label in class_counts
        )
        models = run_concurrently(
            examples.sparkSession,
            [partial(estimator.copy().fit, df) for df in one_vs_rest_dfs],
        )
    return BoostedTrees(dict(zip(class_counts, models)))


def predict(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add a ``predicted_label`` column, which is null if ``model`` is None or the row has a null feature."""
    if model is None:
        return rows.withColumn("predicted_label", lit(None).cast("int"))
    # Fill null features with zero and null out those predictions afterwards, so scoring stays a single pass.
    filled_features = transform("features", lambda value: coalesce(value, lit(0)))
    label = when(~exists("features", isnull), col("prediction").cast("int"))
    scored_df = model.transform(
        rows.withColumn("vector", array_to_vector(filled_features))
    )
    return scored_df.select(*rows.columns, label.alias("predicted_label"))
