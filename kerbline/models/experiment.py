"""Training and evaluation of severity models on the merged table."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import product

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbline.models.classifiers import fit_forest, fit_forests, predict
from kerbline.models.forest import ForestSize
from kerbline.operators.encoding import decode, fit_category_codes, with_features
from kerbline.operators.evaluation import compute_overall_metrics
from kerbline.operators.neighbors import APPROXIMATE_CELL_PROBES
from kerbline.operators.sampling import SEED, assign_folds, split_rows
from kerbline.operators.smote import oversample
from kerbline.schemas import MERGED_KEY, SEVERITY_COLUMN
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import create_small_df

EXAMPLE_COLUMNS = (*MERGED_KEY, "collision_id", SEVERITY_COLUMN, "label", "features")

VALIDATION_SHARE = Fraction(1, 5)


@dataclass(frozen=True)
class Examples:
    """Materialized labels and feature vectors for the merged rows, with the dictionary used to encode them."""

    rows: DataFrame
    dictionary: DataFrame

    @classmethod
    def of(cls, merged_df: DataFrame) -> "Examples":
        """Fit the category dictionary on a materialized merged table and encode all its rows."""
        dictionary_df = materialize(fit_category_codes(merged_df))
        return cls(
            materialize(
                with_features(merged_df, dictionary_df).select(*EXAMPLE_COLUMNS)
            ),
            dictionary_df,
        )

    def class_names(self) -> list[str]:
        """Return the severity names present in the data, ordered by label."""
        severity_codes_df = self.dictionary.filter(
            col("column_name") == SEVERITY_COLUMN
        ).select("code", "value")
        return [name for _, name in sorted(severity_codes_df.collect())]


def predict_severity(
    model: Transformer | None, df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Add ``actual`` and ``predicted`` severity name columns to encoded rows."""
    decoded_df = decode(
        predict(model, df),
        dictionary_df,
        SEVERITY_COLUMN,
        "predicted_label",
        "predicted",
    )
    return decoded_df.withColumn("actual", col(SEVERITY_COLUMN)).drop("predicted_label")


def compute_confusion_counts(
    model: Transformer | None, df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Count ``cases`` per ``actual`` and ``predicted`` severity pair, scoring duplicate rows only once."""
    distinct_df = df.groupBy(SEVERITY_COLUMN, "features").agg(count("*").alias("cases"))
    scored_df = predict_severity(model, distinct_df, dictionary_df)
    return scored_df.groupBy("actual", "predicted").agg(F.sum("cases").alias("cases"))


class Holdout:
    """A train/test split of the examples, shared by all models being compared."""

    def __init__(self, examples: Examples, seed: int = SEED) -> None:
        self.examples = examples
        self.dictionary = examples.dictionary
        self.seed = seed
        self.split = split_rows(examples.rows, MERGED_KEY, seed=seed)
        self.train = examples.rows.filter(~self.split.is_test)
        self.test = examples.rows.filter(self.split.is_test)

    @cached_property
    def balanced(self) -> DataFrame:
        """The oversampled training set, with duplicates aggregated into a ``weight``. Test rows are never used."""
        oversampled_df = oversample(
            self.train, MERGED_KEY, seed=self.seed, visits=APPROXIMATE_CELL_PROBES
        )
        return materialize(
            oversampled_df.groupBy(
                SEVERITY_COLUMN, "label", "features", "synthetic"
            ).agg(count("*").alias("weight"))
        )

    def all_rows(self, model: Transformer | None) -> DataFrame:
        """Return every example with its ``split``; only test rows have a prediction."""
        unscored_df = self.train.withColumn("actual", col(SEVERITY_COLUMN))
        combined_df = predict_severity(model, self.test, self.dictionary).unionByName(
            unscored_df, allowMissingColumns=True
        )
        return combined_df.select(
            *MERGED_KEY, "actual", self.split.side.alias("split"), "predicted"
        )


def cross_validate(
    examples: Examples, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return out-of-fold random forest predictions, with folds grouped by crash to prevent leakage."""
    folds_df = materialize(
        assign_folds(examples.rows, ["collision_id"], num_folds, seed)
    )

    def predict_fold(fold: int) -> DataFrame:
        forest = fit_forest(folds_df.filter(col("fold") != fold), seed=seed)
        scored_df = predict_severity(
            forest, folds_df.filter(col("fold") == fold), examples.dictionary
        )
        return materialize(
            scored_df.select(*MERGED_KEY, "collision_id", "actual", "fold", "predicted")
        )

    prediction_dfs = run_concurrently(
        folds_df.sparkSession,
        [partial(predict_fold, fold) for fold in range(1, num_folds + 1)],
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def grid_search_forests(
    holdout: Holdout, tree_counts: Sequence[int], depths: Sequence[int]
) -> DataFrame:
    """Evaluate each tree count and depth on a validation set, then refit the best and evaluate it on the test set."""
    spark = holdout.train.sparkSession
    inner_split = split_rows(
        holdout.train, MERGED_KEY, VALIDATION_SHARE, holdout.seed, "validation"
    )
    train_df = holdout.train.filter(~inner_split.is_test)
    validation_df = holdout.train.filter(inner_split.is_test)

    def compute_macro_f1(forest: Transformer | None, eval_df: DataFrame) -> float:
        return (
            compute_overall_metrics(
                compute_confusion_counts(forest, eval_df, holdout.dictionary)
            )
            .first()
            .macro_f1
            or 0.0
        )

    # Sort so that ties resolve to the simplest model.
    param_grid = sorted(product(depths, tree_counts))
    sizes = [ForestSize(num_trees, depth) for depth, num_trees in param_grid]
    forests = fit_forests(train_df, sizes, holdout.seed)
    scores = run_concurrently(
        spark, [partial(compute_macro_f1, forest, validation_df) for forest in forests]
    )
    best_idx = scores.index(max(scores))
    test_f1 = compute_macro_f1(
        fit_forest(holdout.train, *sizes[best_idx], holdout.seed), holdout.test
    )
    return create_small_df(
        spark,
        [
            (
                num_trees,
                depth,
                inner_split.train_keys,
                inner_split.test_keys,
                scores[i],
                i == best_idx,
                test_f1 if i == best_idx else None,
            )
            for i, (depth, num_trees) in enumerate(param_grid)
        ],
        "trees int, max_depth int, fit_rows bigint, validation_rows bigint, validation_f1 double, "
        "chosen boolean, test_f1 double",
    )
