"""Tests that histogram-based random forests train on all weighted examples and split the way MLlib does."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql.functions import col

from kerbline.models import classifiers, forest
from kerbline.models.classifiers import fit_forest, fit_forests, predict
from kerbline.models.experiment import Examples, Holdout, grid_search_forests
from kerbline.models.forest import ForestSize, num_training_partitions
from kerbline.models.histograms import (
    BLOCK_SCHEMA,
    Bootstrap,
    Crown,
    Level,
    build_bin_bitmaps,
    pack_blocks,
    poisson_quantiles,
)
from kerbline.models.inspection import importance_table
from kerbline.models.saved import SeverityModel
from kerbline.models.training import training_set
from kerbline.plans import inputs
from kerbline.plans.modelling import BALANCED_MODELS, UNBALANCED_MODELS
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows

WEIGHTED_EXAMPLES_SCHEMA = "label int, features array<int>, weight bigint"


@pytest.fixture
def always_grown(monkeypatch):
    """Force the histogram-based trainer even on small inputs, and fail if MLlib's forest trainer is called."""
    monkeypatch.setattr(classifiers, "MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)


@pytest.fixture(scope="module")
def merged(spark, awkward_dir):
    return materialize(inputs.merged(spark, awkward_dir))


@pytest.fixture(scope="module")
def holdout(merged):
    return Holdout(Examples.of(merged))


def generate_noisy_examples(spark, weight, sizes=(12, 5, 3)):
    """Generate examples with weights of at least ``weight`` and noisy labels derived from the first two features."""
    rng = np.random.default_rng(1)
    features = rng.integers(sizes, size=(600, len(sizes))) * 3 - 4
    labels = np.where(
        rng.random(600) < 0.2,
        rng.integers(3, size=600),
        (features[:, :2] > [10, 2]).sum(axis=1),
    )
    weights = rng.integers(weight, 3 * weight, size=600)
    return create_small_df(
        spark,
        list(zip(labels.tolist(), features.tolist(), weights.tolist())),
        WEIGHTED_EXAMPLES_SCHEMA,
    )


def read_saved_tree_nodes(spark, model, model_dir):
    model.save(str(model_dir))
    return spark.read.parquet(str(model_dir / "data")).select("treeID", "nodeData.*")


def test_each_tree_bootstraps_from_full_dataset_with_large_weights(spark, tmp_path):
    train_df = create_small_df(
        spark,
        [(0, [1, 0, 0], 3 * 10**9), (1, [2, 0, 0], 10**9), (2, [3, 0, 0], 20)],
        WEIGHTED_EXAMPLES_SCHEMA,
    )
    model = fit_forest(train_df, trees=8)
    nodes_df = read_saved_tree_nodes(spark, model, tmp_path / "m")
    root_counts = np.array(
        [row.impurityStats for row in nodes_df.filter(col("id") == 0).collect()]
    )
    expected = np.array([3e9, 1e9, 20])
    assert (
        len(np.unique(root_counts, axis=0)) == 8
        and (np.abs(root_counts - expected) < 5 * np.sqrt(expected)).all()
    )
    loaded_model = RandomForestClassificationModel.load(str(tmp_path / "m"))
    assert all(
        row.predicted_label == row.label
        for row in predict(loaded_model, train_df).collect()
    )


@pytest.mark.parametrize("weight", [0, 1, 2, 16, 17, 5000])
def test_bootstrap_counts_follow_poisson_distribution(weight):
    sample_counts = np.zeros(200_000)
    sampled_indices, counts = Bootstrap(
        np.full(len(sample_counts), weight), poisson_quantiles()
    ).draw(np.random.default_rng(0))
    sample_counts[sampled_indices] = counts
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (weight, weight), rel=0.02
    )
    assert (sample_counts == 0).mean() == pytest.approx(np.exp(-weight), abs=0.005)


def test_histogram_tree_matches_mllib_without_randomness(spark):
    # With three features every split considers all of them, and weights this large make bootstrap noise negligible.
    train_df = generate_noisy_examples(spark, weight=10**12)
    histogram_forest = fit_forest(train_df, trees=1, max_depth=4)
    with training_set(train_df) as training:
        mllib_tree = DecisionTreeClassifier(
            featuresCol="vector", weightCol="weight", maxDepth=4
        ).fit(training.instances)
    assert (
        histogram_forest.trees[0].toDebugString.splitlines()[1:]
        == mllib_tree.toDebugString.splitlines()[1:]
    )
    assert histogram_forest.featureImportances.toArray() == pytest.approx(
        mllib_tree.featureImportances.toArray(), abs=1e-5
    )


def test_histogram_forest_trained_on_single_example_predicts_its_label(spark):
    model = fit_forest(
        create_small_df(spark, [(2, [1, 2, 3], 10**7)], WEIGHTED_EXAMPLES_SCHEMA),
        trees=2,
    )
    unseen_df = create_small_df(
        spark, [([9, 9, 9],), ([None, 9, 9],)], "features array<int>"
    )
    assert [row.predicted_label for row in predict(model, unseen_df).collect()] == [
        2,
        None,
    ]


def test_histogram_forest_bins_high_cardinality_features_and_ignores_row_order(spark):
    train_df = generate_noisy_examples(spark, weight=2000, sizes=(12, 5, 3, 400, 1))
    model, repartitioned_model = (
        fit_forest(df, trees=9, max_depth=3, bins=16)
        for df in (train_df, train_df.repartition(5))
    )
    assert model.toDebugString == repartitioned_model.toDebugString
    predictions = collect_sorted_rows(
        predict(model, train_df).select("label", "predicted_label")
    )
    assert np.mean([label == predicted for label, predicted in predictions]) > 0.8


def test_grid_search_selects_best_histogram_forest(holdout, always_grown):
    rows = grid_search_forests(holdout, tree_counts=[3], depths=[1, 2]).collect()
    best = max(rows, key=lambda row: (row.validation_f1, -row.max_depth))
    assert len(rows) == 2 and all(
        row.chosen == (row.test_f1 is not None) == (row is best) for row in rows
    )
    assert best.test_f1 > 0


def test_grid_search_shares_one_scan_per_level_across_candidates(
    holdout, always_grown, monkeypatch
):
    scans = []
    original_next_splits = forest._next_splits
    monkeypatch.setattr(
        forest,
        "_next_splits",
        lambda *args: scans.append(1) or original_next_splits(*args),
    )
    rows = grid_search_forests(holdout, tree_counts=[2, 3], depths=[1, 2]).collect()
    (best,) = (row for row in rows if row.chosen)
    assert len(rows) == 4 and len(scans) == 2 + best.max_depth


@pytest.mark.parametrize("weight", [1, 2000], ids=["mllib", "grown"])
def test_batch_fitted_forests_match_individually_fitted_forests(spark, weight):
    train_df = generate_noisy_examples(spark, weight, sizes=(12, 5, 3, 4, 2))
    sizes = [ForestSize(2, 3), ForestSize(4, 1)]
    for size, batch_model in zip(sizes, fit_forests(train_df, sizes), strict=True):
        assert (
            batch_model.toDebugString.splitlines()[1:]
            == fit_forest(train_df, *size).toDebugString.splitlines()[1:]
        )


@pytest.mark.parametrize("depth", [0, 1, 4, 7])
def test_bitmap_tree_traversal_matches_row_wise_traversal(depth):
    rng = np.random.default_rng(depth)
    bin_counts = np.array([9, 1, 40, 3])
    levels = []
    bins = rng.integers(bin_counts, size=(1001, 4)).astype(np.uint16)
    expected_nodes = [0] * len(bins)
    for _ in range(depth):
        feature = rng.integers(4, size=levels[-1].children if levels else 1)
        gain = (np.arange(len(feature)) % 5 != 3) / 2
        level = Level.of(
            pa.table(
                {
                    "feature": feature,
                    "limit": rng.integers(bin_counts[feature]),
                    "gain": gain,
                }
            )
        )
        expected_nodes = [
            level.child[n] + (row_bins[level.feature[n]] > level.limit[n])
            for n, row_bins in zip(expected_nodes, bins)
        ]
        levels.append(level)
    actual_nodes = Crown.of(levels, bin_counts).nodes(
        build_bin_bitmaps(bins.ravel(), bin_counts), np.arange(0, len(bins), 2)
    )
    assert actual_nodes.tolist() == expected_nodes[::2]


def test_training_partition_size_is_bounded(spark):
    train_df = generate_noisy_examples(spark, weight=1, sizes=[9] * 10).coalesce(1)
    blocks_df = train_df.mapInArrow(
        partial(pack_blocks, [np.array([0.5])] * 10), BLOCK_SCHEMA
    )
    bytes_per_row = (
        sum(
            len(block.bins + block.labels + block.weights)
            for block in blocks_df.collect()
        )
        / train_df.count()
    )
    assert bytes_per_row == 32
    assert all(
        bytes_per_row * 10**exponent / num_training_partitions(10**exponent) <= 32e6
        for exponent in range(11)
    )


def test_histogram_forest_predictions_are_independent_of_batch(holdout, always_grown):
    model = fit_forest(holdout.train, trees=3, max_depth=2)
    all_predictions, *batches = (
        collect_sorted_rows(
            predict(model, df).select("person_key", "borough", "predicted_label")
        )
        for df in (holdout.examples.rows, holdout.train, holdout.test)
    )
    assert sorted(all_predictions) == sorted(batches[0] + batches[1]) and all(
        row[2] is not None for row in all_predictions
    )


def test_histogram_forest_ranks_informative_features_highest(spark, always_grown):
    model = fit_forest(
        generate_noisy_examples(spark, weight=1, sizes=(12, 5, *[2] * 7, 1)),
        trees=30,
        max_depth=3,
    )
    importances = importance_table(spark, model).orderBy("feature_no").collect()
    assert {row.importance_rank for row in importances[:2]} == {1, 2} and importances[
        9
    ].importance == 0
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_histogram_forest_is_saved_and_loaded_with_category_dictionary(
    merged, holdout, warehouse, always_grown
):
    model = SeverityModel(
        fit_forest(holdout.train, trees=3, max_depth=2), holdout.dictionary, mean_age=41
    )
    model.save(warehouse)
    loaded_model = SeverityModel.load(warehouse)
    before, after = (
        collect_sorted_rows(m.score(merged).select("person_key", "predicted"))
        for m in (model, loaded_model)
    )
    assert before == after and all(predicted for _, predicted in after)


@pytest.mark.parametrize(
    "name", ["severity_random_forest", "severity_random_forest_smote"]
)
def test_experiment_forests_learn_minority_class_under_extreme_imbalance(spark, name):
    train_df = create_small_df(
        spark, [(0, [1, 0, 0], 10**12), (1, [2, 0, 0], 20)], WEIGHTED_EXAMPLES_SCHEMA
    )
    model = (UNBALANCED_MODELS | BALANCED_MODELS)[name](train_df)
    assert len(model.treeWeights) == 100
    assert all(
        row.predicted_label == row.label for row in predict(model, train_df).collect()
    )


def test_histogram_forest_trains_on_full_balanced_dataset(
    spark, holdout, tmp_path, always_grown
):
    model = fit_forest(holdout.balanced, trees=50, max_depth=1)
    root_nodes = (
        read_saved_tree_nodes(spark, model, tmp_path / "m")
        .filter(col("id") == 0)
        .collect()
    )
    class_counts = [
        count
        for _, count in collect_sorted_rows(
            holdout.balanced.groupBy("label").sum("weight")
        )
    ]
    assert np.mean([row.impurityStats for row in root_nodes], axis=0) == pytest.approx(
        class_counts, rel=0.05
    )
