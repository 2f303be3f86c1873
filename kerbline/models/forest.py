"""Random forest training on weighted examples, for training sets too large to pass to MLlib row by row.

MLlib stores a bootstrap count and a node ID per row and tree, and cannot bootstrap the rows of a weighted example
independently. Here duplicate rows stay aggregated and no per-tree state is stored for them. Each level is one Spark
job: partitions build class histograms per node, the histograms are shuffled by tree, and only the best splits are
collected to the driver. Training follows MLlib's rules and produces a standard MLlib model.
"""

import json
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from kerbline.models.histograms import (
    BLOCK_SCHEMA,
    HISTOGRAM_SCHEMA,
    SPLIT_SCHEMA,
    TreeGrowthPass,
    Level,
    pack_blocks,
)
from kerbline.models.training import WeightedExamples
from kerbline.operators.partitioning import to_matrix
from kerbline.session import run_concurrently
from kerbline.sources import filesystem
from kerbline.sources.scratch import cached, create_scratch_folder
from kerbline.sources.tables import create_small_df

# Every partition emits histograms for every active node, so once TARGET_PARTITIONS is reached, partitions grow to this
# size before more are added.
MAX_EXAMPLES_PER_PARTITION = 1_000_000
MIN_EXAMPLES_PER_PARTITION = 100_000
TARGET_PARTITIONS = 24


class ForestSize(NamedTuple):
    """The number of trees in a forest and their maximum depth."""

    trees: int
    max_depth: int


def num_training_partitions(num_examples: int) -> int:
    """Return the number of partitions to use for the given number of distinct examples."""
    parallelism = min(
        math.ceil(num_examples / MIN_EXAMPLES_PER_PARTITION), TARGET_PARTITIONS
    )
    return max(math.ceil(num_examples / MAX_EXAMPLES_PER_PARTITION), parallelism)


def train_forests(
    examples: WeightedExamples, sizes: Sequence[ForestSize], seed: int, bins: int
) -> list[RandomForestClassificationModel]:
    """Train one forest per size, fitting each tree on its own bootstrap sample of the rows the examples represent.

    A tree's random draws depend only on its ID and level. A smaller forest is therefore identical to the first trees of
    a larger one truncated to its depth, so a single training run produces every size.
    """
    num_trees, max_depth = map(max, zip(*sizes))
    thresholds = _compute_bin_thresholds(examples, bins)
    bins_per_feature = np.array(
        [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
    )
    partitions = num_training_partitions(examples.distinct)
    partitioned_df = examples.table.repartition(partitions, "label", "features")
    splits_by_tree: list[list[pa.Table]] = [[] for _ in range(num_trees)]
    active_trees: dict[int, list[Level]] = {tree_id: [] for tree_id in range(num_trees)}
    with cached(
        partitioned_df.mapInArrow(partial(pack_blocks, thresholds), BLOCK_SCHEMA)
    ) as blocks:
        # Even a tree of depth 0 needs one pass to compute the class counts of its root.
        for _ in range(max(max_depth, 1)):
            splits = _next_splits(
                blocks,
                TreeGrowthPass(active_trees, bins_per_feature, examples.classes, seed),
                partitions,
            )
            offsets = np.searchsorted(
                splits["tree"].to_numpy(), np.arange(num_trees + 1)
            )
            for tree_id, levels in active_trees.items():
                splits_by_tree[tree_id].append(
                    splits[offsets[tree_id] : offsets[tree_id + 1]]
                )
                levels.append(Level.of(splits_by_tree[tree_id][-1]))
            active_trees = {
                tree_id: levels
                for tree_id, levels in active_trees.items()
                if levels[-1].children
            }
            if not active_trees:
                break
    spark = examples.table.sparkSession

    def build_model(num_trees: int, max_depth: int) -> RandomForestClassificationModel:
        truncated_trees = (
            pa.concat_tables(tree_splits[: max(max_depth, 1)])
            for tree_splits in splits_by_tree[:num_trees]
        )
        nodes = pa.concat_tables(
            _build_tree_nodes(tree, thresholds, max_depth) for tree in truncated_trees
        )
        settings = {
            "impurity": "gini",
            "numTrees": num_trees,
            "maxDepth": max_depth,
            "maxBins": bins,
            "seed": seed,
        }
        return _to_mllib_model(
            spark, nodes, settings, len(thresholds), examples.classes
        )

    return run_concurrently(spark, [partial(build_model, *size) for size in sizes])


def _compute_bin_thresholds(examples: WeightedExamples, bins: int) -> list[np.ndarray]:
    """Return each feature's split thresholds, the midpoints between adjacent bins.

    Each distinct value gets its own bin, unless there are more values than ``bins``; then weighted quantiles are used.
    """
    values_df = examples.table.select(
        posexplode("features").alias("feature", "value"), "weight"
    )
    counts_df = values_df.groupBy("feature", "value").agg(F.sum("weight").alias("rows"))
    window = Window.partitionBy("feature")
    preceding_rows = F.sum("rows").over(window.orderBy("value")) - col("rows")
    bin_id = when(count("*").over(window) <= bins, preceding_rows).otherwise(
        floor(preceding_rows * bins / examples.rows)
    )
    ranges_df = (
        counts_df.withColumn("bin", bin_id)
        .groupBy("feature", "bin")
        .agg(F.min("value"), F.max("value"))
    )
    feature_ids, _, bin_min, bin_max = np.array(sorted(ranges_df.collect()), float).T
    return [
        (bin_max[feature_ids == i][:-1] + bin_min[feature_ids == i][1:]) / 2
        for i in np.unique(feature_ids)
    ]


def _next_splits(
    blocks: DataFrame, growth: TreeGrowthPass, partitions: int
) -> pa.Table:
    """Return the best split for each active node, sorted by tree and node.

    The partition count is explicit because AQE sizes partitions by bytes and would use too few tasks.
    """
    histograms_df = blocks.mapInArrow(growth.count, HISTOGRAM_SCHEMA).repartition(
        min(partitions, len(growth.trees)), "tree"
    )
    splits_df = histograms_df.groupBy("tree").applyInArrow(
        lambda table: growth.split(table), SPLIT_SCHEMA
    )
    return splits_df.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])


def _build_tree_nodes(
    splits: pa.Table, thresholds: Sequence[np.ndarray], max_depth: int
) -> pa.Table:
    """Build a tree's node table from its splits in level order.

    As in MLlib, sibling leaves that predict the same class are pruned.
    """
    left_counts = to_matrix(splits["low"])
    total_counts = to_matrix(splits["total"])
    parents = np.flatnonzero((splits["gain"].to_numpy() > 0) & (max_depth > 0))
    child_counts = np.stack([left_counts, total_counts - left_counts], axis=1)[
        parents
    ].reshape(-1, total_counts.shape[1])
    counts = np.vstack([total_counts[:1], child_counts]).astype(float)
    label = counts.argmax(axis=1)
    left = np.full(len(counts), -1)
    keep_mask = np.full(len(counts), True)
    left[parents] = 1 + 2 * np.arange(len(parents))
    while (
        prunable := (left >= 0)
        & (left[left] < 0)
        & (left[left + 1] < 0)
        & (label[left] == label[left + 1])
    ).any():
        keep_mask[left[prunable]] = keep_mask[left[prunable] + 1] = False
        left[prunable] = -1

    node_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
    is_internal = left[keep_mask] >= 0
    counts = counts[keep_mask]
    node_splits = splits.take(np.where(is_internal, np.flatnonzero(keep_mask), 0))
    feature, limit, gain = (
        node_splits[name].to_numpy() for name in ("feature", "limit", "gain")
    )
    threshold_offsets = np.cumsum([0, *map(len, thresholds)])
    row_counts = counts.sum(axis=1)
    return pa.table(
        {
            "treeID": node_splits["tree"],
            "id": node_ids[keep_mask],
            "prediction": label[keep_mask].astype(float),
            "impurity": (row_counts**2 - (counts**2).sum(axis=1))
            / np.maximum(row_counts, 1) ** 2,
            "impurityStats": counts.tolist(),
            "rawCount": row_counts.astype(np.int64),
            "gain": np.where(is_internal, gain, -1),
            "leftChild": np.where(is_internal, node_ids[left[keep_mask]], -1),
            "rightChild": np.where(is_internal, node_ids[left[keep_mask] + 1], -1),
            "featureIndex": np.where(is_internal, feature, -1),
            "threshold": np.concatenate([*thresholds, [0]])[
                threshold_offsets[feature] + limit
            ],
        }
    )


def _to_mllib_model(
    spark: SparkSession,
    nodes: pa.Table,
    settings: dict[str, int | str],
    features: int,
    classes: int,
) -> RandomForestClassificationModel:
    """Write the trees to scratch space in MLlib's persistence format and load them back as a model.

    MLlib offers no other way to construct a model from existing trees.
    """

    def build_metadata(
        class_name: str, uid: str, params: dict[str, int | str], **sizes: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {**header, "uid": uid, "paramMap": params, "defaultParamMap": {}, **sizes}
        )

    model_dir = create_scratch_folder(spark)
    num_trees = settings["numTrees"]
    sizes = {"numFeatures": features, "numClasses": classes, "numTrees": num_trees}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", "forest", settings, **sizes
    )
    create_small_df(spark, [(forest_metadata,)], "value string").coalesce(1).write.text(
        filesystem.child(model_dir, "metadata")
    )
    trees_metadata = [
        (i, build_metadata("DecisionTreeClassificationModel", f"tree_{i}", {}), 1.0)
        for i in range(num_trees)
    ]
    trees_metadata = create_small_df(
        spark, trees_metadata, "treeID int, metadata string, weights double"
    )
    trees_metadata.coalesce(1).write.parquet(
        filesystem.child(model_dir, "treesMetadata")
    )

    threshold = array_compact(array(when(col("leftChild") >= 0, col("threshold"))))
    split = struct(
        "featureIndex",
        threshold.alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node = struct(
        *nodes.drop(["treeID", "featureIndex", "threshold"]).column_names,
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(nodes).select("treeID", node.alias("nodeData"))
    nodes_df.write.parquet(filesystem.child(model_dir, "data"))
    return RandomForestClassificationModel.load(model_dir)
