"""Executor-side code to grow a forest by one level: count classes per node, feature and bin, and select best splits."""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from kerbline.operators.partitioning import to_matrix

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES_PER_SPLIT = 3

BLOCK_SCHEMA = "part int, number int, bins binary, labels binary, weights binary"
HISTOGRAM_SCHEMA = "tree int, filled binary, counts binary"
SPLIT_SCHEMA = "tree int, node int, feature int, limit int, gain double, low array<bigint>, total array<bigint>"

# Sized so that a block's arrays fit in the CPU cache.
_EXAMPLES_PER_BLOCK = 2**15

# Poisson samples for weights up to this limit come from a quantile lookup table, which is much faster than computing them.
_MAX_TABULATED_WEIGHT = 16
_NUM_QUANTILES = 2**16

# Number of top levels traversed with bitmaps. Deeper levels have too many nodes to keep one bitmap per node.
_BITWISE_LEVELS = 7

# Impurity decreases smaller than this are treated as rounding error.
_MIN_GAIN = 1e-12

_LAST_BIN = np.iinfo(np.uint16).max

# NumPy's fastest way to gather elements.
_at = partial(np.take, mode="wrap")


class Level(NamedTuple):
    """The nodes of a tree at one depth.

    Examples whose ``feature`` bin is at most ``limit`` go to ``child``, and the rest to ``child + 1``. A leaf's child
    is -1, which indexes a trailing sentinel node for examples that have already reached a leaf.
    """

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, splits: pa.Table) -> "Level":
        """Build a level from one tree's ``SPLIT_SCHEMA`` rows, sorted by node."""
        feature, limit, gain = (
            np.append(splits[name], 0) for name in ("feature", "limit", "gain")
        )
        child = np.where(gain > 0, 2 * np.cumsum(gain > 0) - 2, -1)
        return cls(
            feature, np.where(gain > 0, limit, _LAST_BIN).astype(np.uint16), child
        )

    @property
    def children(self) -> int:
        """The number of nodes in the next level."""
        return 2 * int((self.child >= 0).sum())


class Crown(NamedTuple):
    """The top levels of a tree, padded to a complete binary tree so that a path is encoded with one bit per level.

    ``tests`` holds, per level, each node's row index into the output of ``build_bin_bitmaps``. ``ends`` maps each path
    to the node it reaches.
    """

    tests: list[np.ndarray]
    ends: np.ndarray

    @classmethod
    def of(cls, levels: Sequence[Level], bins_per_feature: np.ndarray) -> "Crown":
        """Build from at most eight levels. Leaves use the last bin's bitmap, which is all zeros."""
        feature_offsets = bins_per_feature.cumsum() - bins_per_feature
        tests = []
        node = np.zeros(1, np.int64)
        for feature, limit, child in levels:
            is_internal = child[node] >= 0
            tests.append(
                np.where(is_internal, feature_offsets[feature[node]] + limit[node], -1)
            )
            node = np.concatenate([child[node], child[node] + is_internal])
        return cls(tests, node)

    def nodes(self, bitmaps: np.ndarray, example_indices: np.ndarray) -> np.ndarray:
        """Return the node reached by each of the given examples in a block."""
        node_masks = np.empty((len(self.ends), bitmaps.shape[1]), np.uint8)
        node_masks[0], path = 255, np.zeros(8 * bitmaps.shape[1], np.uint8)
        for bitmap_rows in self.tests:
            left = node_masks[: len(bitmap_rows)]
            right = node_masks[len(bitmap_rows) : 2 * len(bitmap_rows)]
            _at(bitmaps, bitmap_rows, axis=0, out=right)
            right &= left
            left ^= right
            path += np.unpackbits(np.bitwise_or.reduce(right)) * np.uint8(
                len(bitmap_rows)
            )
        return _at(self.ends, _at(path, example_indices))


def build_bin_bitmaps(bins: np.ndarray, bins_per_feature: np.ndarray) -> np.ndarray:
    """Build one bitmap per feature and bin, marking the examples in a block that fall in a higher bin."""
    columns = zip(bins.reshape(-1, len(bins_per_feature)).T.copy(), bins_per_feature)
    return np.vstack(
        [
            np.packbits(column > np.arange(num_bins, dtype=np.uint16)[:, None], axis=1)
            for column, num_bins in columns
        ]
    )


def pack_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's examples and pack them into ``BLOCK_SCHEMA`` rows, sorted by value for determinism."""
    chunks = []
    for batch in batches:
        columns = zip(thresholds, to_matrix(batch["features"]).T)
        bins = np.column_stack([np.searchsorted(*column) for column in columns]).astype(
            np.uint16
        )
        chunks.append(
            (
                bins,
                np.asarray(batch["label"], np.int32),
                np.asarray(batch["weight"], np.int64),
            )
        )
    if not chunks:
        return
    bins, labels, weights = map(np.concatenate, zip(*chunks))
    order = np.lexsort([labels, *bins.T, weights])
    for block_id, indices in enumerate(
        np.array_split(order, math.ceil(len(order) / _EXAMPLES_PER_BLOCK))
    ):
        arrays = {
            "bins": bins[indices].tobytes(),
            "labels": labels[indices].tobytes(),
            "weights": weights[indices].tobytes(),
        }
        yield _single_row_batch(
            {"part": TaskContext.get().partitionId(), "number": block_id}, arrays
        )


def _single_row_batch(
    int_fields: dict[str, int], binary_fields: dict[str, bytes]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{name: np.int32(value) for name, value in int_fields.items()} | binary_fields]
    )


def poisson_quantiles() -> np.ndarray:
    """Return a lookup table of evenly spaced Poisson quantiles, with one row for each mean 1, 2, ..."""
    means = np.arange(1, _MAX_TABULATED_WEIGHT + 1)[:, None]
    outcomes = np.arange(4 * _MAX_TABULATED_WEIGHT)
    pmf = np.exp(
        outcomes * np.log(means) - means - np.cumsum(np.log(np.maximum(outcomes, 1)))
    )
    frequencies = np.diff(
        np.rint(pmf.cumsum(axis=1) * _NUM_QUANTILES).astype(int), prepend=0
    )
    return np.array(
        [outcomes.astype(np.uint8).repeat(repeats) for repeats in frequencies]
    )


class Bootstrap:
    """Poisson bootstrap sampler for weighted examples.

    As in MLlib, each row is sampled Poisson(1) times, so an example that represents ``weight`` identical rows is
    sampled Poisson(weight) times.
    """

    def __init__(self, weights: np.ndarray, quantiles: np.ndarray) -> None:
        self.weights = weights
        self.quantiles = quantiles
        self.starts = (np.clip(weights, 1, _MAX_TABULATED_WEIGHT) - 1) * _NUM_QUANTILES
        self.computed = np.flatnonzero(
            (weights < 1) | (weights > _MAX_TABULATED_WEIGHT)
        )

    def draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the examples sampled for one tree and the sample count of each."""
        quantile_indices = rng.bit_generator.random_raw(
            len(self.weights) // 4 + 1
        ).view(np.uint16)[: len(self.weights)]
        sample_counts = _at(self.quantiles, self.starts + quantile_indices).astype(
            float
        )
        sample_counts[self.computed] = rng.poisson(self.weights[self.computed])
        sample_indices = np.flatnonzero(sample_counts > 0)
        return sample_indices, _at(sample_counts, sample_indices)


class TreeGrowthPass(NamedTuple):
    """One training pass over the examples. ``trees`` maps each tree with active nodes to its levels so far."""

    trees: dict[int, list[Level]]
    bins_per_feature: np.ndarray
    classes: int
    seed: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition's ``BLOCK_SCHEMA`` rows into one ``HISTOGRAM_SCHEMA`` row per tree."""
        quantiles = poisson_quantiles()
        blocks = [
            (
                (row["part"], row["number"]),
                bins := np.frombuffer(row["bins"], np.uint16),
                build_bin_bitmaps(bins, self.bins_per_feature),
                np.frombuffer(row["labels"], np.int32).astype(np.int64),
                Bootstrap(np.frombuffer(row["weights"], np.int64), quantiles),
            )
            for batch in batches
            for row in batch.to_pylist()
        ]
        for tree_id, levels in self.trees.items() if blocks else ():
            features, offsets, widths = self._candidates(tree_id)
            num_cells = int(widths.sum())
            # Examples already in a leaf are counted in trailing padding cells, which is cheaper than filtering them out.
            counts = np.zeros((self.classes, num_cells + self.bins_per_feature[0]))
            candidates = [
                (np.append(feature, 0), np.append(offset, num_cells))
                for feature, offset in zip(features.T, offsets.T)
            ]
            top_levels = Crown.of(levels[:_BITWISE_LEVELS], self.bins_per_feature)
            for block_key, bins, bitmaps, labels, bootstrap in blocks:
                sample_indices, sample_counts = bootstrap.draw(
                    self._random(tree_id, 0, *block_key)
                )
                row_offset = sample_indices * len(self.bins_per_feature)
                node = top_levels.nodes(bitmaps, sample_indices)
                for feature, limit, child in levels[_BITWISE_LEVELS:]:
                    node = _at(child, node) + (
                        _at(bins, row_offset + _at(feature, node)) > _at(limit, node)
                    )
                class_offset = _at(labels, sample_indices) * counts.shape[1]
                for feature, offset in candidates:
                    cell_indices = (
                        class_offset
                        + _at(offset, node)
                        + _at(bins, row_offset + _at(feature, node))
                    )
                    np.add.at(counts.ravel(), cell_indices, sample_counts)
            nonzero_mask = counts[:, :num_cells] > 0
            values = counts[:, :num_cells][nonzero_mask].astype(np.int64)
            yield _single_row_batch(
                {"tree": tree_id},
                {
                    "filled": np.packbits(nonzero_mask).tobytes(),
                    "counts": values.tobytes(),
                },
            )

    def split(self, histograms: pa.Table) -> pa.Table:
        """Sum a tree's ``HISTOGRAM_SCHEMA`` rows and select the split with the highest Gini gain for each active node.

        Leaves have zero ``gain``. ``total`` holds a node's class counts, and ``low`` those of its left child (bins up
        to and including ``limit``).
        """
        tree_id = histograms["tree"][0].as_py()
        features, offsets, widths = self._candidates(tree_id)
        counts = np.zeros((self.classes, widths.sum()), np.int64)
        for nonzero_mask, values in zip(histograms["filled"], histograms["counts"]):
            cell_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(nonzero_mask.as_py(), np.uint8)).view(bool)
            )
            counts.ravel()[cell_indices] += np.frombuffer(values.as_py(), np.int64)

        candidate_ids = np.arange(widths.size).repeat(widths.ravel())
        cumulative_counts = counts.cumsum(axis=1)
        left = cumulative_counts - (cumulative_counts - counts)[
            :, offsets.ravel()
        ].take(candidate_ids, axis=1)
        total = np.add.reduceat(counts, offsets.ravel(), axis=1).take(
            candidate_ids, axis=1
        )
        gain = (
            _weighted_gini_purity(left)
            + _weighted_gini_purity(total - left)
            - _weighted_gini_purity(total)
        ) / np.maximum(total.sum(axis=0), 1)
        max_gain_cells = np.flatnonzero(
            gain == np.maximum.reduceat(gain, offsets[:, 0]).repeat(widths.sum(axis=1))
        )
        best_cells = max_gain_cells[np.searchsorted(max_gain_cells, offsets[:, 0])]
        return pa.table(
            {
                "tree": np.full(len(best_cells), tree_id, np.int32),
                "node": np.arange(len(best_cells), dtype=np.int32),
                "feature": features.take(candidate_ids[best_cells]).astype(np.int32),
                "limit": (best_cells - offsets.take(candidate_ids[best_cells])).astype(
                    np.int32
                ),
                "gain": np.where(gain[best_cells] > _MIN_GAIN, gain[best_cells], 0),
                "low": left[:, best_cells].T.tolist(),
                "total": total[:, best_cells].T.tolist(),
            }
        )

    def _candidates(self, tree_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each active node's candidate features, with their offsets and widths in the tree's histogram."""
        levels = self.trees[tree_id]
        shape = (levels[-1].children if levels else 1, len(self.bins_per_feature))
        features = (
            self._random(tree_id, 1 + len(levels))
            .random(shape)
            .argsort(axis=1)[:, :FEATURES_PER_SPLIT]
        )
        widths = self.bins_per_feature[features]
        return features, widths.cumsum().reshape(widths.shape) - widths, widths

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_key])


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return ``row count * (1 - Gini impurity)`` for each column of class counts."""
    return np.square(counts, dtype=float).sum(axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )
