"""Spatial partitioning into cells with roughly equal row counts, for proximity searches.

A k-d tree fitted to a bounded sample adapts to the data, so a dense area becomes many small cells where a fixed
grid would have one skewed cell. The sample affects only how the work is partitioned, never the results.
"""

import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbline.operators.skew import join_skewed
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import materialize_with_count

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLED_PER_CELL = 32
MAX_SAMPLED_ROWS = 1_000_000

# A cell with more probe rows than this is salted into several groups.
MAX_VISITORS = 100_000

_ROWS_PER_TASK = 4096


class SplitNode(NamedTuple):
    """An internal k-d tree node. Vectors at or below ``limit`` on ``axis`` go to ``low``, the rest to ``high``."""

    axis: int
    limit: int
    low: "Tree"
    high: "Tree"


# A leaf is represented by its cell ID.
Tree = SplitNode | int


def sample_for_cells(df: DataFrame, rows: int, rows_per_cell: int) -> pa.Table:
    """Collect a deterministic sample of a deduplicated DataFrame, large enough to build cells of ``rows_per_cell``."""
    stride = max(
        rows_per_cell // SAMPLED_PER_CELL, math.ceil(rows / MAX_SAMPLED_ROWS), 1
    )
    return df.filter(xxhash64(*df.columns) % stride == 0).toArrow()


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length integer arrays to a matrix with one row per array."""
    values = pc.list_flatten(arrays).to_numpy().astype(np.int64)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def build_kd_tree(sample: np.ndarray, first_cell_id: int = 0) -> Tree:
    """Recursively split integer vectors at the median of the axis with the most spread, until each leaf fits a cell."""
    if len(sample) <= SAMPLED_PER_CELL or (sample == sample[0]).all():
        return first_cell_id
    medians = np.median(sample, axis=0)
    axis = int(np.abs(sample - medians).sum(axis=0).argmax())
    threshold = min(math.floor(medians[axis]), int(sample[:, axis].max()) - 1)
    low = sample[sample[:, axis] <= threshold]
    high = sample[sample[:, axis] > threshold]
    return SplitNode(
        axis,
        threshold,
        build_kd_tree(low, first_cell_id),
        build_kd_tree(high, first_cell_id + len(low)),
    )


def _sort_pairs_by_index(
    pairs: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    indexes, cells = map(
        np.concatenate, zip((np.empty(0, int), np.empty(0, np.int32)), *pairs)
    )
    order = np.argsort(indexes, kind="stable")
    return indexes[order], cells[order]


def find_cells_in_range(
    tree: Tree, vectors: np.ndarray, max_sq_distance: np.ndarray | float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vector index, cell) pairs, sorted by index, for the cells within ``max_sq_distance`` of each vector.

    With the default of 0, this returns the cell that contains each vector.
    """
    pairs = []
    # The margin covers floating-point error in very large distances.
    max_sq_distance = np.broadcast_to(max_sq_distance * (1 + 1e-12), len(vectors))
    stack = [(tree, np.arange(len(vectors)), np.zeros(vectors.shape))]
    while stack:
        node, indexes, axis_distances = stack.pop()
        if isinstance(node, int):
            pairs.append((indexes, np.full(len(indexes), node, np.int32)))
            continue
        split_offset = vectors[indexes, node.axis] - node.limit
        for child, split_distance in (
            (node.low, split_offset),
            (node.high, 1 - split_offset),
        ):
            child_distances = axis_distances.copy()
            child_distances[:, node.axis] = np.maximum(
                axis_distances[:, node.axis], split_distance
            )
            in_range = (
                np.einsum("ij,ij->i", child_distances, child_distances)
                <= max_sq_distance[indexes]
            )
            if in_range.any():
                stack.append((child, indexes[in_range], child_distances[in_range]))
    return _sort_pairs_by_index(pairs)


def find_adjacent_cells(
    tree: Tree, vectors: np.ndarray, max_sq_distance: np.ndarray, max_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vector index, cell) pairs, sorted by index, across each vector's ``max_probes`` nearest splits.

    All vectors must be in the same cell. Splits beyond a vector's ``max_sq_distance`` are skipped. Each pair costs
    one tree descent, regardless of how many cells are in range.
    """
    split_distances, siblings = [], []
    while not isinstance(tree, int):
        split_offset = vectors[:, tree.axis] - tree.limit
        tree, sibling = (
            (tree.high, tree.low) if split_offset[0] > 0 else (tree.low, tree.high)
        )
        split_distances.append(np.maximum(split_offset, 1 - split_offset))
        siblings.append(sibling)
    sq_distances = (
        np.array(split_distances, float).reshape(len(split_distances), len(vectors))
        ** 2
    )
    should_probe = (
        sq_distances.argsort(axis=0, kind="stable").argsort(axis=0) < max_probes
    ) & (sq_distances <= max_sq_distance)
    probes = zip(siblings, map(np.flatnonzero, should_probe))
    return _sort_pairs_by_index(
        [
            (indexes, find_cells_in_range(subtree, vectors[indexes])[1])
            for subtree, indexes in probes
        ]
    )


def group_by_cell(df: DataFrame, cell_cols: Sequence[str], rows: int) -> GroupedData:
    """Group by cell with a fixed partition count, since size-based AQE coalescing would leave too few tasks."""
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), 1 + rows // _ROWS_PER_TASK
    )
    return df.repartition(num_partitions, *cell_cols).groupBy(*cell_cols)


def search_cells(
    probes: DataFrame,
    candidates: DataFrame,
    cell_cols: Sequence[str],
    rows: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by cell and call ``search_fn`` with a bounded batch of the cell's probes and all of its candidates.

    Skewed cells are salted. ``probes`` must be distinct, with at most ``rows`` of them per cell.
    """
    if rows > MAX_VISITORS:
        salt_counts = probes.groupBy(*cell_cols).agg(
            ceil(count("*") / MAX_VISITORS).alias("_groups")
        )
        skewed_cells, skewed_count = materialize_with_count(
            salt_counts.filter(col("_groups") > 1)
        )
        if skewed_count:
            num_salts = coalesce("_groups", lit(1))
            salt = pmod(xxhash64(*probes.columns), num_salts).alias("_group")
            all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_group")
            probes = join_skewed(probes, skewed_cells, cell_cols, "left").select(
                *probes.columns, salt
            )
            candidates = join_skewed(
                candidates, skewed_cells, cell_cols, "left"
            ).select(*candidates.columns, all_salts)
            cell_cols = [*cell_cols, "_group"]

    def search_if_nonempty(
        cell_probes: pa.Table, cell_candidates: pa.Table
    ) -> pa.Table:
        return (
            search_fn(cell_probes, cell_candidates)
            if cell_probes.num_rows and cell_candidates.num_rows
            else pa.table({})
        )

    cogrouped = group_by_cell(probes, cell_cols, rows).cogroup(
        group_by_cell(candidates, cell_cols, rows)
    )
    return cogrouped.applyInArrow(search_if_nonempty, schema)
