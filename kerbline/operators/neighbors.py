"""Find each row's k nearest neighbours within its class, using a spatially partitioned join.

1. Rows with identical features are limited to the k + 1 that could be returned as neighbours.
2. Each class is partitioned into cells with roughly equal row counts.
3. Each distinct vector is searched within its own cell, which gives an upper bound on its neighbour distances.
4. The vector then probes only the other cells that could contain a closer row, and the results are merged.

The number of such cells grows with the class size, which makes the exact search superlinear. The approximate search
never enumerates them: it probes only the cells across the nearest few splits, so its work per vector is bounded.

Inputs have an int ``label`` column and an int array ``features`` column. Distances are squared and exact.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from kerbline.operators.partitioning import (
    SAMPLED_PER_CELL,
    Tree,
    to_matrix,
    find_cells_in_range,
    find_adjacent_cells,
    group_by_cell,
    build_kd_tree,
    sample_for_cells,
    search_cells,
)
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize, materialize_with_count, release

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_NUM_NEIGHBORS = 5
VECTORS_PER_CELL = 1024

# Maximum number of additional cells a vector probes in an approximate search. This gives 80% recall even on two
# million vectors distributed uniformly over ten dimensions, where an exact search probes 70 cells.
APPROXIMATE_CELL_PROBES = 5

# Cells exceeding the target size by this factor (e.g. when the data outgrows the sample) are split again in the task.
_OVERSIZED_CELL_FACTOR = 8

_DISTANCES_PER_BLOCK = 2**18
_UNBOUNDED = np.iinfo(np.int64).max

# Identical vectors are grouped by sorting. Using a hash as the first sort key avoids most array comparisons.
_VECTOR_KEY = ("_vector_hash", "label", "features")


def _closest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's nearest points, breaking ties by lowest index."""
    count = min(count, len(points))
    queries = queries - points[0]
    points = points - points[0]
    max_abs = int(max(np.abs(queries).max(), np.abs(points).max()))
    # Pack distance and index into one number: a double if that is exact, otherwise a Python integer.
    dtype = float if 4 * max_abs**2 * points.shape[1] * len(points) < 2**52 else object
    queries, points, scale = queries.astype(dtype), points.astype(dtype), len(points)
    intercept = (points * points).sum(axis=1) * scale + np.arange(scale)
    slope = -2 * scale * points.T
    blocks = np.array_split(
        queries, math.ceil(len(queries) * scale / _DISTANCES_PER_BLOCK)
    )
    packed = np.vstack(
        [
            np.sort(np.partition(block @ slope + intercept, count - 1)[:, :count])
            for block in blocks
        ]
    )
    distances = packed // scale + (queries * queries).sum(axis=1, keepdims=True)
    return np.minimum(distances, _UNBOUNDED).astype(np.int64), (packed % scale).astype(
        np.int64
    )


def _group_indexes_by_cell(
    indexes: np.ndarray, cells: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(indexes[order], starts[1:])))


def _find_nearest_with_splitting(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_closest``, but split an oversized cell into subcells to avoid quadratic work."""
    if len(points) <= max(_OVERSIZED_CELL_FACTOR * VECTORS_PER_CELL, count):
        return _closest(queries, points, count)
    tree = build_kd_tree(points[:: max(VECTORS_PER_CELL // SAMPLED_PER_CELL, 1)])
    subcells = _group_indexes_by_cell(*find_cells_in_range(tree, points))
    top_k = np.full((2, len(queries), count), _UNBOUNDED)

    def update_top_k(query_indexes: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell_id, batch in _group_indexes_by_cell(query_indexes, cell_ids).items():
            distances, local_indexes = _closest(
                queries[batch], points[subcells[cell_id]], count
            )
            merged = np.concatenate(
                [top_k[:, batch], [distances, subcells[cell_id][local_indexes]]], axis=2
            )
            top_k[:, batch] = np.take_along_axis(
                merged, np.lexsort(merged[::-1])[None, :, :count], axis=2
            )

    all_indexes, own_cells = find_cells_in_range(tree, queries)
    update_top_k(all_indexes, own_cells)
    probe_indexes, probe_cells = find_cells_in_range(tree, queries, top_k[0, :, -1])
    is_other_cell = probe_cells != own_cells[probe_indexes]
    update_top_k(probe_indexes[is_other_cell], probe_cells[is_other_cell])
    return top_k[0], top_k[1]


def _build_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


class _CellSearch(NamedTuple):
    """Executor-side search steps. Each vector collects its ``wanted`` nearest rows, including its own duplicates."""

    trees: dict[int, Tree]
    keys: Sequence[str]
    wanted: int
    visits: int | None

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each row to a ``cell`` using the k-d tree for its label."""
        for batch in batches:
            vectors = to_matrix(batch["features"])
            labels = batch["label"].to_numpy()
            cells = np.zeros(len(labels), np.int32)
            for label, tree in self.trees.items():
                label_mask = labels == label
                cells[label_mask] = find_cells_in_range(tree, vectors[label_mask])[1]
            yield batch.append_column("cell", pa.array(cells))

    def at_home(self, candidates: pa.Table) -> pa.Table:
        """Find each distinct vector's nearest rows in its own cell, and list the other ``cells`` it must probe."""
        queries = candidates.filter(candidates["copy_no"].to_numpy() == 1)
        matches, distances = self._search(
            queries, candidates, np.full(queries.num_rows, _UNBOUNDED)
        )
        has_enough = candidates.num_rows >= self.wanted
        max_sq_distance = (
            distances[:, -1] - 1
            if has_enough
            else np.full(queries.num_rows, _UNBOUNDED)
        )
        tree = self.trees.get(candidates["label"][0].as_py(), 0)
        vectors = to_matrix(queries["features"])
        if has_enough and self.visits is not None:
            indexes, cells = find_adjacent_cells(
                tree, vectors, max_sq_distance, self.visits
            )
        else:
            indexes, cells = find_cells_in_range(tree, vectors, max_sq_distance)
        is_other_cell = cells != candidates["cell"][0].as_py()
        probe_cells = _build_list_array(
            np.bincount(indexes[is_other_cell], minlength=queries.num_rows),
            pa.array(cells[is_other_cell]),
        )
        return matches.append_column("reach", pa.array(max_sq_distance)).append_column(
            "cells", probe_cells
        )

    def on_visit(self, probes: pa.Table, candidates: pa.Table) -> pa.Table:
        """Find the nearest rows in this cell for query vectors from other cells."""
        return self._search(probes, candidates, probes["reach"].to_numpy())[0]

    def _search(
        self, queries: pa.Table, candidates: pa.Table, max_sq_distance: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        candidates = candidates.sort_by([(key, "ascending") for key in self.keys])
        vectors = to_matrix(queries["features"]), to_matrix(candidates["features"])
        distances, indexes = _find_nearest_with_splitting(*vectors, self.wanted)
        in_range = distances <= max_sq_distance[:, None]
        rows = candidates.select([*self.keys, "features"]).take(indexes[in_range])
        columns = [
            pa.array(distances[in_range]),
            *(column.combine_chunks() for column in rows.columns),
        ]
        neighbors = pa.StructArray.from_arrays(
            columns, ["squared_distance", *rows.column_names]
        )
        matches = queries.select(["label", "features"]).append_column(
            "closest", _build_list_array(in_range.sum(axis=1), neighbors)
        )
        return matches, distances


def _fit_trees(vectors: DataFrame, count: int) -> dict[int, Tree]:
    """Fit one k-d tree per class on a hash sample of its distinct vectors. An unsampled class is a single cell."""
    sample = sample_for_cells(
        vectors.select("label", "features"), count, VECTORS_PER_CELL
    )
    labels = sample["label"].to_numpy()
    return {
        int(label): build_kd_tree(to_matrix(sample["features"])[labels == label])
        for label in np.unique(labels)
    }


def _with_vector_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_vector_hash", xxhash64("label", "features"))


def _find_nearest_rows(
    rows: DataFrame, keys: Sequence[str], num_nearest: int, visits: int | None
) -> DataFrame:
    """Return the ``closest`` rows for each distinct label and vector, sorted by distance."""
    duplicate_rank = (
        row_number()
        .over(Window.partitionBy(*_VECTOR_KEY).orderBy(*keys))
        .alias("copy_no")
    )
    ranked = (
        _with_vector_hash(rows)
        .select("label", "features", *keys, duplicate_rank)
        .filter(col("copy_no") <= num_nearest)
    )
    is_first = col("copy_no") == 1
    ranked, vector_count = materialize_with_count(ranked, where=is_first)
    search = _CellSearch(
        _fit_trees(ranked.filter(is_first), vector_count),
        list(keys),
        num_nearest,
        visits,
    )

    input_schema = ranked.schema
    neighbor_schema = StructType(
        [
            StructField("squared_distance", LongType()),
            *(input_schema[name] for name in (*keys, "features")),
        ]
    )
    match_schema = StructType(
        [
            input_schema["label"],
            input_schema["features"],
            StructField("closest", ArrayType(neighbor_schema)),
        ]
    )
    local_match_schema = (
        StructType([*match_schema])
        .add("reach", LongType())
        .add("cells", ArrayType(IntegerType()))
    )
    candidates = materialize(
        ranked.mapInArrow(
            search.place, StructType([*input_schema]).add("cell", IntegerType())
        )
    )
    release(ranked)
    cell_cols = ["label", "cell"]
    cell_groups = group_by_cell(candidates, cell_cols, vector_count)
    local_matches = materialize(
        cell_groups.applyInArrow(
            lambda table: search.at_home(table), local_match_schema
        )
    )
    probes = local_matches.select(
        "label", "features", "reach", explode("cells").alias("cell")
    )
    probe_matches = search_cells(
        probes, candidates, cell_cols, vector_count, search.on_visit, match_schema
    )
    top_k = F.slice(sort_array(flatten(collect_list("closest"))), 1, num_nearest)
    all_matches = local_matches.select(*match_schema.names).unionByName(
        probe_matches.filter(size("closest") > 0)
    )
    return (
        _with_vector_hash(all_matches).groupBy(*_VECTOR_KEY).agg(top_k.alias("closest"))
    )


def with_neighbors(
    rows: DataFrame,
    keys: Sequence[str],
    k: int = DEFAULT_NUM_NEIGHBORS,
    visits: int | None = None,
) -> DataFrame:
    """Add ``neighbors``: the k nearest other rows with the same label, or all of them if there are fewer than k.

    Each is a struct of ``squared_distance``, the ``keys`` and ``features``, nearest first. ``visits`` limits the
    additional cells probed per vector: every row still gets k neighbours, but some may not be the true nearest.
    """
    closest = _find_nearest_rows(rows, keys, k + 1, visits)
    row_key = struct(*keys)
    excluding_self = F.filter(
        "closest", lambda row: struct(*(row[key].alias(key) for key in keys)) != row_key
    )
    joined = join_skewed(_with_vector_hash(rows), closest, _VECTOR_KEY)
    return joined.withColumn("neighbors", F.slice(excluding_self, 1, k)).drop(
        "closest", "_vector_hash"
    )
