"""Connected components of a graph whose nodes lie on a grid and link only to nearby nodes.

Each pass partitions the grid into square tiles and merges the links within a tile in one task. Links that cross
a tile boundary are deferred to the next pass, which uses tiles 64 times as wide. The number of passes therefore
depends on the map extent rather than the graph diameter, and the tile geometry bounds each task's input.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, shiftrightunsigned

from kerbline.sources.scratch import materialize, materialize_with_count, release

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SQUARE_BITS = 6

_COORDINATE_COLUMNS = ("a_x", "a_y", "b_x", "b_y")


def _union_find(links: pa.Table) -> pa.Table:
    """Map each non-root node to its root, the smallest node ID in its component."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parents:
            grandparent = parents.get(parents[node], parents[node])
            parents[node] = grandparent
            node = grandparent
        return node

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        min_root, max_root = sorted((find(a), find(b)))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = list(parents)
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find, nodes), pa.int64()),
        }
    )


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their roots, leaving nodes absent from ``roots`` unchanged."""
    lookup_df = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(*df.columns)
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is the smallest node ID in its component.

    Each link connects nodes ``a`` and ``b``, located at ``(a_x, a_y)`` and ``(b_x, b_y)``.
    """
    crosses_tiles = (col("a_x") != col("b_x")) | (col("a_y") != col("b_y"))
    roots_by_pass, intermediate_dfs = [], []
    while True:
        tile_coords = {
            column: shiftrightunsigned(column, SQUARE_BITS)
            for column in _COORDINATE_COLUMNS
        }
        links, unmerged_count = materialize_with_count(
            links.withColumns(tile_coords).distinct(), where=crosses_tiles
        )
        intermediate_dfs.append(links)
        links_by_tile = links.filter(~crosses_tiles).groupBy("a_x", "a_y")
        roots_by_pass.append(
            materialize(
                links_by_tile.applyInArrow(_union_find, "node bigint, root bigint")
            )
        )
        if not unmerged_count:
            break
        links = relabel(
            relabel(links.filter(crosses_tiles), "a", roots_by_pass[-1]),
            "b",
            roots_by_pass[-1],
        )
    roots = roots_by_pass.pop()
    for previous_roots in reversed(roots_by_pass):
        intermediate_dfs += [previous_roots, roots]
        roots = materialize(relabel(previous_roots, "root", roots).unionByName(roots))
    release(*intermediate_dfs)
    return roots
