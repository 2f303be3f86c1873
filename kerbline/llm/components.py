"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. They converge to a star around each component's
minimum node in a number of iterations logarithmic in the path length. Nodes are only aggregated or used in salted
joins, so high-degree nodes are safe to process.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from kerbline.llm.steps import checkpoint_table, checkpoint_and_count
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

MAX_ITERATIONS = 400


def _unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, with their minimum neighbour as ``least``."""
    high_endpoint = struct(col("high").alias("node"), col("low").alias("lower"))
    low_endpoint = struct(col("low").alias("node"), lit(None).alias("lower"))
    endpoints = links.select(inline(array(high_endpoint, low_endpoint)))
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("least"), count("*").alias("degree")
    )
    return nodes.filter(isnotnull("least") & (col("degree") > 1)).drop("degree")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = join_skewed(
        links, nodes.withColumnRenamed("node", "high"), ["high"], "left"
    )
    high = when(col("least") < col("low"), col("low")).otherwise(col("high"))
    return joined.select(high.alias("high"), coalesce("least", "low").alias("low"))


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_skewed(links, nodes.withColumnRenamed("node", "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the ``(a, b)`` edges. A component's root is its minimum."""
    ordered_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    links = checkpoint_table(ordered_edges.filter(col("high") != col("low")).distinct())
    for step in islice(cycle([_small_star, _large_star]), MAX_ITERATIONS):
        nodes, num_unconverged = checkpoint_and_count(_unconverged_nodes(links))
        if not num_unconverged:
            release(nodes)
            return links.toDF("node", "root")
        previous_links = links
        links = checkpoint_table(step(links, nodes).distinct())
        release(previous_links, nodes)
    raise RuntimeError(f"The components did not settle in {MAX_ITERATIONS} steps")
