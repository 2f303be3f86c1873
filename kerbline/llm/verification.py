"""Exact Jaccard verification of sets that share a signature, without materializing all candidate pairs.

Thousands of near-duplicates can share most of their signatures, so sets are compared in groups. Each set is grouped
by the lowest ``first_id`` among the sets it shares a signature with. Members close enough to the group's consensus
that any two must be similar form its core, whose internal links are computed from counts alone. All other comparisons
come from pairing each set with the groups that contain one of its signatures. The candidates for each pair of groups
are partitioned into tiles of bounded size. Each tile computes its intersection sizes by matrix multiplication and
emits only a link count and a representative per set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbline.llm import word_arrays as arrays
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.text import let
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

# Members sampled for the majority-vote consensus. Results are exact for any consensus; a better one only enlarges the core.
CONSENSUS_SAMPLE_SIZE = 15

# Approximate token budget and maximum number of sets for each side of a tile.
TOKENS_PER_SIDE = 2**19
SETS_PER_TILE_SIDE = 1024

_MATRIX_CELLS = 2**22


def _explode_signatures(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(*columns, explode("signatures").alias("signature"))


def _with_leaders(candidates: DataFrame) -> DataFrame:
    """Checkpoint the sets that share a signature, adding the minimum ``first_id`` in their buckets as ``leader``."""
    postings = _explode_signatures(candidates, "set_id", "first_id")
    buckets = postings.groupBy("signature").agg(
        F.min("first_id").alias("leader"), count("*").alias("sets")
    )
    collisions = join_skewed(
        postings.drop("first_id"), buckets.filter(col("sets") > 1), ["signature"]
    )
    return checkpoint_table(
        candidates.join(
            collisions.groupBy("set_id").agg(F.min("leader").alias("leader")), "set_id"
        )
    )


def _with_groups(sets_with_leaders: DataFrame, threshold_percent: int) -> DataFrame:
    """Split each leader's sets into ``core`` and non-core, assign each subset a ``group`` ID and checkpoint the result.

    Two sets containing a and b tokens of a consensus of size c share at least a + b - c tokens. They are similar if
    their intersection is at least threshold_percent / (100 + threshold_percent) of the sum of their sizes. A set is in
    the core if it satisfies its half of that inequality, so any two core sets are similar.
    """
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("set_id"))
    sampled_tokens = (
        sets_with_leaders.select("leader", "tokens", row_number.alias("seat"))
        .filter(col("seat") <= CONSENSUS_SAMPLE_SIZE)
        .groupBy("leader")
        .agg(
            flatten(collect_list("tokens")).alias("votes"),
            floor(count("*") / 2).cast("int").alias("half"),
        )
    )
    majority_tokens = let(
        sort_array("votes"),
        lambda votes: F.filter(
            votes, lambda token, i: get(votes, i + col("half")) == token
        ),
    )
    consensus = sampled_tokens.select(
        "leader", array_distinct(majority_tokens).alias("consensus")
    )
    overlap_margin = 2 * size(array_intersect("tokens", "consensus")).cast(
        "bigint"
    ) - size("consensus")
    is_core = (100 + threshold_percent) * overlap_margin >= 2 * threshold_percent * col(
        "size"
    )
    flagged = join_skewed(sets_with_leaders, consensus, ["leader"]).withColumn(
        "core", is_core
    )
    return checkpoint_table(
        flagged.withColumn("group", xxhash64("leader", "core")).drop(
            "leader", "consensus"
        )
    )


def _core_links(members: DataFrame) -> DataFrame:
    core_members = members.filter("core").select(
        "group", "set_id", "first_id", "copies"
    )
    totals = core_members.groupBy("group").agg(
        F.sum("copies").alias("documents"), F.min("first_id").alias("linked_id")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return join_skewed(core_members, totals, ["group"]).select(
        "set_id", "first_id", link_count, "linked_id"
    )


def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Pair each set with every group (``host``) sharing a signature, except its own core, and checkpoint the result."""
    load = greatest("size", lit(TOKENS_PER_SIDE // SETS_PER_TILE_SIDE))
    set_signatures = _explode_signatures(
        members.withColumn("load", load), "set_id", "group", "core", "load"
    )
    group_signatures = (
        _explode_signatures(members, "group")
        .distinct()
        .withColumnRenamed("group", "host")
    )
    matches = join_skewed(
        set_signatures,
        group_signatures,
        ["signature"],
        where=~col("core") | (col("group") != col("host")),
    )
    return checkpoint_table(
        matches.select("set_id", "group", "host", "load").distinct()
    )


def _verify_tiles(
    members: DataFrame, visits: DataFrame, threshold_percent: int
) -> DataFrame:
    """Split the candidates on both sides of each group pair into blocks and verify every pair of opposing blocks."""
    visits = visits.withColumns(
        {"low": least("group", "host"), "high": greatest("group", "host")}
    )
    loads = {
        side: F.sum(when(col("group") == col(side), col("load")))
        for side in ("low", "high")
    }
    block_counts = visits.groupBy("low", "high").agg(
        *(
            ceil(load / TOKENS_PER_SIDE).alias(f"{side}_pieces")
            for side, load in loads.items()
        )
    )
    num_source_blocks, num_target_blocks = (
        when(col(group_col) == col("low"), col("low_pieces")).otherwise(
            col("high_pieces")
        )
        for group_col in ("group", "host")
    )
    source_block = struct("group", pmod("set_id", num_source_blocks).alias("piece"))
    target_block = struct(col("host").alias("group"), col("host_piece").alias("piece"))
    tiled = (
        join_skewed(visits, block_counts, ["low", "high"])
        .withColumn("host_piece", explode(sequence(lit(0), num_target_blocks - 1)))
        .select(
            "set_id",
            struct(
                least(source_block, target_block), greatest(source_block, target_block)
            )
            .cast("string")
            .alias("tile"),
            (source_block <= target_block).alias("in_rows"),
            (source_block >= target_block).alias("in_columns"),
        )
        .join(
            members.select("set_id", "first_id", "copies", "size", "tokens"), "set_id"
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold_percent)

    return tiled.groupBy("tile").applyInArrow(
        verify, "set_id long, first_id long, links long, linked_id long"
    )


def _intersection_sizes(
    tile: pa.Table, in_rows: np.ndarray, in_columns: np.ndarray
) -> np.ndarray:
    """Return a matrix of the number of tokens shared by each row set and each column set."""
    tokens = arrays.flatten_lists(tile["tokens"])
    sort_order = np.argsort(tokens)
    set_indices = arrays.run_indices(arrays.list_lengths(tile["tokens"]))[sort_order]
    starts = arrays.run_starts(tokens[sort_order])
    token_counts = np.diff(starts, append=len(tokens))
    present_by_side = (
        np.logical_or.reduceat(side[set_indices], starts)
        for side in (in_rows, in_columns)
    )
    is_shared = np.logical_and(*present_by_side) & (token_counts > 1)
    set_indices, codes = set_indices[
        np.repeat(is_shared, token_counts)
    ], arrays.run_indices(token_counts[is_shared])

    overlaps = np.zeros((in_rows.sum(), in_columns.sum()))
    num_shared = is_shared.sum()
    chunk_size = _MATRIX_CELLS // len(tile) + 1
    for offset in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(codes, [offset, offset + chunk_size]))
        incidence = np.zeros(
            (len(tile), min(chunk_size, num_shared - offset)), np.float32
        )
        incidence[set_indices[chunk], codes[chunk] - offset] = 1
        overlaps += incidence[in_rows] @ incidence[in_columns].T
    return overlaps


def _verify_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return each linked set's similar-document count and its connected component's minimum ID within this tile."""
    in_rows, in_columns, sizes, copies, ids = (
        tile[name].to_numpy()
        for name in ("in_rows", "in_columns", "size", "copies", "first_id")
    )
    overlaps = _intersection_sizes(tile, in_rows, in_columns)
    rows, columns = np.nonzero(
        (100 + threshold_percent) * overlaps
        >= threshold_percent * np.add.outer(sizes[in_rows], sizes[in_columns])
    )
    left = np.flatnonzero(in_rows)[rows]
    right = np.flatnonzero(in_columns)[columns]
    # Comparing a block with itself yields self-pairs and every other pair twice, so drop the extras.
    keep = ~in_columns[left] | (left < right)
    src = np.concatenate([left[keep], right[keep]])
    dst = np.concatenate([right[keep], left[keep]])
    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    component_ids = ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    result = pa.table(
        {
            "set_id": tile["set_id"],
            "first_id": ids,
            "links": link_counts,
            "linked_id": component_ids,
        }
    )
    return result.filter(link_counts > 0)


def verify_candidates(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Return a checkpointed ``(set_id, first_id, links, linked_id)`` table with zero or more rows per set.

    Summing ``links`` over a set's rows gives the number of documents in all other sets similar to it. The
    ``(first_id, linked_id)`` edges produce the same connected components as the full similarity graph.
    """
    sets_with_leaders = _with_leaders(candidates)
    members = _with_groups(sets_with_leaders, threshold_percent)
    release(sets_with_leaders)
    candidate_groups = _find_candidate_groups(members)
    links = checkpoint_table(
        _core_links(members).unionByName(
            _verify_tiles(members, candidate_groups, threshold_percent)
        )
    )
    release(members, candidate_groups)
    return links
