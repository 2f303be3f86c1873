"""Select conversations from reply trees.

A message is a row ``(tree_id, message_id, parent_id, role, text, score)``. Pointer jumping computes the length and
score of every root-to-leaf path: each self-join doubles the ancestor distance, so a depth of 1,000 takes ten joins,
which shuffle ids rather than text. The best paths are then reconstructed from the same jump tables, longest jump
first. Message content is represented by a hash until the final step, so texts are shuffled only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbline.llm.steps import (
    broadcast_if_small,
    checkpoint_table,
    checkpoint_and_count,
)
from kerbline.llm.text import null_to_empty
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

# Totals per path segment: message count, scored message count and sum of scores.
_PATH_TOTAL_COLUMNS = ("length", "scored", "points")

# Larger trees are pruned to their selected paths before their texts are shuffled to a single task.
MAX_MESSAGES_PER_TASK = 20_000

_TIE_BREAKING_CHARS = 100


def _content_hash() -> Column:
    return xxhash64(null_to_empty("role"), null_to_empty("text")).alias("content")


def message_links(messages: DataFrame) -> DataFrame:
    """Return ``(tree_id, message_id, parent_id, score, content)``, where ``content`` is a hash of role and text."""
    return messages.select(
        "tree_id", "message_id", "parent_id", "score", _content_hash()
    )


def turn_links(turns: DataFrame) -> DataFrame:
    """Convert ``(tree_id, turn, role, text)`` rows to unscored links, with the previous turn as each row's parent.

    All rows are preserved: null turns sort last, and ties within a turn are broken by role, text prefix and then
    content hash.
    """
    text_prefix = substring(null_to_empty("text"), 1, _TIE_BREAKING_CHARS).alias(
        "beginning"
    )
    window = Window.partitionBy("tree_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "beginning", "content"))
    )
    numbered = turns.select(
        "tree_id", "turn", "role", text_prefix, _content_hash()
    ).select("tree_id", row_number().over(window).alias("message_id"), "content")
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(None)}
    )


def _build_nodes(links: DataFrame) -> DataFrame:
    """Deduplicate links to one row per message, using struct keys so that joins on ids are null-safe."""

    def node_key(id_column: str) -> Column:
        return struct(
            "tree_id",
            col(id_column).cast(links.schema["message_id"].dataType).alias("id"),
        )

    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    link = struct(
        when(isnotnull("parent_id"), node_key("parent_id")).alias("above"),
        score,
        "content",
    )
    by_id = links.groupBy(node_key("message_id").alias("node"))
    return by_id.agg(F.min(link).alias("least")).select("node", "least.*")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved path segment with its ancestor's segment."""
    ancestors = jumps.select(
        col("node").alias("above"), struct("above", *_PATH_TOTAL_COLUMNS).alias("upper")
    )
    extended = join_skewed(
        jumps.filter(isnotnull("above")), ancestors, ["above"], "left"
    )
    totals = (
        (col(name) + zeroifnull(f"upper.{name}")).alias(name)
        for name in _PATH_TOTAL_COLUMNS
    )
    return extended.select("node", "upper.above", *totals).unionByName(
        jumps.filter(isnull("above"))
    )


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables. Table k has each node's totals over up to 2^k nodes upward and the ancestor ``above`` them."""
    jumps = nodes.select(
        "node",
        "above",
        lit(1).cast("bigint").alias("length"),
        isnotnull("score").cast("bigint").alias("scored"),
        zeroifnull("score").alias("points"),
    )
    tables, prev_unresolved_count = [], None
    while True:
        jumps, unresolved_count = checkpoint_and_count(jumps, where=isnotnull("above"))
        tables.append(jumps)
        # In a tree, every iteration resolves at least one node. If none is resolved, the rest are on or below a cycle.
        if unresolved_count in (0, prev_unresolved_count):
            return tables
        jumps = _double_jumps(jumps)
        prev_unresolved_count = unresolved_count


def _select_best_leaves(
    nodes: DataFrame, path_totals: DataFrame, branches: int
) -> DataFrame:
    parents = nodes.select(col("above").alias("node")).distinct()
    leaves = path_totals.filter(isnull("above")).join(parents, "node", "left_anti")
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("branch_score"), desc("length"), "node"
    )
    return (
        leaves.select(
            "node.tree_id",
            try_divide("points", "scored").alias("branch_score"),
            "node",
            "length",
        )
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
    )


def select_best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return ``(tree_id, branch, branch_score, turn, content)`` per message on each tree's best root-to-leaf paths.

    A path's score is the mean of its message scores, ignoring null and NaN. Paths are ranked from 1 by descending
    score, descending length and then leaf id, and the top ``branches`` are kept. Turns are zero-based.
    A message with a null or missing parent is a root. Messages on or below a cycle have no root and are dropped.
    Duplicate ids are resolved by keeping the minimum row by parent, score and content. Null ids are treated as
    regular ids, extra columns are ignored, and empty input returns an empty result.
    """
    nodes = checkpoint_table(_build_nodes(links))
    *jump_tables, path_totals = _build_jump_tables(nodes)
    path_cols = ["tree_id", "branch", "branch_score"]
    turns = _select_best_leaves(nodes, path_totals, branches).select(
        *path_cols, "node", (col("length") - 1).alias("turn")
    )
    for level, jumps in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("above").alias("node"), (col("turn") - 2**level).alias("turn")
        )
        turns = (
            turns.join(jumps.select("node", "above").dropna(), "node", "left")
            .select(*path_cols, inline(array(struct("node", "turn"), ancestor)))
            .filter(col("turn") >= 0)
        )
    paths = checkpoint_table(
        turns.join(nodes, "node").select(*path_cols, "turn", "content")
    )
    release(nodes, *jump_tables, path_totals)
    return paths


def _prune_texts(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Reduce oversized trees to the distinct texts on their selected paths, leaving other trees unchanged."""
    tree_key = struct("tree_id").alias("tree")
    large_trees, count = checkpoint_and_count(
        texts.groupBy(tree_key).count().filter(col("count") > MAX_MESSAGES_PER_TASK)
    )
    if not count:
        return texts
    keyed = texts.select(tree_key, "*")
    large_trees = broadcast_if_small(large_trees, count)
    large_tree_texts = keyed.join(large_trees, "tree", "left_semi").dropDuplicates(
        ["tree", "content"]
    )
    path_texts = large_tree_texts.join(
        paths.select(tree_key, "content").distinct(), ["tree", "content"], "left_semi"
    )
    return (
        keyed.join(large_trees, "tree", "left_anti")
        .unionByName(path_texts)
        .drop("tree")
    )


def with_texts(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` from ``messages``, with nulls as empty strings. The result is partitioned by tree.

    A join would partition the texts by message. A union and window over ``tree_id`` instead colocates each text with
    its tree's path rows, in the task that formats them.
    """
    payload = struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    ).alias("said")
    texts = _prune_texts(messages.select("tree_id", _content_hash(), payload), paths)
    combined = paths.unionByName(texts, allowMissingColumns=True).repartition("tree_id")
    fill_window = Window.partitionBy("tree_id", "content").orderBy(
        asc_nulls_first("turn")
    )
    filled = combined.withColumn(
        "said",
        first("said").over(fill_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return filled.filter(isnotnull("turn")).select(*paths.columns, "said.*")
