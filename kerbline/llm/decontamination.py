"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``1101111`` is applied at every position of a text, and the words selected by its ones are hashed.
When a document and a benchmark item share a hash, they are aligned at that hit and compared word by word around it.
The masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask placement skips
them all. There are therefore no false negatives, and the comparison removes all false positives.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbline.llm.steps import (
    broadcast_if_small,
    checkpoint_table,
    checkpoint_and_count,
    exclude_documents,
)
from kerbline.llm.text import indices, let, normalized_words
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

# Corpus seeds are never shuffled. A benchmark with more seeds than this is broadcast in batches, one corpus scan each.
MAX_BROADCAST_SEEDS = 4_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria for an overlap: ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions past the end of a text count as mismatches. An item too short to meet this rule must appear in full.
    Items with fewer than ``min_item_words`` words could match by chance and are skipped.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"These masks would miss an overlap whose words {mismatches} are substituted"
                )
        if min(map(len, self.masks)) > self.min_item_words or any(
            mask != mask.strip("0") for mask in self.masks
        ):
            raise ValueError(
                "Masks must start and end with 1, and one of them must fit the shortest item"
            )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_RULE = OverlapRule()


def _generate_seeds(
    texts: DataFrame, key: str, position_col: str, rule: OverlapRule
) -> DataFrame:
    """Generate a ``seed`` hash for each mask at every position in ``words`` where the mask fits."""
    words, start = col("words"), col(position_col)

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (words[start + offset] for offset in _mask_offsets(mask))
        return when(
            start + len(mask) <= size(words), xxhash64(lit(mask_index), *selected_words)
        )

    seeds = array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks))
    )
    exploded = texts.withColumn(position_col, explode(indices(size(words))))
    return exploded.select(key, position_col, explode(seeds).alias("seed")).filter(
        isnotnull("seed")
    )


def _find_hit_regions(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, int]:
    """Return the item positions of the first and last seed hit per document, item and ``shift``, and the row count.

    ``shift`` is the offset from item positions to document positions.
    """
    item_seeds, num_seeds = checkpoint_and_count(
        _generate_seeds(items, "item_key", "item_position", rule)
    )
    doc_seeds = _generate_seeds(
        texts.withColumn("words", normalized_words("text")), "doc_id", "position", rule
    )
    shift = (col("position") - col("item_position")).alias("shift")
    num_batches = max(1, math.ceil(num_seeds / MAX_BROADCAST_SEEDS))
    batch_results = []
    for batch in range(num_batches):
        hits = doc_seeds.join(
            broadcast(item_seeds.filter(pmod("item_key", num_batches) == batch)), "seed"
        )
        hit_bounds = F.min("item_position").alias("first_hit"), F.max(
            "item_position"
        ).alias("last_hit")
        batch_results.append(
            checkpoint_and_count(
                hits.groupBy("doc_id", "item_key", shift).agg(*hit_bounds)
            )
        )
    release(item_seeds)
    region_dfs, counts = zip(*batch_results)
    return reduce(DataFrame.unionByName, region_dfs), sum(counts)


def _verified_overlap(rule: OverlapRule) -> Column:
    """Return the span around a region's hits that satisfies the rule, as a single-struct array, or null if none."""
    doc_words = col("words")
    item_words = col("item_words")
    shift = col("shift")
    min_matches = least(lit(rule.window - rule.substitutions), size(item_words))
    search_range = sequence(
        col("first_hit") - rule.window, col("last_hit") + rule.window
    )

    def find_span(matches: Column) -> Column:
        first = array_min(
            F.filter(
                matches,
                lambda pos, i: get(matches, i + min_matches - 1) - pos < rule.window,
            )
        )
        last = array_max(
            F.filter(
                matches,
                lambda pos, i: pos - get(matches, i - min_matches + 1) < rule.window,
            )
        )
        overlap = struct(
            (first + shift).alias("first_word"),
            (last - first + 1).alias("n_words"),
            (array_position(matches, last) - array_position(matches, first) + 1).alias(
                "equal_words"
            ),
        )
        return when(first.isNotNull(), array(overlap))

    return let(
        F.filter(
            search_range,
            lambda pos: get(item_words, pos) == get(doc_words, pos + shift),
        ),
        find_span,
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, n_words, equal_words)`` for each overlap between an item and a document.

    ``benchmark`` has columns ``(item_id, text)``. Texts are searched in full regardless of length; null and empty
    texts never match. Items with identical words are deduplicated to the smallest id, and duplicate documents are
    reported once. Null ids are treated as regular ids, extra columns are ignored, and the result is empty if either
    input is empty.
    """
    texts = documents.select("doc_id", "text")
    items = checkpoint_table(
        benchmark.groupBy(normalized_words("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(size("words") >= rule.min_item_words)
        .withColumn("item_key", xxhash64("words"))
    )
    regions, num_regions = _find_hit_regions(texts, items, rule)
    regions = regions.withColumnRenamed("doc_id", "hit_id")
    same_id = col("doc_id").eqNullSafe(col("hit_id"))
    candidates = texts.join(
        broadcast_if_small(regions.select("hit_id"), num_regions), same_id, "left_semi"
    )
    aligned = join_skewed(
        regions, items.withColumnRenamed("words", "item_words"), ["item_key"]
    )
    # Force a sort-merge join: even a few regions can carry a lot of text, so neither side is safe to broadcast.
    joined = (
        candidates.select("doc_id", normalized_words("text").alias("words"))
        .hint("merge")
        .join(aligned, same_id)
    )
    return joined.select(
        "doc_id", "item_id", inline(_verified_overlap(rule))
    ).distinct()


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, longest_overlap)`` for each input row.

    ``n_items`` is the number of overlapping benchmark items. Rows with the same id get the same result.
    """
    overlaps = find_overlaps(documents, benchmark, rule).groupBy(
        col("doc_id").alias("hit_id")
    )
    overlaps = overlaps.agg(
        count_distinct(struct("item_id")).alias("items"),
        F.max("n_words").alias("longest"),
    )
    joined = documents.select("doc_id").join(
        overlaps, col("doc_id").eqNullSafe(col("hit_id")), "left"
    )
    return joined.select(
        "doc_id",
        isnotnull("items").alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        zeroifnull("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents whose id has an overlap with the benchmark, preserving all columns."""
    return exclude_documents(documents, find_overlaps(documents, benchmark, rule))
