"""Prefix filtering with token-combination signatures for set similarity joins (Wang et al., 2016).

Tokens are sorted by ascending corpus frequency and assigned to frequency classes. A rare token is a signature on its
own. A single frequent token would generate too many candidate pairs, so the signatures of class k are combinations
of k tokens. Each class is hash-partitioned and tokens are only combined within a partition, which keeps the number
of signatures proportional to the set size.

A set that shares no signature from a partition contains at most k - 1 of its tokens. The prefix is extended until
the implied missing tokens exceed what the similarity threshold allows, so similar sets always share a signature.
"""

import numpy as np

from kerbline.llm.word_arrays import extend_ngram_hashes, positions, run_starts

# Maximum set frequency for tokens indexed singly and in pairs. More frequent tokens are indexed in triples.
SIZE_CLASS_LIMITS = (32, 1024)


def min_overlap(size: int | np.ndarray, threshold_pct: int) -> int | np.ndarray:
    """Return the minimum overlap for ``threshold_pct`` similarity, which is also the minimum size of a matching set."""
    return -(-size * threshold_pct // 100)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold_pct: int,
    class_limits: tuple[int, ...],
) -> np.ndarray:
    """Return the distinct signatures of a set of ``size`` tokens.

    ``tokens`` holds only the tokens that also occur in other sets, sorted by ``frequencies`` and then by value.
    Tokens unique to this set would sort first and match nothing, so they only count against the mismatch budget.
    """
    overlap = min_overlap(size, threshold_pct)
    arities = np.searchsorted(class_limits, frequencies) + 1
    # Both sets in a pair need the same partition count, so use the smaller set's size rounded down to a power of two.
    size_buckets = [
        2**power for power in range(overlap.bit_length() - 1, size.bit_length())
    ]
    # Each partition costs k - 1 tokens. Use as many partitions as still leave enough tokens to complete the prefix.
    cost = max(1, sum(range(len(class_limits) + 1)))
    partition_counts = {
        (min_overlap(bucket, threshold_pct) - 1) // cost for bucket in size_buckets
    }
    signature_arrays = [
        _prefix_combinations(tokens, arities, len(tokens) - overlap + 1, n)
        for n in partition_counts
    ]
    merged = np.sort(np.concatenate(signature_arrays))
    return merged[run_starts(merged)]


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, min_coverage: int, num_partitions: int
) -> np.ndarray:
    if not num_partitions or arities[min_coverage - 1] == 1:
        return tokens[:min_coverage]
    partition_ids = arities * num_partitions + (
        tokens % np.uint64(num_partitions)
    ).astype(np.int64)
    sort_order = np.argsort(partition_ids, kind="stable")
    ranks = np.empty(len(tokens), np.int64)
    ranks[sort_order] = positions(
        np.diff(run_starts(partition_ids[sort_order]), append=len(tokens))
    )
    prefix_length = np.searchsorted(np.cumsum(ranks >= arities - 1), min_coverage) + 1

    prefix_idx = sort_order[sort_order < prefix_length]
    tokens = tokens[prefix_idx]
    arities = arities[prefix_idx]
    ranks = ranks[prefix_idx]
    signature_arrays = []
    hashes = tokens
    last_idx = np.arange(len(tokens))
    for arity in range(1, arities.max() + 1):
        is_complete = arities[last_idx] == arity
        signature_arrays.append(hashes[is_complete])
        # Extend each incomplete combination with every token in its partition that precedes the last one added.
        num_extensions = np.where(is_complete, 0, ranks[last_idx])
        last_idx = np.repeat(last_idx, num_extensions) - 1 - positions(num_extensions)
        hashes = extend_ngram_hashes(
            np.repeat(hashes, num_extensions), tokens[last_idx]
        )
    return np.concatenate(signature_arrays)
