"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in under two bytes per n-gram.

A key with count c has level 1 + floor(log2 c) and is inserted once for each level up to that. A lookup probes levels
1, 2, ... until the first miss. Keys are not stored. Levels are never underestimated, and each level of
overestimation requires an additional false positive.

The filter is an array of 64-bit blocks. All bits of an entry are in one block, so a probe is a single memory access.
"""

import numpy as np

from kerbline.llm.word_arrays import mix_hash64, hash_to_shard

# Setting five bits per entry, with ten bits allocated per entry, gives a false positive rate of about 2%.
NUM_HASH_BITS = 5
BITS_PER_ENTRY = 10

MAX_LEVEL = 63

EMPTY_FILTER = bytes(8)

# Precomputed masks of NUM_HASH_BITS random bits each. Looking one up is cheaper than setting the bits individually.
_BIT_POSITIONS = mix_hash64(
    np.arange(1, NUM_HASH_BITS * 2**13 + 1, dtype=np.uint64)
) >> np.uint64(58)
_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << _BIT_POSITIONS.reshape(NUM_HASH_BITS, -1)
)


def _locate_entries(
    keys: np.ndarray, level: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask for each key at the given level."""
    hashes = mix_hash64(keys + np.uint64(level))
    return (
        hash_to_shard(hashes, num_blocks),
        _BIT_PATTERNS[hashes.view(np.int64) & (len(_BIT_PATTERNS) - 1)],
    )


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count, which is its bit length."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its range, because smaller counts are more common."""
    powers = 2.0 ** np.arange(MAX_LEVEL + 1)
    return np.sqrt(powers / 2 * (powers - 1))[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a serialized filter sized to fit the given distinct keys and their counts."""
    levels = quantise(counts)
    blocks = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_locate_entries(keys, level, len(blocks)))
    return blocks.tobytes()


def lookup_levels(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in the filter, returning 0 for keys that are not found."""
    blocks = np.frombuffer(filter_bytes, np.uint64)
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        block_idx, masks = _locate_entries(keys[active_idx], level, len(blocks))
        active_idx = active_idx[blocks[block_idx] & masks == masks]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels
