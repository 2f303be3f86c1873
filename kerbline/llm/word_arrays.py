"""Tokenization of Arrow batches into flat NumPy arrays, with helpers for hashing and sharding n-grams."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Approximate amount of text a task processes at once, which bounds memory use regardless of the session's batch size.
# Arrays of this size also fit in the CPU cache and are reused by the allocator.
BYTES_PER_SLICE = 2**20

# Larger slices amortize work that runs once per distinct word or n-gram in a slice.
BYTES_PER_COUNTED_SLICE = 3 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words: ``codes`` indexes into ``distinct``, and ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.distinct)[self.codes]


Splitter = Callable[[pa.Array], TokenizedTexts]


def text_slices(
    texts: pa.Array, target_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Return row slices containing about ``target_bytes`` of text each. Individual texts are never split."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.append(
        run_starts(np.cumsum(byte_lengths, dtype=np.int64) // target_bytes), len(texts)
    )
    return map(slice, boundaries[:-1].tolist(), boundaries[1:].tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches containing about ``target_bytes`` of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null text produces no words."""
    # Arrow would otherwise emit empty tokens for leading or trailing whitespace and for empty strings.
    trimmed = pc.ascii_trim_whitespace(texts)
    return to_tokenized_texts(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_lower_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, then tokenize with ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def to_tokenized_texts(word_lists: pa.Array) -> TokenizedTexts:
    """Flatten and dictionary-encode one word list per text. Null lists are treated as empty."""
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects all output bits."""
    for _ in range(2):
        values = values * _ODD_MULTIPLIER
        values ^= values >> _HALF_BITS
    return values


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash by one word. The result depends on word order."""
    return mix_hash64(prefix_hashes) + next_word_hashes


def ngram_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, order: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each word for n from 1 to ``order``, left-padding at the start of each text."""
    text_starts = offsets(counts)[:-1][counts > 0]
    hashes_by_order = [word_hashes]
    for padding in range(1, order):
        prefix_hashes = np.roll(hashes_by_order[-1], 1)
        prefix_hashes[text_starts] = padding
        hashes_by_order.append(extend_ngram_hashes(prefix_hashes, word_hashes))
    return hashes_by_order


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(run_lengths)]).astype(np.int64)


def positions(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        offsets(run_lengths)[:-1], run_lengths
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index where any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two 32-bit columns, along with the count of each pair."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition the hash space into equal shards, so that sorted hashes are also sorted by shard."""
    return ((hashes >> _HALF_BITS) * np.uint64(num_shards) >> _HALF_BITS).astype(
        np.int32
    )


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.Array:
    """Build one Arrow list per run of ``values``. Hashes are reinterpreted as int64, as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(values)), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(lists).to_numpy()
