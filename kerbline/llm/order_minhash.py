"""Order MinHash fingerprints (Marçais et al., 2019), implemented as native column expressions.

Each k-mer (sequence of k words) is tagged with its occurrence number so that repeats count. Each fingerprint slot
selects the lowest-ranked tagged k-mers under its own random permutation, restores their text order and hashes the
tuple. Two texts match in a slot only if they share those k-mers in the same order. As with edit similarity, and
unlike plain MinHash, the score therefore drops when passages are moved or repeated.

One hash per k-mer serves all slots, as in fast similarity sketching (Dahlgaard et al., 2017): each hash is a sample
that determines a slot and a rank within it. Short texts are hashed for additional rounds to fill all slots. Later
rounds rank after earlier ones, so the ordering is independent of text length. Each sample is packed into one integer
that sorts by slot, round and rank, with the k-mer's position in the low bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    array_size,
    bitwise_not,
    ceil,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbline.functions.columns import ColumnOrName, as_column
from kerbline.llm.text import indices, let, words

HEX_DIGITS_PER_SLOT = 4

# Oversampling each slot by this many samples leaves fewer than 1% of slots underfilled.
_EXTRA_SAMPLES = 5


def _kmer_hashes(text_words: Column, k: int) -> Column:
    """Hash each sequence of k words. A shorter text, even an empty one, yields a single k-mer."""
    count = greatest(size(text_words) - (k - 1), lit(1))
    return transform(
        indices(count),
        lambda start: xxhash64(*(get(text_words, start + n) for n in range(k))),
    )


def _with_position(value: Column, position: Column, position_mask: Column) -> Column:
    return value.bitwiseAND(bitwise_not(position_mask)).bitwiseOR(position)


def _occurrence_numbers(sorted_kmers: Column, position_mask: Column) -> Column:
    """Return the zero-based occurrence number of each k-mer. The input must be sorted by value, then position."""

    def is_run_start(index: Column) -> Column:
        previous, current = (
            get(sorted_kmers, i).bitwiseOR(position_mask) for i in (index - 1, index)
        )
        return ~current.eqNullSafe(previous)

    def count_within_runs(bounds: Column) -> Column:
        runs = transform(
            indices(size(bounds) - 1),
            lambda run: indices(bounds[run + 1] - bounds[run]),
        )
        all_distinct = size(bounds) > size(sorted_kmers)
        return when(all_distinct, array_repeat(lit(0), size(sorted_kmers))).otherwise(
            flatten(runs)
        )

    return let(
        F.filter(indices(size(sorted_kmers) + 1), is_run_start), count_within_runs
    )


def _selected_positions(
    kmers: Column, position_mask: Column, tuple_length: int, slots: int
) -> Column:
    """Return ``tuple_length`` selected k-mer positions per slot, ordered by slot, then position."""
    min_samples = slots * (tuple_length + _EXTRA_SAMPLES)
    slot_shift = 64 - (slots.bit_length() - 1)
    round_shift = slot_shift - min_samples.bit_length()
    rounds = sequence(lit(0).cast("bigint"), ceil(min_samples / size(kmers)) - 1)
    # Sentinels sort after all samples in their slot and pad underfilled slots with the first k-mer.
    sentinels = [
        ((slot + 1) << slot_shift) - (1 << round_shift)
        for slot in range(-slots // 2, slots // 2)
    ]

    def encode_sample(entry: Column, occurrence: Column, round_id: Column) -> Column:
        position = entry.bitwiseAND(position_mask)
        bits = xxhash64(kmers[position], occurrence, round_id).bitwiseAND(
            ~((1 << slot_shift) - (1 << round_shift))
        )
        return _with_position(
            bits.bitwiseOR(shiftleft(round_id, round_shift)), position, position_mask
        )

    def generate_samples(sorted_kmers: Column) -> Column:
        def sample_rounds(occurrences: Column) -> Column:
            return transform(
                rounds,
                lambda r: zip_with(
                    sorted_kmers, occurrences, lambda x, n: encode_sample(x, n, r)
                ),
            )

        return flatten(
            let(_occurrence_numbers(sorted_kmers, position_mask), sample_rounds)
        )

    def select_top_per_slot(ranked: Column) -> Column:
        def is_top_ranked(entry: Column, index: Column) -> Column:
            lagged = get(ranked, index - tuple_length)
            return ~shiftright(entry, slot_shift).eqNullSafe(
                shiftright(lagged, slot_shift)
            )

        return F.filter(ranked, is_top_ranked)

    sorted_kmers = sort_array(
        transform(kmers, lambda kmer, pos: _with_position(kmer, pos, position_mask))
    )
    samples = concat(let(sorted_kmers, generate_samples), lit(sentinels * tuple_length))
    selected = let(sort_array(samples), select_top_per_slot)
    slot_position_mask = position_mask.bitwiseOR(-1 << slot_shift)
    in_text_order = sort_array(
        transform(selected, lambda entry: entry.bitwiseAND(slot_position_mask))
    )
    return transform(in_text_order, lambda entry: entry.bitwiseAND(position_mask))


def order_minhash(
    text: ColumnOrName, k: int = 5, tuple_length: int = 2, slots: int = 64
) -> Column:
    """Compute the fingerprint of a full text of any length, as four hex digits per slot.

    The fingerprint depends only on the text's words. Null, empty and blank texts have the same fingerprint.
    """
    if slots < 2 or slots & (slots - 1):
        raise ValueError("slots must be a power of two, and at least 2")

    def hash_tuples(selected: Column) -> Column:
        def hash_slot(slot: Column) -> Column:
            hashed = xxhash64(
                slot, *(selected[slot * tuple_length + n] for n in range(tuple_length))
            )
            return lpad(
                F.hex(hashed.bitwiseAND(16**HEX_DIGITS_PER_SLOT - 1)),
                HEX_DIGITS_PER_SLOT,
                "0",
            )

        return lower(array_join(transform(indices(lit(slots)), hash_slot), ""))

    def select_kmers(kmers: Column) -> Column:
        position_mask = F.pow(2, length(F.bin(size(kmers)))).cast("bigint") - 1
        positions = let(
            position_mask,
            lambda mask: _selected_positions(kmers, mask, tuple_length, slots),
        )
        return transform(positions, lambda position: kmers[position])

    kmers = let(words(text), lambda text_words: _kmer_hashes(text_words, k))
    return let(let(kmers, select_kmers), hash_tuples)


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching slots (0 to 1) for two fingerprints built with the same parameters."""
    left, right = (
        regexp_extract_all(side, lit("." * HEX_DIGITS_PER_SLOT), 0)
        for side in (first, second)
    )
    matches = array_remove(zip_with(left, right, lambda a, b: a == b), False)
    return array_size(matches) * HEX_DIGITS_PER_SLOT / length(as_column(first))


def with_fingerprints(
    documents: DataFrame, k: int = 5, tuple_length: int = 2, slots: int = 64
) -> DataFrame:
    """Add or replace the ``fingerprint`` of ``text`` without a shuffle. Keeps all rows, including duplicates."""
    return documents.withColumn(
        "fingerprint", order_minhash("text", k, tuple_length, slots)
    )
