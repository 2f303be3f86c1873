"""Tests for Order MinHash fingerprints against a pure-Python reference, and for their sensitivity to text changes."""

import math
import struct
from collections import Counter, defaultdict
from random import Random

import pytest
from xxhash import xxh64_intdigest

from kerbline.llm.jobs import document_fingerprints
from kerbline.llm.order_minhash import (
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
from kerbline.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    uses_python_worker,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)

PAIRS_SCHEMA = "name string, a string, b string"


def _spark_hash(*parts):
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value


def _compute_fingerprint(text, k=5, tuple_length=2):
    words = [word.encode() for word in split_words(text)]
    kmers = [
        struct.pack("<Q", _spark_hash(*words[i : i + k]))
        for i in range(max(len(words) - k + 1, 1))
    ]
    occurrences = Counter()
    candidates_by_slot = defaultdict(list)
    for position, kmer in enumerate(kmers):
        for hash_round in range(math.ceil(64 * (tuple_length + 5) / len(kmers))):
            hash_value = _spark_hash(
                kmer,
                struct.pack("<i", occurrences[kmer]),
                struct.pack("<q", hash_round),
            )
            candidates_by_slot[(hash_value >> 58) ^ 32].append(
                (hash_round, hash_value % 2**49, position)
            )
        occurrences[kmer] += 1
    slot_positions = [
        sorted(
            ([i for *_, i in sorted(candidates_by_slot[slot])] + [0, 0])[:tuple_length]
        )
        for slot in range(64)
    ]
    hashes = [
        _spark_hash(struct.pack("<i", slot), *(kmers[i] for i in positions))
        for slot, positions in enumerate(slot_positions)
    ]
    return "".join(f"{value % 2**16:04x}" for value in hashes)


def test_edge_case_and_repetitive_texts_match_reference(spark):
    rng = Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, " ".join(rng.choices("ab", k=n * n))) for n in range(30)
    ]
    fingerprints_df = with_fingerprints(
        add_conflicting_columns(documents(spark, rows).repartition(4), "fingerprint")
    )
    assert not uses_python_worker(fingerprints_df)
    assert Counter(
        (row.doc_id, row.fingerprint) for row in fingerprints_df.collect()
    ) == Counter((doc_id, _compute_fingerprint(text)) for doc_id, text, *_ in rows)
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_words(1, 2000)
    variants = {
        "same": words,
        "last tenth replaced": words[:1800] + generate_words(2, 200),
        "halves swapped": words[1000:] + words[:1000],
        "said twice": words * 2,
        "unrelated": generate_words(3, 2000),
    }
    pairs_df = create_small_df(
        spark,
        [
            (name, " ".join(words), " ".join(variant))
            for name, variant in variants.items()
        ],
        PAIRS_SCHEMA,
    )
    actual = dict(
        pairs_df.select(
            "name",
            fingerprint_similarity(
                order_minhash("a", slots=256), order_minhash("b", slots=256)
            ),
        ).collect()
    )
    # A slot matches only if both k-mers of its tuple are shared and appear in the same order.
    expected = {
        "same": 1,
        "last tenth replaced": (9 / 11) ** 2,
        "halves swapped": 1 / 2,
        "said twice": 1 / 4,
    }
    assert actual == pytest.approx(expected | {"unrelated": 0}, abs=0.08)


def test_slot_count_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        order_minhash("text", slots=48)


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = {
        row["doc_id"]: _compute_fingerprint(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert dict(document_fingerprints(spark, sample_dir).collect()) == expected
