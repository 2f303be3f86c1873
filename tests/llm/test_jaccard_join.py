"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import shingle_index, verification
from kerbline.llm.combination_prefixes import SIZE_CLASS_LIMITS, min_overlap, signatures
from kerbline.llm.components import find_connected_components
from kerbline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from kerbline.llm.jobs import near_duplicate_classes
from kerbline.llm.shingle_index import SimilarityConfig
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)


def _brute_force_jaccard_join(rows, shingle_size=5, threshold_pct=75):
    word_lists = [split_words(text, lower=True) for _, text, *_ in rows]
    shingle_sets = [
        {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {""}
        for words in word_lists
    ]
    valid_indices = [
        n for n, row in enumerate(rows) if shingle_sets[n] and row[0] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (100 + threshold_pct) * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = [row[0] for row in rows]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (row[0], len(shingle_sets[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    )


def _generate_duplicate_groups():
    """Generate exact, near and borderline duplicates of varied sizes, a transitive chain, and shared boilerplate."""
    rng, word_lists = Random(3), []
    for length, count in [
        (3, 4),
        (6, 9),
        (8, 20),
        (14, 40),
        (40, 60),
        (131, 200),
        (700, 12),
    ]:
        for _ in range(count):
            words = generate_words(length, length)[
                : length - rng.randrange(1 + length // 6)
            ]
            for _ in range(rng.randrange(2 + length // 40)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["x", "X", f"y{len(word_lists)}"]
                )
            word_lists.append(words)
    word_lists += [
        generate_words(1, 400)[start : start + 74] for start in range(0, 300, 10)
    ]
    word_lists += [
        generate_words(2, 60) + generate_words(1000 + n, n % 25) for n in range(100)
    ]
    return list(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 400),
    st.integers(30, 100),
    st.floats(0, 1),
    st.integers(0, 2),
    st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(
    union_size, threshold_pct, split_ratio, rarest_class, seed
):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 2**64, union_size, np.uint64)
    frequencies = np.sort(rng.choice([2, 100, 5000][rarest_class:], union_size))
    # Worst case: tokens unique to one set come early in the token ordering.
    num_unshared = union_size - min_overlap(union_size, threshold_pct)
    missing_per_set = np.split(
        rng.permutation(min(union_size, num_unshared + seed % 20))[:num_unshared],
        [round(split_ratio * num_unshared)],
    )
    left_signatures, right_signatures = (
        signatures(
            np.delete(tokens, missing),
            np.delete(frequencies, missing),
            union_size - len(missing),
            threshold_pct,
            SIZE_CLASS_LIMITS,
        )
        for missing in missing_per_set
    )
    assert np.intersect1d(left_signatures, right_signatures).size


def test_frequent_tokens_are_indexed_in_combinations_only():
    tokens = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    rare_signatures, frequent_signatures = (
        signatures(tokens, np.full(1000, count), 1000, 75, SIZE_CLASS_LIMITS)
        for count in (2, 5000)
    )
    assert set(rare_signatures) == set(tokens[:251])
    assert (
        not set(frequent_signatures) & set(tokens) and len(frequent_signatures) < 3000
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 50, (3, 20))],
    ids=["default", "loose"],
)
def test_clusters_match_brute_force_with_small_tiles(spark, monkeypatch, similarity):
    monkeypatch.setattr(verification, "TOKENS_PER_SIDE", 4096)
    monkeypatch.setattr(shingle_index, "HOT_SETS_PER_BATCH", 5)
    monkeypatch.setattr(shingle_index, "MAX_HOT_SHINGLES", 150)
    clusters_df = cluster_near_duplicates(
        documents(spark, _generate_duplicate_groups()).repartition(4), similarity
    )
    assert Counter(map(tuple, clusters_df.collect())) == _brute_force_jaccard_join(
        _generate_duplicate_groups(), *similarity[:2]
    )


def test_clusters_and_deduplicates_edge_case_rows(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "ONE"),
        (None, "one"),
        (10, LONG_TEXT[100_000:]),
        (11, LONG_TEXT[:400_000]),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "size", "set_id", "component_id", "rows", "leads", "row"
    )
    assert Counter(
        map(tuple, cluster_near_duplicates(docs_df).collect())
    ) == _brute_force_jaccard_join(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        11,
    ]


def test_large_dense_cluster_skips_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(verification, "_verify_tile", None)
    base_words = generate_words(5, 200)
    rows = [
        (n, " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    counts_df = (
        cluster_near_duplicates(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 2999, 3000)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_has_no_links(spark, rows):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = Random(4).sample(range(200), 200)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (3000, 3000),
    ]
    component_ids = dict(
        find_connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert Counter(
        map(tuple, near_duplicate_classes(spark, sample_dir).collect())
    ) == _brute_force_jaccard_join(rows)
