"""Tests for spaced-seed matching against brute-force alignment. All benchmark items and documents are synthetic."""

from itertools import combinations
from random import Random

import pytest

from kerbline.llm import decontamination, steps
from kerbline.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from kerbline.llm.jobs import benchmark_contamination
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    uses_python_worker,
    read_sample_rows,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def _overlaps(doc_words, item_words):
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_detects_overlap_with_at_most_two_substitutions(spark):
    item_words = generate_words(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    passages = [
        ["other" if i in positions else word for i, word in enumerate(item_words)]
        for positions in substitutions
    ]
    docs_df = documents(
        spark,
        [
            (n, " ".join([*generate_words(n + 2, n % 3), *words]))
            for n, words in enumerate(passages)
        ],
    )
    report = contamination_report(
        docs_df, create_small_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    )
    assert not uses_python_worker(report)
    assert [row[1] for row in collect_sorted_rows(report)] == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_matches_brute_force_when_benchmark_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 100)
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", 0)
    rng = Random(2)
    items, texts = (
        [rng.choices("aabbc", k=rng.randrange(6, size)) for _ in range(size)]
        for size in (24, 60)
    )
    doc_rows, benchmark_rows = (
        [(n, " ".join(words)) for n, words in enumerate(word_lists)]
        for word_lists in (texts, items)
    )
    overlaps_df = find_overlaps(
        documents(spark, doc_rows),
        create_small_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if _overlaps(words, item)
    ]
    assert (
        len(expected) > 20
        and collect_sorted_rows(overlaps_df.select("doc_id", "item_id").distinct())
        == expected
    )


def test_handles_edge_cases_and_perturbed_passage_at_end_of_long_text(spark):
    last_words = LONG_TEXT.split()[-20:]
    perturbed_passage = ",\n".join(
        [*last_words[:9], "changed", *last_words[10:]]
    ).upper()
    items = [
        (None, perturbed_passage),
        (2, None),
        (3, "one id"),
        *[(4, "The same row comes twice in this table!")] * 2,
    ]
    benchmark_df = add_conflicting_columns(
        create_small_df(spark, items, BENCHMARK_SCHEMA), "doc_id", "words"
    )
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "words",
        "seed",
        "item_id",
        "hit_id",
        "contaminated",
    )
    assert collect_sorted_rows(find_overlaps(docs_df, benchmark_df)) == [
        (6, None, 119_980, 20, 19),
        (7, 4, 0, 8, 8),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(clean_df)] == [
        None,
        1,
        2,
        3,
        4,
        5,
        8,
        8,
    ]


def test_handles_empty_inputs(spark):
    empty_benchmark_df = create_small_df(spark, [], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        contamination_report(documents(spark, [(1, "text")]), empty_benchmark_df)
    ) == [(1, False, 0, 0)]
    assert (
        collect_sorted_rows(
            contamination_report(documents(spark, []), empty_benchmark_df)
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_flags_verbatim_matches_in_sample_corpus(spark, sample_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_sample_rows(sample_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(texts)
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(texts)
    )
