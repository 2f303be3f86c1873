"""Tests for the Bloom filter's one-sided error and for the language models, checked against exact n-gram counts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from kerbline.llm.bloom_lm import Smoothing, score_documents, train_bloom_model
from kerbline.llm.jobs import language_model_scores
from kerbline.llm.jobs_sql import UNIGRAM_SCORES
from kerbline.llm.log_frequency_filter import (
    build_filter,
    expected_counts,
    quantise,
    lookup_levels,
)
from kerbline.llm.unigrams import count_vocabulary, unigram_scores
from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_conflicting_columns,
    split_words,
)


def _train_model(spark, rows, order=2):
    train_df = documents(spark, rows)
    return train_bloom_model(train_df, count_vocabulary(train_df), order)


def _extract_ngrams(text, order):
    tokens = [None] * (order - 1) + [*split_words(text, lower=True), " "]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def _compute_exact_score(train_rows, text, order, smoothing):
    counts = Counter(
        ngram
        for n in range(1, order + 1)
        for _, train_text in train_rows
        for ngram in _extract_ngrams(train_text, n)
    )
    unigram_denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    log_probability = 0
    for ngram in _extract_ngrams(text, order):
        ngram_count = expected_counts(quantise(counts[ngram[-1:]]))
        probability = (ngram_count + 1) / unigram_denominator
        for n in range(2, order + 1):
            context_count = (
                len(train_rows)
                if ngram[-2] is None
                else expected_counts(quantise(counts[ngram[-n:-1]]))
            )
            ngram_count = min(
                ngram_count,
                context_count,
                expected_counts(quantise(counts[ngram[-n:]])),
            )
            interpolation_weight = (
                smoothing.weight
                * context_count
                / (context_count + smoothing.half_trust_count)
            )
            probability = (
                1 - interpolation_weight
            ) * probability + interpolation_weight * ngram_count / max(context_count, 1)
        log_probability += math.log10(probability)
    return log_probability


def _generate_markov_texts(rng, count):
    """Generate synthetic texts from a Markov chain in which each word has two possible successors."""
    return [
        (
            n,
            " ".join(
                f"W{state % 50}" for state in np.cumsum(rng.choices([1, 7], k=40))
            ),
        )
        for n in range(count)
    ]


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = rng.zipf(1.6, 30_000)
    levels = lookup_levels(build_filter(keys[:30_000], counts), keys)
    errors = levels - np.append(
        [int(count).bit_length() for count in counts], np.zeros(30_000)
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.03


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantised_count_reference(spark, order):
    rng, smoothing = Random(2), Smoothing(0.7, 5)
    train_rows = _generate_markov_texts(rng, 200)
    test_rows = _generate_markov_texts(rng, 8)
    scores = dict(
        score_documents(
            documents(spark, test_rows),
            _train_model(spark, train_rows, order),
            smoothing,
        ).collect()
    )
    for doc_id, text in test_rows:
        assert scores[doc_id] == pytest.approx(
            _compute_exact_score(train_rows, text, order, smoothing), rel=0.05
        )


def test_reversed_text_scores_lower(spark):
    *train_rows, (_, text) = _generate_markov_texts(Random(4), 300)
    docs_df = documents(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    (_, forward_score), (_, reversed_score) = collect_sorted_rows(
        score_documents(docs_df, _train_model(spark, train_rows))
    )
    assert forward_score > reversed_score + 5


def test_broadcast_and_shuffle_scores_match_on_edge_cases(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "block", "shard"
    )
    model = _train_model(spark, EDGE_CASE_ROWS[3:8])
    broadcast_scores = collect_sorted_rows(score_documents(docs_df, model))
    assert len(broadcast_scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for _, score in broadcast_scores
    )
    assert (
        collect_sorted_rows(score_documents(docs_df, model, max_broadcast_bytes=0))
        == broadcast_scores
    )
    token_counts = Counter(
        row[:2] for row in unigram_scores(docs_df, model.vocabulary).collect()
    )
    assert token_counts == Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_reuses_exchange_when_filter_exceeds_broadcast_limit(spark):
    texts = _generate_markov_texts(Random(6), 20)
    scores = score_documents(
        documents(spark, texts), _train_model(spark, texts), max_broadcast_bytes=0
    )
    assert len(scores.collect()) == len(texts)
    assert "ReusedExchange" in scores._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [-1, 2**20], ids=["shuffle", "broadcast"])
def test_handles_empty_training_set(spark, limit):
    model = _train_model(spark, [])
    docs_df = documents(spark, [(1, "two words")])
    assert collect_sorted_rows(
        score_documents(docs_df, model, max_broadcast_bytes=limit)
    ) == [(1, 0)]
    assert (
        collect_sorted_rows(
            score_documents(documents(spark, []), model, max_broadcast_bytes=limit)
        )
        == []
    )
    assert collect_sorted_rows(unigram_scores(docs_df, model.vocabulary)) == [
        (1, 3, 0, 0)
    ]


def test_sample_corpus_scores_match_sql_and_beat_unigram_baseline(spark, sample_dir):
    result = language_model_scores(spark, sample_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("score"), run_sql(UNIGRAM_SCORES, sample_dir)
    )
    held_out = result.filter(result["held_out"]).to_pydict()
    assert sum(held_out["base_score"]) < sum(held_out["score"]) < 0
