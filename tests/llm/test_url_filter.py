"""Tests for URL word segmentation, naive Bayes scoring and rule matching. All URLs are synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from kerbline.llm.jobs import URL_RULES, url_verdicts
from kerbline.llm.jobs_sql import URL_RULE_MATCHES
from kerbline.llm.segmentation import (
    UNKNOWN_LETTER_COST,
    UNKNOWN_WORD_COST,
    learn_lexicon,
    segment,
)
from kerbline.llm.url_filter import SEED_WORDS, classify_urls, train_url_model
from kerbline.llm.url_rules import RULE_SCHEMA
from kerbline.sources.tables import create_small_df
from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import documents, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


@pytest.fixture(scope="module")
def lexicon(spark):
    text = "Lucky spins, city library, garden news and country roads: an example."
    return learn_lexicon(documents(spark, [(1, text), (2, None)]), SEED_WORDS)


def test_segmentation_matches_brute_force_minimum_cost():
    rng = Random(1)
    word_costs = {
        "".join(rng.choices("ab", k=rng.randint(2, 4))): rng.uniform(1, 9)
        for _ in range(10)
    }

    def compute_cost(words):
        return sum(
            min(
                word_costs.get(w, math.inf),
                UNKNOWN_WORD_COST + UNKNOWN_LETTER_COST * len(w),
            )
            for w in words
        )

    for text in ("".join(rng.choices("aaabbbc", k=n % 10)) for n in range(100)):
        all_splits = (
            "".join(map(str.__add__, text, separators)).split()
            for separators in product(["", " "], repeat=len(text))
        )
        segments = segment(text, word_costs)
        assert "".join(segments) == text and compute_cost(segments) == pytest.approx(
            min(map(compute_cost, all_splits))
        )


def test_seed_words_are_not_matched_inside_known_words(lexicon):
    assert segment("countryroads", lexicon) == ["country", "roads"]
    assert segment("zorbluckycasino", lexicon) == ["zorb", "lucky", "casino"]


def test_probabilities_match_multinomial_naive_bayes(spark, lexicon):
    training_rows = [
        ("x://luckyspins/win", True),
        ("x://luckycasino/", None),
        *[("x://citylibrary/news", False)] * 2,
    ]
    model = train_url_model(
        create_small_df(spark, training_rows, "url string, blocked boolean"), lexicon
    )
    pages_df = create_small_df(
        spark,
        [(1, "x://spinsluckylucky/news/unseen"), (2, "x://librarynews/")],
        PAGES_SCHEMA,
    )
    spam_row, library_row = (
        classify_urls(pages_df, model, create_small_df(spark, [], RULE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    blocked_counts = Counter("lucky spins win lucky casino".split())
    allowed_counts = Counter("city library news".split())
    # Additive smoothing: each of the 7 distinct words gets a pseudocount of 2, split 6:4 between the classes.
    likelihoods = [
        math.prod(
            (counts[word] + pseudocount) / (total + 7 * pseudocount)
            for word in "spins lucky lucky news".split()
        )
        for counts, total, pseudocount in (
            (blocked_counts, 6, 1.2),
            (allowed_counts, 4, 0.8),
        )
    ]
    odds = 3 / 2 * likelihoods[0] / likelihoods[1]
    assert spam_row.block_probability == pytest.approx(odds / (1 + odds))
    assert (spam_row.verdict, library_row.verdict) == ("block", "allow")


def test_parses_edge_case_urls_and_matches_rules(spark, lexicon, as_if_large):
    long_host = "a." * 20_000 + "garden" * 5000 + ".org"
    cases = [
        (None, "", "", None),
        ("example.net/en/", "", "", None),
        (
            "http://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net?u=http://example.com/de/", "net", "", None),
        ("ftp://user@É.net:21/a\nb", "user@É.net:21", "/a\nb", None),
        (f"http://{long_host}/fr/", long_host, "/fr/", "org/fr/"),
    ]
    rows = [(n, url) for n, (url, *_) in enumerate(cases)] * 2
    pages_df = add_conflicting_columns(
        create_small_df(spark, rows, PAGES_SCHEMA),
        "host",
        "rule",
        "verdict",
        "text",
        "doc_id",
        "blocked",
    )
    classified_df = classify_urls(
        pages_df,
        train_url_model(pages_df, lexicon),
        create_small_df(spark, URL_RULES * 2, RULE_SCHEMA),
    )
    expected = [
        (n, *case[1:], "block" if case[3] == "net/" else "allow", "clash")
        for n, case in enumerate(cases)
    ]
    assert collect_sorted_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict", "text")
    ) == sorted(expected * 2)


def test_handles_empty_pages_table(spark):
    pages_df = create_small_df(spark, [], PAGES_SCHEMA)
    rules_df = create_small_df(spark, URL_RULES, RULE_SCHEMA)
    model = train_url_model(pages_df, learn_lexicon(documents(spark, [])))
    assert classify_urls(pages_df, model, rules_df).collect() == []
    assert (
        classify_urls(
            create_small_df(spark, [(1, "x://casino/")], PAGES_SCHEMA), model, rules_df
        )
        .first()
        .verdict
        == "allow"
    )


def test_sample_pages_match_sql_reference(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).toArrow()
    expected = run_sql(URL_RULE_MATCHES, sample_dir)
    assert_tables_equal(actual.select(expected.column_names), expected)
    for row in (row for row in actual.to_pylist() if row["rule"] is None):
        assert (row["verdict"] == "block") == any(
            word in row["host"] for word in SEED_WORDS
        )
