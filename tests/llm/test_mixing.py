"""Tests for apportionment against a sequential reference, and for the source mix against its targets."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from kerbline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from kerbline.llm.jobs import source_mix
from kerbline.llm.jobs_sql import MIX_TARGETS
from kerbline.llm.mixing import cyclic_weights, materialize_mix, plan_mix
from kerbline.sources.tables import create_small_df
from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    uses_python_worker,
    add_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def _apportion_sequentially(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            min(
                range(len(votes)),
                key=lambda party: -votes[party] / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def test_sainte_lague_matches_sequential_reference(spark):
    rng = Random(6)
    elections = [
        ([1, *rng.choices([0, 1, 3, 9, 50, 997], k=n % 9)], rng.choice([0, 1, 7, 500]))
        for n in range(90)
    ]
    rows = [
        (n, party, count, total_seats)
        for n, (votes, total_seats) in enumerate(elections)
        for party, count in enumerate(votes)
    ]
    votes_df = create_small_df(
        spark, rows, "election int, party int, votes bigint, house bigint"
    )
    seats_df = allocate_sainte_lague(votes_df, "votes", "house", "party", ["election"])
    assert [row[-1] for row in collect_sorted_rows(seats_df)] == [
        n for election in elections for n in _apportion_sequentially(*election)
    ]


@pytest.mark.parametrize(
    ("amount", "shares"),
    [(16, [10, 4, 2, 0]), (70, [10, 30, 30, 0]), (999, [10, 30, 100, 0])],
)
def test_excess_over_cap_is_redistributed(spark, amount, shares):
    parties_df = create_small_df(
        spark,
        [(1, 5, 10), (2, 2, 30), (3, 1, 100), (4, 0, 50)],
        "party int, weight int, cap int",
    )
    shares_df = allocate_capped_shares(
        parties_df, lit(amount), col("weight"), col("cap"), "party"
    )
    assert [row[-1] for row in collect_sorted_rows(shares_df)] == pytest.approx(shares)


def test_skewed_source_is_sharded_and_every_source_meets_its_target(spark, as_if_large):
    rng = Random(7)
    rows = [
        (n, " ".join(generate_words(n, rng.randrange(200))), "en", rng.choice("aaabcd"))
        for n in range(600)
    ]
    weights_df = create_small_df(
        spark, [("a", 2.0), ("b", 9.0), ("c", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )

    def build_plan(docs_df, seed=1):
        return plan_mix(
            docs_df,
            weights_df,
            total_share=1.0,
            max_epochs=2,
            block_words=16,
            shard_words=3000,
            seed=seed,
        )

    plan_df = build_plan(documents(spark, rows))
    assert not uses_python_worker(plan_df)
    sampled_counts, targets = defaultdict(Counter), {}
    for row in plan_df.collect():
        sampled_counts[row.source][row.shard] += row.taken
        targets[row.source] = row.target
        assert (
            row.taken
            == sum(span.end - span.first for span in row.spans)
            <= 2 * row["size"]
        )
        assert row.source != "a" or row.taken <= row["size"]
    assert targets["d"] == 0 and targets["a"] == pytest.approx(2 * targets["c"])
    assert all(
        abs(sampled_counts[source].total() - target) <= 2 * 16
        for source, target in targets.items()
    )
    assert len(sampled_counts["a"]) >= 9 and all(
        num_words % 16 == 0 for num_words in sampled_counts["a"].values()
    )
    baseline_rows = collect_sorted_rows(plan_df.drop("spans"))
    assert (
        collect_sorted_rows(
            build_plan(documents(spark, rows[::-1]).repartition(3)).drop("spans")
        )
        == baseline_rows
    )
    assert (
        collect_sorted_rows(build_plan(documents(spark, rows), seed=2).drop("spans"))
        != baseline_rows
    )


def test_materialized_passages_match_plan_for_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "size",
        "taken",
        "weight",
        "key",
        "row",
        "shard",
    )
    plan_df = plan_mix(
        docs_df,
        cyclic_weights(docs_df, [5, 2, 1]),
        total_share=1.5,
        max_epochs=2,
        block_words=4096,
    )
    plan_rows = plan_df.collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row["size"]) for row in plan_rows) == expected_sizes
    passages = materialize_mix(docs_df, plan_df).collect()
    assert (
        sum(row.taken for row in passages)
        == sum(row.taken for row in plan_rows)
        > 170_000
    )
    for row in passages:
        doc_word_lists = [
            split_words(text)
            for doc_id, text, *_ in EDGE_CASE_ROWS
            if doc_id == row.doc_id
        ]
        assert split_words(row.text) in [
            words[row.first_word : row.first_word + row.taken]
            for words in doc_word_lists
        ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_no_words(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, [1]))
    assert collect_sorted_rows(plan_df.select("doc_id", "target", "taken")) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]


def test_sample_corpus_meets_sql_reference_targets(spark, sample_dir):
    actual = source_mix(spark, sample_dir).toArrow()
    expected = run_sql(MIX_TARGETS, sample_dir)
    assert_tables_equal(actual.select(expected.column_names), expected)
    for source_totals in (
        actual.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    ):
        assert abs(source_totals["taken_sum"] - source_totals["target"]) <= 128
