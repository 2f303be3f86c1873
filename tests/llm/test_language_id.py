"""Tests for language identification: held-out accuracy and rejection of low-confidence predictions."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from kerbline.llm import language_id
from kerbline.llm.jobs import document_languages
from kerbline.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    add_conflicting_columns,
)

ENGLISH_TEXT = "the weather today is rather pleasant and the children are playing outside with their friends"
GERMAN_TEXT = "das wetter ist heute ziemlich angenehm und die kinder spielen draußen mit ihren freunden"


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        documents(
            spark,
            [(1, ENGLISH_TEXT, "en"), (2, ENGLISH_TEXT, "en"), (3, GERMAN_TEXT, "de")],
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(lang_by_doc_id)
        and 0.15 < len(held_out_rows) / len(rows) < 0.25
    )
    assert sum(
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    texts = [
        f"{GERMAN_TEXT} " * 50 + f"{ENGLISH_TEXT} " * 500,
        "KINDER!! SPIELEN!! HEUTE!!",
        "qqxj zzvk wqpx",
        "12 + 34",
    ]
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    ).collect()
    assert [row.lang_pred for row in predictions] == ["en", "de", "en", "und"]
    assert [row.rejected for row in predictions] == [False, False, True, True]


def test_every_edge_case_row_gets_a_prediction(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "lang_pred", "word", "count"
    )
    predictions = identify_languages(docs_df, train_dictionaries(docs_df)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {1, 2, 3}
    assert all(
        row.rejected and row.score == 0 for row in predictions if row.lang_pred == "und"
    )


def test_handles_empty_corpus_and_empty_dictionaries(spark, dictionaries):
    assert (
        train_dictionaries(documents(spark, []))
        == {}
        == train_dictionaries(documents(spark, [(1, None, "en")]))
    )
    assert (
        identify_languages(documents(spark, [(1, ENGLISH_TEXT)]), {}).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), dictionaries).collect() == []


def test_dictionaries_are_bounded_and_independent_of_row_order(
    spark, sample_dir, monkeypatch
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    trained_dictionaries = train_dictionaries(
        docs_df, sample_documents=50, dictionary_bytes=4000
    )
    assert trained_dictionaries == train_dictionaries(
        docs_df.repartition(5).sortWithinPartitions(desc("text")), 50, 4000
    )
    assert len(trained_dictionaries) == 4 and all(
        3900 < len(content) < 4100 for content in trained_dictionaries.values()
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        train_dictionaries(docs_df)
