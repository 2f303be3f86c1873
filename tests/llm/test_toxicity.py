"""Tests for the toxicity classifier chain, including held-out accuracy. All insults and threats are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.jobs import held_out, classify_toxicity
from kerbline.llm.toxicity import (
    predict_out_of_fold,
    score_categories,
    extract_text_features,
    train_chain,
)
from kerbline.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    read_sample_rows,
    add_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def _generate_corpus(first_id, count):
    """Generate labelled texts with random insults and threats; a text containing both is labelled severe."""
    rng, texts, labels = Random(first_id), [], []
    for doc_id in range(first_id, first_id + count):
        has_insult = rng.random() < 0.3
        has_threat = rng.random() < 0.3
        toxic_words = [rng.choice(["Dunce!", "(oaf)", "NITWIT"])] * has_insult + [
            rng.choice(["smite", "trounce,"])
        ] * has_threat
        texts.append((doc_id, " ".join(generate_words(doc_id, 30) + toxic_words)))
        labels.append(
            (
                doc_id,
                int(has_insult),
                None if doc_id % 9 == 0 else int(has_threat),
                int(has_insult and has_threat),
            )
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = _generate_corpus(0, 600)
    return train_chain(
        documents(spark, texts),
        create_small_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_chain_uses_earlier_predictions_as_features(spark, chain):
    texts, labels = _generate_corpus(1000, 200)
    predictions = (
        score_categories(documents(spark, texts), chain).orderBy("doc_id").collect()
    )
    for row, (_, *true_labels) in zip(predictions, labels):
        assert all(
            label in (None, row[f"{name}_probability"] > 0.5)
            for name, label in zip(CATEGORIES, true_labels)
        )
    assert [len(model.dense_weights) for model in chain.models] == [1, 2, 3]
    assert all(chain.models[-1].dense_weights[1:] > 1)


def test_out_of_fold_predictions_do_not_leak_labels():
    texts, labels = _generate_corpus(0, 200)
    features = extract_text_features(pa.array([text for _, text in texts]))
    folds = np.arange(200) % 4
    y_true = np.array([row[1] for row in labels], float)
    before, after = (
        predict_out_of_fold(features, y, folds, 0.25)
        for y in (y_true, np.where(folds == 0, 1 - y_true, y_true))
    )
    assert (before[folds == 0] == after[folds == 0]).all() and (before != after).any()


def test_trains_on_and_scores_edge_case_rows(spark, chain):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "insult",
        "insult_probability",
        "draw",
        "label_0",
    )
    label_rows = [
        (None, 1, 1, 1),
        (1, 1, None, 0),
        (6, 0, None, 0),
        (7, 0, None, 0),
        (7, 1, None, 0),
    ]
    labels_df = create_small_df(spark, label_rows, LABELS_SCHEMA)
    for model in (
        chain,
        train_chain(docs_df, add_conflicting_columns(labels_df, "text"), CATEGORIES),
    ):
        predictions = score_categories(docs_df, model).collect()
        assert Counter(row.doc_id for row in predictions) == Counter(
            row[0] for row in EDGE_CASE_ROWS
        )
        assert all(
            0 <= row.insult_probability <= 1 and row.severe_probability < 0.5
            for row in predictions
        )
        assert (
            len(
                {
                    row.insult_probability
                    for row in predictions
                    if row.doc_id in (1, 2, 3)
                }
            )
            == 1
        )


@pytest.mark.parametrize(
    "bound", [{"max_training_rows": 0}, {"max_training_bytes": 10}]
)
def test_chain_predicts_zero_when_limits_exclude_all_training_data(spark, bound):
    texts, labels = _generate_corpus(0, 50)
    untrained_chain = train_chain(
        documents(spark, texts),
        create_small_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        **bound,
    )
    assert {
        row.insult_probability
        for row in score_categories(documents(spark, texts), untrained_chain).collect()
    } == {0}
    assert score_categories(documents(spark, []), untrained_chain).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = classify_toxicity(
        docs_df.filter(held_out(5)), docs_df, labels_df.filter(~held_out(5))
    ).select("doc_id", "toxic")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_dir, "labels")
    }
    confusion_matrix = Counter(
        (true_labels[doc_id], toxic)
        for doc_id, toxic in predictions_df.collect()
        if doc_id in true_labels
    )
    assert confusion_matrix[1, True] >= 0.88 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]
