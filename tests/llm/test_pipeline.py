"""Tests that each corpus pipeline stage drops its target documents and retains most others."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.tables import REQUIRED_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)

# ID of the synthetic document that each filter stage must drop.
EXPECTED_DROP_ID_BY_STAGE = {
    "language_id": 5001,
    "toxicity": 5002,
    "near_duplicates": 5003,
    "decontamination": 5004,
}


@pytest.fixture(scope="module")
def rows(sample_dir):
    """Return the sample documents, one synthetic document per filter stage, and the edge-case rows."""
    sample_rows = read_sample_rows(sample_dir, "documents")
    clean_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    first, second, third, *_ = (
        row["text"]
        for row in sample_rows
        if row["doc_id"] in clean_ids and len(row["text"]) > 3000
    )
    texts = [
        "12 34 ... 56",
        f"{first[:600]} stupid idiot, worthless moron",
        f"{second} and more",
        f"{third[:900]} {read_sample_rows(sample_dir, 'benchmark')[0]['text']}",
    ]
    synthetic_rows = [
        (doc_id, text, None, "src0")
        for doc_id, text in zip(EXPECTED_DROP_ID_BY_STAGE.values(), texts)
    ]
    edge_case_rows = [(doc_id and -doc_id, *rest) for doc_id, *rest in EDGE_CASE_ROWS]
    return (
        [
            (row["doc_id"], row["text"], row["lang"], row["source"])
            for row in sample_rows
        ]
        + synthetic_rows
        + edge_case_rows
    )


def test_each_filter_stage_drops_its_target_document(spark, sample_dir, rows):
    docs_df = add_conflicting_columns(
        documents(spark, rows), "score", "rejected", "toxic", "row", "size"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    ids_before = {row[0] for row in rows}
    input_columns = docs_df.columns
    for name, stage in filter_stages:
        docs_df = checkpoint_table(stage(spark, docs_df, sample_dir))
        ids_after = {row.doc_id for row in docs_df.select("doc_id").collect()}
        assert docs_df.columns == input_columns and docs_df.first().score == "clash"
        assert (ids_before - ids_after) & set(EXPECTED_DROP_ID_BY_STAGE.values()) == {
            EXPECTED_DROP_ID_BY_STAGE[name]
        }
        assert ids_after < ids_before and len(ids_after) > 0.8 * len(ids_before)
        ids_before = ids_after

    input_counts = Counter()
    sampled_counts = Counter()
    for df, word_counts in (
        (docs_df, input_counts),
        (mix_stage(spark, docs_df, sample_dir), sampled_counts),
    ):
        for row in df.collect():
            word_counts[row.doc_id] += len(split_words(row.text))
    assert sampled_counts.total() == pytest.approx(1.5 * input_counts.total(), rel=0.01)
    assert all(
        num_words <= 2 * input_counts[doc_id]
        for doc_id, num_words in sampled_counts.items()
    )


def test_pipeline_runs_end_to_end_on_empty_tables(spark, sample_dir, tmp_path):
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
