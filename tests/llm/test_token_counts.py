"""Tests that token counts match the result of tokenizing each full text directly."""

from collections import Counter
from functools import partial
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from kerbline.errors import MissingInputError
from kerbline.llm import word_tables
from kerbline.llm.jobs import TOKENIZER_FILE, document_token_counts
from kerbline.llm.token_counts import count_tokens, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    add_conflicting_columns,
)

# Synthetic fragments that exercise the tokenizer's special tokens, normalisation and pre-tokenization rules.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "it's",
        "'LL",
        "12.5",
        "...",
        "e\u0301",
        "\u0301",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ﬁ",
        "한",
        "\u1161",
        "😀",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u200b",
    ),
]


def _compute_expected_counts(rows, tokenizer_file=TOKENIZER_FILE):
    if tokenizer_file.endswith(".model"):
        encode = SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_file)
        ).encode
    else:
        encode = partial(
            Tokenizer.from_file(tokenizer_path(tokenizer_file)).encode,
            add_special_tokens=False,
        )
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize("common_words", [0, 40, 250_000])
def test_counts_are_exact_regardless_of_broadcast_size(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(word_tables, "COMMON_WORDS", common_words)
    rng = Random(3)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(400)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "word", "pieces", "n_tokens", "text_hash"
    )
    assert Counter(
        map(tuple, count_tokens(docs_df, tokenizer_path(TOKENIZER_FILE)).collect())
    ) == _compute_expected_counts(rows)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = document_token_counts(spark, sample_dir).collect()
    input_rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert Counter(row[:3] for row in rows) == _compute_expected_counts(input_rows)
    assert {(row.over_limit, row.n_tokens > 2048) for row in rows} == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_has_zero_tokens(spark, rows):
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(TOKENIZER_FILE)
    ).collect()
    assert sorted(counts) == [(doc_id, len(text or ""), 0) for doc_id, text in rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_exact_for_tokenizers_that_encode_whitespace(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(word_tables, "COMMON_WORDS", 500)
    rng = Random(5)
    fragments = [*FRAGMENTS, "\u2581", "<s>", "</s>", "\t", "\u3000", *" " * 12]
    rows = EDGE_CASE_ROWS + [
        (-n, "".join(rng.choices(fragments, k=n % 15))) for n in range(1, 3000)
    ]
    rows += [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    counts = count_tokens(documents(spark, rows), tokenizer_path(name)).collect()
    assert Counter(map(tuple, counts)) == _compute_expected_counts(rows, name)


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    # Synthetic vocabulary in which the end of "Of", a space and the start of "the" merge into one token.
    vocabulary = {
        token: token_id for token_id, token in enumerate(["f", " ", "t", "f ", "f t"])
    }
    Tokenizer(models.BPE(vocabulary, [("f", " "), ("f ", "t")])).save(
        str(tmp_path / "phrases.json")
    )
    with pytest.raises(ValueError, match="merges across spaces"):
        count_tokens(documents(spark, []), str(tmp_path / "phrases.json"))


def test_missing_tokenizer_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        count_tokens(documents(spark, []), str(tmp_path / "absent.json"))
