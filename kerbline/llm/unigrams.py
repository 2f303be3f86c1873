"""Exact corpus token counts and the unigram model used as a baseline for other language models.

Each text is tokenized into ASCII-lowercased words followed by one end token. Null text is treated as empty.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from kerbline.llm.steps import checkpoint_table
from kerbline.llm.word_arrays import split_lower_words
from kerbline.llm.word_tables import count_words, sum_word_values


@dataclass(frozen=True)
class Vocabulary:
    """A checkpointed ``(word, occurrences)`` table. The ``tokens`` and ``types`` totals include the end token."""

    words: DataFrame
    texts: int
    tokens: int
    types: int


def count_vocabulary(training_df: DataFrame) -> Vocabulary:
    """Count all tokens in the ``text`` column, including those in duplicate rows."""
    word_counts = checkpoint_table(count_words(training_df, split_lower_words))
    num_texts = training_df.count()
    distinct_words, total_words = word_counts.agg(
        count("*"), zeroifnull(F.sum("occurrences"))
    ).first()
    return Vocabulary(
        word_counts,
        num_texts,
        total_words + num_texts,
        distinct_words + (num_texts > 0),
    )


def unigram_scores(
    documents: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.1
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score)`` for each input row, including duplicates and null IDs.

    The score is the log10 probability of the full text with additive smoothing: ``smoothing`` is added to the count
    of every known token and of a single unknown token. With an empty vocabulary, the unknown token has probability 1
    and the score is 0.
    """
    log_ratio = log10(1 + col("occurrences") / smoothing)
    word_scores = vocabulary.words.withColumns({"gain": log_ratio, "known": lit(1)})
    unknown_log_prob = math.log10(
        smoothing / (vocabulary.tokens + smoothing * (vocabulary.types + 1))
    )
    n_tokens = col("n_words") + 1
    return sum_word_values(
        documents, word_scores, ["gain", "known"], split_lower_words
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("bigint") + int(vocabulary.texts > 0)).alias("n_known"),
        (
            n_tokens * unknown_log_prob
            + col("gain")
            + math.log10(1 + vocabulary.texts / smoothing)
        ).alias("base_score"),
    )
