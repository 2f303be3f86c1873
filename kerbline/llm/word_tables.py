"""Join documents to a lookup table with one row per distinct word, and sum its values per document.

Word frequencies are highly skewed, so the join is split in two. A bounded table of the most frequent words is
broadcast and aggregated map-side. Only the rare words go through a shuffle join with the lookup table, so none
of the shuffled words can be a hot key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sequence,
)

from kerbline.llm.steps import select_most_frequent
from kerbline.llm.text import null_to_empty
from kerbline.llm.word_arrays import (
    BYTES_PER_COUNTED_SLICE,
    Splitter,
    TokenizedTexts,
    count_pairs,
    run_indices,
    split_batches,
    split_words,
)

# Together these limits cap the words in the broadcast table at 16 MB.
COMMON_WORDS = 250_000
MAX_COMMON_WORD_BYTES = 64

# The text hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def count_words(documents: DataFrame, tokenizer: Splitter = split_words) -> DataFrame:
    """Return ``(word, occurrences)`` counts for the ``text`` column, split into words by ``tokenizer``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BYTES_PER_COUNTED_SLICE):
            words = tokenizer(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.codes)}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_batches, "word string, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def sum_word_values(
    documents: DataFrame,
    lookup_df: DataFrame,
    values: Sequence[str],
    tokenizer: Splitter = split_words,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_words`` and each value summed over the words (as a double) per input row.

    ``lookup_df`` must contain ``word``, ``occurrences`` and the ``values`` columns. It is read several times, so it
    should be checkpointed. Words missing from it do not contribute to the sums.
    """
    lookup_df = lookup_df.select(
        "word", "occurrences", *(col(name).cast("double") for name in values)
    )
    common_words = select_most_frequent(
        lookup_df.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES),
        "occurrences",
        COMMON_WORDS,
    )
    broadcast_words = documents.sparkSession.sparkContext.broadcast(
        common_words.drop("occurrences").toArrow()
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BYTES_PER_COUNTED_SLICE):
            yield from _aggregate_batch_words(
                batch, tokenizer(batch["text"]), broadcast_words.value
            ).to_batches()

    texts = documents.select(
        "doc_id",
        F.hash(null_to_empty("text")).alias("text_hash"),
        null_to_empty("text").alias("text"),
    )
    partial_sum_ddl = ", ".join(f"settled_{name} double" for name in values)
    schema = f"{texts.drop('text').schema.toDDL()}, n_bytes long, n_words long, {partial_sum_ddl}, word string, times long"
    partial_aggregates = texts.mapInArrow(aggregate_batches, schema)

    # Document summary rows have a null word. To avoid skew, give them a per-document join key that matches no word.
    join_key = coalesce("word", concat_ws(" ", lit(""), *_DOCUMENT_KEY))
    joined = partial_aggregates.withColumn("word", join_key).join(
        lookup_df.drop("occurrences"), "word", "left"
    )
    num_copies = count("n_words")
    contributions = {
        name: coalesce(f"settled_{name}", col("times") * col(name)) for name in values
    }
    sums = [
        (F.sum(contribution) / num_copies).alias(name)
        for name, contribution in contributions.items()
    ]
    return (
        joined.groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("n_words").alias("n_words"),
            num_copies.alias("copies"),
            *sums,
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_bytes", "n_words", *values)
    )


def _aggregate_batch_words(
    batch: pa.RecordBatch, words: TokenizedTexts, common_words: pa.Table
) -> pa.Table:
    """Return a summary row of common-word sums for each document, plus a count row for each of its rare words."""
    rows, codes, counts = count_pairs(run_indices(words.counts), words.codes)
    lookup_indices = (
        pc.index_in(words.distinct, common_words["word"])
        .fill_null(-1)
        .to_numpy()[codes]
    )
    is_common = lookup_indices >= 0
    keys = pa.table(batch.select(_DOCUMENT_KEY))

    summary = keys.append_column(
        "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
    )
    summary = summary.append_column("n_words", pa.array(words.counts))
    for name in common_words.drop_columns("word").column_names:
        contributions = (
            common_words[name].to_numpy()[lookup_indices[is_common]] * counts[is_common]
        )
        summary = summary.append_column(
            f"settled_{name}",
            pa.array(
                np.bincount(rows[is_common], contributions, len(summary)), pa.float64()
            ),
        )

    rare_words = keys.take(rows[~is_common]).append_column(
        "word", words.distinct.take(codes[~is_common])
    )
    rare_words = rare_words.append_column("times", pa.array(counts[~is_common]))
    return pa.concat_tables([summary, rare_words], promote_options="default")
