"""An n-gram language model backed by a log-frequency Bloom filter.

Training counts every n-gram, so the filter grows with the corpus. It is range-partitioned into shards by n-gram
hash. If its measured size is within the broadcast threshold, the filter is broadcast and scoring needs no shuffle.
Otherwise the shards stay distributed, and each block of documents shuffles its distinct n-grams to them. Both
strategies probe the same bits and produce identical scores. Tokenization matches ``unigrams``.

The upper 32 bits of an n-gram's hash select its shard, and only the lower 32 bits are shuffled. Within a shard,
collisions in the lower bits are much rarer than the filter's own false positives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64, zeroifnull

from kerbline.llm import word_arrays as arrays
from kerbline.llm.log_frequency_filter import (
    EMPTY_FILTER,
    build_filter,
    expected_counts,
    lookup_levels,
)
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.unigrams import Vocabulary

# The shard count depends only on the corpus, so scores are independent of the cluster configuration.
NGRAMS_PER_SHARD = 2_000_000
MIN_SHARDS = 128

# Every Python worker holds its own copy of a broadcast filter.
MAX_BROADCAST_BYTES = 256 * 2**20

# Broadcast a few shards at a time so that the driver never holds the whole filter in memory.
_SHARDS_PER_BROADCAST = 16

_END_TOKEN = arrays.hash_strings(pa.array([" "]))[0]


class Smoothing(NamedTuple):
    """Parameters for interpolating a higher-order n-gram estimate with the lower-order one.

    The higher-order weight approaches ``weight`` as the history count grows, reaching half at ``half_trust_count``.
    """

    weight: float = 0.2
    half_trust_count: float = 1000.0


class _Scorer(NamedTuple):
    """Model parameters that a task needs to convert filter levels (quantized counts) into probabilities."""

    order: int
    texts: int
    tokens: int
    types: int
    smoothing: Smoothing

    def scores(
        self, texts: pa.Array, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the log10 probability of each text. ``get_levels`` is called with sorted, distinct keys."""
        hashes_by_order, token_counts = _token_ngram_hashes(texts, self.order)
        starts = arrays.offsets(token_counts)[:-1]

        def estimate_counts(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            return expected_counts(get_levels(unique_keys))[inverse]

        ngram_counts = estimate_counts(hashes_by_order[0])
        probabilities = np.minimum(
            1, (ngram_counts + 1) / (self.tokens + self.types + 1)
        )
        for keys in hashes_by_order[1:]:
            history_counts = np.roll(ngram_counts, 1)
            history_counts[starts] = self.texts
            # An n-gram cannot be more frequent than its prefix or suffix; this bound removes many false positives.
            ngram_counts = np.minimum(
                estimate_counts(keys), np.minimum(history_counts, ngram_counts)
            )
            weights = (
                self.smoothing.weight
                * history_counts
                / (history_counts + self.smoothing.half_trust_count)
            )
            probabilities += weights * (
                ngram_counts / np.maximum(history_counts, 1) - probabilities
            )
        return np.add.reduceat(np.log10(probabilities), starts)


@dataclass(frozen=True)
class BloomModel:
    """A trained model whose checkpointed ``(shard, cells)`` table stores the counts of all n-grams up to ``order``."""

    table: DataFrame
    shards: int
    filter_bytes: int
    order: int
    vocabulary: Vocabulary


def _token_ngram_hashes(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hashes of each order at every token position, and the token count of each text."""
    words = arrays.split_lower_words(texts)
    tokens = np.insert(words.hashes(), np.cumsum(words.counts), _END_TOKEN)
    return arrays.ngram_hashes(tokens, words.counts + 1, order), words.counts + 1


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate(_token_ngram_hashes(texts, order)[0]), return_counts=True
    )


def _to_filter_keys(keys: np.ndarray) -> np.ndarray:
    """Convert n-gram hashes, either full or truncated to their lower 32 bits, to keys for a shard's filter."""
    return keys.astype(np.uint64) << np.uint64(32)


def _pack_by_shard(
    num_shards: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the lower 32 bits of sorted keys into one row of lists per shard to reduce per-row shuffle overhead."""
    shard_ids = arrays.hash_to_shard(keys, num_shards)
    starts = arrays.run_starts(shard_ids)
    columns = {"keys": keys.astype(np.int32), **extra_columns}
    list_columns = {
        name: arrays.to_list_array(values, starts) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[starts], **list_columns})


def train_bloom_model(
    training_df: DataFrame, vocabulary: Vocabulary, order: int = 2
) -> BloomModel:
    """Build a filter of n-gram counts up to ``order`` from ``text``. ``vocabulary`` must come from the same rows.

    Counts are pre-aggregated per batch before the shuffle, so very frequent n-grams do not cause shard skew.
    """
    num_shards = max(
        MIN_SHARDS, math.ceil(order * vocabulary.tokens / NGRAMS_PER_SHARD)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, arrays.BYTES_PER_COUNTED_SLICE):
            keys, counts = _count_ngrams(batch["text"], order)
            yield _pack_by_shard(num_shards, keys, counts=counts.astype(np.int32))

    def build_shard(partial_counts: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            arrays.flatten_lists(partial_counts["keys"]), return_inverse=True
        )
        cells = build_filter(
            _to_filter_keys(keys),
            np.bincount(inverse, arrays.flatten_lists(partial_counts["counts"])),
        )
        return pa.table(
            {
                "shard": partial_counts["shard"][:1],
                "size": [len(cells)],
                "cells": [cells],
            }
        )

    counts_df = training_df.select("text").mapInArrow(
        count_batches, "shard int, keys array<int>, counts array<int>"
    )
    table = checkpoint_table(
        counts_df.groupBy("shard").applyInArrow(
            build_shard, "shard int, size bigint, cells binary"
        )
    )
    return BloomModel(
        table,
        num_shards,
        table.agg(zeroifnull(F.sum("size"))).first()[0],
        order,
        vocabulary,
    )


def score_documents(
    documents: DataFrame,
    model: BloomModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(doc_id, score)`` per input row: the log10 probability of the untruncated text plus its end token.

    Token probabilities interpolate the relative frequencies of all orders, down to add-one smoothed unigrams, so they
    are never 0. Null text is treated as empty. Duplicate rows and null ids are scored normally, extra columns are
    ignored, and a model trained on an empty corpus scores every text 0.
    """
    vocabulary = model.vocabulary
    scorer = _Scorer(
        model.order, vocabulary.texts, vocabulary.tokens, vocabulary.types, smoothing
    )
    score_fn = (
        _score_by_broadcast
        if model.filter_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    schema = f"{documents.select('doc_id').schema.toDDL()}, score double"
    return score_fn(documents.select("doc_id", "text"), model, scorer, schema)


def _score_by_broadcast(
    texts: DataFrame, model: BloomModel, scorer: _Scorer, schema: str
) -> DataFrame:
    rows = model.table.select("shard", "cells").toLocalIterator()
    broadcasts = []
    num_shards = model.shards
    while chunk := dict(islice(rows, _SHARDS_PER_BROADCAST)):
        broadcasts.append(texts.sparkSession.sparkContext.broadcast(chunk))

    def get_levels(keys: np.ndarray) -> np.ndarray:
        filters = {
            shard: cells
            for broadcast in broadcasts
            for shard, cells in broadcast.value.items()
        }
        by_shard = np.split(
            _to_filter_keys(keys),
            np.searchsorted(
                arrays.hash_to_shard(keys, num_shards), range(1, num_shards)
            ),
        )
        return np.concatenate(
            [
                lookup_levels(filters.get(i, EMPTY_FILTER), shard_keys)
                for i, shard_keys in enumerate(by_shard)
            ]
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, arrays.BYTES_PER_COUNTED_SLICE):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scorer.scores(batch["text"], get_levels),
                }
            )

    return texts.mapInArrow(score_batches, schema)


def _score_by_shuffle(
    texts: DataFrame, model: BloomModel, scorer: _Scorer, schema: str
) -> DataFrame:
    num_shards = model.shards
    text_bytes = texts.agg(
        count("*") + zeroifnull(F.sum(octet_length("text")))
    ).first()[0]
    block_id = pmod(
        xxhash64("doc_id", "text"),
        lit(text_bytes // arrays.BYTES_PER_COUNTED_SLICE + 1),
    )

    def get_distinct_keys(rows: pa.Table) -> np.ndarray:
        return _count_ngrams(rows["text"].combine_chunks(), scorer.order)[0]

    def build_requests(rows: pa.Table) -> pa.Table:
        requests = pa.table(_pack_by_shard(num_shards, get_distinct_keys(rows)))
        return requests.append_column(
            "asker", pa.repeat(rows["block"][0], len(requests))
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        cells = shard["cells"][0].as_py() if len(shard) else EMPTY_FILTER
        levels = lookup_levels(
            cells, _to_filter_keys(arrays.flatten_lists(requests["keys"]))
        )
        starts = arrays.offsets(arrays.list_lengths(requests["keys"]))[:-1]
        return requests.select(["asker", "shard"]).append_column(
            "levels", arrays.to_list_array(levels, starts)
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        # Shards are range-partitioned by key, so responses sorted by shard align with the sorted keys.
        keys = get_distinct_keys(rows)
        levels = arrays.flatten_lists(responses.sort_by("shard")["levels"])
        scores = scorer.scores(
            rows["text"].combine_chunks(),
            lambda query: levels[np.searchsorted(keys, query)],
        )
        return pa.table({"doc_id": rows["doc_id"], "score": scores})

    blocks = texts.withColumn("block", block_id).groupBy("block")
    requests_by_shard = blocks.applyInArrow(
        build_requests, "shard int, keys array<int>, asker bigint"
    ).groupBy("shard")
    responses_df = requests_by_shard.cogroup(model.table.groupBy("shard")).applyInArrow(
        probe_shard, "asker bigint, shard int, levels array<tinyint>"
    )
    # Keep the lookup and scoring in one query plan so that both reuse the same shuffle of the texts.
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        score_block, schema
    )
