"""Index texts as distinct shingle sets and compute signatures for the near-duplicate candidates.

Shingles and sets are identified by 64-bit hashes, and identical sets are deduplicated up front. Shingles are
hash-partitioned into shards that count the sets containing them, and only those found in multiple sets are kept.
Sets with too few shared shingles cannot reach the similarity threshold and are pruned, which eliminates most sets.

Hot shingles, those frequent within a single batch, are counted in advance and partitioned by set id instead, so
boilerplate does not cause skew. Frequencies only determine token order, which does not affect the results.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    zeroifnull,
)

from kerbline.llm import word_arrays as arrays
from kerbline.llm.combination_prefixes import SIZE_CLASS_LIMITS, min_overlap, signatures
from kerbline.llm.steps import select_most_frequent, checkpoint_table
from kerbline.session import get_shuffle_partitions

POSTINGS_PER_SHARD = 2_000_000

# A shingle is hot if at least this many sets in one batch contain it. The hottest are broadcast, at 12 bytes each.
HOT_SETS_PER_BATCH = 4
MAX_HOT_SHINGLES = 500_000

_POSTINGS_SCHEMA = (
    "shard int, set_ids array<bigint>, runs array<int>, tokens array<bigint>"
)


class SimilarityConfig(NamedTuple):
    """Sets of ``width``-word shingles are similar if their Jaccard index is at least ``percent / 100``."""

    width: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = SIZE_CLASS_LIMITS


class ShingleIndex(NamedTuple):
    """Checkpointed tables describing the shingle sets of a corpus.

    ``documents`` has ``(doc_id, set_id, size)`` per input row. ``sets`` has ``(set_id, size, first_id, copies)`` per
    distinct non-empty set, for documents with a non-null id. ``candidates`` contains the sets that may have a
    near-duplicate, with the ``tokens`` they share with other sets and their ``signatures``.
    """

    documents: DataFrame
    sets: DataFrame
    candidates: DataFrame


class _ShingleSets(NamedTuple):
    """The sorted distinct shingles of each text in a batch as one flat array, with per-text set sizes and set ids."""

    tokens: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set id and token of every shingle, deduplicating identical sets."""
        is_first = np.zeros(len(self.ids), bool)
        is_first[np.unique(self.ids, return_index=True)[1]] = True
        return (
            np.repeat(self.ids, self.sizes * is_first),
            self.tokens[np.repeat(is_first, self.sizes)],
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    words = arrays.split_words(pc.ascii_lower(texts))
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    is_complete = arrays.positions(words.counts) >= np.repeat(
        words.counts - counts, words.counts
    )
    tokens = arrays.ngram_hashes(words.hashes(), words.counts, width)[-1][is_complete]
    rows = arrays.run_indices(counts)
    for doc_tokens in np.split(tokens, np.cumsum(counts)):
        doc_tokens.sort()
    distinct_idx = arrays.run_starts(rows, tokens)
    tokens = tokens[distinct_idx]
    sizes = np.bincount(rows[distinct_idx], minlength=len(texts))
    prefix_sums = np.cumulative_sum(arrays.mix_hash64(tokens), include_initial=True)
    return _ShingleSets(tokens, sizes, np.diff(prefix_sums[arrays.offsets(sizes)]))


def _summarize_batch(batch: pa.RecordBatch, width: int) -> pa.Table:
    """Return one row per document plus one row per hot shingle in the batch."""
    sets = _build_shingle_sets(batch["text"], width)
    tokens, frequencies = np.unique(sets.postings()[1], return_counts=True)
    is_hot = frequencies >= HOT_SETS_PER_BATCH
    doc_rows = pa.table(
        {
            "doc_id": batch["doc_id"],
            "set_id": sets.ids.view(np.int64),
            "size": sets.sizes,
        }
    )
    hot_rows = pa.table(
        {"token": tokens[is_hot].view(np.int64), "holders": frequencies[is_hot]}
    )
    return pa.concat_tables([doc_rows, hot_rows], promote_options="default")


def _lookup_hot_frequencies(tokens: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return each token's frequency if it is hot, otherwise 0."""
    return (
        hot_shingles["holders"]
        .take(pc.index_in(tokens.view(np.int64), hot_shingles["token"]))
        .fill_null(0)
        .to_numpy()
    )


def _pack_postings(
    shards: np.ndarray, set_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack postings, already grouped by shard and then set, into one row per shard with run-length encoded set ids."""
    shard_starts = arrays.run_starts(shards)
    set_starts = arrays.run_starts(shards, set_ids)
    set_offsets = np.searchsorted(set_starts, shard_starts)
    return pa.record_batch(
        {
            "shard": shards[shard_starts],
            "set_ids": arrays.to_list_array(set_ids[set_starts], set_offsets),
            "runs": arrays.to_list_array(
                np.diff(set_starts, append=len(shards)).astype(np.int32), set_offsets
            ),
            **{
                name: arrays.to_list_array(values, shard_starts)
                for name, values in columns.items()
            },
        }
    )


def _unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    set_ids = np.repeat(
        arrays.flatten_lists(rows["set_ids"]), arrays.flatten_lists(rows["runs"])
    )
    return set_ids.view(np.uint64), arrays.flatten_lists(rows["tokens"]).view(np.uint64)


def _build_postings(
    texts: pa.Array, width: int, hot_shingles: pa.Table, shard_count: int
) -> pa.RecordBatch:
    set_ids, tokens = _build_shingle_sets(texts, width).postings()
    shards = arrays.hash_to_shard(
        np.where(_lookup_hot_frequencies(tokens, hot_shingles), set_ids, tokens),
        shard_count,
    )
    order = np.argsort(shards.astype(np.min_scalar_type(shard_count)), kind="stable")
    return _pack_postings(shards[order], set_ids[order], tokens=tokens[order])


def _shared_postings(
    rows: pa.Table, hot_shingles: pa.Table, shard_count: int
) -> pa.Table:
    """Keep a shard's postings whose token occurs in multiple sets, add that frequency and reshard them by set id."""
    set_ids, tokens = _unpack_postings(rows)
    # Most tokens occur only once. Sorting the tokens alone finds duplicates much faster than also tracking set ids.
    sorted_tokens = np.sort(tokens)
    duplicates = sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
    candidate_tokens = pa.array(
        np.concatenate([duplicates, hot_shingles["token"].to_numpy().view(np.uint64)])
    )
    is_candidate = pc.is_in(tokens, candidate_tokens).to_numpy(zero_copy_only=False)
    set_ids = set_ids[is_candidate]
    tokens = tokens[is_candidate]

    distinct, codes = np.unique(tokens, return_inverse=True)
    hot_counts = _lookup_hot_frequencies(distinct, hot_shingles)
    idx = np.lexsort((codes, set_ids))
    # Deduplicate postings emitted by copies of the same document in different batches.
    idx = idx[arrays.run_starts(set_ids[idx], codes[idx])]
    frequencies = np.where(
        hot_counts, hot_counts, np.bincount(codes[idx], minlength=len(distinct))
    ).astype(np.int32)
    idx = idx[frequencies[codes[idx]] > 1]
    shards = arrays.hash_to_shard(set_ids[idx], shard_count)
    return pa.table(
        _pack_postings(
            shards,
            set_ids[idx],
            tokens=tokens[idx],
            frequencies=frequencies[codes[idx]],
        )
    )


def _candidates(
    rows: pa.Table, sets: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return the sets in a shard that meet the minimum overlap, with their shared tokens and signatures."""
    (set_ids, tokens), frequencies = _unpack_postings(rows), arrays.flatten_lists(
        rows["frequencies"]
    )
    set_order = np.argsort(set_ids)
    lookup_ids = sets["set_id"].to_numpy().view(np.uint64)
    sizes = sets["size"].to_numpy()
    starts, ends = (
        np.searchsorted(set_ids, lookup_ids, side, set_order)
        for side in ("left", "right")
    )
    candidate_rows = np.flatnonzero(
        ends - starts >= min_overlap(sizes, similarity.percent)
    )
    token_lists, signature_lists = [], []
    for row in candidate_rows:
        idx = set_order[starts[row] : ends[row]]
        idx = idx[np.lexsort((tokens[idx], frequencies[idx]))]
        sigs = signatures(
            tokens[idx],
            frequencies[idx],
            int(sizes[row]),
            similarity.percent,
            similarity.class_limits,
        )
        token_lists.append(tokens[idx].view(np.int64))
        signature_lists.append(sigs.view(np.int64))
    result = (
        sets.drop_columns("shard")
        .take(candidate_rows)
        .append_column("tokens", pa.array(token_lists, pa.list_(pa.int64())))
    )
    return result.append_column(
        "signatures", pa.array(signature_lists, pa.list_(pa.int64()))
    )


def index_shingles(documents: DataFrame, similarity: SimilarityConfig) -> ShingleIndex:
    """Index the full ``text`` of every document in two passes, without shuffling the texts."""
    texts = documents.select(col("doc_id").cast("bigint"), "text")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield from _summarize_batch(batch, similarity.width).to_batches()

    summary = checkpoint_table(
        texts.mapInArrow(
            summarize, "doc_id long, set_id long, size long, token long, holders long"
        )
    )
    doc_sets = summary.filter(isnotnull("set_id")).select("doc_id", "set_id", "size")
    sets = checkpoint_table(
        doc_sets.filter(isnotnull("doc_id") & (col("size") > 0))
        .groupBy("set_id")
        .agg(
            F.max("size").alias("size"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    frequency = least(F.sum("holders"), lit(2**31 - 1)).cast("int").alias("holders")
    hot_counts = summary.dropna(subset="token").groupBy("token").agg(frequency)
    hot_shingles = documents.sparkSession.sparkContext.broadcast(
        select_most_frequent(hot_counts, "holders", MAX_HOT_SHINGLES).toArrow()
    )
    posting_count = sets.agg(zeroifnull(F.sum("size"))).first()[0]
    shard_count = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(posting_count / POSTINGS_PER_SHARD),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield _build_postings(
                batch["text"], similarity.width, hot_shingles.value, shard_count
            )

    def filter_shared(rows: pa.Table) -> pa.Table:
        return _shared_postings(rows, hot_shingles.value, shard_count)

    def find_candidates(rows: pa.Table, shard_sets: pa.Table) -> pa.Table:
        return _candidates(rows, shard_sets, similarity)

    postings = texts.select("text").mapInArrow(emit_postings, _POSTINGS_SCHEMA)
    shared = postings.groupBy("shard").applyInArrow(
        filter_shared, f"{_POSTINGS_SCHEMA}, frequencies array<int>"
    )
    set_shard = shiftrightunsigned(
        shiftrightunsigned("set_id", 32) * shard_count, 32
    ).cast("int")
    cogrouped = shared.groupBy("shard").cogroup(
        sets.withColumn("shard", set_shard).groupBy("shard")
    )
    candidates = cogrouped.applyInArrow(
        find_candidates,
        f"{sets.schema.toDDL()}, tokens array<bigint>, signatures array<bigint>",
    )
    return ShingleIndex(doc_sets, sets, checkpoint_table(candidates))
