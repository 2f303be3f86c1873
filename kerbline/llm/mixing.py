"""Mix data sources to target weights by sampling fixed-size blocks of words.

Each source is hash-partitioned into shards of bounded size, so sources of any size are processed in parallel. Block
quotas are allocated to sources, then to each source's shards, by the Sainte-Laguë method. Within a shard,
documents are concatenated in seeded random order, once per allowed epoch, and split into blocks. The shard's quota
is then filled by seeded sampling, exhausting each epoch before starting the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    dense_rank,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kerbline.functions.columns import named
from kerbline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from kerbline.llm.steps import checkpoint_table
from kerbline.llm.text import words
from kerbline.operators.sampling import SEED, seeded_hash
from kerbline.operators.skew import join_skewed

_SHARD_KEY = ["source_key", "shard"]
_DOCUMENT_COLUMNS = ["doc_id", "source", "text_hash", "size"]


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source_key")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, repeating the ``cycle`` weights over sources in code-point order, nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[index % len(cycle)])
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 128,
    shard_words: int = 500_000,
    seed: int = SEED,
) -> DataFrame:
    """Select the document spans for a mix of ``total_share`` times the corpus word count.

    ``weights`` has columns ``(source, weight)``. A source's ``target`` is its weighted share, capped at
    ``max_epochs`` times its ``source_size``; any excess is redistributed to the other sources. The sampled word count
    is within about one block of the target.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``source``, ``text_hash``, ``size``
    in words, ``source_size``, ``target``, ``shard``, the number of words ``taken`` and their ``spans`` as
    ``(epoch, first, end)``. Null text has size 0, long texts span multiple blocks, null is treated as its own source,
    and sources without a positive weight are not sampled. Other columns are ignored. The result is deterministic for
    the same rows and seed.
    """
    size = F.size(words("text")).cast("bigint")
    doc_sizes = checkpoint_table(
        documents.select(
            "doc_id", "source", xxhash64("text").alias("text_hash"), size.alias("size")
        )
    )
    source_quotas = checkpoint_table(
        _source_quotas(doc_sizes, weights, total_share, max_epochs, block_words)
    )

    order_hash = seeded_hash(["doc_id", "text_hash"], seed, "mix order")
    num_shards = greatest(lit(1), ceil(col("source_size") / shard_words))
    sharded = join_skewed(
        doc_sizes.select("*", _source_key()), source_quotas, ["source_key"]
    )
    sharded = sharded.withColumns(
        {"draw": order_hash, "shard": pmod(order_hash, num_shards)}
    )
    shard_sizes = sharded.groupBy(*_SHARD_KEY, "source_blocks").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = checkpoint_table(
        allocate_sainte_lague(
            shard_sizes, "shard_size", "source_blocks", key="shard", by=["source_key"]
        )
    )

    pieces = _split_into_blocks(
        join_skewed(sharded, quotas.drop("source_blocks"), _SHARD_KEY),
        max_epochs,
        block_words,
    )
    # Sort by the epochs of the first and last word to correctly rank blocks that cross the end of an epoch.
    block_bounds = (
        col("block") * block_words + offset for offset in (0, block_words - 1)
    )
    epochs = [
        floor(try_divide(word_offset, "shard_size")) for word_offset in block_bounds
    ]
    sample_order = [
        *epochs,
        seeded_hash([*_SHARD_KEY, "block"], seed, "mix blocks"),
        "block",
    ]
    is_sampled = dense_rank().over(
        Window.partitionBy(*_SHARD_KEY).orderBy(*sample_order)
    ) <= col("seats")
    piece = when(is_sampled & (col("size") > 0), struct("epoch", "first", "end"))
    metadata_columns = [*_DOCUMENT_COLUMNS, "source_size", "target"]
    sampled_words = zeroifnull(F.sum(col("piece.end") - col("piece.first")))
    return (
        pieces.withColumn("piece", piece)
        .groupBy(*_SHARD_KEY, "place", *metadata_columns)
        .agg(
            sampled_words.alias("taken"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
        .select(
            *metadata_columns,
            "shard",
            "taken",
            _merge_adjacent(col("pieces")).alias("spans"),
        )
    )


def _source_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and integer ``source_blocks`` quota."""
    global_window = Window.partitionBy()
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = (
        doc_sizes.groupBy(_source_key())
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
            "source_key",
            "left",
        )
        .withColumns(
            {
                "weight": weight,
                "budget": share * F.sum("source_size").over(global_window),
            }
        )
    )
    cap = max_epochs * col("source_size")
    targets = allocate_capped_shares(
        sources, col("budget"), col("weight"), cap, key="source_key"
    )
    targets = targets.withColumn(
        "blocks",
        F.round(F.sum("share").over(global_window) / block_words).cast("bigint"),
    )
    return allocate_sainte_lague(targets, "share", "blocks", key="source_key").select(
        "source_key",
        "source_size",
        col("share").alias("target"),
        col("seats").alias("source_blocks"),
    )


def _split_into_blocks(sharded: DataFrame, epochs: int, block_words: int) -> DataFrame:
    """Explode to one row per document, ``epoch`` and overlapping ``block``, with word range ``[first, end)``."""
    shard_window = Window.partitionBy(*_SHARD_KEY).orderBy("draw", *_DOCUMENT_COLUMNS)
    doc_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    start = col("epoch") * col("shard_size") + col("before")
    last = start + greatest(col("size") - 1, lit(0))
    block_start = col("block") * block_words - start
    return (
        sharded.withColumns(
            {"place": row_number().over(shard_window), "before": doc_offset}
        )
        .withColumn("epoch", explode(lit(list(range(epochs)))))
        .withColumn(
            "block",
            explode(sequence(floor(start / block_words), floor(last / block_words))),
        )
        .withColumns(
            {
                "first": greatest(block_start, lit(0)),
                "end": least(block_start + block_words, "size"),
            }
        )
    )


def _merge_adjacent(pieces: Column) -> Column:
    """Merge sorted word ranges into spans, combining contiguous ranges within the same epoch."""

    def has_gap_after(index: Column) -> Column:
        piece = get(pieces, index)
        next_piece = get(pieces, index + 1)
        return ~(
            piece["epoch"].eqNullSafe(next_piece["epoch"])
            & piece["end"].eqNullSafe(next_piece["first"])
        )

    span_starts = F.filter(pieces, lambda _, index: has_gap_after(index - 1))
    span_ends = F.filter(pieces, lambda _, index: has_gap_after(index))
    return zip_with(
        span_starts, span_ends, lambda first, last: first.withField("end", last["end"])
    )


def materialize_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per span in ``plan``, with the document columns plus ``epoch``, ``first_word`` and ``taken``.

    Fully sampled documents keep their original text. Otherwise ``text`` is the span's words joined by spaces.
    Existing columns with the new names are replaced, and rows with equal id, source and text count as one document.
    """
    # A string key has the same type on both sides, so the join reuses the partitioning from deduplication.
    join_key = to_json(struct("doc_id", "source", "text_hash")).alias("key")
    row = struct(*map(named, documents.columns)).alias("row")
    rows = documents.select(
        "doc_id", "source", xxhash64("text").alias("text_hash"), row
    ).select(join_key, "row")
    sampled = plan.filter(col("taken") > 0).select(join_key, "size", "spans")
    is_partial = exists("spans", lambda span: span["end"] - span["first"] < col("size"))
    passages = (
        rows.dropDuplicates(["key"])
        .join(sampled.withColumn("is_cut", is_partial), "key")
        .withColumn("words", when(col("is_cut"), words("row.text")))
        .select("row", "size", "words", inline("spans"))
    )
    span_length = col("end") - col("first")
    span_text = array_join(
        F.slice("words", col("first").cast("int") + 1, span_length.cast("int")), " "
    )
    new_cols = {
        "text": when(span_length == col("size"), col("row.text")).otherwise(span_text),
        "epoch": col("epoch"),
        "first_word": col("first"),
        "taken": span_length,
    }
    doc_cols = {
        name: col("row")[name]
        for name in documents.columns
        if name in new_cols or name.lower() not in new_cols
    }
    return passages.select(
        *(value.alias(name) for name, value in (doc_cols | new_cols).items())
    )
