"""Fuzzy matching of values within edit distance 1, without a cross join.

Each string gets one deletion signature per position: a hash of everything except that character. Two strings share
a signature exactly when they are at most one edit apart, so the join returns only true matches, even when many
strings share a long prefix.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sqrt,
    struct,
    substr,
    translate,
    trim,
    xxhash64,
)

from kerbline.operators.values import recode
from kerbline.sources.scratch import materialize, materialize_with_count, release
from kerbline.sources.tables import create_small_df


def normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters, trim leading and trailing spaces, and collapse repeated spaces."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, " +", " "))


def _build_deletion_signatures(
    forms_df: DataFrame, form_alias: str, extra_deletions: Sequence[int]
) -> DataFrame:
    """For each position, hash the normalized form with that character and the next ``extra`` characters deleted.

    Rehashing the whole string at every position would be quadratic in its length. Instead, the string is split into
    chunks, the text outside each chunk is hashed once, and only the chunk is rehashed for each of its positions.
    """
    text, extra, length, start, chunk = map(
        col, ("text", "extra", "length", "start", "piece")
    )
    step = ceil(sqrt(length)).cast("int")
    chunk_size = least(step, length - start)
    offset = col("offset")
    context_hash = xxhash64(
        length, start, left(text, start), substr(text, start + chunk_size + extra + 1)
    )
    signature = xxhash64(
        "outside", offset, left(chunk, offset), substr(chunk, offset + extra + 2)
    )
    return (
        # Append a sentinel character so that even an empty string has one position.
        forms_df.select("form", concat("plain", lit(".")).alias("text"))
        .withColumn("extra", explode(lit(list(extra_deletions))))
        .withColumn("length", F.length(text) - extra)
        .filter(length > 0)
        .withColumn("start", explode(sequence(lit(0), length - 1, step)))
        .select(
            "form",
            extra,
            context_hash.alias("outside"),
            substr(text, start + 1, chunk_size + extra).alias("piece"),
        )
        .withColumn("offset", explode(sequence(lit(0), F.length(chunk) - extra - 1)))
        .select(signature.alias("signature"), col("form").alias(form_alias))
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find pairs of values, across all ``columns``, whose normalized forms are equal or one edit apart.

    ``preferred`` is the more frequent value, with ties broken by sort order, and ``variant`` is the other.
    """
    value_counts_df = materialize(
        df.select(explode(array(*columns)).alias("value"))
        .dropna()
        .groupBy("value")
        .agg(count("*").alias("mentions"))
        .withColumn("plain", normalize_text(col("value")))
        .withColumn("form", xxhash64("plain"))
    )
    forms_df = value_counts_df.select("form", "plain").distinct()
    form_pairs_df = (
        _build_deletion_signatures(forms_df, "shorter", [0])
        .join(
            _build_deletion_signatures(forms_df, "longer", [0, 1]).hint("merge"),
            "signature",
        )
        .select(
            least("shorter", "longer").alias("a_form"),
            greatest("shorter", "longer").alias("b_form"),
        )
        .distinct()
    )

    def build_join_side(alias: str) -> DataFrame:
        sort_key = struct(
            (-col("mentions")).alias("rarity"), "value", "mentions", "plain"
        )
        return value_counts_df.select(
            col("form").alias(f"{alias}_form"), sort_key.alias(alias)
        )

    preferred = least("a", "b")
    variant = greatest("a", "b")
    return (
        form_pairs_df.join(build_join_side("a"), "a_form")
        .join(build_join_side("b"), "b_form")
        .filter((col("a_form") != col("b_form")) | (col("a.value") < col("b.value")))
        .select(
            variant["value"].alias("variant"),
            preferred["value"].alias("preferred"),
            levenshtein("a.plain", "b.plain", threshold=1).alias("edits"),
            variant["mentions"].alias("variant_mentions"),
            preferred["mentions"].alias("preferred_mentions"),
        )
        .filter(col("edits") >= 0)
    )


def build_spelling_lookup(
    variants_df: DataFrame, afterwards: Mapping[str, str]
) -> DataFrame:
    """Resolve each ``variant`` transitively to one ``preferred`` value, then apply the ``afterwards`` mapping.

    Each hop follows the most frequent preferred value, which always outranks the variant, so there are no cycles.
    Every self-join doubles the number of hops resolved (pointer jumping).
    """
    top_preferred = min_by("preferred", struct(-col("preferred_mentions"), "preferred"))
    mapping_df, pending_count = materialize_with_count(
        variants_df.groupBy("variant").agg(top_preferred.alias("preferred"))
    )
    while pending_count:
        next_hop_df = mapping_df.select(
            col("variant").alias("preferred"), col("preferred").alias("further")
        )
        joined_df = mapping_df.select("variant", "preferred").join(
            next_hop_df, "preferred", "left"
        )
        joined_df = joined_df.withColumn("preferred", coalesce("further", "preferred"))
        previous_df, (mapping_df, pending_count) = mapping_df, materialize_with_count(
            joined_df, where=isnotnull("further")
        )
        release(previous_df)
    resolved_df = recode(
        mapping_df.select("variant", "preferred"), afterwards, ["preferred"]
    )
    corrections_df = create_small_df(
        variants_df.sparkSession,
        list(afterwards.items()),
        "variant string, preferred string",
    )
    return materialize(
        resolved_df.unionByName(corrections_df.join(mapping_df, "variant", "left_anti"))
    )
