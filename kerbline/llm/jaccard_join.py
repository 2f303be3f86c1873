"""Near-duplicate clustering using an exact Jaccard self-join over word shingles.

``shingle_index`` selects candidate sets and assigns them signatures from ``combination_prefixes``, ``verification``
compares sets that share a signature, and ``components`` groups the matching pairs into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    zeroifnull,
)

from kerbline.functions.columns import named
from kerbline.llm.components import find_connected_components
from kerbline.llm.shingle_index import SimilarityConfig, index_shingles
from kerbline.llm.steps import checkpoint_and_count, exclude_documents
from kerbline.llm.verification import verify_candidates
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import release

DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, n_links)`` for each input row.

    Each document is represented by the distinct shingles of its full text, with ASCII letters lowercased. A text
    shorter than the shingle size is a single shingle. Two documents match if their similarity is greater than or
    equal to the threshold. ``n_links`` is the number of other rows that a row matches, and ``component_id`` is the
    minimum id in its connected component.

    Null and blank texts have no shingles and never match. Rows with a null id never match and get a null component.
    Duplicate rows match each other like any exact copies, and clusters with the same minimum id are merged. Extra
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 < config.percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    index = index_shingles(documents, config)
    links = verify_candidates(index.candidates, config.percent)
    release(index.candidates)
    roots = find_connected_components(
        links.select(col("first_id").alias("a"), col("linked_id").alias("b"))
    )
    clusters = (
        index.sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(roots, col("first_id") == col("node"), "left")
        .select(
            "set_id",
            coalesce("root", "first_id").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("links"),
        )
    )
    return join_skewed(
        index.documents, clusters, ["set_id"], "left", where=isnotnull("doc_id")
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, breaking ties by minimum text and preserving all columns.

    Rows with a null id never match, so they are all kept.
    """
    ids = (
        cluster_near_duplicates(documents, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    ids = ids.agg(
        (F.min("component_id") == col("doc_id")).alias("leads"),
        count("*").alias("rows"),
    )
    dup_ids, num_ties = checkpoint_and_count(
        ids.filter(~col("leads") | (col("rows") > 1)), where=col("leads")
    )
    deduplicated = exclude_documents(documents, dup_ids)
    if not num_ties:
        return deduplicated
    tied_rows = documents.join(dup_ids.filter("leads"), "doc_id", "left_semi")
    min_text_row = min_by(struct(*map(named, documents.columns)), struct("text")).alias(
        "row"
    )
    return deduplicated.unionByName(
        tied_rows.groupBy("doc_id").agg(min_text_row).select("row.*")
    )
